"""Test that upserts and merges are idempotent and recover from partial failures."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from ledgerline import Catalog, Parameters
from ledgerline.jobs.updates import merge_extract
from ledgerline.sources.revisions import VersionedTable, upsert_rows
from tests.support import (
    SMALL_LOOKUP_CONFIG,
    assert_same_rows,
    create_dataframe,
    create_session,
    count_shuffled_rows,
    run_reference_sql,
)

DDL = "key int, value int"


def test_read_returns_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], snapshot_every=2)
    expected = {}
    states = []
    assert table.read() is None
    for revision, keys in enumerate(
        [[1, 2, None], [2, 3], [None], [], [3, 4], [1], [None, 4]]
    ):
        table.write(
            create_dataframe(spark, [(key, revision) for key in keys], DDL), revision
        )
        expected = expected | dict.fromkeys(keys, revision)
        states.append(sorted(expected.items(), key=str))
    assert list(tmp_path.glob("snapshot=*"))
    for revision, state in enumerate(states):
        assert (
            sorted(map(tuple, table.read(before=revision + 1).collect()), key=str)
            == state
        )


def test_append_is_idempotent_and_uncommitted_revision_is_ignored(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for revision in (1, 2, 2, 3):
        table.write(create_dataframe(spark, [(0, revision)], DDL), revision)
    (tmp_path / "revision=3" / "_SUCCESS").unlink()
    assert sorted(map(tuple, table.read().collect())) == [(0, 1), (0, 2)]


def test_appends_are_compacted_into_snapshots(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), snapshot_every=2)
    for revision in range(1, 12):
        table.write(create_dataframe(spark, [(0, revision)], DDL), revision)
    assert sorted(row.value for row in table.read().collect()) == list(range(1, 12))
    scanned_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert scanned_dirs == {"snapshot=8", "snapshot=10", "revision=11"}


def test_small_batch_lookup_skips_most_stored_rows(spark, tmp_path):
    session = create_session(spark, {"spark.sql.adaptive.enabled": False})
    table = VersionedTable(session, str(tmp_path), ["customer_id", "row_index"])
    table.write(
        session.range(0, 10**6, 1, 2).selectExpr(
            "id % 20000 AS customer_id", "id AS row_index"
        ),
        0,
    )
    filtered_df = table.read(
        near=create_dataframe(
            session, [(7000,), (7001,), (None,)], "customer_id bigint"
        )
    )
    assert len(filtered_df.collect()) == 100
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 10**6 / 10


def test_merge_is_idempotent_across_retries_and_duplicate_extracts(
    spark, awkward_dir, tmp_path
):
    catalog = Catalog.for_extract(spark, awkward_dir, str(tmp_path))
    update_params = Parameters(reference_date=date(2022, 9, 6))
    merge_extract(catalog, 0)
    merge_extract(catalog, 1, update_params)
    for uncommitted_dataset in ("current_transactions", "current_consolidated"):
        Path(catalog.folder(uncommitted_dataset), "revision=1", "_SUCCESS").unlink()
    with pytest.raises(ValueError, match="Extract 1 must be merged in full"):
        merge_extract(catalog, 2, update_params)
    merge_extract(catalog, 1, update_params)
    merge_extract(catalog, 2, update_params)

    reference_plans = {
        "current_transactions": "merge_transaction_updates",
        "current_customers": "merge_customer_updates",
        "current_consolidated": "refresh_consolidated_features",
    }
    for dataset, plan in reference_plans.items():
        stored_df = catalog.load(dataset).drop("origin", "was_repaired")
        assert_same_rows(
            stored_df, run_reference_sql(awkward_dir, plan).select(stored_df.columns)
        )
    expected_transactions = run_reference_sql(
        awkward_dir, "merged_bookings"
    ).drop_columns("origin")
    assert_same_rows(catalog.load("stored_transactions"), expected_transactions)
    assert catalog.revised("current_customers").changes(2).isEmpty()


def test_large_upsert_avoids_shuffling_stored_rows(spark):
    session = create_session(spark, SMALL_LOOKUP_CONFIG)
    stored = dict.fromkeys([None, *range(10_000)], 0)
    updates = dict.fromkeys([None, *range(0, 15_000, 100)], 1)
    merged_df = upsert_rows(
        *(create_dataframe(session, rows.items(), DDL) for rows in (stored, updates)),
        ["key"],
    )
    assert count_shuffled_rows(merged_df) < 1000
    assert_same_rows(
        merged_df, create_dataframe(session, (stored | updates).items(), DDL)
    )
