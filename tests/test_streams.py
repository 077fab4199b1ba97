"""Test that streams match batch results regardless of batching, arrival order and restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerline import Catalog
from ledgerline.jobs import features, modelling
from ledgerline.plans.directory import build_standalone_sql
from ledgerline.plans.streams.queries import stream_takeup_scores
from ledgerline.session import run_concurrently
from ledgerline.sources.schemas import ID, SchemaError
from ledgerline.streaming import aggregates, ingest, scores
from ledgerline.streaming.runner import TriggerConfig
from tests.support import RAW_FILES, assert_same_rows, run_sql, run_reference_sql

TRANSACTIONS_TABLE = "account_transactions"
# Plan name -> (stream function, raw source table, output dataset).
STREAMS = {
    "stream_takeup_scores": (scores.track_scores, "transaction_updates", "live_scores"),
    "stream_transaction_ingest": (
        ingest.ingest_transactions,
        TRANSACTIONS_TABLE,
        "ingested_transactions",
    ),
    "stream_balance_repair": (
        ingest.track_balances,
        TRANSACTIONS_TABLE,
        "live_balances",
    ),
    "stream_monthly_activity": (
        aggregates.track_months,
        TRANSACTIONS_TABLE,
        "live_monthly_activity",
    ),
    "stream_offer_features": (
        aggregates.track_offers,
        "loan_offers",
        "live_offer_features",
    ),
    "stream_income_estimate": (
        aggregates.track_incomes,
        TRANSACTIONS_TABLE,
        "live_incomes",
    ),
    "stream_rolling_windows": (
        aggregates.track_windows,
        TRANSACTIONS_TABLE,
        "live_rolling_windows",
    ),
}


def run_with_stops(spark, data_dir: str, folder: Path, name: str) -> Catalog:
    """Stream an unordered table as four files (one empty), deleting a checkpoint commit midway."""
    start_stream, source_table, dataset = STREAMS[name]
    for table in set(RAW_FILES) - {source_table}:
        pq.write_table(
            pq.read_table(f"{data_dir}/{table}.parquet"), folder / f"{table}.parquet"
        )
    rows = pq.read_table(f"{data_dir}/{source_table}.parquet")
    input_dir = folder / f"{source_table}.parquet"
    input_dir.mkdir()
    catalog = Catalog.for_extract(spark, str(folder), str(folder / "out"))
    batch_size = len(rows) // 3
    if start_stream is scores.track_scores:
        features.run_batch(catalog)
        modelling.train_logistic(catalog)

    def write_and_process(**batches: pa.Table) -> None:
        for file_stem, batch in batches.items():
            pq.write_table(batch, input_dir / f"{file_stem}.parquet")
        start_stream(catalog, TriggerConfig(files_per_batch=1)).awaitTermination()

    write_and_process(first=rows[:batch_size], second=rows[batch_size : 2 * batch_size])
    # Simulate a failure after the second micro-batch is written but before its checkpoint commit.
    for commit_file in Path(catalog.folder(dataset), "_checkpoint", "commits").glob(
        "*1*"
    ):
        commit_file.unlink()
    write_and_process(empty=rows[:0], last=rows[2 * batch_size :])
    return catalog


@pytest.fixture(scope="module")
def catalogs(spark, awkward_dir, tmp_path_factory) -> dict[str, Catalog]:
    stream_dirs = {name: tmp_path_factory.mktemp(name) for name in STREAMS}
    tasks = [
        partial(run_with_stops, spark, awkward_dir, stream_dirs[name], name)
        for name in STREAMS
    ]
    return dict(zip(STREAMS, run_concurrently(spark, *tasks)))


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if name != "stream_takeup_scores"]
)
def test_stream_output_matches_batch_result(catalogs, awkward_dir, name):
    catalog = catalogs[name]
    dataset = STREAMS[name][2]
    assert len(list(Path(catalog.folder(dataset)).glob("revision=*"))) == 4
    expected = run_reference_sql(awkward_dir, name)
    assert_same_rows(catalog.load(dataset).select(expected.column_names), expected)


def test_rows_with_null_customer_id_are_quarantined_once(catalogs, awkward_dir):
    null_customer_sql = f"SELECT *, 'null_customer_id' AS reason FROM {TRANSACTIONS_TABLE} WHERE {ID} IS NULL"
    quarantine_df = catalogs["stream_transaction_ingest"].load("ingest_quarantine")
    assert_same_rows(quarantine_df, run_sql(awkward_dir, null_customer_sql))


def test_deduplication_log_matches_distinct_transaction_keys(catalogs, awkward_dir):
    dedup_log = (
        catalogs["stream_monthly_activity"]
        .revised("live_monthly_activity")
        .companion("seen")
    )
    distinct_keys_sql = f"SELECT DISTINCT {ID}, row_index FROM {TRANSACTIONS_TABLE} WHERE {ID} IS NOT NULL"
    assert_same_rows(dedup_log.read(), run_sql(awkward_dir, distinct_keys_sql))


def test_stream_accepts_source_system_column_names(spark, awkward_dir, tmp_path):
    offers = pq.read_table(f"{awkward_dir}/loan_offers.parquet")
    pq.write_table(
        offers.rename_columns(["ID", "DATE", "OUTCOME", "AMOUNT"]),
        tmp_path / "loan_offers.parquet",
    )
    catalog = Catalog.for_extract(spark, str(tmp_path))
    aggregates.track_offers(catalog).awaitTermination()
    assert_same_rows(
        catalog.load("live_offer_features"),
        run_reference_sql(awkward_dir, "offer_features"),
    )


def test_stream_accepts_empty_source_but_rejects_invalid_schema(spark, tmp_path):
    input_dir = tmp_path / "loan_offers.parquet"
    input_dir.mkdir()
    catalog = Catalog.for_extract(spark, str(tmp_path))
    aggregates.track_offers(catalog).awaitTermination()
    pq.write_table(pa.table({"client": [1]}), input_dir / "first.parquet")
    with pytest.raises(SchemaError, match="column customer_id is missing"):
        aggregates.track_offers(catalog)


def test_stream_scores_merged_transactions_with_pretrained_model(
    catalogs, spark, awkward_dir
):
    catalog = catalogs["stream_takeup_scores"]
    merged_summary_sql = build_standalone_sql(
        "transaction_summary", {"prepare_transactions": "merge_transaction_updates"}
    )
    updated_customers_sql = (
        f"FROM ({merged_summary_sql}) SEMI JOIN transaction_updates USING ({ID})"
    )
    summary_df = spark.createDataFrame(run_sql(awkward_dir, updated_customers_sql))
    expected_df = (
        modelling.load_model(catalog, "logistic_model")
        .score(summary_df)
        .select(ID, "score")
    )
    assert_same_rows(catalog.load("live_scores"), expected_df)
    assert_same_rows(stream_takeup_scores(spark, awkward_dir), expected_df)
