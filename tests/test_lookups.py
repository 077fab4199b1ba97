"""Tests that lookup joins broadcast small tables and otherwise salt skewed keys."""

from __future__ import annotations

import pytest

from ledgerline.partitioning import accounts, lookup
from ledgerline.settings import MAX_LOOKUP_BYTES
from tests.support import (
    NO_BROADCAST_CONFIG,
    SMALL_GROUP_CONFIG,
    assert_same_rows,
    column,
    create_dataframe,
    get_physical_plan,
    count_rows_per_task,
    create_session,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup.join_lookup, lookup.join_statistics])
def test_salted_join_matches_plain_join(spark, join, how):
    session = create_session(spark, NO_BROADCAST_CONFIG | SMALL_GROUP_CONFIG)
    keys = [1, 2, None] * 100 + [3, 4]
    df = create_dataframe(
        session,
        [(str(n), key) for n, key in enumerate(keys)],
        "name string, key bigint",
    )
    rates = [(1, 0.5), (1, 0.6), (3, 0.7), (5, 0.8), (None, 0.9)]
    lookup_df = create_dataframe(session, rates, "key int, rate double")
    joined_df = join(df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert joined_df.columns == df.join(lookup_df, "key", how).columns
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("length, is_broadcast", [(10, True), (5000, False)])
def test_broadcast_size_estimate_includes_string_length(spark, length, is_broadcast):
    session = create_session(spark, NO_BROADCAST_CONFIG | {MAX_LOOKUP_BYTES.key: 1000})
    lookup_df = create_dataframe(session, [(1, "x" * length)], "id bigint, note string")
    joined_df = lookup.join_lookup(session.range(5), lookup_df, ["id"], "left")
    assert ("SortMergeJoin" not in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("frequent", ["0", "NULL"])
def test_skewed_key_is_distributed_across_tasks_without_aqe(spark, frequent):
    config = (
        NO_BROADCAST_CONFIG
        | SMALL_GROUP_CONFIG
        | {"spark.sql.adaptive.enabled": "false"}
    )
    session = create_session(spark, config)
    df = session.range(20_000).selectExpr(
        f"if(id % 10 > 0, {frequent}, id) AS key", "id"
    )
    lookup_df = session.range(20_000).selectExpr("id AS key", "id / 2 AS rate")
    rows_per_task = count_rows_per_task(
        lookup.join_lookup(df, lookup_df, ["key"], "left")
    )
    assert sum(rows_per_task) == 20_000
    assert max(rows_per_task) < 20_000 / 4


def test_prefilter_drops_rows_only_when_broadcast_is_possible(spark):
    for session, expected_count in [
        (spark, 3),
        (create_session(spark, NO_BROADCAST_CONFIG), 10),
    ]:
        assert (
            lookup.prefilter(session.range(10), session.range(3)).count()
            == expected_count
        )


@pytest.mark.parametrize("named_at_most", [1000, 1])
def test_accounts_are_split_by_size_regardless_of_skewed_account_count(
    splitting, monkeypatch, named_at_most
):
    monkeypatch.setattr(accounts, "MAX_NAMED_ACCOUNTS", named_at_most)
    transactions = splitting.range(310).selectExpr(
        "if(id < 300, id % 3, id) AS customer_id"
    )
    split = accounts.AccountSplit.of(transactions)
    assert (
        sorted(column(split.busy, "customer_id")) == [0] * 100 + [1] * 100 + [2] * 100
    )
    assert sorted(column(split.ordinary, "customer_id")) == list(range(300, 310))
    assert split.busy_rows == 300
