"""Tests for balance repair against worked examples and, for large accounts, a row-by-row reference."""

from __future__ import annotations

import random
from datetime import date

import pytest

from ledgerline.operators.balances import (
    find_continuity_breaks,
    repair_balances,
    compute_balance_upserts,
    find_rows_to_repair,
)
from ledgerline.sources.revisions import upsert_rows
from ledgerline.sources.schemas import TRANSACTION_KEY, TRANSACTIONS_SCHEMA
from ledgerline.sources.scratch import materialize
from tests.support import (
    SMALL_LOOKUP_CONFIG,
    assert_same_rows,
    column,
    create_dataframe,
    generate_transactions,
    get_physical_plan,
    count_rows_per_task,
    create_session,
)

# Each example is (amounts, raw balances, repaired balances).
EXAMPLES = [
    ([10, 20, 5, -7, 2], [None, None, 100, None, None], [70, 80, 100, 93, 95]),
    ([1, 2], [None, None], [None, None]),
    ([None, 2, 3, 4], [50, None, 9, None], [50, None, 9, 13]),
    ([4, None, 1], [None, None, 30], [26, None, 30]),
    ([1, None, 3], [8, None, None], [8, 8, 11]),
    ([0, 0.1, 0.2], [0, None, None], [0, 0.1, 0.3]),
]


def make_account_rows(
    customer_id: int | None, amounts: list, balances: list
) -> list[tuple]:
    pairs = enumerate(zip(amounts, balances))
    return [
        (customer_id, None, amount, balance, 10 * index)
        for index, (amount, balance) in pairs
    ]


def repair_balances_reference(
    amounts: list, balances: list, exact_backfill: bool
) -> list:
    known_indices = [
        index for index, balance in enumerate(balances) if balance is not None
    ]

    def repair_balance_at(index: int) -> float | None:
        if balances[index] is not None or not known_indices:
            return balances[index]
        if index < known_indices[0]:
            if all(amount is None for amount in amounts[index : known_indices[0]]):
                return None
            gap_amounts = amounts[
                index + exact_backfill : known_indices[0] + exact_backfill
            ]
            return round(balances[known_indices[0]] - sum(filter(None, gap_amounts)), 2)
        anchor = max(
            known_index for known_index in known_indices if known_index < index
        )
        running_total = sum(filter(None, amounts[anchor + 1 : index + 1]))
        return (
            None
            if amounts[anchor] is None
            else round(balances[anchor] + running_total, 2)
        )

    return [repair_balance_at(index) for index in range(len(amounts))]


def test_repairs_examples_with_duplicates_and_null_customer_ids(spark):
    rows = [
        row
        for n, example in enumerate(EXAMPLES)
        for row in make_account_rows(n, *example[:2])
    ]
    df = create_dataframe(
        spark,
        rows + rows[::2] + make_account_rows(None, [1], [None]),
        TRANSACTIONS_SCHEMA,
    )
    actual = column(repair_balances(df), "balance", *TRANSACTION_KEY)
    assert actual == [balance for *_, repaired in EXAMPLES for balance in repaired]


def test_exact_backfill_is_consistent_with_forward_fill(spark):
    df = create_dataframe(
        spark, make_account_rows(1, [10, 20, 5], [None, None, 100]), TRANSACTIONS_SCHEMA
    )
    repaired_df = repair_balances(df, exact_backfill=True)
    assert column(repaired_df, "balance", "row_index") == [75, 95, 100]


def test_custom_order_column(either):
    dated_rows = [
        (1, date.fromordinal(738_000 - n // 2), 1.0, None, n) for n in range(200)
    ]
    df = create_dataframe(
        either, [*dated_rows, (1, None, 1.0, 0.0, 999)], TRANSACTIONS_SCHEMA
    )
    dated_df = repair_balances(df, order_column="txn_date").where(
        "txn_date IS NOT NULL"
    )
    assert column(dated_df, "balance", "txn_date", "row_index") == list(range(1, 201))


@pytest.mark.parametrize("exact_backfill", [False, True])
def test_large_accounts_with_long_gaps_match_reference(splitting, exact_backfill):
    rng = random.Random(8)
    known_balance_predicates = [
        lambda index: rng.random() < 0.8,
        lambda index: rng.random() < 0.02,
        lambda index: index in (0, 399),
        lambda index: index == 250,
        lambda index: index > 300 or 100 < index < 130,
        lambda index: False,
    ]
    rows, expected = [], []
    for customer_id, has_balance in enumerate(known_balance_predicates):
        amounts = [
            rng.choice([None, *rng.sample(range(-900, 900), 4)]) for _ in range(400)
        ]
        amounts[200:250] = [None] * 50
        balances = [
            rng.randrange(10**6) / 100 if has_balance(index) else None
            for index in range(400)
        ]
        rows += make_account_rows(customer_id, amounts, balances)
        expected += repair_balances_reference(amounts, balances, exact_backfill)
    df = create_dataframe(
        splitting,
        rng.sample(rows, len(rows)) + rng.sample(rows, 300),
        TRANSACTIONS_SCHEMA,
    )
    repaired_df = repair_balances(df, exact_backfill=exact_backfill)
    assert column(repaired_df, "balance", *TRANSACTION_KEY) == expected


@pytest.mark.parametrize("balance", ["if(id % 9 = 0, NULL, 5D)", "double(NULL)"])
def test_skewed_account_is_distributed_across_tasks(splitting, balance):
    df = splitting.range(12_000).selectExpr(
        "if(id % 2 = 0, -1, id % 1001) AS customer_id",
        "id AS row_index",
        "1D AS amount",
        f"{balance} AS balance",
    )
    assert max(count_rows_per_task(repair_balances(df))) < 12_000 / 5


def test_non_skewed_accounts_use_one_shuffle_and_one_sort(spark):
    plan = get_physical_plan(
        repair_balances(
            create_dataframe(
                spark, make_account_rows(1, [1, 2], [3, 4]), TRANSACTIONS_SCHEMA
            )
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_missing_transaction_is_reported_as_continuity_break(spark):
    rows = make_account_rows(1, [1, 2, None, 3, 4], [10, None, None, 20, 24])
    breaks = find_continuity_breaks(create_dataframe(spark, rows, TRANSACTIONS_SCHEMA))
    assert list(map(tuple, breaks.collect())) == [(1, 30, 20.0, 15.0, 5.0, 3, 1)]


def test_upserts_contain_only_incoming_and_changed_rows(spark):
    rows = make_account_rows(
        1, [1, 2, 3, 4, 5], [10, None, None, 50, None]
    ) + make_account_rows(2, [1, 1], [7, 9])
    stored_df = materialize(
        repair_balances(create_dataframe(spark, rows, TRANSACTIONS_SCHEMA))
    )
    updates = create_dataframe(
        spark,
        [(1, None, 100, None, 15), (2, None, 1, None, 10)] * 2,
        TRANSACTIONS_SCHEMA,
    )
    upserts = compute_balance_upserts(stored_df, updates).select(
        *TRANSACTION_KEY, "balance", "origin"
    )
    assert sorted(map(tuple, upserts.collect())) == [
        (1, 15, 112.0, "added"),
        (1, 20, 115.0, "kept"),
        (2, 10, 8.0, "replaced"),
    ]


def test_distant_updates_in_large_account_repair_only_affected_gaps(spark):
    balances = [None if index % 10 in (3, 4) else index for index in range(5000)]
    stored_df = materialize(
        repair_balances(
            create_dataframe(
                spark, make_account_rows(1, [1] * 5000, balances), TRANSACTIONS_SCHEMA
            )
        )
    )
    updates = create_dataframe(
        spark,
        [(1, None, 5, None, 135), (1, None, 5, None, 49_835)],
        TRANSACTIONS_SCHEMA,
    )
    to_repair_df = find_rows_to_repair(stored_df, updates)
    assert column(to_repair_df.where("was_repaired"), "row_index", "row_index") == [
        130,
        140,
        49_830,
        49_840,
    ]
    assert to_repair_df.count() == 10


@pytest.mark.parametrize("exact_backfill", [False, True])
def test_incremental_repair_matches_full_recompute(spark, exact_backfill):
    rng, rows, update_rows = random.Random(9), [], []

    def generate_balance(non_null_rate: float) -> float | None:
        return rng.randrange(10**6) / 100 if rng.random() < non_null_rate else None

    for customer_id, non_null_rate in enumerate([0.9, 0.5, 0.1, 0.01, 0.004, 0.0] * 3):
        rows += make_account_rows(
            customer_id,
            rng.choices(range(-90, 90), k=300),
            [generate_balance(non_null_rate) for _ in range(300)],
        )
        row_indices = rng.sample(range(-50, 3050, 5), 2 + customer_id)
        update_rows += [
            (customer_id, None, 7, generate_balance(0.4), index)
            for index in row_indices
        ]
    stored_df = materialize(
        repair_balances(
            create_dataframe(spark, rows, TRANSACTIONS_SCHEMA),
            exact_backfill=exact_backfill,
        )
    )
    upserts = compute_balance_upserts(
        stored_df,
        create_dataframe(spark, update_rows, TRANSACTIONS_SCHEMA),
        exact_backfill,
    )
    merged_df = create_dataframe(
        spark,
        {row[::4]: row for row in rows + update_rows}.values(),
        TRANSACTIONS_SCHEMA,
    )
    upserted_df = upsert_rows(stored_df, upserts.drop("origin"), TRANSACTION_KEY)
    assert_same_rows(
        upserted_df, repair_balances(merged_df, exact_backfill=exact_backfill)
    )


@pytest.mark.parametrize("exact_backfill", [False, True])
def test_large_batch_produces_same_upserts_without_materializing_stored_rows(
    spark, monkeypatch, exact_backfill
):
    def compute_upserts(session):
        transactions = generate_transactions(session, 50, 100)
        stored_df = materialize(
            repair_balances(transactions, exact_backfill=exact_backfill)
        )
        updates = transactions.where(
            "row_index % 62 = 0 AND customer_id > 2"
        ).selectExpr(
            "nullif(customer_id, 9) AS customer_id",
            "txn_date",
            "5D AS amount",
            "if(row_index % 3 = 0, 1D, NULL) AS balance",
            "row_index + row_index % 4 div 2 AS row_index",
        )
        return compute_balance_upserts(
            stored_df, updates.union(updates), exact_backfill
        ).toArrow()

    def materialize_and_count(df):
        df = materialize(df)
        materialized_counts.append(df.count())
        return df

    expected = compute_upserts(spark)
    materialized_counts = []
    monkeypatch.setattr(
        "ledgerline.operators.balances.materialize", materialize_and_count
    )
    assert set(expected["origin"].to_pylist()) == {"added", "replaced", "kept"}
    assert_same_rows(
        compute_upserts(create_session(spark, SMALL_LOOKUP_CONFIG)), expected
    )
    assert sum(materialized_counts) < 500
