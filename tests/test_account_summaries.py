"""Tests for summarizing a subset of accounts."""

from __future__ import annotations

from ledgerline.operators.consolidation import summarize_accounts
from ledgerline.operators.periods import summarise_behaviour
from ledgerline.sources.schemas import CUSTOMERS_SCHEMA, ID
from ledgerline.settings import MAX_LOOKUP_BYTES
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    create_dataframe,
    generate_transactions,
    create_session,
    count_shuffled_rows,
)


def test_summarizes_many_accounts_without_shuffling_transactions(spark):
    session = create_session(spark, NO_BROADCAST_CONFIG | {MAX_LOOKUP_BYTES.key: 100})
    transactions = generate_transactions(session, 40, 250)
    customers = create_dataframe(
        session, [(n, "F", 30, 900.0) for n in range(10, 50)], CUSTOMERS_SCHEMA
    )
    summary = summarize_accounts(
        session.range(0, 60, 2).toDF(ID), customers, transactions
    )
    assert count_shuffled_rows(summary) < 10_000 / 4
    assert_same_rows(
        summary, summarise_behaviour(transactions, customers).where(f"{ID} % 2 = 0")
    )
