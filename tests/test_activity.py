"""Tests for offer, period and rolling features against small hand-computed examples."""

from __future__ import annotations

from datetime import date

import pytest

from ledgerline.operators.offers import aggregate_offer_history
from ledgerline.operators.periods import (
    BEHAVIOUR_AGGS,
    summarise_behaviour,
    aggregate_period_activity,
)
from ledgerline.operators.rolling import add_rolling_series
from ledgerline.operators.rolling_summary import summarize_series
from ledgerline.sources.schemas import (
    CUSTOMERS_SCHEMA,
    ID,
    OFFERS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)
from tests.support import column, create_dataframe


@pytest.fixture
def ledger(spark):
    transactions = [
        (1, date(2022, 5, 1), 1000, 1000, 1),
        (1, date(2022, 5, 10), -1500, -500, 2),
        (1, date(2022, 6, 2), -100, -600, 3),
    ]
    customers = [(1, "M", 30, 1000.0), (2, "F", 40, 2000.0)]
    return create_dataframe(spark, transactions, TRANSACTIONS_SCHEMA), create_dataframe(
        spark, customers, CUSTOMERS_SCHEMA
    )


def test_offer_history(spark):
    offers = [
        (1, date(2022, 8, 21), "takeup", 300),
        (1, date(2022, 8, 1), "Declined", 100),
        (1, date(2022, 8, 11), "TakeUp", 200),
        (1, None, None, None),
        (2, date(2022, 9, 7), "Declined", 50),
        (None, date(2022, 8, 1), "TakeUp", 10),
    ]
    history = aggregate_offer_history(
        create_dataframe(spark, offers, OFFERS_SCHEMA), reference_date=date(2022, 9, 6)
    )
    assert sorted(map(tuple, history.collect())) == [
        (1, 4, 10, 1, 1, 200, 16, 1),
        (2, 1, None, 1, 0, 50, -1, 0),
    ]


def test_monthly_activity(ledger):
    assert sorted(map(tuple, aggregate_period_activity(*ledger).collect())) == [
        (1, 5, -500, 1, 1, -1500, 1000, -1500, 1, 1, -1500, 0, 2500, 150),
        (1, 6, -600, 1, 0, -100, None, -100, None, 1, -100, 0, None, 10),
        (2, None, None, 0, 0, None, None, None, None, 0, None, 0, None, None),
    ]


def test_behaviour_summary(ledger):
    active, inactive = sorted(summarise_behaviour(*ledger).fillna(0).collect())
    assert (active.negative_end_balance, active.avg_monthly_end_balance) == (2, -550)
    assert active.std_total_expenses == pytest.approx(1400 / 2**0.5)
    assert (active.std_total_income, active.income_day, active.income_spent_pct) == (
        0,
        1,
        80,
    )
    assert {inactive[name] for name in BEHAVIOUR_AGGS} == {0}


def test_income_day_is_mode_with_ties_broken_by_lowest_day(spark):
    paydays = {1: [1, 31, 31, 2], 2: [25, 25, 3, 3]}
    rows = [
        (customer_id, date(2022, month, day), 9, 9, month)
        for customer_id, days in paydays.items()
        for month, day in zip((1, 3, 5, 7), days)
    ]
    rows += [(1, date(2022, month, 1), -1, 9, month) for month in (8, 9, 10)]
    customers = create_dataframe(
        spark,
        [(customer_id, "F", 30, 9.0) for customer_id in paydays],
        CUSTOMERS_SCHEMA,
    )
    summary = summarise_behaviour(
        create_dataframe(spark, rows, TRANSACTIONS_SCHEMA), customers
    )
    assert column(summary, "income_day", ID) == [31, 3]


def test_level_and_spending_base_are_configurable_and_validated(ledger):
    periods = aggregate_period_activity(
        *ledger, level="YEAR_MONTH", spent_base="total_income"
    )
    spending_df = periods.where(f"{ID} = 1").select("month_start", "income_spent_pct")
    assert dict(spending_df.collect()) == {
        date(2022, 5, 1): 150,
        date(2022, 6, 1): None,
    }
    with pytest.raises(ValueError, match="analysis level"):
        aggregate_period_activity(*ledger, level="FORTNIGHT")
    with pytest.raises(ValueError, match="spending base"):
        aggregate_period_activity(*ledger, spent_base="balance")


def test_rolling_series_and_summary(spark):
    entries = [(1, 100, 100), (5, -40, 60), (10, -10, 50)]
    rows = [
        (1, date(2022, 5, day), amount, balance, -day)
        for day, amount, balance in entries
    ]
    transactions = create_dataframe(spark, rows, TRANSACTIONS_SCHEMA)
    series = add_rolling_series(transactions).toArrow().sort_by("txn_date").to_pydict()
    assert series["rolling_avg_7d"] == [100, 30, -25]
    assert series["rolling_std_7d"] == pytest.approx([None, 140 / 2**0.5, 30 / 2**0.5])
    assert series["rolling_spend_income_ratio"] == [0, -0.4, -0.5]
    assert series["lag_1d"] == [None, 100, -40]
    assert series["rolling_balance_change"] == [None, -40, -10]
    summary = summarize_series(transactions).first()
    assert (summary.trend_rolling_avg_7d, summary.median_rolling_avg_7d) == (-125, 30)
    assert (summary.median_lag_1d, summary.std_rolling_income_30d) == (-40, 0)
    assert summary.cv_lag_7d is None


def test_rolling_std_is_zero_for_large_constant_amounts(either):
    rows = [(1, date(2022, 5, 1 + n % 20), 987_654_321.01, None, n) for n in range(300)]
    series = add_rolling_series(create_dataframe(either, rows, TRANSACTIONS_SCHEMA))
    assert set(column(series, "rolling_std_30d")) == {0}
