"""Aggregate account activity by month, week or day, and summarise it per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerline.functions.expressions import aliased_exprs, over
from ledgerline.functions.money import to_cents, money_mean, money_sum
from ledgerline.partitioning.lookup import fits_broadcast, join_statistics
from ledgerline.sources.schemas import TRANSACTION_COLUMNS, CUSTOMERS_SCHEMA, ID

# Period column name and SQL expression per level. All except YEAR_MONTH group across years.
PERIOD_LEVELS = {
    "MONTH": ("month_number", "month(txn_date)"),
    "WEEK": ("week_number", "weekofyear(txn_date)"),
    "DAY": ("day_of_month", "dayofmonth(txn_date)"),
    "YEAR_MONTH": ("month_start", "trunc(txn_date, 'MONTH')"),
}
SPEND_DENOMINATORS = ("income", "total_income")

DEBIT_EXPR = "if(amount < 0, amount, NULL)"
CREDIT_EXPR = "if(amount > 0, amount, NULL)"

# Per-period aggregates that depend only on transactions.
TRANSACTION_AGGS = {
    "end_balance": "max_by(balance, row_index)",
    "trans_count": "count_if(amount < 0)",
    "income_count": "count_if(amount > 0)",
    "avg_trans_amount": money_mean(DEBIT_EXPR),
    "total_income": money_sum(CREDIT_EXPR),
    "total_expenses": money_sum(DEBIT_EXPR),
    "overdraft_spent": "count_if(amount < 0 AND balance < 0)",
    "overdraft_amount": money_sum(f"if(balance < 0, {DEBIT_EXPR}, NULL)"),
}
# Expressions that merge a period's partial aggregates, each of which needs a `last_row_index`.
MERGE_AGGS = {
    "end_balance": "max_by(end_balance, last_row_index)",
    "trans_count": "sum(trans_count)",
    "income_count": "sum(income_count)",
    "avg_trans_amount": f"try_divide({money_sum('total_expenses')}, sum(trans_count))",
    "total_income": money_sum("total_income"),
    "total_expenses": money_sum("total_expenses"),
    "overdraft_spent": "sum(overdraft_spent)",
    "overdraft_amount": money_sum("overdraft_amount"),
    "last_row_index": "max(last_row_index)",
}

PERIOD_COLUMNS = [
    "end_balance",
    "trans_count",
    "income_count",
    "avg_trans_amount",
    "total_income",
    "total_expenses",
    "income_day",
    "overdraft_spent",
    "overdraft_amount",
    "add_income",
    "living_means",
    "income_spent_pct",
]

# Behaviour features, aggregated over a customer's periods. `income_day` is the mode across periods.
# Days are below 32, so the day in its ordering key only breaks ties, in favour of the earliest.
BEHAVIOUR_AGGS = {
    "positive_end_balance": "count_if(end_balance > 0)",
    "negative_end_balance": "count_if(end_balance < 0)",
    "avg_monthly_end_balance": money_mean("end_balance"),
    "std_monthly_end_balance": "stddev(end_balance)",
    "avg_trans_count": "avg(trans_count)",
    "std_trans_count": "stddev(trans_count)",
    "avg_income_count": "avg(income_count)",
    "std_income_count": "stddev(income_count)",
    "avg_trans_amount": "avg(avg_trans_amount)",
    "std_trans_amount": "stddev(avg_trans_amount)",
    "avg_total_income": money_mean("total_income"),
    "std_total_income": "stddev(total_income)",
    "avg_total_expenses": money_mean("total_expenses"),
    "std_total_expenses": "stddev(total_expenses)",
    "income_day": "max_by(income_day, 32 * same_income_day - income_day)",
    "avg_overdraft_spent": money_mean("overdraft_amount"),
    "overdraft_spent": "sum(overdraft_spent)",
    "avg_add_income": money_mean("add_income"),
    "add_income": money_sum("add_income"),
    "living_means": money_mean("living_means"),
    "income_spent_pct": "avg(income_spent_pct)",
}

# Columns that are 0, rather than unknown, for customer records with no transactions.
PERIOD_ZERO_FILL_COLUMNS = [
    "trans_count",
    "income_count",
    "overdraft_spent",
    "add_income",
]
BEHAVIOUR_ZERO_FILL_COLUMNS = [
    "positive_end_balance",
    "negative_end_balance",
    "avg_trans_count",
    "avg_income_count",
    "overdraft_spent",
    "avg_add_income",
    "add_income",
]


def aggregate_period_activity(
    bookings: DataFrame,
    customers: DataFrame,
    level: str = "MONTH",
    spent_base: str = "income",
) -> DataFrame:
    """Aggregate prepared transactions to one row per account and period.

    ``customers`` should be prepared and materialized. Undated transactions and customers without
    transactions get a null period. Expenses are negative, so ``living_means`` (income minus
    expenses) is the gross cash flow. ``spent_base`` selects the denominator of the spending
    percentage: the monthly income or the period's total credits.
    """
    period_activity = _aggregate_transactions_by_period(
        bookings, customers, level, spent_base
    )
    return period_activity.join(customers.select(ID), ID, "full").fillna(
        0, PERIOD_ZERO_FILL_COLUMNS
    )


def summarise_behaviour(
    bookings: DataFrame,
    customers: DataFrame,
    level: str = "MONTH",
    spent_base: str = "income",
) -> DataFrame:
    """Return the attributes and ``BEHAVIOUR_AGGS`` of every customer in either input.

    Nulls are preserved except in ``BEHAVIOUR_ZERO_FILL_COLUMNS``.
    """
    # Spark's built-in `mode` would disable whole-stage codegen for the entire aggregation.
    income_day_window = over(
        [ID], ["income_day"], "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    )
    summary = (
        _aggregate_transactions_by_period(bookings, customers, level, spent_base)
        .selectExpr("*", f"count(*) {income_day_window} AS same_income_day")
        .groupBy(ID)
        .agg(*aliased_exprs(**BEHAVIOUR_AGGS))
    )
    attributes = customers.select(*CUSTOMERS_SCHEMA.names)
    return attributes.join(summary, ID, "full").fillna(0, BEHAVIOUR_ZERO_FILL_COLUMNS)


def _aggregate_transactions_by_period(
    bookings: DataFrame, customers: DataFrame, level: str, spent_base: str
) -> DataFrame:
    if level not in PERIOD_LEVELS:
        raise ValueError(
            f"Unknown analysis level '{level}'; choose from {list(PERIOD_LEVELS)}"
        )
    if spent_base not in SPEND_DENOMINATORS:
        raise ValueError(
            f"Unknown spending base '{spent_base}'; choose from {list(SPEND_DENOMINATORS)}"
        )
    period, period_expr = PERIOD_LEVELS[level]
    incomes = customers.select(ID, "income")
    aggregate_fn = (
        _join_then_aggregate if fits_broadcast(incomes) else _aggregate_then_join
    )
    transactions_with_period = bookings.selectExpr(
        *TRANSACTION_COLUMNS, f"{period_expr} AS {period}"
    )
    select_exprs = {name: name for name in [ID, period, *PERIOD_COLUMNS]}
    select_exprs["add_income"] = (
        f"greatest({to_cents('total_income')} - {to_cents('income')}, 0) / 100"
    )
    select_exprs["living_means"] = (
        f"({to_cents('total_income')} - {to_cents('total_expenses')}) / 100"
    )
    select_exprs["income_spent_pct"] = (
        f"try_divide(-100 * total_expenses, {spent_base})"
    )
    return aggregate_fn(transactions_with_period, incomes, period).select(
        *aliased_exprs(**select_exprs)
    )


def _join_then_aggregate(
    bookings: DataFrame, incomes: DataFrame, period: str
) -> DataFrame:
    """Compute period aggregates, ``income`` and ``income_day`` when incomes fit in a broadcast."""
    agg_exprs = aliased_exprs(
        **TRANSACTION_AGGS,
        income_day="avg(if(amount = income, dayofmonth(txn_date), NULL))",
        income="max(income)",
    )
    return (
        bookings.join(broadcast(incomes), ID, "left")
        .groupBy(ID, period)
        .agg(*agg_exprs)
    )


def _aggregate_then_join(
    bookings: DataFrame, incomes: DataFrame, period: str
) -> DataFrame:
    """Compute the same result as ``_join_then_aggregate`` without broadcasting all incomes.

    Pre-aggregation avoids shuffling raw transactions. Only amounts that could match an income are
    grouped separately.
    """
    non_positive_incomes = incomes.where("income <= 0").selectExpr(
        "income AS amount", "true AS is_odd"
    )
    partial_aggregates = (
        join_statistics(bookings, non_positive_incomes.distinct(), ["amount"], "left")
        .groupBy(
            ID, period, *aliased_exprs(income="if(amount > 0 OR is_odd, amount, NULL)")
        )
        .agg(
            *aliased_exprs(
                **TRANSACTION_AGGS,
                last_row_index="max(row_index)",
                day="avg(day(txn_date))",
            )
        )
    )
    return (
        partial_aggregates.join(
            incomes.selectExpr("*", "true AS is_own"), [ID, "income"], "left"
        )
        .groupBy(ID, period)
        .agg(*aliased_exprs(**MERGE_AGGS, income_day="max(if(is_own, day, NULL))"))
        .join(incomes, ID, "left")
    )
