"""Estimate a customer's monthly income from the credits on their account.

Credits are deduplicated, counted per amount and then aggregated to one row per account. Each step
partially aggregates before the shuffle, so high-volume accounts do not cause task skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.functions.money import to_cents
from ledgerline.operators.tables import union_all
from ledgerline.partitioning.lookup import join_lookup, prefilter
from ledgerline.partitioning.quantiles import exact_percentiles
from ledgerline.sources.local import create_local_dataframe
from ledgerline.sources.schemas import (
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
    HAS_CUSTOMER_ID,
    ID,
)
from ledgerline.sources.scratch import materialize

IS_CREDIT = "amount > 0"

# Aggregates over an account's distinct credit amounts, where `times` is each amount's frequency.
CREDIT_MEASURES = {
    "credit_count": "sum(times)",
    "distinct_amount_count": "count(*)",
    "mode_count": "max(times)",
    "lowest_mode": "min_by(amount, struct(-times, amount))",
    "greatest_mode": "max_by(amount, struct(times, amount))",
    "max_amount": "max(amount)",
    "average_amount": f"sum({to_cents('amount')} * times) / (100 * sum(times))",
}

# The first rule matching a credit profile sets its tier, which determines the income estimate.
INCOME_TIER_EXPR = """CASE
    WHEN credit_count IS NULL THEN 'none'
    WHEN lowest_mode = max_amount THEN 'consistent'
    WHEN mode_count >= distinct_amount_count THEN 'mode'
    ELSE 'average'
END"""
TIERED_INCOME_EXPR = """CASE tier
    WHEN 'consistent' THEN median_amount
    WHEN 'mode' THEN greatest_mode
    ELSE average_amount
END"""

ESTIMATORS = {
    "mode": "lowest_mode",
    "median": "median_amount",
    "mean": "average_amount",
    "tiered": TIERED_INCOME_EXPR,
}
EXACT_MATCH_TOLERANCE = "0.001D"


def get_customer_ids_without_income(customers: DataFrame) -> DataFrame:
    """Return the ids of customers with a null income."""
    return customers.where("income IS NULL").select(ID)


def get_customer_credits(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the deduplicated credit transactions of the materialized ``customers``."""
    customer_ids = customers.select(ID).distinct()
    credits = transactions.where(IS_CREDIT).select(*TRANSACTION_COLUMNS).distinct()
    return join_lookup(credits, customer_ids, [ID], "left_semi")


def count_credits_by_amount(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count deduplicated credits per customer and amount as ``times``.

    The result may also include ids that are not in ``customers``.
    """
    credits = prefilter(
        transactions.where(f"{HAS_CUSTOMER_ID} AND {IS_CREDIT}"), customers.select(ID)
    )
    distinct_credits = credits.select(*TRANSACTION_KEY, "amount").distinct()
    return distinct_credits.groupBy(ID, "amount").agg(*aliased_exprs(times="count(*)"))


def fill_missing_incomes(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Deduplicate customers by id and impute null incomes with their most frequent credit amount.

    Ties resolve to the lowest amount. The income stays null for customers without credits.
    """
    credit_counts = count_credits_by_amount(
        get_customer_ids_without_income(customers), transactions
    )
    modes = credit_counts.groupBy(ID).agg(
        *aliased_exprs(usual_credit=CREDIT_MEASURES["lowest_mode"])
    )
    select_exprs = {name: name for name in customers.columns}
    select_exprs["income"] = "coalesce(income, usual_credit)"
    return (
        customers.dropDuplicates([ID])
        .join(modes, ID, "left")
        .select(*aliased_exprs(**select_exprs))
    )


def build_credit_profiles(
    customers: DataFrame, transactions: DataFrame, with_median: bool = True
) -> DataFrame:
    """Return one row per customer with ``CREDIT_MEASURES``, ``additional_income`` and ``tier``.

    ``median_amount`` requires an extra pass; set ``with_median=False`` to skip it.
    """
    credit_counts = count_credits_by_amount(customers, transactions)
    profiles = customers.dropDuplicates([ID])
    if with_median:
        credit_counts = materialize(credit_counts)
        medians = exact_percentiles(
            credit_counts, [ID], "amount", {"median_amount": 0.5}, weight="times"
        )
        profiles = profiles.join(medians, ID, "left")
    credit_stats = credit_counts.groupBy(ID).agg(*aliased_exprs(**CREDIT_MEASURES))
    additional_income_expr = (
        f"({to_cents('max_amount')} - {to_cents('lowest_mode')}) / 100"
    )
    derived_exprs = aliased_exprs(
        additional_income=additional_income_expr, tier=INCOME_TIER_EXPR
    )
    return profiles.join(credit_stats, ID, "left").select("*", *derived_exprs)


def get_unresolved_credits(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the credits of null-income customers whose lowest modal credit is not their largest.

    A null-income customer without credits gets one row in which only the id is populated.
    """
    profiles = build_credit_profiles(
        get_customer_ids_without_income(customers), transactions, with_median=False
    )
    unresolved_customers = materialize(
        profiles.where("tier != 'consistent'").select(ID, "tier")
    )
    ids_without_credits = unresolved_customers.where("tier = 'none'").select(ID)
    return union_all(
        get_customer_credits(unresolved_customers, transactions), ids_without_credits
    )


def estimate_tiered_incomes(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each customer's stated or estimated income and its ``income_source``."""
    stated_incomes = (
        customers.where("income IS NOT NULL").select(ID, "income").distinct()
    )
    profiles = build_credit_profiles(
        get_customer_ids_without_income(customers), transactions
    )
    return stated_incomes.selectExpr(
        ID, "'stated' AS income_source", "income"
    ).unionByName(
        profiles.selectExpr(
            ID, "tier AS income_source", f"{TIERED_INCOME_EXPR} AS income"
        )
    )


def backtest_estimators(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute each estimator's error metrics on customers with a positive stated income."""
    stated_incomes = customers.where("income > 0").select(ID, "income")
    stack_args = ", ".join(
        f"'{name}', {estimate} - income" for name, estimate in ESTIMATORS.items()
    )
    errors = materialize(
        build_credit_profiles(stated_incomes, transactions)
        .where("credit_count > 0")
        .selectExpr(
            "income", f"stack({len(ESTIMATORS)}, {stack_args}) AS (estimator, error)"
        )
        .selectExpr("estimator", "error", "100 * abs(error) / income AS percent")
    )
    metric_aggs = aliased_exprs(
        customers="count(*)",
        exact_hits=f"count_if(abs(error) < {EXACT_MATCH_TOLERANCE})",
        mean_error="avg(error)",
        mean_abs_error="avg(abs(error))",
    )
    medians = exact_percentiles(
        errors, ["estimator"], "percent", {"median_abs_pct_error": 0.5}
    )
    return (
        create_local_dataframe(
            customers.sparkSession, zip(ESTIMATORS), "estimator string"
        )
        .join(errors.groupBy("estimator").agg(*metric_aggs), "estimator", "left")
        .join(medians, "estimator", "left")
        .fillna(0, ["customers", "exact_hits"])
    )
