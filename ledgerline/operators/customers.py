"""Clean the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.operators.incomes import fill_missing_incomes
from ledgerline.parameters import DEFAULTS
from ledgerline.partitioning.lookup import join_statistics
from ledgerline.sources.scratch import materialize

# The source system's sentinel for a missing age: the largest signed 32-bit integer.
PLACEHOLDER_AGE = 2147483647
INCOME_BRACKETS = 30


def clean_customers(
    customers: DataFrame,
    transactions: DataFrame,
    age_threshold: int = DEFAULTS.age_threshold,
) -> DataFrame:
    """Deduplicate customers, impute missing incomes from credits, then repair unrealistic ages."""
    return repair_ages(
        materialize(fill_missing_incomes(customers, transactions)), age_threshold
    )


def repair_ages(
    customers: DataFrame, age_threshold: int = DEFAULTS.age_threshold
) -> DataFrame:
    """Replace ages at or above the threshold with the median age of the customer's peers.

    Peers have the same gender and income bracket, and an age below the threshold. Bracket width is
    1/30 of the maximum income for that gender. The age is unchanged if there are no peers.
    """
    max_incomes = customers.groupBy("gender").agg(
        *aliased_exprs(top_income="max(income)")
    )
    customers_with_brackets = join_statistics(
        customers, max_incomes, ["gender"], "left"
    ).selectExpr(
        "*",
        f"try_cast(try_divide(income, top_income / {INCOME_BRACKETS}) AS bigint) AS bracket",
    )
    # The median's aggregation buffer holds one count per distinct age, regardless of bracket size.
    medians = (
        customers_with_brackets.where(f"age < {age_threshold}")
        .groupBy("gender", "bracket")
        .agg(*aliased_exprs(median_age="median(age)"))
    )
    customers_with_medians = join_statistics(
        customers_with_brackets, medians, ["gender", "bracket"], "left"
    )
    return replace_ages(customers_with_medians, customers.columns, age_threshold)


def replace_ages(
    customers_with_medians: DataFrame, columns: list[str], age_threshold: int
) -> DataFrame:
    """Select ``columns``, replacing unrealistic ages with ``median_age`` where it is not null."""
    select_exprs = {name: name for name in columns}
    select_exprs["age"] = (
        f"double(if(age >= {age_threshold}, coalesce(median_age, age), age))"
    )
    return customers_with_medians.select(*aliased_exprs(**select_exprs))


def find_unrealistic_ages(
    customers: DataFrame, age_threshold: int = DEFAULTS.age_threshold
) -> DataFrame:
    """Return the distinct customers whose age is at or above the threshold."""
    outliers = customers.where(f"age >= {age_threshold}").distinct()
    return outliers.selectExpr("*", f"age = {PLACEHOLDER_AGE} AS is_placeholder")
