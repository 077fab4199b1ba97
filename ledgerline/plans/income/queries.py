"""Queries that estimate missing customer incomes from account credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import incomes
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.sources.schemas import ID


def income_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the credits of customers with missing income to check for a dominant amount."""
    return _load_credit_profiles(spark, data_dir, with_median=True).selectExpr(
        ID,
        "coalesce(credit_count, 1) AS row_count",
        "median_amount",
        "average_amount",
        "lowest_mode AS mode_amount",
        "max_amount",
        "additional_income",
    )


def consistent_income_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income as the median credit where the regular credit is also the largest."""
    profiles_df = _load_credit_profiles(spark, data_dir, with_median=True)
    return profiles_df.where("tier = 'consistent'").selectExpr(
        ID, "median_amount AS income"
    )


def unresolved_income_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits of the remaining customers with missing income, for manual review."""
    return incomes.get_unresolved_credits(*_load_raw_tables(spark, data_dir))


def additional_income_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with missing income who receive credits above their regular amount."""
    return income_consistency(spark, data_dir).where("additional_income > 0")


def income_mode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of the modal credit amount for customers with additional income."""
    profiles_df = _load_credit_profiles(spark, data_dir, with_median=False)
    return profiles_df.where("additional_income > 0").selectExpr(
        ID,
        "greatest_mode AS mode_amount",
        "mode_count",
        "distinct_amount_count",
        "credit_count AS total_count",
    )


def income_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income as the modal credit where it recurs often enough to be a salary."""
    profiles_df = _load_credit_profiles(spark, data_dir, with_median=False)
    return profiles_df.where("tier = 'mode'").selectExpr(ID, "greatest_mode AS income")


def income_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate income as the mean credit where no amount recurs often enough."""
    profiles_df = _load_credit_profiles(spark, data_dir, with_median=False)
    return profiles_df.where("tier = 'average'").selectExpr(
        ID, "average_amount AS income"
    )


def tiered_income_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's reported or estimated income and the rule that produced it."""
    return incomes.estimate_tiered_incomes(*_load_raw_tables(spark, data_dir))


def income_estimate_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the errors of four income estimators on customers with known income."""
    return incomes.backtest_estimators(*_load_raw_tables(spark, data_dir))


def _load_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    catalog = Catalog.for_extract(spark, data_dir)
    return load_raw(catalog, "customer"), load_raw(catalog, "transactions")


def _load_credit_profiles(
    spark: SparkSession, data_dir: str, with_median: bool
) -> DataFrame:
    customers_df, transactions_df = _load_raw_tables(spark, data_dir)
    return incomes.build_credit_profiles(
        incomes.get_customer_ids_without_income(customers_df),
        transactions_df,
        with_median,
    )
