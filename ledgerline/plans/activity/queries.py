"""Queries for customer offer history and account activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.consolidation import ACCOUNT_FEATURES
from ledgerline.operators.offers import aggregate_offer_history
from ledgerline.operators.periods import summarise_behaviour, aggregate_period_activity
from ledgerline.operators.rolling import add_rolling_series
from ledgerline.operators.rolling_summary import series_medians, summarize_series
from ledgerline.operators.tables import labelled_union
from ledgerline.plans.extract import Extract
from ledgerline.session import run_concurrently
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.sources.schemas import ID


def offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's offer count, intervals, outcomes, mean amount, recency and label."""
    return aggregate_offer_history(
        load_raw(Catalog.for_extract(spark, data_dir), "loans")
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly closing balance, spending, income, payday and overdrafts."""
    return _build_period_activity(spark, data_dir, "MONTH")


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ``monthly_activity`` metrics by ISO week."""
    return _build_period_activity(spark, data_dir, "WEEK")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ``monthly_activity`` metrics by day of month to show cash flow timing."""
    return _build_period_activity(spark, data_dir, "DAY")


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's monthly activity into 21 behaviour features."""
    extract = Extract(spark, data_dir)
    transactions_df, customers_df = run_concurrently(
        spark, extract.bookings, extract.customers
    )
    return summarise_behaviour(transactions_df, customers_df).fillna(0)


def transaction_summary_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the behaviour features at weekly and daily granularity for comparison."""
    extract = Extract(spark, data_dir)
    transactions_df, customers_df = run_concurrently(
        spark, extract.bookings, extract.customers
    )
    summaries = {
        level: summarise_behaviour(transactions_df, customers_df, level)
        for level in ("WEEK", "DAY")
    }
    combined_df = labelled_union("analysis_level", summaries)
    return combined_df.selectExpr(ID, "analysis_level", *ACCOUNT_FEATURES).fillna(0)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-account rolling statistics, lagged amounts and balance change to each transaction."""
    return add_rolling_series(Extract(spark, data_dir).stored_bookings())


def rolling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight summary statistics for each of an account's twelve rolling series."""
    return summarize_series(Extract(spark, data_dir).stored_bookings())


def approx_rolling_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's rolling series medians. Slicing keeps this cheap and exact at scale."""
    return series_medians(Extract(spark, data_dir).stored_bookings())


def _build_period_activity(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    extract = Extract(spark, data_dir)
    transactions_df, incomes_df = run_concurrently(
        spark, extract.bookings, extract.incomes
    )
    return aggregate_period_activity(transactions_df, incomes_df, level)
