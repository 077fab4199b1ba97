"""Profiling and data quality queries for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs import preparation
from ledgerline.operators import alerts, balances, profile, sketches
from ledgerline.operators.tables import labelled_union
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.sources.schemas import TRANSACTION_KEY, HAS_CUSTOMER_ID, ID


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct customers before and after cleaning to detect lost or duplicate keys.

    Cleaning keeps one row per key, so the counts can be computed without running its repair steps.
    """
    tables = {
        name: _load_raw_table(spark, data_dir, name)
        for name in preparation.RAW_TABLES.values()
    }
    tables["prep_customer"] = tables["customer"].select(ID).distinct()
    transactions = tables["transactions"].where(HAS_CUSTOMER_ID)
    tables["prep_transactions"] = transactions.select(*TRANSACTION_KEY).distinct()
    counts = {name: profile.count_customers(df) for name, df in tables.items()}
    return labelled_union("dataset", counts)


def transaction_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates of transactions that have a customer ID."""
    transactions = _load_raw_table(spark, data_dir, "transactions").where(
        HAS_CUSTOMER_ID
    )
    return transactions.selectExpr(
        "min(txn_date) AS min_date", "max(txn_date) AS max_date"
    )


def profile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min/max and exact percentiles for each raw customer column."""
    return profile.profile_columns(_load_raw_table(spark, data_dir, "customer"))


def profile_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min/max and exact percentiles for each raw offer column."""
    return profile.profile_columns(_load_raw_table(spark, data_dir, "loans"))


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min/max and exact percentiles for each raw transaction column."""
    return profile.profile_columns(_load_raw_table(spark, data_dir, "transactions"))


def profile_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's ten most frequent values to reveal placeholders and misspellings."""
    tables = _load_raw_tables(spark, data_dir).items()
    top_values = {
        name: profile.get_frequent_values(df.drop("row_index")) for name, df in tables
    }
    return labelled_union("table_name", top_values)


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram for each raw measure column."""
    return profile.compute_measure_histograms(_load_raw_tables(spark, data_dir))


def profile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw columns with imbalance, skew, many zeros, many nulls or high cardinality."""
    tables = _load_raw_tables(spark, data_dir).items()
    return labelled_union(
        "table_name", {name: alerts.evaluate_alerts(df) for name, df in tables}
    )


def validate_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each check, and quarantine those without a customer."""
    catalog = Catalog.for_extract(spark, data_dir)
    preparation.validate(catalog)
    return catalog.load("validation_report")


def balance_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known balances that do not reconcile with prior amounts, suggesting missing transactions."""
    return balances.find_continuity_breaks(
        _load_raw_table(spark, data_dir, "transactions")
    )


def approx_transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the transactions cheaply using approximate distinct counts and percentiles."""
    return sketches.approx_profile_columns(
        _load_raw_table(spark, data_dir, "transactions")
    )


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts, such as fees, that occur in at least 1 in 500 transactions."""
    return sketches.find_frequent_items(
        _load_raw_table(spark, data_dir, "transactions"), "amount"
    )


def _load_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_raw(Catalog.for_extract(spark, data_dir), name)


def _load_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return preparation.load_raw_tables(Catalog.for_extract(spark, data_dir))
