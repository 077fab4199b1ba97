"""Queries for class imbalance and gender bias."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.preparation import load_raw_tables
from ledgerline.operators import bias
from ledgerline.sources.catalog import Catalog


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who did and did not accept an offer."""
    return bias.label_shares(_load_roster(spark, data_dir))


def gender_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gender's share of customers, offers made and offers accepted."""
    return bias.gender_shares(_load_roster(spark, data_dir))


def gender_offer_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test for a difference in the mean amount offered to women and men."""
    return bias.gender_t_test(_load_roster(spark, data_dir), "avg_amount_offered")


def _load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return bias.build_customer_labels(
        *load_raw_tables(Catalog.for_extract(spark, data_dir)).values()
    )
