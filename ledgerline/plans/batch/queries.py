"""Queries that run each batch job from the raw files and read back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs import features, preparation, storage_check
from ledgerline.operators.tables import melt
from ledgerline.plans.extract import Extract
from ledgerline.selection.stages import Selection
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.schemas import ID


def full_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline and profile the numeric columns of its four output tables."""
    catalog = Catalog.for_extract(spark, data_dir)
    features.run_batch(catalog)
    return features.describe_batch(catalog)


def preparation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both prepared tables and report how many invalid values were repaired."""
    catalog = Catalog.for_extract(spark, data_dir)
    preparation.prepare(catalog)
    return preparation.repair_report(catalog)


def prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer table with missing incomes and unrealistic ages imputed."""
    catalog = Catalog.for_extract(spark, data_dir)
    preparation.store_customers(catalog)
    return catalog.load("prep_customer")


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated transactions with missing running balances filled in."""
    catalog = Catalog.for_extract(spark, data_dir)
    preparation.store_transactions(catalog)
    return catalog.load("prep_transactions")


def exploratory_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both tables, imputing ages from histogram brackets, and return the customers."""
    catalog = Catalog.for_extract(spark, data_dir)
    preparation.prepare_by_histogram(catalog)
    return catalog.load_folder("prep_customer")


def consolidated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per customer with attributes, monthly behaviour, offer history and label."""
    return Extract(spark, data_dir).store_consolidated()


def wide_consolidated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the consolidated table with the 96 rolling features added."""
    return Extract(spark, data_dir).store_consolidated(wide=True)


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model-ready features and return one row per customer and feature."""
    catalog = Catalog.for_extract(spark, data_dir)
    return _load_stored_features(catalog, features.run_batch(catalog))


def wide_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the selected wide features and return one row per customer and feature."""
    catalog = Catalog.for_extract(spark, data_dir)
    preparation.prepare(catalog)
    return _load_stored_features(catalog, features.build_wide_features(catalog))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write point-in-time features per customer and offer date, labelled with that day's outcome."""
    catalog = Catalog.for_extract(spark, data_dir)
    preparation.store_transactions(catalog)
    features.store_offer_day_features(catalog)
    return catalog.load("offer_day_features")


def catalog_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save raw datasets as tables and directories via a registry, and count the rows read back."""
    return storage_check.check_storage(Catalog.for_extract(spark, data_dir))


def _load_stored_features(catalog: Catalog, selection: Selection) -> DataFrame:
    features_df = catalog.load("features")
    long_df = melt(
        features_df, selection.kept, "feature", "feature_value", [ID, "label"]
    )
    return long_df.select(ID, "feature", "feature_value", "label")
