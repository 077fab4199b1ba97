"""Queries that load the initial extract and then merge the next one into it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs import updates
from ledgerline.parameters import Parameters
from ledgerline.sources.catalog import Catalog

FIRST, NEXT = 0, 1
NEXT_EXTRACT_END = date(2022, 9, 6)


def merge_transaction_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected transactions, and refresh the repaired balances."""
    catalog = Catalog.for_extract(spark, data_dir)
    for extract in (FIRST, NEXT):
        updates.merge_bookings(catalog, extract)
    return updates.merged_transactions(catalog, NEXT)


def merge_customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed customers, and refresh the imputed incomes and ages."""
    catalog = Catalog.for_extract(spark, data_dir)
    for extract in (FIRST, NEXT):
        updates.merge_raw_tables(catalog, extract)
        updates.update_customers(catalog, extract)
    return updates.merged_customers(catalog, NEXT)


def refresh_consolidated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored consolidated table with the next extract, as of that extract's end date."""
    catalog = Catalog.for_extract(spark, data_dir)
    updates.merge_extract(catalog, FIRST)
    updates.merge_extract(catalog, NEXT, Parameters(reference_date=NEXT_EXTRACT_END))
    return catalog.load("current_consolidated")
