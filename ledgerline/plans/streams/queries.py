"""Streaming queries. Each processes all available files and then returns its sink table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs import modelling, preparation
from ledgerline.operators.consolidation import consolidate
from ledgerline.operators.rolling import DAILY_AGGS
from ledgerline.session import run_concurrently
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.streaming import aggregates, ingest, scores


def stream_transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming transactions exactly once, and quarantine those without an account."""
    catalog = Catalog.for_extract(spark, data_dir)
    ingest.ingest_transactions(catalog).awaitTermination()
    return catalog.load("ingested_transactions")


def stream_balance_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the repaired balances as transactions arrive out of order."""
    catalog = Catalog.for_extract(spark, data_dir)
    ingest.track_balances(catalog).awaitTermination()
    return catalog.load("live_balances")


def stream_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's monthly spending, income and overdraft totals."""
    catalog = Catalog.for_extract(spark, data_dir)
    aggregates.track_months(catalog).awaitTermination()
    return catalog.load("live_monthly_activity").drop("last_row_index")


def stream_offer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's offer history and take-up label."""
    catalog = Catalog.for_extract(spark, data_dir)
    aggregates.track_offers(catalog).awaitTermination()
    return catalog.load("live_offer_features")


def stream_income_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the income estimates of customers without a stated income."""
    catalog = Catalog.for_extract(spark, data_dir)
    aggregates.track_incomes(catalog).awaitTermination()
    return catalog.load("live_incomes")


def stream_rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each account's trailing weekly spending and monthly income."""
    catalog = Catalog.for_extract(spark, data_dir)
    aggregates.track_windows(catalog).awaitTermination()
    return catalog.load("live_rolling_windows").drop(*DAILY_AGGS)


def stream_takeup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a take-up model, then rescore customers as their new transactions arrive."""
    catalog = Catalog.for_extract(spark, data_dir)
    _, history = run_concurrently(
        spark,
        lambda: preparation.store_customers(catalog),
        lambda: scores.get_or_create_history(catalog),
    )
    customers = catalog.load("prep_customer")
    offers = load_raw(catalog, "loans")
    catalog.save("consolidated", consolidate(customers, history, offers))
    modelling.train_logistic(catalog)
    scores.track_scores(catalog).awaitTermination()
    return catalog.load("live_scores")
