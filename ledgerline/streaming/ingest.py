"""Streaming ingestion of transaction files and incremental balance repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.balances import compute_balance_upserts
from ledgerline.operators.validation import NULL_CUSTOMER_REASON
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.partitioning.lookup import prefilter
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.revisions import VersionedTable
from ledgerline.sources.schemas import (
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
    HAS_CUSTOMER_ID,
)
from ledgerline.sources.scratch import materialize
from ledgerline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    upsert_stream,
)


def deduplicate_transactions(
    batch_df: DataFrame, seen_df: DataFrame | None
) -> DataFrame:
    """Return the distinct transactions that have a customer ID and whose key is not in ``seen_df``.

    Duplicates can arrive arbitrarily late, so streaming state would have to retain every key on
    the executors. Instead, this looks up the stored keys, reading two columns from the row groups
    that contain the batch's accounts and overlap its ``row_index`` range. For a small batch, the
    lookup needs no shuffle.
    """
    distinct_df = (
        batch_df.where(HAS_CUSTOMER_ID).select(*TRANSACTION_COLUMNS).distinct()
    )
    if seen_df is None:
        return distinct_df
    min_index, max_index = batch_df.selectExpr(
        "min(row_index)", "max(row_index)"
    ).first()
    keys_in_range = seen_df.select(*TRANSACTION_KEY).where(
        col("row_index").between(min_index, max_index)
    )
    candidate_keys = prefilter(keys_in_range, batch_df.select(*TRANSACTION_KEY))
    return distinct_df.join(candidate_keys, TRANSACTION_KEY, "left_anti")


def record_new_transactions(
    batch_df: DataFrame, table: VersionedTable, version: int
) -> DataFrame:
    """Return the transactions not yet processed for ``table`` and append their keys to its log."""
    key_log = table.companion("seen")
    new_transactions = materialize(
        deduplicate_transactions(batch_df, key_log.read(before=version, near=batch_df))
    )
    key_log.write(new_transactions.select(*TRANSACTION_KEY), version)
    return new_transactions


def ingest_transactions(
    catalog: Catalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append deduplicated transactions to 'ingested_transactions'.

    Rows with a null customer ID go to 'ingest_quarantine' instead, with a rejection reason.
    """
    table = catalog.revised("ingested_transactions")
    quarantine = catalog.revised("ingest_quarantine")

    def validate_and_deduplicate(batch_df: DataFrame, version: int) -> DataFrame:
        rejected_df = batch_df.where(f"NOT {HAS_CUSTOMER_ID}").withColumn(
            "reason", lit(NULL_CUSTOMER_REASON)
        )
        quarantine.write(rejected_df, version)
        return deduplicate_transactions(
            batch_df, table.read(before=version, near=batch_df)
        )

    return upsert_stream(
        table,
        read_file_stream(catalog, "transactions", pace),
        pace,
        validate_and_deduplicate,
    )


def track_balances(
    catalog: Catalog,
    pace: TriggerConfig = AVAILABLE_NOW,
    parameters: Parameters = DEFAULTS,
) -> StreamingQuery:
    """Maintain 'live_balances' so that it matches a full repair of all transactions received.

    The stored table is the only state. A late transaction updates the repaired balances near it.
    """
    table = catalog.revised("live_balances")

    def compute_upserts(batch_df: DataFrame, version: int) -> DataFrame:
        stored_df = table.read(before=version, near=batch_df)
        return compute_balance_upserts(
            stored_df, batch_df, parameters.exact_backfill
        ).drop("origin")

    return upsert_stream(
        table, read_file_stream(catalog, "transactions", pace), pace, compute_upserts
    )
