"""Rescore customers as new transactions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerline.jobs.modelling import load_model
from ledgerline.operators.balances import compute_balance_upserts
from ledgerline.operators.consolidation import summarize_accounts
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.sources.schemas import ID
from ledgerline.sources.scratch import materialize
from ledgerline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    upsert_stream,
)


def get_or_create_history(
    catalog: Catalog, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Return the repaired transaction history that updates merge into, writing it on first use."""
    transactions_table = catalog.revised("live_scored_bookings")
    if not transactions_table.has(0):
        history_df = load_raw(catalog, "transactions", parameters)
        transactions_table.write(
            compute_balance_upserts(None, history_df, parameters.exact_backfill), 0
        )
    return transactions_table.changes(0)


def track_scores(
    catalog: Catalog,
    pace: TriggerConfig = AVAILABLE_NOW,
    parameters: Parameters = DEFAULTS,
) -> StreamingQuery:
    """Maintain a score in 'live_scores' for every customer in 'transaction_updates'.

    The stored 'logistic_model' and 'prep_customer' are static, so a score changes only with
    the customer's own transactions.
    """
    model = load_model(catalog, "logistic_model")
    customers = catalog.load("prep_customer")
    get_or_create_history(catalog, parameters)
    transactions_table = catalog.revised("live_scored_bookings")

    def rescore(batch_df: DataFrame, version: int) -> DataFrame:
        stored_df = transactions_table.read(before=version, near=batch_df)
        transactions_table.write(
            compute_balance_upserts(stored_df, batch_df, parameters.exact_backfill),
            version,
        )
        affected_ids = materialize(
            transactions_table.changes(version).select(ID).distinct()
        )
        current_df = transactions_table.read(before=version + 1, near=affected_ids)
        summary_df = summarize_accounts(affected_ids, customers, current_df, parameters)
        return model.score(summary_df.fillna(0)).select(ID, "score")

    stream_df = read_file_stream(catalog, "transaction_updates", pace)
    return upsert_stream(catalog.revised("live_scores"), stream_df, pace, rescore)
