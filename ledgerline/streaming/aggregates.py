"""Incremental per-customer aggregates over streaming input.

These reuse the batch definitions. Each micro-batch is aggregated separately and merged into the
stored totals for its keys, so earlier transactions are never re-aggregated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.operators.incomes import (
    get_customer_credits,
    get_customer_ids_without_income,
)
from ledgerline.operators.offers import aggregate_offer_history
from ledgerline.operators.periods import TRANSACTION_AGGS, MERGE_AGGS, PERIOD_LEVELS
from ledgerline.operators.rolling import (
    DAY,
    DAILY_AGGS,
    SPEND_RATIO_EXPR,
    build_rolling_window_exprs,
)
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.sources.revisions import VersionedTable, filter_by_keys, upsert_rows
from ledgerline.sources.schemas import ID
from ledgerline.sources.scratch import materialize
from ledgerline.streaming.ingest import record_new_transactions
from ledgerline.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_file_stream,
    upsert_stream,
)

# Aggregations that merge a customer's income candidates.
INCOME_MERGE_AGGS = {
    "income": "min_by(income, struct(-mode_count, income))",
    "mode_count": "max(mode_count)",
    "credit_count": "sum(credit_count)",
}

STREAMING_WINDOW_COLUMNS = [
    "rolling_avg_7d",
    "rolling_avg_30d",
    "rolling_spend_7d",
    "rolling_income_30d",
]
# Number of preceding days covered by the longest of these windows.
LOOKBACK_DAYS = 29


def track_offers(
    catalog: Catalog,
    pace: TriggerConfig = AVAILABLE_NOW,
    parameters: Parameters = DEFAULTS,
) -> StreamingQuery:
    """Maintain each customer's offer features and label in 'live_offer_features'.

    Offers are not deduplicated, so this is a streaming aggregation with one state row per customer.
    """
    offer_history = aggregate_offer_history(
        read_file_stream(catalog, "loans", pace), parameters.reference_date
    )
    return upsert_stream(catalog.revised("live_offer_features"), offer_history, pace)


def track_months(
    catalog: Catalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each account's monthly totals in 'live_monthly_activity', using raw balances."""
    table = catalog.revised("live_monthly_activity")
    month_column, month_sql = PERIOD_LEVELS["MONTH"]

    def compute_upserts(batch_df: DataFrame, version: int) -> DataFrame:
        batch_totals = (
            record_new_transactions(batch_df, table, version)
            .groupBy(ID, *aliased_exprs(**{month_column: month_sql}))
            .agg(*aliased_exprs(**TRANSACTION_AGGS, last_row_index="max(row_index)"))
        )
        return _merge_with_stored(batch_totals, table, version, MERGE_AGGS)

    return upsert_stream(
        table, read_file_stream(catalog, "transactions", pace), pace, compute_upserts
    )


def track_incomes(
    catalog: Catalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the most frequent credit amount of each customer with no income in 'live_incomes'.

    Counts only increase, so the new mode is either the stored mode or an amount in the current batch.
    """
    table = catalog.revised("live_incomes")
    missing_income_ids = get_customer_ids_without_income(load_raw(catalog, "customer"))
    counts_table = table.companion("amount_counts", [ID, "amount"])

    def compute_upserts(batch_df: DataFrame, version: int) -> DataFrame:
        credits = record_new_transactions(
            get_customer_credits(missing_income_ids, batch_df), table, version
        )
        batch_counts = credits.groupBy(*counts_table.keys).agg(
            *aliased_exprs(times="count(*)")
        )
        counts_table.write(
            _merge_with_stored(
                batch_counts, counts_table, version, {"times": "sum(times)"}
            ),
            version,
        )
        candidates = (
            batch_counts.withColumnRenamed("times", "credit_count")
            .join(counts_table.changes(version), counts_table.keys)
            .selectExpr(ID, "amount AS income", "times AS mode_count", "credit_count")
        )
        best_candidates = candidates.groupBy(ID).agg(
            *aliased_exprs(**INCOME_MERGE_AGGS)
        )
        return _merge_with_stored(best_candidates, table, version, INCOME_MERGE_AGGS)

    return upsert_stream(
        table, read_file_stream(catalog, "transactions", pace), pace, compute_upserts
    )


def track_windows(
    catalog: Catalog, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each account's daily totals and rolling aggregates in 'live_rolling_windows'.

    Only windows that may include a day changed by the batch are recomputed.
    """
    table = catalog.revised("live_rolling_windows")
    merge_aggs = {name: f"sum({name})" for name in DAILY_AGGS}
    window_exprs = {
        name: sql
        for name, sql in build_rolling_window_exprs().items()
        if name in STREAMING_WINDOW_COLUMNS
    }

    def compute_upserts(batch_df: DataFrame, version: int) -> DataFrame:
        new_transactions = record_new_transactions(
            batch_df.where("txn_date IS NOT NULL"), table, version
        )
        batch_totals = new_transactions.groupBy(*table.keys).agg(
            *aliased_exprs(**DAILY_AGGS)
        )
        changed_days = _merge_with_stored(batch_totals, table, version, merge_aggs)
        return (
            _with_nearby_days(
                changed_days, table.read(before=version, near=new_transactions)
            )
            .selectExpr("*", f"{DAY} AS day")
            .select(*changed_days.columns, "affected", *aliased_exprs(**window_exprs))
            .where("affected")
            .select(
                *changed_days.columns,
                *STREAMING_WINDOW_COLUMNS,
                *aliased_exprs(rolling_spend_income_ratio=SPEND_RATIO_EXPR),
            )
        )

    return upsert_stream(
        table, read_file_stream(catalog, "transactions", pace), pace, compute_upserts
    )


def _merge_with_stored(
    batch_totals: DataFrame,
    table: VersionedTable,
    version: int,
    merge_aggs: Mapping[str, str],
) -> DataFrame:
    """Merge each row of ``batch_totals`` with the stored row for the same key, if any."""
    stored_df = table.read(before=version, near=batch_totals)
    if stored_df is None:
        return batch_totals
    matched_df = filter_by_keys(
        stored_df.select(batch_totals.columns), batch_totals, table.keys, "left_semi"
    )
    return (
        matched_df.unionByName(batch_totals)
        .groupBy(*table.keys)
        .agg(*aliased_exprs(**merge_aggs))
    )


def _with_nearby_days(
    changed_days: DataFrame, stored_df: DataFrame | None
) -> DataFrame:
    """Add stored days within one window of the changed range; ``affected`` marks days to recompute."""
    changed_days = changed_days.selectExpr("*", "true AS affected")
    if stored_df is None:
        return changed_days
    changed_days = materialize(changed_days)
    date_ranges = changed_days.groupBy(ID).agg(
        *aliased_exprs(earliest="min(txn_date)", latest="max(txn_date)")
    )
    nearby_days = (
        stored_df.join(date_ranges, ID)
        .where(
            f"txn_date BETWEEN earliest - {LOOKBACK_DAYS} AND latest + {LOOKBACK_DAYS}"
        )
        .selectExpr(ID, "txn_date", *DAILY_AGGS, "txn_date >= earliest AS affected")
    )
    return upsert_rows(nearby_days, changed_days, [ID, "txn_date"])
