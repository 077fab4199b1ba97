"""Build point-in-time features as of each offer date to prevent data leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerline.functions.expressions import PRECEDING_FRAME, aliased_exprs, over
from ledgerline.functions.money import money_mean
from ledgerline.operators.offers import DECLINED, TAKEN_UP
from ledgerline.operators.rolling import (
    DATE_ORDER,
    ROLLING_SERIES,
    compute_series_by_account_size,
)
from ledgerline.operators.tables import union_all
from ledgerline.sources.schemas import HAS_CUSTOMER_ID, ID

ACCOUNT_STATE_COLUMNS = ["txn_date", "balance", *ROLLING_SERIES]


def build_point_in_time_features(
    transactions: DataFrame, offers: DataFrame
) -> DataFrame:
    """Build one feature row per customer and offer date.

    Expects prepared, materialized transactions and raw offers. Each row holds that day's offer
    aggregates and label, the prior offer history, and the ``ACCOUNT_STATE_COLUMNS`` of the latest
    transaction before that date (null if there is none). Undated rows and offers without a
    customer id are ignored.

    Offers are first aggregated per customer and day, and transactions are filtered to the latest
    one before each offer date. The as-of join is then a single window whose partition size is
    bounded by the number of days, regardless of the account's transaction volume.
    """
    daily_offers = (
        offers.where(f"{HAS_CUSTOMER_ID} AND offer_date IS NOT NULL")
        .groupBy(ID, "offer_date")
        .agg(
            *aliased_exprs(
                offers="count(*)",
                avg_amount_offered=money_mean("amount"),
                declined=f"count_if(outcome = '{DECLINED}')",
                takeups=f"count_if(outcome = '{TAKEN_UP}')",
            )
        )
    )
    closing_states = _get_states_before_offers(daily_offers, transactions)
    # Sort offers before the same day's closing state so that it cannot leak into their features.
    history_window = over([ID], ["day", "offers NULLS LAST"], PRECEDING_FRAME)
    history_exprs = {
        f"earlier_{name}": f"coalesce(sum({name}) {history_window}, 0)"
        for name in ("offers", "declined", "takeups")
    }
    history_exprs["days_since_last_offer"] = (
        f"datediff(day, max(offer_date) {history_window})"
    )
    offer_columns = [ID, "offer_date", "offers", "avg_amount_offered"]
    return (
        union_all(daily_offers, closing_states)
        .selectExpr("*", "coalesce(offer_date, state.txn_date) AS day")
        .select(
            "*",
            *aliased_exprs(
                **history_exprs, known=f"last(state, true) {history_window}"
            ),
        )
        .where("offers IS NOT NULL")
        .selectExpr(
            *offer_columns, "int(takeups > 0) AS label", *history_exprs, "known.*"
        )
    )


def _get_states_before_offers(
    daily_offers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the account ``state`` at the latest transaction before each offer date.

    Regular accounts are already sorted for their rolling series, so filtering needs no shuffle.
    """
    offer_keys = daily_offers.selectExpr(f"{ID} AS offered_to", "offer_date")
    is_latest_before_offer = expr(
        f"{ID} = offered_to AND txn_date < offer_date AND (next_date < offer_date) IS NOT TRUE"
    )

    def get_regular_account_states(df: DataFrame) -> DataFrame:
        return (
            df.where("txn_date IS NOT NULL")
            .selectExpr("*", f"lead(txn_date) {over([ID], DATE_ORDER)} AS next_date")
            .where("next_date IS DISTINCT FROM txn_date")
            .join(offer_keys, is_latest_before_offer, "left_semi")
            .selectExpr(ID, f"struct({', '.join(ACCOUNT_STATE_COLUMNS)}) AS state")
        )

    def get_skewed_account_states(df: DataFrame) -> DataFrame:
        closing_aggs = {
            name: f"max_by({name}, row_index)"
            for name in ["row_index", *ACCOUNT_STATE_COLUMNS]
        }
        return get_regular_account_states(
            df.groupBy(ID, "day").agg(*aliased_exprs(**closing_aggs))
        )

    return (
        compute_series_by_account_size(transactions)
        .each(get_regular_account_states, get_skewed_account_states)
        .union()
    )
