"""Aggregate each customer's loan offer history into features and the take-up label."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.functions.money import money_mean
from ledgerline.parameters import DEFAULTS
from ledgerline.sources.schemas import HAS_CUSTOMER_ID, ID

# Outcome values as the bank records them. Any other spelling counts as an offer with no outcome.
TAKEN_UP = "TakeUp"
DECLINED = "Declined"

OFFER_FEATURES = [
    "total_offers",
    "avg_inter_offer_time_days",
    "declined_outcomes",
    "success_outcome",
    "avg_amount_offered",
    "days_since_last_offer",
]


def aggregate_offer_history(
    offers: DataFrame, reference_date: date = DEFAULTS.reference_date
) -> DataFrame:
    """Compute ``OFFER_FEATURES`` and ``label`` per customer.

    Offers have no id, so duplicate rows are counted.

    The gaps between consecutive offers sum to the span from the first to the last, so their mean
    needs no sort. The result is a single ``groupBy`` with partial aggregation, which supports
    streaming and is robust to skew from customers with many offers.
    """
    span_days = "datediff(max(offer_date), min(offer_date))"
    feature_aggs = aliased_exprs(
        total_offers="count(*)",
        avg_inter_offer_time_days=f"try_divide({span_days}, count(offer_date) - 1)",
        declined_outcomes=f"count_if(outcome = '{DECLINED}')",
        success_outcome=f"count_if(outcome = '{TAKEN_UP}')",
        avg_amount_offered=money_mean("amount"),
        days_since_last_offer=f"datediff(DATE '{reference_date}', max(offer_date))",
        label=f"int(count_if(outcome = '{TAKEN_UP}') > 0)",
    )
    return offers.where(HAS_CUSTOMER_ID).groupBy(ID).agg(*feature_aggs)
