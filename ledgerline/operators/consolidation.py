"""Build the one-row-per-customer feature tables used for feature selection and modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerline.operators.offers import OFFER_FEATURES, aggregate_offer_history
from ledgerline.operators.periods import BEHAVIOUR_AGGS, summarise_behaviour
from ledgerline.operators.rolling_summary import ROLLING_FEATURES, summarize_series
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.partitioning.lookup import prefilter
from ledgerline.sources.schemas import ID
from ledgerline.sources.scratch import materialize

ACCOUNT_FEATURES = ["gender", "age", "income", *BEHAVIOUR_AGGS]
# Order affects the result: pruning keeps the first of two similar features.
FEATURES = [*ACCOUNT_FEATURES, *OFFER_FEATURES]
WIDE_FEATURES = [*ACCOUNT_FEATURES, *ROLLING_FEATURES, *OFFER_FEATURES]

GENDER_GROUP = "if(gender IN ('F', 'M'), gender, 'other')"


def combine_sources(
    customers: DataFrame,
    transactions: DataFrame,
    offers: DataFrame,
    parameters: Parameters = DEFAULTS,
    wide: bool = False,
) -> DataFrame:
    """Return one row per customer found in any source, with nulls where a source has no data.

    Expects prepared customers and transactions, and raw offers. ``wide`` adds the rolling
    features, for which the transactions should be materialized.
    """
    level = parameters.analysis_level
    spent_base = parameters.spent_base
    summary = summarise_behaviour(transactions, customers, level, spent_base)
    features = with_offers(summary, offers, parameters)
    if not wide:
        return features
    rolling_features = summarize_series(transactions)
    return features.join(rolling_features, ID, "left").selectExpr(
        ID, *WIDE_FEATURES, "label"
    )


def with_offers(
    summary: DataFrame, offers: DataFrame, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Join the offer features and label, including customers who appear only in the offers."""
    return summary.join(
        aggregate_offer_history(offers, parameters.reference_date), ID, "full"
    )


def consolidate(
    customers: DataFrame,
    transactions: DataFrame,
    offers: DataFrame,
    parameters: Parameters = DEFAULTS,
    wide: bool = False,
) -> DataFrame:
    """Run ``combine_sources`` and zero-fill numeric nulls. Customers without offers get label 0."""
    return combine_sources(customers, transactions, offers, parameters, wide).fillna(0)


def summarize_accounts(
    customer_ids: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    parameters: Parameters = DEFAULTS,
) -> DataFrame:
    """Compute ``ACCOUNT_FEATURES`` for the materialized ``customer_ids``, preserving nulls.

    If there are too many ids to broadcast, they are joined after aggregation to avoid shuffling
    transactions.
    """
    summary = summarise_behaviour(
        prefilter(transactions, customer_ids.select(ID)),
        materialize(customers.join(customer_ids, ID, "left_semi")),
        parameters.analysis_level,
        parameters.spent_base,
    )
    return summary.join(customer_ids, ID, "left_semi")


def gender_code(unknown_as_null: bool = False) -> str:
    """Return SQL encoding 'M' as 0, 'F' as 1 and others as 1 (null if ``unknown_as_null``)."""
    unknown_code = "NULL" if unknown_as_null else "1"
    return f"CASE gender WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE {unknown_code} END"


def encode_gender(df: DataFrame, unknown_as_null: bool = False) -> DataFrame:
    """Replace the gender column with its ``gender_code``."""
    return df.withColumn("gender", expr(gender_code(unknown_as_null)))
