"""Jobs that build the consolidated and feature tables from the prepared tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from ledgerline.jobs.preparation import load_raw_tables, prepare
from ledgerline.operators.consolidation import (
    FEATURES,
    WIDE_FEATURES,
    consolidate,
    encode_gender,
)
from ledgerline.operators.offers import OFFER_FEATURES
from ledgerline.operators.point_in_time import build_point_in_time_features
from ledgerline.operators.tables import aggregate_to_rows, labelled_union
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.partitioning.lookup import join_lookup
from ledgerline.selection.diagnostics import compute_variances
from ledgerline.selection.stages import Selection, select_linear, select_nonlinear
from ledgerline.session import run_concurrently
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.sources.schemas import TRANSACTION_KEY, ID

log = logging.getLogger(__name__)

BATCH_DATASETS = ["prep_customer", "prep_transactions", "consolidated", "features"]


def store_consolidated(
    catalog: Catalog, parameters: Parameters = DEFAULTS, wide: bool = False
) -> DataFrame:
    """Build 'consolidated' from the prepared tables and raw offers, then save and reload it."""
    customers = catalog.load("prep_customer")
    transactions = catalog.load("prep_transactions")
    offers = load_raw(catalog, "loans", parameters)
    catalog.save(
        "consolidated", consolidate(customers, transactions, offers, parameters, wide)
    )
    return catalog.load("consolidated")


def consolidate_extract(
    catalog: Catalog, feature_cols: Sequence[str], parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Save the prepared and consolidated tables, and return the enriched transactions.

    Each prepared transaction gets an ``owner`` struct with its prepared customer record (null if
    unmatched) and a ``features`` struct with the consolidated ``feature_cols``.
    """
    load_raw_tables(catalog, parameters)
    prepare(catalog, parameters)
    consolidated = store_consolidated(catalog, parameters)
    customers = catalog.load("prep_customer").selectExpr(ID, "struct(*) AS owner")
    features = consolidated.selectExpr(
        ID, f"struct({', '.join(feature_cols)}) AS features"
    )
    customer_lookup = features.join(customers, ID, "left")
    return join_lookup(catalog.load("prep_transactions"), customer_lookup, [ID], "left")


def store_offer_day_features(
    catalog: Catalog, parameters: Parameters = DEFAULTS
) -> None:
    """Save point-in-time features per customer and offer date as 'offer_day_features'."""
    transactions = catalog.load("prep_transactions")
    offers = load_raw(catalog, "loans", parameters)
    catalog.save(
        "offer_day_features", build_point_in_time_features(transactions, offers)
    )


def build_features(catalog: Catalog, parameters: Parameters = DEFAULTS) -> Selection:
    """Save 'consolidated', then drop correlated features, reduce skewness and save 'features'."""
    df = encode_gender(store_consolidated(catalog, parameters))
    candidates = _get_candidate_features(FEATURES, parameters)
    selection = select_linear(df, candidates, parameters.correlation_threshold)
    catalog.save("features", selection.apply(df))
    return selection


def build_wide_features(
    catalog: Catalog, parameters: Parameters = DEFAULTS
) -> Selection:
    """Save both tables with rolling features, also pruning by rank and distance correlation."""
    df = encode_gender(
        store_consolidated(catalog, parameters, wide=True), unknown_as_null=True
    )
    selection = select_nonlinear(
        df, _get_candidate_features(WIDE_FEATURES, parameters), parameters
    )
    constant_features, _ = run_concurrently(
        catalog.spark,
        compute_variances(selection.transform_all(df)).where("is_constant").collect,
        lambda: catalog.save("features", selection.apply(df)),
    )
    constant_cols = sorted(row.column_name for row in constant_features)
    log.info("Constant after the transforms, but not dropped for it: %s", constant_cols)
    return selection


def run_batch(catalog: Catalog, parameters: Parameters = DEFAULTS) -> Selection:
    """Validate the raw schemas, then save the prepared, consolidated and feature tables.

    The job is idempotent: each table is fully overwritten and depends only on upstream tables,
    so it can be rerun after a failure at any point.
    """
    load_raw_tables(catalog, parameters)
    prepare(catalog, parameters)
    return build_features(catalog, parameters)


def describe_batch(catalog: Catalog) -> DataFrame:
    """Return row count, null count and mean per numeric non-key column of ``BATCH_DATASETS``."""

    def profile_columns(df: DataFrame) -> DataFrame:
        aggs_by_column = {
            field.name: {
                "row_count": "count(*)",
                "null_count": f"count(*) - count({field.name})",
                "mean_value": f"avg({field.name})",
            }
            for field in df.schema
            if isinstance(field.dataType, NumericType)
            and field.name not in TRANSACTION_KEY
        }
        return aggregate_to_rows(df, "column_name", aggs_by_column)

    profiles = {name: profile_columns(catalog.load(name)) for name in BATCH_DATASETS}
    return labelled_union("dataset", profiles)


def _get_candidate_features(
    feature_cols: Sequence[str], parameters: Parameters
) -> list[str]:
    return [
        name
        for name in feature_cols
        if not (parameters.drop_leaky and name in OFFER_FEATURES)
    ]
