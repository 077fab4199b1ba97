"""Per-feature diagnostics: distributions, missing values and association with the label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ledgerline.functions.expressions import (
    constant_array,
    if_constant,
    aliased_exprs,
    quoted,
    text,
)
from ledgerline.operators.density import density_curves
from ledgerline.operators.histograms import choose_bins, count_bins
from ledgerline.operators.separation import separation
from ledgerline.operators.tables import melt, melt_by_position, column_name_at_expr
from ledgerline.partitioning.ranks import TIE_SCALE, rounded_sort_key
from ledgerline.selection.skew import (
    CLIPPING_TRANSFORMS,
    TRANSFORM_EXPRS,
    TRANSFORM_EXCLUDED_FEATURES,
    skewness_expr,
)
from ledgerline.selection.stages import Selection
from ledgerline.sources.local import create_local_dataframe

EFFECTS_DDL = (
    "feature string, skewness double, transform_name string, skewness_after double, "
    "clipped_values bigint"
)
TRANSFORMS_DDL = (
    "place int, feature string, skewness double, transform_name string, greatest double"
)


def compute_variances(df: DataFrame) -> DataFrame:
    """Compute each column's population variance, and flag constant columns."""
    is_constant = "min(value) = max(value)"
    agg_exprs = aliased_exprs(
        variance_value=f"if({is_constant}, 0D, var_pop(value))", is_constant=is_constant
    )
    long_df = melt(df, df.columns, "column_name", "value")
    stats_df = _ensure_row_per_name(
        "column_name", df.columns, long_df.groupBy("column_name").agg(*agg_exprs)
    )
    return stats_df.fillna({"variance_value": 0.0, "is_constant": True})


def compute_feature_histograms(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute a histogram for each feature, choosing its bin count automatically."""
    long_df = melt_by_position(df, features, "feature", "value").where(
        "value IS NOT NULL"
    )
    bin_layout = choose_bins(long_df, ["feature"], "value")
    bin_counts_df = count_bins(long_df, bin_layout, ["feature"], "value")
    histograms_df = bin_counts_df.withColumn(
        "feature", expr(column_name_at_expr(features, "feature"))
    )
    return histograms_df.withColumnsRenamed(
        {"bins": "chosen_bins", "value_count": "customers"}
    )


def estimate_densities(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate a smooth density curve for each non-constant feature."""
    long_df = melt(df, features, "feature", "feature_value")
    return density_curves(long_df, ["feature"], "feature_value")


def compute_transform_effects(df: DataFrame, selection: Selection) -> DataFrame:
    """Report each transformable feature's pre- and post-transform skewness and clipped value count."""
    transforms = {
        name: t
        for name, t in selection.transforms.items()
        if name not in TRANSFORM_EXCLUDED_FEATURES
    }
    if not transforms:
        return create_local_dataframe(df.sparkSession, [], EFFECTS_DDL)
    rows = [
        (i, name, t.skewness, t.name, t.greatest)
        for i, (name, t) in enumerate(transforms.items())
    ]
    transforms_df = create_local_dataframe(df.sparkSession, rows, TRANSFORMS_DDL)
    when_clauses = " ".join(
        f"WHEN {text(name)} THEN {formula.format(x='value', greatest='greatest')}"
        for name, formula in TRANSFORM_EXPRS.items()
    )
    is_clipped = f"value < -1e-6D AND transform_name IN ({', '.join(map(text, CLIPPING_TRANSFORMS))})"
    # Unpivot first: separate aggregates per feature would generate more code than the JVM compiles.
    stats_df = (
        melt_by_position(df, list(transforms), "place", "value")
        .join(broadcast(transforms_df), "place")
        .select(
            "place",
            *aliased_exprs(
                after=f"CASE transform_name {when_clauses} END", is_clipped=is_clipped
            ),
        )
        .groupBy("place")
        .agg(
            *aliased_exprs(
                skewness_after=skewness_expr("after"),
                clipped_values="count_if(is_clipped)",
            )
        )
    )
    effects_df = transforms_df.join(stats_df, "place", "left").drop("place", "greatest")
    return effects_df.fillna({"clipped_values": 0})


def summarise_distributions_and_transforms(
    df: DataFrame, selection: Selection
) -> DataFrame:
    """Join histograms of the selected features, rounded to six decimals, with their transform effects."""
    rounded_exprs = {
        name: f"{rounded_sort_key(f'double({quoted(name)})')} / {TIE_SCALE}"
        for name in selection.kept
    }
    histograms_df = compute_feature_histograms(
        df.select(*aliased_exprs(**rounded_exprs)), selection.kept
    )
    effects_df = compute_transform_effects(df, selection).drop("clipped_values")
    return histograms_df.join(effects_df, "feature", "left").fillna(
        {"transform_name": "none"}
    )


def screen_features_by_label(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Measure each feature's univariate class separation, flagging perfect separation as leakage."""
    long_df = melt(df, features, "feature", "value", keep=["label"])
    stddev_product = " * ".join(
        if_constant(x, "0D", f"stddev_pop({x})") for x in ("value", "label")
    )
    agg_exprs = aliased_exprs(
        mean_takers="avg(if(label = 1, value, NULL))",
        mean_others="avg(if(label = 0, value, NULL))",
        label_correlation=f"try_divide(covar_pop(value, label), {stddev_product})",
    )
    scores_df = long_df.selectExpr(
        "feature", "label", f"{rounded_sort_key('value')} AS score"
    )
    auc_df = separation(scores_df, ["feature"]).selectExpr(
        "feature", "roc_auc AS auc", "coalesce(roc_auc IN (0, 1), false) AS leaks_label"
    )
    stats_df = long_df.groupBy("feature").agg(*agg_exprs).join(auc_df, "feature")
    return _ensure_row_per_name("feature", features, stats_df).fillna(
        {"leaks_label": False}
    )


def count_missing_values(unfilled_df: DataFrame, left_null: Sequence[str]) -> DataFrame:
    """Count nulls per column, reported as missing for ``left_null`` columns and zero-filled otherwise."""
    null_counts_df = (
        melt(unfilled_df, unfilled_df.columns, "column_name", "value")
        .groupBy("column_name")
        .agg(*aliased_exprs(customers="count(*)", nulls="count(*) - count(value)"))
    )
    keeps_nulls = f"column_name IN ({', '.join(map(text, left_null))})"
    missing_expr = f"if({keeps_nulls}, nulls, 0)"
    zero_filled_expr = f"if({keeps_nulls}, 0, nulls)"
    metric_exprs = aliased_exprs(
        missing_count=missing_expr,
        missing_pct=f"100 * {missing_expr} / customers",
        zero_filled_count=zero_filled_expr,
        zero_filled_pct=f"100 * {zero_filled_expr} / customers",
    )
    stats_df = null_counts_df.select("column_name", *metric_exprs)
    return _ensure_row_per_name("column_name", unfilled_df.columns, stats_df).fillna(0)


def count_null_patterns(unfilled_df: DataFrame) -> DataFrame:
    """Count customers for each combination of null columns, listing the columns by name."""
    columns = sorted(unfilled_df.columns)
    null_flags = ", ".join(f"{quoted(name)} IS NULL" for name in columns)
    null_columns_expr = (
        f"filter({constant_array(columns, 'string')}, (name, place) -> is_null[place])"
    )
    patterns_df = unfilled_df.groupBy(
        *aliased_exprs(is_null=f"array({null_flags})")
    ).agg(*aliased_exprs(customers="count(*)"))
    return patterns_df.select(
        *aliased_exprs(
            missing_columns=f"array_join({null_columns_expr}, ', ')",
            missing_count=f"size({null_columns_expr})",
        ),
        "customers",
    )


def _ensure_row_per_name(
    join_key: str, names: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Return a row for every name, even if the input table was empty."""
    names_df = create_local_dataframe(
        stats_df.sparkSession, zip(names), f"{join_key} string"
    )
    return names_df.join(stats_df, join_key, "left")
