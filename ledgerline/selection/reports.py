"""Feature pruning reports, with one row per feature or feature pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.expressions import double, aliased_exprs
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.selection.pairs import PAIR_COLUMNS, PAIR_DDL, all_pairs, sorted_pairs
from ledgerline.selection.pearson import pearson
from ledgerline.selection.pruning import (
    PruningDecision,
    collect_correlations,
    prune_correlated_features,
    exceeds_threshold,
    get_retained_features,
)
from ledgerline.selection.skew import COMPARISON_DECIMALS
from ledgerline.selection.spearman import spearman, with_p_value
from ledgerline.selection.stages import Selection, select_monotonic
from ledgerline.session import run_concurrently
from ledgerline.sources.local import create_local_dataframe


def build_pearson_report(
    df: DataFrame, features: Sequence[str], threshold: float
) -> DataFrame:
    """Report each pair's Pearson correlation, whether it is high, and whether pruning keeps both."""
    correlations = collect_correlations(pearson(df, features), "pearson_r")
    retained = set(
        get_retained_features(
            prune_correlated_features(features, correlations, threshold)
        )
    )
    rows = [
        (
            *pair,
            correlations.get(pair),
            exceeds_threshold(correlations.get(pair), threshold),
            retained.issuperset(pair),
        )
        for pair in all_pairs(features)
    ]
    ddl = f"{PAIR_DDL}, pearson_r double, is_high boolean, both_kept boolean"
    return create_local_dataframe(df.sparkSession, rows, ddl)


def compute_correlation_gaps(
    df: DataFrame, features: Sequence[str], threshold: float
) -> DataFrame:
    """Compute ``abs(rho) - abs(pearson_r)`` for the pairs retained after Spearman pruning."""
    names = sorted(features)
    spearman_corrs, pearson_corrs = run_concurrently(
        df.sparkSession,
        lambda: collect_correlations(spearman(df, sorted_pairs(names)), "rho"),
        lambda: collect_correlations(pearson(df, names), "pearson_r"),
    )
    retained = get_retained_features(
        prune_correlated_features(names, spearman_corrs, threshold)
    )
    rows = [
        (*pair, spearman_corrs.get(pair), pearson_corrs.get(pair))
        for pair in all_pairs(retained)
    ]
    correlations_df = create_local_dataframe(
        df.sparkSession, rows, f"{PAIR_DDL}, rho double, pearson_r double"
    )
    return correlations_df.selectExpr("*", "abs(rho) - abs(pearson_r) AS gap")


def build_pair_metrics_report(
    df: DataFrame, features: Sequence[str], parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Report each pair's exact metrics for the selection stages that both features reached."""
    selection = select_monotonic(df, features, parameters)
    names = sorted(features)
    last_stages = {name: selection.last_stage(name) for name in names}
    transformed_df = selection.transform_all(df)
    raw_pearson_df = pearson(df, names).withColumnRenamed("pearson_r", "pearson_raw")
    pearson_df = pearson(
        transformed_df, [name for name in names if last_stages[name] >= 3]
    )
    spearman_df = spearman(
        transformed_df, all_pairs([name for name in names if last_stages[name] >= 4])
    )
    pair_stages = [
        (left, right, min(last_stages[left], last_stages[right]))
        for left, right in all_pairs(names)
    ]
    thresholds = {
        "pearson_raw": parameters.correlation_threshold,
        "pearson_transformed": parameters.second_correlation_threshold,
        "rho": parameters.spearman_threshold,
    }
    derived_columns = aliased_exprs(
        gap="if(last_stage = 5, abs(rho) - abs(pearson_transformed), NULL)",
        is_high=" OR ".join(
            _is_strong_expr(*column_threshold)
            for column_threshold in thresholds.items()
        ),
    )
    return (
        create_local_dataframe(
            df.sparkSession, pair_stages, f"{PAIR_DDL}, last_stage int"
        )
        .join(raw_pearson_df, PAIR_COLUMNS, "left")
        .join(
            pearson_df.selectExpr(*PAIR_COLUMNS, "pearson_r AS pearson_transformed"),
            PAIR_COLUMNS,
            "left",
        )
        .join(with_p_value(spearman_df).drop("customers"), PAIR_COLUMNS, "left")
        .fillna(0, ["customers"])
        .select(
            *PAIR_COLUMNS,
            "customers",
            "last_stage",
            *thresholds,
            "p_value",
            *derived_columns,
        )
    )


def flag_strong_pairs(pairs_df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Add ``is_strong``, true when ``column`` is non-null and exceeds the threshold in magnitude."""
    return pairs_df.select(
        "*", *aliased_exprs(is_strong=_is_strong_expr(column, threshold))
    )


def build_pruning_report(
    spark: SparkSession, decisions: Sequence[PruningDecision], max_corr_column: str
) -> DataFrame:
    """Report one stage's pruning decisions.

    ``max_corr_column`` names the output column for each feature's maximum absolute correlation
    with an earlier feature.
    """
    rows = [
        (
            decision.feature,
            decision.dropped,
            position,
            decision.strongest,
            decision.first_match,
        )
        for position, decision in enumerate(decisions, start=1)
    ]
    decision_ddl = f"dropped boolean, feature_position int, {max_corr_column} double, first_match string"
    return create_local_dataframe(spark, rows, f"feature string, {decision_ddl}")


def build_selection_report(
    spark: SparkSession, selection: Selection, features: Sequence[str]
) -> DataFrame:
    """Report each candidate feature's transform and outcome.

    The outcome is 'kept' or the stage that dropped it, with the correlated feature in
    ``first_match``.
    """
    transform_names = {
        name: transform.name for name, transform in selection.transforms.items()
    }
    rows = [
        (
            name,
            position,
            *selection.removed.get(name, ("kept", None)),
            transform_names.get(name),
        )
        for position, name in enumerate(features, start=1)
    ]
    outcome_ddl = "outcome string, first_match string, transform_name string"
    return create_local_dataframe(
        spark, rows, f"feature string, feature_position int, {outcome_ddl}"
    )


def _is_strong_expr(column: str, threshold: float) -> str:
    return f"coalesce(round(abs({column}), {COMPARISON_DECIMALS}) > {double(threshold)}, false)"
