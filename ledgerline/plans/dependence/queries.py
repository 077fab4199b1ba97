"""Queries for feature distributions, pairwise dependence and feature selection decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.consolidation import FEATURES, WIDE_FEATURES, encode_gender
from ledgerline.parameters import DEFAULTS
from ledgerline.plans.extract import Extract
from ledgerline.selection import diagnostics, pruning, reports, stages
from ledgerline.selection.binned_distance import approximate_distance_correlation
from ledgerline.selection.distance import distance_correlation
from ledgerline.selection.pairs import sorted_pairs
from ledgerline.selection.spearman import approximate_spearman, spearman, with_p_value

STRONG_DISTANCE_CORRELATION = 0.5
BOUND_COLUMNS = ["at_least", "at_most"]


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per wide table column, including those masked by zero-filling."""
    return diagnostics.count_missing_values(
        _build_unfilled_features(spark, data_dir), left_null=["gender"]
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which wide table columns are null together, e.g. from no offers or a short history."""
    return diagnostics.count_null_patterns(_build_unfilled_features(spark, data_dir))


def feature_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each untransformed feature retained by Pearson pruning."""
    df = Extract(spark, data_dir).encoded
    return diagnostics.compute_feature_histograms(
        df, pruning.get_retained_features(_get_pearson_decisions(df))
    )


def feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a density curve to overlay on each feature's histogram, independent of its bins."""
    df = Extract(spark, data_dir).encoded
    return diagnostics.estimate_densities(
        df, pruning.get_retained_features(_get_pearson_decisions(df))
    )


def feature_label_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's univariate predictive power and flag label leakage."""
    return diagnostics.screen_features_by_label(
        Extract(spark, data_dir).encoded, FEATURES
    )


def pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature pair's Pearson correlation and whether pruning retains both."""
    df = Extract(spark, data_dir).encoded
    return reports.build_pearson_report(df, FEATURES, DEFAULTS.correlation_threshold)


def correlated_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features are linearly redundant and the earlier feature each correlates with."""
    decisions = _get_pearson_decisions(Extract(spark, data_dir).encoded)
    return reports.build_pruning_report(spark, decisions, "max_abs_r")


def skewness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each retained feature's transform and its skewness before and after."""
    extract = Extract(spark, data_dir)
    return diagnostics.compute_transform_effects(extract.encoded, extract.selection)


def zero_variance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of each column in the features table and flag constant columns."""
    return diagnostics.compute_variances(Extract(spark, data_dir).features)


def second_correlation_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat Pearson pruning after the transforms to catch correlations masked by outliers."""
    extract = Extract(spark, data_dir)
    threshold = DEFAULTS.second_correlation_threshold
    decisions = pruning.prune_by_pearson(
        extract.features, extract.selection.kept, threshold
    )
    return reports.build_pruning_report(spark, decisions, "max_abs_r").drop(
        "feature_position"
    )


def transformed_pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise Pearson correlations and pruning results for the transformed features."""
    extract = Extract(spark, data_dir)
    threshold = DEFAULTS.second_correlation_threshold
    return reports.build_pearson_report(
        extract.features, extract.selection.kept, threshold
    )


def spearman_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation and p-value of each feature pair."""
    correlations_df = with_p_value(
        spearman(Extract(spark, data_dir).encoded, sorted_pairs(FEATURES))
    )
    return reports.flag_strong_pairs(
        correlations_df.drop("customers"), "rho", DEFAULTS.spearman_threshold
    )


def spearman_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Spearman pruning decisions for the transformed features retained by Pearson pruning."""
    extract = Extract(spark, data_dir)
    threshold = DEFAULTS.spearman_threshold
    decisions = pruning.prune_by_spearman(
        extract.features, extract.selection.kept, threshold
    )
    return reports.build_pruning_report(spark, decisions, "max_abs_rho").drop(
        "feature_position"
    )


def correlation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman minus Pearson correlation of the retained features to detect nonlinearity."""
    extract = Extract(spark, data_dir)
    threshold = DEFAULTS.spearman_threshold
    return reports.compute_correlation_gaps(
        extract.features, extract.selection.kept, threshold
    )


def distance_correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distance correlations between the transformed features over all customers."""
    extract = Extract(spark, data_dir)
    correlations_df = distance_correlation(
        extract.features, sorted_pairs(extract.selection.kept)
    )
    return reports.flag_strong_pairs(
        correlations_df, "distance_correlation", STRONG_DISTANCE_CORRELATION
    )


def distance_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distance correlation pruning decisions after Pearson and Spearman pruning."""
    extract = Extract(spark, data_dir)
    df = extract.features
    candidates = extract.selection.kept
    spearman_decisions = pruning.prune_with_screening(
        df, candidates, pruning.SPEARMAN, DEFAULTS.spearman_threshold
    )
    retained_features = pruning.get_retained_features(spearman_decisions)
    threshold = DEFAULTS.distance_threshold
    decisions = pruning.prune_with_screening(
        df, retained_features, pruning.DISTANCE, threshold, exact_strongest=True
    )
    report_df = reports.build_pruning_report(
        spark, decisions, "max_distance_correlation"
    )
    return report_df.drop("feature_position")


def wide_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 126 wide features' transforms, and the stage and feature behind each removal."""
    selection = stages.select_nonlinear(
        Extract(spark, data_dir).wide_encoded, WIDE_FEATURES
    )
    return reports.build_selection_report(spark, selection, WIDE_FEATURES)


def wide_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlations of every pair of wide features at each selection stage."""
    return reports.build_pair_metrics_report(
        Extract(spark, data_dir).wide_encoded, WIDE_FEATURES
    )


def wide_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the histogram, skewness and transform of wide features retained by Pearson pruning."""
    df = Extract(spark, data_dir).wide_encoded
    return diagnostics.summarise_distributions_and_transforms(
        df, stages.select_linear(df, WIDE_FEATURES)
    )


def approx_spearman_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Spearman correlations of all pairs of the 126 wide features."""
    df = Extract(spark, data_dir).wide_encoded
    return approximate_spearman(df, sorted_pairs(WIDE_FEATURES)).drop(*BOUND_COLUMNS)


def approx_distance_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distance correlations of wide features left after Pearson and Spearman pruning."""
    df = Extract(spark, data_dir).wide_encoded
    selection = stages.select_monotonic(df, WIDE_FEATURES)
    pairs = sorted_pairs(selection.kept)
    return approximate_distance_correlation(selection.apply(df), pairs).drop(
        *BOUND_COLUMNS
    )


def _build_unfilled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_gender(
        Extract(spark, data_dir).combined(wide=True), unknown_as_null=True
    )


def _get_pearson_decisions(df: DataFrame) -> list[pruning.PruningDecision]:
    return pruning.prune_by_pearson(df, FEATURES, DEFAULTS.correlation_threshold)
