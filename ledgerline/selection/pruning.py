"""Prune redundant features that are highly correlated with an earlier feature."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from ledgerline.selection.binned_distance import approximate_distance_correlation
from ledgerline.selection.distance import distance_correlation
from ledgerline.selection.pairs import PAIR_COLUMNS, Pair, sorted_pairs
from ledgerline.selection.pearson import pearson
from ledgerline.selection.skew import COMPARISON_DECIMALS
from ledgerline.selection.spearman import approximate_spearman, spearman

log = logging.getLogger(__name__)

PairCorrelations = dict[Pair, float | None]

# A bound within this margin of the threshold is inconclusive, so the pair is computed exactly.
BOUND_MARGIN = 1e-6


@dataclass(frozen=True)
class DependenceMeasure:
    """An expensive exact dependence measure and its cheap approximation with error bounds."""

    column: str
    exact: Callable[[DataFrame, Sequence[Pair]], DataFrame]
    estimate: Callable[[DataFrame, Sequence[Pair]], DataFrame]


SPEARMAN = DependenceMeasure("rho", spearman, approximate_spearman)
DISTANCE = DependenceMeasure(
    "distance_correlation", distance_correlation, approximate_distance_correlation
)


@dataclass(frozen=True)
class PruningDecision:
    """The pruning result for one feature.

    ``strongest`` is its maximum absolute correlation with any earlier feature. ``first_match`` is
    the first earlier feature for which the absolute correlation exceeds the threshold.
    """

    feature: str
    strongest: float | None
    first_match: str | None

    @property
    def dropped(self) -> bool:
        """Whether the feature is redundant."""
        return self.first_match is not None


def prune_by_pearson(
    df: DataFrame, features: Sequence[str], threshold: float
) -> list[PruningDecision]:
    """Prune by Pearson correlation, evaluating features in the given order."""
    correlations = collect_correlations(pearson(df, features), "pearson_r")
    return prune_correlated_features(features, correlations, threshold)


def prune_by_spearman(
    df: DataFrame, features: Sequence[str], threshold: float
) -> list[PruningDecision]:
    """Prune by Spearman correlation, evaluating features in name order."""
    correlations = collect_correlations(spearman(df, sorted_pairs(features)), "rho")
    return prune_correlated_features(sorted(features), correlations, threshold)


def prune_with_screening(
    df: DataFrame,
    features: Sequence[str],
    measure: DependenceMeasure,
    threshold: float,
    exact_strongest: bool = False,
) -> list[PruningDecision]:
    """Prune by an expensive dependence measure, evaluating features in name order.

    All pairs are estimated first, and only those whose bounds contain the threshold are computed
    exactly. This drops the same features as computing every pair exactly, but ``strongest`` may be
    approximate. With ``exact_strongest``, every pair that could be a feature's maximum correlation
    is also computed exactly.
    """
    estimates = measure.estimate(df, sorted_pairs(features)).dropna().collect()
    correlations = {
        (row.feature_1, row.feature_2): row[measure.column] for row in estimates
    }
    max_lower_bounds = defaultdict(float)
    for row in estimates:
        max_lower_bounds[row.feature_2] = max(
            max_lower_bounds[row.feature_2], row.at_least
        )

    def needs_exact_value(row: Row) -> bool:
        lower = row.at_least - BOUND_MARGIN
        upper = row.at_most + BOUND_MARGIN
        may_be_strongest = upper >= max_lower_bounds[row.feature_2]
        return lower <= threshold <= upper or (exact_strongest and may_be_strongest)

    unresolved_pairs = [
        (row.feature_1, row.feature_2) for row in estimates if needs_exact_value(row)
    ]
    log.info(
        "Measuring %s for %d of %d pairs",
        measure.column,
        len(unresolved_pairs),
        len(estimates),
    )
    if unresolved_pairs:
        correlations |= collect_correlations(
            measure.exact(df, unresolved_pairs), measure.column
        )
    return prune_correlated_features(sorted(features), correlations, threshold)


def prune_correlated_features(
    features: Sequence[str], correlations: Mapping[Pair, float | None], threshold: float
) -> list[PruningDecision]:
    """Compare each feature with all earlier features, including those already dropped.

    If A is highly correlated with B, and B with C, both B and C are dropped. Undefined
    correlations are ignored.
    """
    decisions = []
    for position, feature in enumerate(features):
        earlier_corrs = {
            other: correlations.get((other, feature)) for other in features[:position]
        }
        abs_corrs = [abs(corr) for corr in earlier_corrs.values() if corr is not None]
        matches = (
            other
            for other, corr in earlier_corrs.items()
            if exceeds_threshold(corr, threshold)
        )
        decisions.append(
            PruningDecision(feature, max(abs_corrs, default=None), next(matches, None))
        )
    return decisions


def get_retained_features(decisions: Sequence[PruningDecision]) -> list[str]:
    """Return the features that were not dropped."""
    return [decision.feature for decision in decisions if not decision.dropped]


def exceeds_threshold(correlation: float | None, threshold: float) -> bool:
    """Return whether the correlation is defined and its absolute value exceeds the threshold."""
    return (
        correlation is not None
        and round(abs(correlation), COMPARISON_DECIMALS) > threshold
    )


def collect_correlations(correlations_df: DataFrame, column: str) -> PairCorrelations:
    """Collect one value per feature pair. The result size does not grow with the customer count."""
    return {
        (left, right): value
        for left, right, value in correlations_df.select(
            *PAIR_COLUMNS, column
        ).collect()
    }
