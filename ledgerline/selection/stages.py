"""The pruning and transform stages of feature selection.

Each function takes a materialized DataFrame with the customer ID, numeric features and the label.
It scans the data a few times and returns only the selection decisions, which can then be applied
to any DataFrame with the same schema.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import aliased_exprs, quoted
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.selection.pruning import (
    DISTANCE,
    SPEARMAN,
    PruningDecision,
    prune_by_pearson,
    prune_with_screening,
)
from ledgerline.selection.skew import Transform, choose_transforms
from ledgerline.sources.schemas import ID

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Selection:
    """Retained features, their transforms, and the stage and correlated feature for each removal."""

    kept: list[str]
    transforms: dict[str, Transform] = field(default_factory=dict)
    removed: dict[str, tuple[str, str]] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Select the ID, the retained features with their transforms applied, and the label."""
        feature_exprs = {
            name: self.transforms[name].sql(quoted(name)) for name in self.kept
        }
        return df.select(ID, *aliased_exprs(**feature_exprs), "label")

    def transform_all(self, df: DataFrame) -> DataFrame:
        """Like ``apply``, but also include features dropped after the transform stage."""
        return replace(self, kept=list(self.transforms)).apply(df)

    def last_stage(self, feature: str) -> int:
        """Return the number of the last stage a feature reached. Stage 2 is the transform stage."""
        stage, _ = self.removed.get(feature, ("distance", None))
        return {"pearson_first": 1, "pearson_second": 3, "spearman": 4, "distance": 5}[
            stage
        ]

    def without(self, decisions: Sequence[PruningDecision], stage: str) -> Selection:
        """Return a copy of this selection without the features dropped by ``stage``."""
        dropped = {d.feature: (stage, d.first_match) for d in decisions if d.dropped}
        log.info(
            "Stage %s drops %d features: %s", stage, len(dropped), ", ".join(dropped)
        )
        retained = [feature for feature in self.kept if feature not in dropped]
        return replace(self, kept=retained, removed=self.removed | dropped)


def select_linear(
    df: DataFrame,
    features: Sequence[str],
    threshold: float = DEFAULTS.correlation_threshold,
) -> Selection:
    """Prune by Pearson correlation and choose transforms for the remaining features."""
    decisions = prune_by_pearson(df, features, threshold)
    selection = Selection(list(features)).without(decisions, "pearson_first")
    transforms = choose_transforms(df, selection.kept)
    for feature, transform in transforms.items():
        log.info(
            "Transform of %s: %s (skewness %s)",
            feature,
            transform.name,
            transform.skewness,
        )
    return replace(selection, transforms=transforms)


def select_monotonic(
    df: DataFrame, features: Sequence[str], parameters: Parameters = DEFAULTS
) -> Selection:
    """Run ``select_linear``, then prune transformed features by Pearson and Spearman correlation."""
    selection = select_linear(df, features, parameters.correlation_threshold)
    transformed_df = selection.apply(df)
    decisions = prune_by_pearson(
        transformed_df, selection.kept, parameters.second_correlation_threshold
    )
    selection = selection.without(decisions, "pearson_second")
    decisions = prune_with_screening(
        transformed_df, selection.kept, SPEARMAN, parameters.spearman_threshold
    )
    return selection.without(decisions, "spearman")


def select_nonlinear(
    df: DataFrame, features: Sequence[str], parameters: Parameters = DEFAULTS
) -> Selection:
    """Run ``select_monotonic``, then prune by distance correlation, which detects any dependence."""
    selection = select_monotonic(df, features, parameters)
    transformed_df = selection.apply(df)
    decisions = prune_with_screening(
        transformed_df, selection.kept, DISTANCE, parameters.distance_threshold
    )
    return selection.without(decisions, "distance")
