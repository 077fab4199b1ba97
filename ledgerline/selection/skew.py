"""Transforms that reduce the skewness of feature distributions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import double, if_constant, aliased_exprs
from ledgerline.operators.tables import melt

# These features keep their original scale so that they remain interpretable.
TRANSFORM_EXCLUDED_FEATURES = ("gender", "age", "income_spent_pct")

# SQL templates by transform name. log1p and sqrt clip negative values to 0; square loses the sign.
TRANSFORM_EXPRS = {
    "log1p": "log1p(if({x} < 0, 0, {x}))",
    "sqrt": "sqrt(if({x} < 0, 0, {x}))",
    "none": "double({x})",
    "square": "double({x}) * {x}",
    "reflect_log1p": "log1p(if({x} > {greatest}, 0, {greatest} - {x}))",
}
CLIPPING_TRANSFORMS = ("log1p", "sqrt")
# Statistics are rounded to this precision before threshold checks to absorb floating-point error.
COMPARISON_DECIMALS = 12


@dataclass(frozen=True)
class Transform:
    """A transform chosen by population skewness, which is ``None`` for a constant feature."""

    skewness: float | None = None
    greatest: float = 0.0

    @property
    def name(self) -> str:
        """The transform's key in ``TRANSFORM_EXPRS``."""
        skewness = round(self.skewness or 0.0, COMPARISON_DECIMALS)
        if skewness < 0:
            return "square" if skewness >= -1 else "reflect_log1p"
        if skewness <= 0.5:
            return "none"
        return "sqrt" if skewness <= 1 else "log1p"

    def sql(self, expr: str) -> str:
        """Return SQL that transforms ``expr``. Reflection maps values above ``greatest`` to 0."""
        return TRANSFORM_EXPRS[self.name].format(x=expr, greatest=double(self.greatest))


def skewness_expr(expr: str) -> str:
    """Return a SQL aggregate for population skewness, which is null for constant input."""
    return if_constant(expr, "NULL", f"skewness({expr})")


def choose_transforms(df: DataFrame, features: Sequence[str]) -> dict[str, Transform]:
    """Compute every feature's skewness and maximum in one pass and choose its transform."""
    feature_stats = (
        melt(df, features, "feature", "value")
        .groupBy("feature")
        .agg(
            *aliased_exprs(
                skewness=skewness_expr("value"), greatest="coalesce(max(value), 0)"
            )
        )
        .collect()
    )
    transforms = {
        name: Transform(*stats)
        for name, *stats in feature_stats
        if name not in TRANSFORM_EXCLUDED_FEATURES
    }
    return {feature: transforms.get(feature, Transform()) for feature in features}
