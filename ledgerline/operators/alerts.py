"""Data quality alerts for columns that should be reviewed before use."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import double, if_constant, struct, text
from ledgerline.operators.profile import (
    COLUMN_NAME_COL,
    STATISTICS_BY_KIND,
    classify_columns,
    compute_cardinality_stats,
)
from ledgerline.operators.tables import aggregate_to_rows


@dataclass(frozen=True)
class Alert:
    """A rule that triggers for columns of the given kinds when a metric reaches its threshold."""

    name: str
    kinds: Sequence[str]
    measure: str
    threshold: float
    meaning: str

    @property
    def check(self) -> str:
        """SQL for one report row. ``measure`` is null for columns of other kinds."""
        is_applicable = f"kind IN ({', '.join(map(text, self.kinds))})"
        return struct(
            alert=text(self.name),
            measure=f"if({is_applicable}, double({self.measure}), NULL)",
            threshold=double(self.threshold),
            meaning=text(self.meaning),
        )


ALL_KINDS = list(STATISTICS_BY_KIND)
NON_TEXT_KINDS = ["identifier", "measure", "date"]
# SQL aggregate templates; {0} is the column name.
COUNT_AGGREGATES = {"row_count": "count(*)", "null_count": "count(*) - count({0})"}
SHAPE_AGGREGATES = {
    "zero_count": "count_if({0} = 0)",
    "skewness": if_constant("{0}", "NULL", "skewness({0})"),
}

TOP_SHARE = "try_divide(top_count, row_count - null_count)"
DISTINCT_SHARE = "try_divide(distinct_count, row_count - null_count)"
IMBALANCE = "1 - try_divide(entropy, ln(distinct_count))"
ALERTS = (
    Alert(
        "missing",
        ALL_KINDS,
        "try_divide(null_count, row_count)",
        0.01,
        "share of nulls",
    ),
    Alert(
        "zeros",
        ["measure"],
        "try_divide(zero_count, row_count)",
        0.01,
        "share of zeros",
    ),
    Alert("skewed", ["measure"], "abs(skewness)", 3.0, "absolute skewness"),
    Alert(
        "imbalance",
        ["text"],
        IMBALANCE,
        0.5,
        "entropy lacking from an even spread of values",
    ),
    Alert(
        "dominant_value",
        NON_TEXT_KINDS,
        TOP_SHARE,
        0.05,
        "share of the most frequent value",
    ),
    Alert(
        "high_cardinality", ["text"], "distinct_count", 50, "number of different texts"
    ),
    Alert(
        "mostly_distinct",
        ALL_KINDS,
        DISTINCT_SHARE,
        0.9,
        "different values per non-null value",
    ),
    Alert("constant", ALL_KINDS, TOP_SHARE, 1.0, "share of the only value"),
)


def evaluate_alerts(df: DataFrame, alerts: Sequence[Alert] = ALERTS) -> DataFrame:
    """Return one row per column and triggered alert, including the metric value."""
    aggs_by_column = {}
    for name, kind in classify_columns(df).items():
        templates = (
            COUNT_AGGREGATES | SHAPE_AGGREGATES
            if kind == "measure"
            else COUNT_AGGREGATES
        )
        aggs_by_column[name] = {
            "kind": text(kind),
            **{key: sql.format(name) for key, sql in templates.items()},
        }
    return (
        aggregate_to_rows(df, COLUMN_NAME_COL, aggs_by_column)
        .join(compute_cardinality_stats(df), COLUMN_NAME_COL, "left")
        .selectExpr(
            COLUMN_NAME_COL,
            f"inline(array({', '.join(alert.check for alert in alerts)}))",
        )
        .where("measure >= threshold")
    )
