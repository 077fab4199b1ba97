"""Compute histograms per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerline.functions.binning import bin_edge, bin_number, bin_rules, chosen_bins
from ledgerline.functions.expressions import aliased_exprs
from ledgerline.operators.tables import union_all
from ledgerline.partitioning.lookup import join_statistics
from ledgerline.partitioning.quantiles import exact_percentiles


def measure_spread(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    weight: str = "1",
    **extra_aggs: str,
) -> DataFrame:
    """Compute ``value_count``, ``low``, ``high``, ``iqr`` and any ``extra_aggs`` per group.

    Expects non-null values in ``column``.
    """
    agg_exprs = {
        "value_count": f"coalesce(sum({weight}), 0)",
        "low": f"double(min({column}))",
        "high": f"double(max({column}))",
        **extra_aggs,
    }
    quartiles = exact_percentiles(
        df, keys, column, {"p25": 0.25, "p75": 0.75}, weight=weight
    )
    combined_stats = union_all(
        df.groupBy(*keys).agg(*aliased_exprs(**agg_exprs)), quartiles
    )
    merge_aggs = {name: f"max({name})" for name in agg_exprs}
    return combined_stats.groupBy(*keys).agg(
        *aliased_exprs(**merge_aggs, iqr="max(p75 - p25)")
    )


def compare_bin_rules(spread: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each rule's bin count from a ``measure_spread`` result with ``std_value``."""
    rule_exprs = aliased_exprs(
        **bin_rules("value_count", "high - low", "iqr", "std_value")
    )
    value_range = aliased_exprs(value_range="high - low")
    return spread.select(
        *keys, "value_count", *value_range, "iqr", "std_value", *rule_exprs
    )


def choose_bins(
    df: DataFrame, keys: Sequence[str], column: str, weight: str = "1"
) -> DataFrame:
    """Return each group's ``low`` and ``high`` bounds and a data-driven number of ``bins``."""
    bin_exprs = aliased_exprs(bins=chosen_bins("value_count", "high - low", "iqr"))
    return measure_spread(df, keys, column, weight).select(
        *keys, "low", "high", *bin_exprs
    )


def fixed_bins(
    df: DataFrame, keys: Sequence[str], column: str, num_bins: int
) -> DataFrame:
    """Return each group's ``low`` and ``high`` bounds and a fixed number of ``bins``."""
    agg_exprs = aliased_exprs(
        low=f"double(min({column}))", high=f"double(max({column}))", bins=f"{num_bins}L"
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def count_bins(
    df: DataFrame,
    bin_specs: DataFrame,
    keys: Sequence[str],
    column: str,
    weight: str = "1",
) -> DataFrame:
    """Return the edges and ``value_count`` for each group and non-empty bin of ``bin_specs``."""
    edge_exprs = aliased_exprs(
        bin_low=bin_edge("bin_number"), bin_high=bin_edge("bin_number + 1")
    )
    return (
        join_statistics(df, bin_specs, keys, "inner")
        .groupBy(
            *keys, "low", "high", "bins", *aliased_exprs(bin_number=bin_number(column))
        )
        .agg(*aliased_exprs(value_count=f"sum({weight})"))
        .select(*keys, "bin_number", *edge_exprs, "bins", "value_count")
    )
