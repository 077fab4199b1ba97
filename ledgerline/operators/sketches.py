"""Approximate column profiling in a single scan, shuffling only fixed-size sketches.

Per-task sketches are merged in two stages so that no single task has to read them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import double, aliased_exprs
from ledgerline.operators.profile import (
    COLUMN_NAME_COL,
    PERCENTILES,
    get_measure_columns,
)
from ledgerline.operators.tables import aggregate_to_rows

MERGE_GROUPS = 256
# 2 ** 15 registers give distinct counts a standard error of 0.6%.
HLL_PRECISION_BITS = 15
# Keeps the normalized rank error of a percentile near 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
# Counters per 1 / min_support. Keeps the count error below a tenth of the requested frequency.
COUNTERS_PER_SHARE = 32


def approx_profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: exact row and null counts, estimated distinct count and percentiles."""
    sketch_exprs = {"row_count": "count(*)"}
    aggs_by_column = {}
    for name in df.columns:
        hash_expr = f"if({name} IS NULL, NULL, xxhash64({name}))"
        sketch_exprs[f"{name}_count"] = f"count({name})"
        sketch_exprs[f"{name}_distinct"] = (
            f"hll_sketch_agg({hash_expr}, {HLL_PRECISION_BITS})"
        )
        aggs_by_column[name] = {
            "row_count": "coalesce(sum(row_count), 0)",
            "null_count": f"coalesce(sum(row_count - {name}_count), 0)",
            "distinct_count": f"hll_sketch_estimate(hll_union_agg({name}_distinct, true))",
        }
    for name in get_measure_columns(df):
        sketch_exprs[f"{name}_ranks"] = (
            f"kll_sketch_agg_double(double({name}), {QUANTILE_SKETCH_SIZE})"
        )
        merged_sketch = f"kll_merge_agg_double({name}_ranks, {QUANTILE_SKETCH_SIZE})"
        for percentile, fraction in PERCENTILES.items():
            quantile_expr = (
                f"kll_sketch_get_quantile_double({merged_sketch}, {double(fraction)})"
            )
            aggs_by_column[name][
                percentile
            ] = f"if(sum({name}_count) > 0, {quantile_expr}, NULL)"
    return aggregate_to_rows(
        _build_partial_sketches(df, sketch_exprs), COLUMN_NAME_COL, aggs_by_column
    )


def find_frequent_items(
    df: DataFrame, column: str, min_support: float = 1 / 500
) -> DataFrame:
    """Return the items that make up at least ``min_support`` of a column's non-null values.

    Each comes with an approximate count. Items with at least half that support may also be
    returned; rarer ones never are.
    """
    num_counters = int(COUNTERS_PER_SHARE / min_support)
    sketch_exprs = {
        "value_count": "count(*)",
        # Adding 0 normalizes -0.0 to 0.0.
        "sketch": f"approx_top_k_accumulate({column} + 0, {num_counters})",
    }
    partial_df = _build_partial_sketches(
        df.where(f"{column} IS NOT NULL"), sketch_exprs
    )
    # Spark cannot combine zero sketches. Grouping by a constant yields no rows for empty input.
    merged_df = partial_df.groupBy(*aliased_exprs(everything="true")).agg(
        *aliased_exprs(
            value_count="sum(value_count)",
            sketch=f"approx_top_k_combine(sketch, {num_counters})",
        )
    )
    return (
        merged_df.selectExpr(
            "value_count",
            f"inline(approx_top_k_estimate(sketch, {int(2 / min_support)}))",
        )
        .where(f"count >= {double(0.75 * min_support)} * value_count")
        .selectExpr(f"item AS {column}", "count AS approx_count")
    )


def _build_partial_sketches(df: DataFrame, sketch_exprs: dict[str, str]) -> DataFrame:
    bucketed_df = df.selectExpr(
        "*", f"spark_partition_id() % {MERGE_GROUPS} AS merge_group"
    )
    return bucketed_df.groupBy("merge_group").agg(*aliased_exprs(**sketch_exprs))
