"""Compute kernel density estimates per group.

Values are first binned into cells much narrower than the kernel. Each cell then contributes only
to nearby grid points, so the work after the scan does not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.partitioning.lookup import join_lookup
from ledgerline.sources.scratch import materialize

CELLS_PER_BANDWIDTH = 32
# Truncation radius in bandwidths. At this distance the kernel is about 1e-14 of its peak.
KERNEL_RADIUS = 8


def density_curves(
    df: DataFrame, keys: Sequence[str], column: str, num_points: int = 200
) -> DataFrame:
    """Estimate each group's Gaussian kernel ``density`` on a uniform grid from its min to its max.

    The ``bandwidth`` follows Scott's rule. Groups whose values are all equal are omitted.
    """
    df = df.where(f"{column} IS NOT NULL")
    grid_aggs = aliased_exprs(
        value_count="count(*)",
        low=f"min({column})",
        step=f"(max({column}) - min({column})) / {num_points - 1}",
        bandwidth=f"stddev({column}) * pow(count(*), -0.2D)",
    )
    grid_specs = materialize(df.groupBy(*keys).agg(*grid_aggs).where("step > 0"))
    cell_exprs = aliased_exprs(
        cell=f"floor(({column} - low) / bandwidth * {CELLS_PER_BANDWIDTH})"
    )
    first_point = (
        f"greatest(floor((centre - low - {KERNEL_RADIUS} * bandwidth) / step), 0)"
    )
    last_point = f"least(ceil((centre - low + {KERNEL_RADIUS} * bandwidth) / step), {num_points - 1})"
    kernel_expr = "exp(-pow((low + point * step - centre) / bandwidth, 2) / 2)"
    kernel_sums = (
        join_lookup(df, grid_specs, keys, "inner")
        .groupBy(*keys, "low", "step", "bandwidth", *cell_exprs)
        .agg(*aliased_exprs(members="count(*)", centre=f"avg({column})"))
        .selectExpr(
            "*", f"explode(sequence(int({first_point}), int({last_point}))) AS point"
        )
        .groupBy(*keys, "point")
        .agg(*aliased_exprs(height=f"sum(members * {kernel_expr})"))
    )
    grid_points = grid_specs.selectExpr(
        "*", f"explode(sequence(0, {num_points - 1})) AS point"
    )
    return grid_points.join(kernel_sums, [*keys, "point"], "left").selectExpr(
        *keys,
        "point",
        f"low + point * step AS {column}",
        "coalesce(height, 0) / (value_count * bandwidth * sqrt(2 * pi())) AS density",
        "bandwidth",
    )
