"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    double,
    aliased_exprs,
    over,
)
from ledgerline.partitioning.slices import Slices


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fractions: Mapping[str, float],
    *,
    weight: str = "1",
    interpolate: bool = True,
    size: int | None = None,
) -> DataFrame:
    """Compute exact percentiles, with one row per group and one column per named fraction.

    Groups with only nulls are omitted. A percentile is at zero-based position
    ``(n - 1) * fraction`` in the sorted values. Between two values it is interpolated, or takes
    the lower one if ``interpolate`` is false. ``weight`` is each row's frequency weight.

    Spark's built-in ``percentile`` holds a group's values in one task's memory. Here, large groups
    are counted per slice, and only slices containing a target position are shuffled and sorted.
    ``df`` is read several times, so it should be materialized or cheap to recompute.
    """
    values_df = df.where(f"{column} IS NOT NULL").selectExpr(
        *keys, column, f"{weight} AS weight"
    )
    slices = Slices.plan(values_df, keys, [column], size)
    positions = {
        name: f"((total - 1) * {double(fraction)})"
        for name, fraction in fractions.items()
    }
    ranked_df = _select_percentile_slices(
        values_df, slices, positions.values()
    ).selectExpr(
        *keys,
        f"double({column}) AS value",
        f"below + sum(weight) {over(slices.partition, [column], CUMULATIVE_FRAME)} AS through",
        f"coalesce(total, sum(weight) {over(slices.partition, [column], UNBOUNDED_FRAME)}) AS total",
    )

    def build_percentile_expr(position: str) -> str:
        lower = f"min(if(through > floor({position}), value, NULL))"
        upper = f"min(if(through > ceil({position}), value, NULL))"
        return (
            f"{lower} + ({upper} - {lower}) * ({position} % 1)"
            if interpolate
            else lower
        )

    percentile_exprs = {
        name: build_percentile_expr(position) for name, position in positions.items()
    }
    return (
        ranked_df.groupBy(*keys, "total")
        .agg(*aliased_exprs(**percentile_exprs))
        .drop("total")
    )


def _select_percentile_slices(
    values_df: DataFrame, slices: Slices, positions: Collection[str]
) -> DataFrame:
    """Select slices containing a target position, adding the preceding and total group weights.

    Equal values are always in the same slice, so they are pre-aggregated before the shuffle.
    """
    if not slices.cuts:
        return values_df.selectExpr("*", "0L AS below", "bigint(NULL) AS total")
    sliced_df = slices.assign(values_df)
    with_offsets_df = slices.hand_over(
        sliced_df,
        slices.per_slice(sliced_df, {"weight": "sum(weight)"}),
        carried={
            "earlier": f"sum(weight) {slices.across(PRECEDING_FRAME)}",
            "so_far": f"sum(weight) {slices.across(CUMULATIVE_FRAME)}",
            "overall": f"sum(weight) {slices.across(UNBOUNDED_FRAME)}",
        },
        combined={
            "below": "coalesce(earlier, 0)",
            "reach": "so_far",
            "total": "overall",
        },
    )
    slice_conditions = [
        f"(below <= ceil({position}) AND reach > floor({position}))"
        for position in positions
    ]
    return (
        with_offsets_df.where(" OR ".join(["total IS NULL", *slice_conditions]))
        .groupBy(*slices.partition, "below", "total", *slices.order)
        .agg(*aliased_exprs(weight="sum(weight)"))
    )
