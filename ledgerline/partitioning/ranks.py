"""Exact ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import PRECEDING_FRAME, aliased_exprs, over
from ledgerline.partitioning.slices import SLICE_COL, Slices
from ledgerline.settings import get_shuffle_parallelism

# Compare values to six decimal places so that floating-point error does not break ties.
TIE_SCALE = 1_000_000


def rounded_sort_key(value_expr: str) -> str:
    """Build a SQL sort key equivalent to ``value_expr`` rounded to six decimal places."""
    return f"rint({value_expr} * {TIE_SCALE})"


def add_average_ranks(df: DataFrame, slices: Slices, row_id: str) -> DataFrame:
    """Add each row's one-based ``rank`` within its group. Ties get their average rank.

    A very frequent value always falls on a slice boundary. Its rows share a rank derived from the
    slice counts alone, so they are hash-partitioned by ``row_id`` instead of sorted in one task.
    """

    def build_average_rank_expr(partition_cols: list[str]) -> str:
        window = over(partition_cols, slices.order)
        return f"(rank() {window} + count(*) {window}) / 2"

    if not slices.cuts:
        return df.select(
            "*", *aliased_exprs(rank=build_average_rank_expr(slices.partition))
        )
    num_partitions = get_shuffle_parallelism(df.sparkSession)
    sliced_df = slices.assign(df).select(
        "*", *aliased_exprs(on_cut=slices.is_on_cut(df))
    )
    ranked_df = (
        sliced_df.select(
            "*",
            *aliased_exprs(
                task=f"if(on_cut, -1 - pmod(hash({row_id}), {num_partitions}), {SLICE_COL})"
            ),
        )
        .repartitionById(num_partitions, "task")
        .select(
            "*", *aliased_exprs(rank=build_average_rank_expr(["task", *slices.keys]))
        )
    )
    return slices.hand_over(
        ranked_df,
        slices.per_slice(sliced_df, {"size": "count(*)", "tied": "count_if(on_cut)"}),
        carried={
            "below": f"coalesce(sum(size) {slices.across(PRECEDING_FRAME)}, 0)",
            "ties": "tied",
        },
        combined={
            "rank": "coalesce(below + if(on_cut, (ties + 1) / 2, ties + rank), rank)"
        },
        also_where="tied > 0",
    ).select(*df.columns, "rank")
