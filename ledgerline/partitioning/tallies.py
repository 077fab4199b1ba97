"""Running totals that reset at marker rows, for groups of any size.

Large groups are split at marker rows where possible, because a slice that starts with a marker
does not depend on the previous slice. Only a very long run without markers forces an unaligned
boundary, and only the slices adjacent to such boundaries are reread to propagate their totals.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    aliased_exprs,
)
from ledgerline.partitioning.slices import (
    SLICE_COL,
    GroupSample,
    Slices,
    sample_large_groups,
)

# To avoid an unaligned boundary, a slice may grow to this multiple of its target size.
MAX_SLICE_FACTOR = 3


@dataclass(frozen=True)
class RunningTotal:
    """A running total that equals ``start`` at a marker row and increases by ``step`` per row.

    It accumulates from the nearest preceding marker, and is null if there is none. With
    ``backwards``, it is derived from the group's first marker and is only valid for earlier rows.
    """

    start: str
    step: str
    backwards: bool = False


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    is_marker: str,
    totals: Mapping[str, RunningTotal],
    *,
    size: int,
    at_marks: bool = False,
) -> DataFrame:
    """Deduplicate ``df`` and add a column for each running total.

    ``df`` should be materialized and have roughly ``size`` rows. Rows with the same key and order
    values must be exact duplicates. Totals on the marker rows themselves are only valid with
    ``at_marks``, which treats every boundary as unaligned.
    """
    slices, unaligned_indices = _plan_slices(
        df, keys, order_cols, "false" if at_marks else is_marker, size
    )
    if len(set(slices.cuts)) < len(slices.cuts):
        # Duplicates of a single row fill an entire slice, so deduplicate map-side first.
        df = df.distinct()
    sliced_df = slices.assign(df)

    # Each total is the running sum of its steps plus a base: the start minus that sum at the marker.
    base_exprs = {
        name: f"if({is_marker}, {t.start} - {name}_sum, NULL)"
        for name, t in totals.items()
    }
    window_exprs = {}
    for name, total in totals.items():
        window_fn, frame = (
            ("first", UNBOUNDED_FRAME) if total.backwards else ("last", PRECEDING_FRAME)
        )
        window_exprs[name] = (
            f"{name}_sum + {window_fn}({base_exprs[name]}, true) {slices.within(frame)}"
        )
    result_df = _with_running_sums(sliced_df, slices, totals).select(
        "*", *aliased_exprs(**window_exprs)
    )
    if unaligned_indices:
        adjacent_df = _with_running_sums(
            _get_adjacent_slice_rows(unaligned_indices, sliced_df, slices),
            slices,
            totals,
        )
        result_df = _propagate_offsets(
            result_df, adjacent_df, slices, totals, base_exprs
        )
    return result_df.selectExpr(*df.columns, *totals)


def _plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    is_marker: str,
    size: int,
) -> tuple[Slices, list[int]]:
    """Return the slices and the indices of their unaligned boundaries."""
    boundaries, unaligned_indices = [], []
    candidates_df = df.selectExpr(*keys, *order_cols, f"{is_marker} AS marked")
    for sample in sample_large_groups(candidates_df, keys, size):
        for boundary, is_unaligned in _choose_boundaries(sample):
            if is_unaligned:
                unaligned_indices.append(len(boundaries))
            boundaries.append(boundary)
    return Slices(keys, order_cols, boundaries), unaligned_indices


def _choose_boundaries(sample: GroupSample) -> Iterator[tuple[tuple, bool]]:
    """Yield ``(boundary, is_unaligned)`` for each split of a group, preferring marker rows."""
    sort_keys = [row[:-1] for row in sample.rows]
    markers = sorted({row[:-1] for row in sample.rows if row[-1]})
    # Splitting at the first marker would leave the preceding rows in a slice with no marker.
    eligible_markers = set(markers[1:])
    last_split_index, stride = 0, sample.places.step
    for index in sample.places:
        marker = next(
            (
                key
                for key in sort_keys[index : index + stride]
                if key in eligible_markers
            ),
            None,
        )
        if marker or index - last_split_index >= MAX_SLICE_FACTOR * stride:
            yield marker or sort_keys[index], marker is None
            last_split_index = index


def _with_running_sums(
    sliced_df: DataFrame, slices: Slices, totals: Mapping[str, RunningTotal]
) -> DataFrame:
    """Deduplicate rows and add running sums within each slice.

    Duplicates are adjacent after sorting, so dropping them needs no extra shuffle.
    """
    is_duplicate = " AND ".join(
        f"{name} <=> lag({name}) {slices.within()}" for name in slices.order
    )
    sum_exprs = {
        f"{name}_sum": f"sum({t.step}) {slices.within(CUMULATIVE_FRAME)}"
        for name, t in totals.items()
    }
    flagged_df = slices.distribute(sliced_df).selectExpr(
        "*", f"{is_duplicate} AS is_copy"
    )
    return flagged_df.where("NOT is_copy").select("*", *aliased_exprs(**sum_exprs))


def _get_adjacent_slice_rows(
    unaligned_indices: Sequence[int], sliced_df: DataFrame, slices: Slices
) -> DataFrame:
    """Return the rows of the slices on either side of each unaligned boundary."""
    slice_numbers = sorted(
        {index + side for index in unaligned_indices for side in (0, 1)}
    )
    return slices.cut_groups(sliced_df).where(
        f"{SLICE_COL} IN ({', '.join(map(str, slice_numbers))})"
    )


def _propagate_offsets(
    result_df: DataFrame,
    adjacent_df: DataFrame,
    slices: Slices,
    totals: Mapping[str, RunningTotal],
    base_exprs: Mapping[str, str],
) -> DataFrame:
    """Fill in totals for rows whose marker is in another slice, using that slice's base.

    Running sums restart at 0 in every slice, so the base is adjusted by the difference between
    the two slices' offsets. A slice's offset is the sum over all preceding slices.
    """
    sort_key = (
        slices.order[0]
        if len(slices.order) == 1
        else f"struct({', '.join(slices.order)})"
    )
    aggregates = {}
    offsets = {}
    carried = {}
    combined = {}
    for name, total in totals.items():
        agg_fn, window_fn, frame = (
            ("min_by", "first", UNBOUNDED_FRAME)
            if total.backwards
            else ("max_by", "last", PRECEDING_FRAME)
        )
        aggregates[name] = (
            f"{agg_fn}({base_exprs[name]}, nvl2({base_exprs[name]}, {sort_key}, NULL))"
        )
        aggregates[f"{name}_sum"] = f"sum({total.step})"
        offsets[f"{name}_offset"] = (
            f"coalesce(sum({name}_sum) {slices.across(PRECEDING_FRAME)}, 0)"
        )
        carried[f"{name}_base"] = (
            f"{name}_offset + {window_fn}({name} - {name}_offset, true) {slices.across(frame)}"
        )
        combined[name] = f"coalesce({name}, {name}_sum + {name}_base)"
    per_slice_df = slices.per_slice(adjacent_df, aggregates).select(
        "*", *aliased_exprs(**offsets)
    )
    return slices.hand_over(result_df, per_slice_df, carried, combined)
