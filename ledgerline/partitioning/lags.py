"""Lagged values within groups of any size.

Large groups are range-partitioned into overlapping slices. Slice boundaries are sampled rows, so
moving a boundary back by N sampled rows guarantees an overlap of at least N input rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.partitioning.slices import SLICE_COL, Slices, sample_large_groups

# Minimum ratio of a slice's length to its overlap with the previous slice.
SLICE_TO_OVERLAP_RATIO = 8


def add_lags(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lags: Mapping[str, tuple[str, int]],
    estimated_rows: int = 0,
) -> DataFrame:
    """Add a lag column for each ``(column, offset)`` in ``lags``, computed within each group.

    Also adds ``place``, which increases monotonically within each group. Rows must be unique on
    ``keys`` plus ``order_by``. If a group may be large, pass the approximate row count of ``df``
    as ``estimated_rows``; ``df`` should then be materialized.
    """
    max_offset = max(offset for _, offset in lags.values())
    sort_keys_df = df.select(*keys, *order_by)
    groups = list(
        sample_large_groups(
            sort_keys_df, keys, estimated_rows, SLICE_TO_OVERLAP_RATIO * max_offset
        )
    )
    slices, overlap_slices = (
        Slices(
            keys,
            order_by,
            [group.rows[idx - shift] for group in groups for idx in group.places],
        )
        for shift in (0, max_offset)
    )
    lag_exprs = {
        name: f"lag({column}, {offset}) {slices.within()}"
        for name, (column, offset) in lags.items()
    }
    row_number_expr = f"bigint(row_number() {slices.within()})"
    if not slices.cuts:
        return df.select("*", *aliased_exprs(**lag_exprs, place=row_number_expr))
    slice_ids_expr = "if(home = borrower, array(home), array(home, borrower))"
    assigned_df = overlap_slices.assign(slices.assign(df, "home"), "borrower")
    return (
        slices.distribute(
            assigned_df.selectExpr("*", f"explode({slice_ids_expr}) AS {SLICE_COL}")
        )
        .select(
            "*",
            *aliased_exprs(
                **lag_exprs, place=f"shiftleft(bigint(home), 32) + {row_number_expr}"
            ),
        )
        .where(f"{SLICE_COL} = home")
        .select(*df.columns, *lags, "place")
    )
