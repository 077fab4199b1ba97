"""Window functions over ordered groups that are too large for a single task.

A window sends each group to one task. To handle skew, large groups are range-partitioned into
contiguous slices and the window runs within each slice. Cross-slice state, such as a running
total, is joined in from a small table with one row per slice. Small groups are not split.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ledgerline.functions.expressions import (
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    constant_array,
    aliased_exprs,
    over,
)
from ledgerline.settings import MAX_GROUP_ROWS, get_shuffle_parallelism

SLICE_COL = "slice_number"
DESTINATION_COL = "destination"
SLICES_PER_TASK = 16
# Caps the boundary count, the sample size and every per-slice table, regardless of input size.
MAX_SLICES = 16_384
# Minimum slice size, as a fraction of the row limit for an unsplit group.
MIN_SLICE_FRACTION = 1 / 8
SAMPLES_PER_SLICE = 64
SAMPLE_SEED = 17
# The binary search for a slice wraps its result in a generator every few levels. This starts a new
# codegen method, small enough for the JIT. It also stops the optimizer from inlining the slice
# number through all levels, which would grow the expression exponentially.
LEVELS_PER_GENERATOR = 4


@dataclass(frozen=True)
class GroupSample:
    """A sorted sample of one large group, with evenly spaced split indices in ``places``."""

    rows: list[tuple]
    places: range


def sample_large_groups(
    df: DataFrame, keys: Sequence[str], row_count: int, min_stride: int = 1
) -> Iterator[GroupSample]:
    """Detect large groups from a bounded sample, similar to a range partitioner.

    ``df`` must contain the key columns followed by the sort columns, and ``row_count`` may be
    approximate. Split indices are at least ``min_stride`` sampled rows apart.
    """
    spark = df.sparkSession
    max_group_rows = MAX_GROUP_ROWS.get(spark)
    if row_count <= max_group_rows:
        return
    num_slices = min(MAX_SLICES, SLICES_PER_TASK * get_shuffle_parallelism(spark))
    rows_per_slice = math.ceil(
        max(row_count / num_slices, max_group_rows * MIN_SLICE_FRACTION, min_stride)
    )
    samples_per_slice = min(rows_per_slice, max(SAMPLES_PER_SLICE, min_stride))
    fraction = samples_per_slice / rows_per_slice
    columns = df.sample(fraction, SAMPLE_SEED).dropna().toArrow().to_pydict().values()
    for _, group_rows in groupby(sorted(zip(*columns)), lambda row: row[: len(keys)]):
        sample = list(group_rows)
        if (
            len(sample) > max_group_rows * fraction
            and len(sample) >= 2 * samples_per_slice
        ):
            stride = math.ceil(len(sample) / (len(sample) // samples_per_slice))
            yield GroupSample(sample, range(stride, len(sample), stride))


@dataclass(frozen=True)
class Slices:
    """A range partitioning on the ``order`` columns of groups with equal, non-null ``keys``.

    ``cuts`` holds the slice start boundaries in ascending order, as tuples of key and order values.
    Boundaries only affect load balancing, never the results. Without them, each calculation falls
    back to a single regular window.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        row_count: int | None = None,
        largest_group_size: int | None = None,
    ) -> Slices:
        """Choose slice boundaries for ``df``, which should be materialized or cheap to recompute.

        Pass estimates of ``row_count`` and ``largest_group_size`` to avoid a count and a sample.
        """
        if largest_group_size is not None and largest_group_size <= MAX_GROUP_ROWS.get(
            df.sparkSession
        ):
            return cls(keys, order_cols)
        row_count = df.count() if row_count is None else row_count
        samples = sample_large_groups(df.select(*keys, *order_cols), keys, row_count)
        return cls(
            keys,
            order_cols,
            [sample.rows[index] for sample in samples for index in sample.places],
        )

    @property
    def partition(self) -> list[str]:
        """The columns that identify a slice."""
        return [SLICE_COL, *self.keys] if self.cuts else list(self.keys)

    def within(self, frame: str = "") -> str:
        """Return the SQL window clause over one slice's rows, for use after ``distribute``."""
        return over(
            [DESTINATION_COL, *self.keys] if self.cuts else self.keys, self.order, frame
        )

    def across(self, frame: str) -> str:
        """Return the SQL window clause over a group's slices, given one row per slice."""
        return over(self.keys, [SLICE_COL], frame)

    def assign(self, df: DataFrame, output_col: str = SLICE_COL) -> DataFrame:
        """Add each row's slice number: the count of boundaries at or before it.

        The methods below rely on this column. It is computed by a binary search with one
        projection per level, so it stays in generated code.
        """
        if not self.cuts:
            return df
        sliced_df = df.selectExpr("*", f"0 AS {output_col}")
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = self.cuts[2**level - 1 :: 2 ** (level + 1)]
            *leading, (column, value) = self._cut_at(df, pivots, output_col)
            at_or_after_pivot = f"{value} <= {column}"
            for column, value in reversed(leading):
                at_or_after_pivot = f"{value} < {column} OR ({value} = {column} AND ({at_or_after_pivot}))"
            slice_expr = f"2 * {output_col} + if({at_or_after_pivot}, 1, 0)"
            if level % LEVELS_PER_GENERATOR == 0:
                slice_expr = f"explode(array({slice_expr}))"
            sliced_df = sliced_df.withColumn(output_col, F.expr(slice_expr))
        return sliced_df

    def distribute(self, df: DataFrame) -> DataFrame:
        """Repartition each group's slices round-robin, starting from a hash of its keys."""
        if not self.cuts:
            return df
        hash_offset = (
            f"shiftrightunsigned(hash({', '.join(self.keys)}), 2)" if self.keys else "0"
        )
        partition_id = F.expr(f"{hash_offset} + {SLICE_COL}")
        shuffled_df = df.repartitionById(
            get_shuffle_parallelism(df.sparkSession), partition_id
        )
        return shuffled_df.withColumn(DESTINATION_COL, partition_id)

    def is_on_cut(self, df: DataFrame) -> str:
        """Return a SQL predicate for rows exactly on a boundary, e.g. all rows of a hot sort key."""
        boundary = self._cut_at(df, self.cuts, f"{SLICE_COL} - 1")
        return " AND ".join(f"{column} <=> {value}" for column, value in boundary)

    def cut_groups(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose keys all occur in the boundaries, allowing predicate pushdown."""
        for key, values in zip(self.keys, zip(*self.cuts)):
            df = df.where(col(key).isin(sorted(set(values))))
        return df

    def per_slice(self, df: DataFrame, aggregates: Mapping[str, str]) -> DataFrame:
        """Aggregate each slice of the split groups."""
        return (
            self.cut_groups(df)
            .groupBy(*self.partition)
            .agg(*aliased_exprs(**aggregates))
        )

    def hand_over(
        self,
        df: DataFrame,
        per_slice_df: DataFrame,
        carried: Mapping[str, str],
        combined: Mapping[str, str],
        also_where: str = "false",
    ) -> DataFrame:
        """Evaluate ``carried`` across slices, join it to ``df`` and compute the ``combined`` columns.

        Single-slice groups get nulls for ``carried`` unless ``also_where`` matches. That predicate
        must only match slices starting at a boundary, capping the broadcast at two rows per boundary.
        """
        needs_carry = f"count(*) {self.across(UNBOUNDED_FRAME)} > 1 OR {also_where}"
        carry_df = per_slice_df.select(
            *self.partition, *aliased_exprs(**carried, needed=needs_carry)
        ).where("needed")
        joined_df = df.join(broadcast(carry_df.drop("needed")), self.partition, "left")
        columns = {name: F.expr(sql) for name, sql in combined.items()}
        return joined_df.withColumns(columns).drop(*carried)

    def running_totals(self, df: DataFrame, **exprs: str) -> DataFrame:
        """Add a running sum ``<name>`` and group sum ``<name>_total`` per non-null expression."""
        window_exprs, carried, combined = {}, {}, {}
        for name, expr in exprs.items():
            window_exprs[name] = f"sum({expr}) {self.within(CUMULATIVE_FRAME)}"
            window_exprs[f"{name}_total"] = (
                f"sum({expr}) {self.within(UNBOUNDED_FRAME)}"
            )
            carried[f"{name}_before"] = f"sum({name}) {self.across(PRECEDING_FRAME)}"
            carried[f"{name}_overall"] = f"sum({name}) {self.across(UNBOUNDED_FRAME)}"
            combined[name] = f"{name} + coalesce({name}_before, 0)"
            combined[f"{name}_total"] = f"coalesce({name}_overall, {name}_total)"
        result_df = self.distribute(df).select("*", *aliased_exprs(**window_exprs))
        if not self.cuts:
            return result_df
        slice_sums_df = self.per_slice(
            df, {name: f"sum({expr})" for name, expr in exprs.items()}
        )
        return self.hand_over(result_df, slice_sums_df, carried, combined)

    def _cut_at(
        self, df: DataFrame, boundaries: Sequence[tuple], index: str
    ) -> list[tuple[str, str]]:
        """Pair each key and order column with SQL for its boundary value at ``index``, or null."""
        dtypes = dict(df.dtypes)
        return [
            (column, f"get({constant_array(values, dtypes[column])}, {index})")
            for column, values in zip([*self.keys, *self.order], zip(*boundaries))
        ]
