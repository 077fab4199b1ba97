"""Exact and histogram-based approximate Spearman correlation for many feature pairs.

Values are compared at six decimal places, and ties receive their average rank.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerline.functions.arrays import (
    cell_matrix,
    dense_matrix,
    register_module_by_value,
)
from ledgerline.functions.expressions import aliased_exprs
from ledgerline.functions.student import two_sided_p
from ledgerline.partitioning.ranks import TIE_SCALE, rounded_sort_key, add_average_ranks
from ledgerline.partitioning.slices import Slices
from ledgerline.partitioning.sums import sum_over_partitions
from ledgerline.selection.pairs import (
    PAIR_COLUMNS,
    PAIR_DDL,
    Pair,
    PairedSeries,
    group_cells_by_customer,
)
from ledgerline.selection.pearson import correlate
from ledgerline.sources.local import create_local_dataframe
from ledgerline.sources.schemas import ID

register_module_by_value(__name__)

ROUNDING_TOLERANCE = "1e-12D"


def spearman(table: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return ``customers`` and ``rho`` for each pair. ``rho`` is null if a feature is constant."""
    paired = PairedSeries.of(table, pairs)
    if not paired.customers:
        null_results = [(*pair, 0, None) for pair in pairs]
        return create_local_dataframe(
            table.sparkSession,
            null_results,
            f"{PAIR_DDL}, customers bigint, rho double",
        )
    cells_df = paired.cells().withColumn("value", expr(rounded_sort_key("value")))
    slices = Slices.plan(
        cells_df, ["series"], ["value"], paired.cell_count, paired.customers
    )
    ranks_df = group_cells_by_customer(add_average_ranks(cells_df, slices, ID), "rank")
    to_rank_matrix = partial(cell_matrix, field="rank", width=len(paired.series))
    return correlate(ranks_df, to_rank_matrix, paired.slots).selectExpr(
        *PAIR_COLUMNS, "customers", "r AS rho"
    )


def approximate_spearman(table: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Approximate ``spearman`` to within 0.01 using only scans, without shuffling customer rows.

    Sampled values split each series into bins: one per sampled value and one per interval around
    them. Every customer is counted in a bin and assigned its average rank. This is exact for
    frequent values, and the bin counts bound the rank error for the rest, so ``at_least`` and
    ``at_most`` bound the true absolute correlation regardless of the sample.
    """
    paired = PairedSeries.of(table, pairs)
    bin_edges = [
        np.unique(np.rint(values * TIE_SCALE)) for values in paired.sampled_values()
    ]
    histograms = _count_per_cell(paired, bin_edges)
    ranks = np.concatenate(
        [*(np.cumsum(counts) - counts / 2 for counts in histograms), [np.nan]]
    )
    correlations_df = correlate(
        paired.arrays(),
        lambda batch: ranks[_assign_cells(batch, bin_edges)],
        paired.slots,
    )

    # For m values between two bin edges, the sum of squared rank errors is at most (m^3 - m) / 12.
    rank_errors = [
        np.sqrt(np.sum(c[::2] ** 3 - c[::2]) / 12 / max(c.sum(), 1)) for c in histograms
    ]
    pair_errors = [
        (*pair, rank_errors[x], rank_errors[y]) for pair, (x, y) in paired.slots.items()
    ]
    errors_df = create_local_dataframe(
        table.sparkSession, pair_errors, f"{PAIR_DDL}, error_x double, error_y double"
    )
    # Perturbing a vector rotates it by an angle of at most asin(error / length).
    angle_exprs = [
        f"asin(least(try_divide(error_{axis}, std_{axis}), 1))" for axis in "xy"
    ]
    margin = f"({' + '.join(angle_exprs)} + {ROUNDING_TOLERANCE})"
    estimate_columns = aliased_exprs(
        rho="r", at_least=f"abs(r) - {margin}", at_most=f"abs(r) + {margin}"
    )
    joined_df = errors_df.join(correlations_df, PAIR_COLUMNS, "left").fillna(
        0, ["customers"]
    )
    return joined_df.select(*PAIR_COLUMNS, "customers", *estimate_columns)


def with_p_value(correlations_df: DataFrame) -> DataFrame:
    """Add the two-sided ``p_value`` of each ``rho``, from Student's t distribution."""
    t_statistic = (
        "rho * sqrt(greatest(customers - 2, 0) / greatest(1 - rho * rho, 1e-200D))"
    )
    clamped_df = correlations_df.withColumn(
        "rho", expr("if(abs(rho) > 1 - 1e-14D, sign(rho), rho)")
    )
    statistic_df = clamped_df.select("*", *aliased_exprs(statistic=t_statistic))
    return statistic_df.select(
        *correlations_df.columns,
        *aliased_exprs(p_value=two_sided_p("statistic", "(customers - 2)")),
    )


def _count_per_cell(
    paired: PairedSeries, bin_edges: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the exact customer count per bin for each series."""
    offsets = np.cumsum([0, *(2 * len(edges) + 1 for edges in bin_edges)])
    num_bins = offsets[-1] + 1

    def compute_histogram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            np.bincount(_assign_cells(batch, bin_edges).ravel("K"), minlength=num_bins)
            for batch in batches
        )

    return np.split(
        sum_over_partitions(paired.arrays(), compute_histogram, num_bins), offsets[1:]
    )[:-1]


def _assign_cells(batch: pa.RecordBatch, bin_edges: list[np.ndarray]) -> np.ndarray:
    """Return each value's bin index, numbered across all series. Nulls go in one extra bin."""
    columns = np.rint(dense_matrix(batch).T * TIE_SCALE, order="C")
    bin_indices = np.empty(columns.shape, np.int64)
    offset = 0
    for series_bins, values, edges in zip(bin_indices, columns, bin_edges, strict=True):
        positions = edges.searchsorted(values)
        series_bins[:] = (
            offset + 2 * positions + (np.append(edges, np.nan)[positions] == values)
        )
        offset += 2 * len(edges) + 1
    bin_indices[np.isnan(columns)] = offset
    return bin_indices.T
