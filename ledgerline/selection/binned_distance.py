"""Approximate distance correlation from joint histograms, without shuffling customer rows.

Each value is replaced by its bin mean, and distance correlation is computed exactly on the binned
values. The within-bin variance bounds the approximation error, so every estimate comes with
guaranteed lower and upper bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.functions.arrays import dense_matrix, register_module_by_value
from ledgerline.partitioning.sums import sum_over_partitions
from ledgerline.selection.pairs import PAIR_COLUMNS, PAIR_DDL, Pair, PairedSeries
from ledgerline.session import run_concurrently
from ledgerline.settings import get_shuffle_parallelism

register_module_by_value(__name__)

# A series' mean, scale and bin edges. The edges apply to the asinh of the scaled values.
BinLayout = tuple[float, float, np.ndarray]

# Uniform steps in asinh space give narrow bins near the mean and wider ones in the tails. Quantile
# edges add resolution in dense regions. Bin indices fit in one byte.
BIN_STEP = 0.1
QUANTILE_BINS = 32
NUM_BINS = 256
MISSING_BIN = NUM_BINS - 1
# A task flushes its buffered bin indices into histograms once it holds more than this many.
MAX_BUFFERED_CELLS = 64_000_000

HISTOGRAM_DDL = f"{PAIR_DDL}, cells binary, counts binary"
ESTIMATE_COLUMNS = ["distance_correlation", "at_least", "at_most"]
ESTIMATE_DDL = ", ".join(
    [PAIR_DDL, "customers bigint", *(f"{name} double" for name in ESTIMATE_COLUMNS)]
)


def approximate_distance_correlation(
    table: DataFrame, pairs: Sequence[Pair]
) -> DataFrame:
    """Return each pair's ``customers`` count, estimate, and bounds ``at_least`` and ``at_most``."""
    paired = PairedSeries.of(table, pairs)
    layouts = _choose_bins(paired)
    pair_indices = paired.slots

    def compute_bin_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            _assign_bins(dense_matrix(batch), layouts)[1] for batch in batches
        ).ravel()

    bin_sums = sum_over_partitions(
        paired.arrays(), compute_bin_sums, len(layouts) * 2 * NUM_BINS
    ).reshape(-1, 2, NUM_BINS)

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered_bins = []
        for batch in batches if pair_indices else ():
            buffered_bins.append(_assign_bins(dense_matrix(batch), layouts)[0])
            if sum(chunk.size for chunk in buffered_bins) > MAX_BUFFERED_CELLS:
                yield from _build_joint_histograms(
                    np.hstack(buffered_bins), pair_indices
                )
                buffered_bins = []
        if buffered_bins:
            yield from _build_joint_histograms(np.hstack(buffered_bins), pair_indices)

    def estimate_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        estimates = []
        for pair, partial_histograms in groupby(rows, lambda row: row[:2]):
            joint_counts = np.zeros(NUM_BINS * NUM_BINS)
            for *_, cells, counts in partial_histograms:
                joint_counts[np.frombuffer(cells, np.uint16)] += np.frombuffer(
                    counts, np.uint32
                )
            joint_counts = joint_counts.reshape(NUM_BINS, NUM_BINS)[
                :MISSING_BIN, :MISSING_BIN
            ]
            estimates.append(
                (
                    *pair,
                    int(joint_counts.sum()),
                    *_estimate_with_bounds(
                        joint_counts, *bin_sums[[*pair_indices[pair]]]
                    ),
                )
            )
        if estimates:
            yield pa.record_batch(
                [*map(list, zip(*estimates))],
                [*PAIR_COLUMNS, "customers", *ESTIMATE_COLUMNS],
            )

    return (
        paired.arrays()
        .mapInArrow(build_partial_histograms, HISTOGRAM_DDL)
        .repartition(get_shuffle_parallelism(table.sparkSession), *PAIR_COLUMNS)
        .sortWithinPartitions(*PAIR_COLUMNS)
        .mapInArrow(estimate_correlations, ESTIMATE_DDL)
    )


def _choose_bins(paired: PairedSeries) -> list[BinLayout]:
    """Compute each series' bin layout. The result is independent of the table's partitioning."""
    stats, samples = run_concurrently(
        paired.table.sparkSession,
        lambda: paired.statistics(
            "array(avg(value), var_pop(value), min(value), max(value))", 4
        ),
        paired.sampled_values,
    )
    layouts = []
    for (mean, variance, low, high), sample in zip(
        stats.tolist(), samples, strict=True
    ):
        # Distance correlation works at the scale of the mean absolute deviation; this is somewhat smaller.
        scale = (
            variance / max(high - mean, mean - low) if variance and low < high else 1.0
        )
        start, end = np.arcsinh((np.array([low, high]) - mean) / scale)
        num_steps = min(
            math.ceil((end - start) / BIN_STEP), MISSING_BIN - QUANTILE_BINS
        )
        uniform_edges = np.linspace(start, end, num_steps + 1)[1:-1]
        quantiles = sample[:: -(-len(sample) // QUANTILE_BINS) or 1][1:]
        layouts.append(
            (
                mean,
                scale,
                np.union1d(uniform_edges, np.arcsinh((quantiles - mean) / scale)),
            )
        )
    return layouts


def _assign_bins(
    matrix: np.ndarray, layouts: list[BinLayout]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' bin indices, and the per-bin sums of the scaled values and their squares."""
    bin_indices = np.full(matrix.T.shape, MISSING_BIN, dtype=np.uint8)
    bin_sums = np.zeros((len(layouts), 2, NUM_BINS))
    for series_index, (column, (mean, scale, edges)) in enumerate(
        zip(matrix.T, layouts)
    ):
        is_present = ~np.isnan(column)
        scaled = (column[is_present] - mean) / scale
        bin_indices[series_index, is_present] = series_bins = edges.searchsorted(
            np.arcsinh(scaled)
        )
        bin_sums[series_index] = [
            np.bincount(series_bins, weights, NUM_BINS)
            for weights in (scaled, scaled**2)
        ]
    return bin_indices, bin_sums


def _build_joint_histograms(
    bin_indices: np.ndarray, pair_indices: Mapping[Pair, tuple[int, int]]
) -> Iterator[pa.RecordBatch]:
    """Yield each pair's sparse joint histogram as non-empty cell indices and their counts."""
    for x, pairs in groupby(pair_indices, lambda pair: pair_indices[pair][0]):
        x_offsets = bin_indices[x].astype(np.intp) * NUM_BINS
        rows = []
        for pair in pairs:
            counts = np.bincount(x_offsets + bin_indices[pair_indices[pair][1]])
            nonzero_cells = np.flatnonzero(counts > 0).astype(np.uint16)
            rows.append(
                (
                    *pair,
                    nonzero_cells.tobytes(),
                    counts[nonzero_cells].astype(np.uint32).tobytes(),
                )
            )
        yield pa.record_batch(
            [*map(list, zip(*rows))], [*PAIR_COLUMNS, "cells", "counts"]
        )


def _estimate_with_bounds(
    joint_counts: np.ndarray, x_sums: np.ndarray, y_sums: np.ndarray
) -> list[float]:
    """Compute the ``ESTIMATE_COLUMNS`` values for one pair.

    Squared distance correlation is the cosine of the angle between two centred distance matrices.
    Binning rotates each matrix by a bounded angle, and the triangle inequality gives the bounds.
    """
    rows = np.flatnonzero(joint_counts.any(axis=1))
    columns = np.flatnonzero(joint_counts.any(axis=0))
    if min(len(rows), len(columns)) < 2:
        # A feature's min and max are many bins apart unless it is constant.
        return [0.0, 0.0, 0.0]
    joint_counts = joint_counts[np.ix_(rows, columns)]
    x_distances, x_angle_bound = _compute_normalised_distances(
        joint_counts.sum(axis=1), *x_sums[:, rows]
    )
    y_distances, y_angle_bound = _compute_normalised_distances(
        joint_counts.sum(axis=0), *y_sums[:, columns]
    )
    cosine = (
        np.sum((x_distances @ joint_counts) * (joint_counts @ y_distances))
        / joint_counts.sum() ** 2
    )
    angles = np.arccos(np.clip(cosine, 0, 1)) + np.array([0, 1, -1]) * (
        x_angle_bound + y_angle_bound
    )
    return np.sqrt(np.cos(np.clip(angles, 0, np.pi / 2))).tolist()


def _compute_normalised_distances(
    counts: np.ndarray, sums: np.ndarray, sum_squares: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the unit-norm centred distance matrix of the bin means, and its angular error bound.

    Binning changes a distance by the difference of two binning errors. Centring removes the part
    of an error that shifts all of a customer's distances equally, which in the far tails is nearly
    all of it. ``residual_factor`` bounds the fraction of a bin's variance that remains.
    """
    weights = counts / counts.sum()
    means = sums / counts
    distances = np.abs(means[:, None] - means)
    mean_distances = distances @ weights
    centred = (
        distances - mean_distances[:, None] - mean_distances + weights @ mean_distances
    )
    norm = np.sqrt(weights @ np.square(centred) @ weights) or 1.0

    weight_below = weights.cumsum() - weights
    weight_above = 1 - weights.cumsum()
    imbalance = weight_below - weight_above
    residual_factor = (
        weight_below * (1 - imbalance) ** 2
        + weight_above * (1 + imbalance) ** 2
        + 2 * weights * (1 + abs(imbalance)) ** 2
    )
    variance = np.maximum(sum_squares - sums * means, 0) / counts.sum()
    relative_error = np.sqrt(2 * variance @ np.clip(residual_factor, 0, 1)) / norm
    return centred / norm, np.arcsin(relative_error) if relative_error < 1 else np.pi
