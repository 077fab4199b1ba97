"""Single-pass Pearson correlation for many feature pairs.

Spark's ``corr`` would need thousands of aggregates for a wide table, and MLlib's correlation matrix
does not support pairwise null deletion. Instead, each task uses matrix multiplication to compute
one row of partial moments per pair, and Spark merges the partial results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.functions.arrays import dense_matrix, register_module_by_value
from ledgerline.functions.expressions import double_array, aliased_exprs, quoted
from ledgerline.selection.pairs import PAIR_COLUMNS, PAIR_DDL, Pair, all_pairs

register_module_by_value(__name__)

# Row count, means, and centered sums of squares and cross-products.
MOMENTS = ["n", "mean_x", "mean_y", "xx", "yy", "xy"]
MOMENTS_DDL = ", ".join([PAIR_DDL, *(f"{moment} double" for moment in MOMENTS)])


def pearson(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``customers`` and ``pearson_r`` for each pair, paired in the order of ``features``.

    ``pearson_r`` is null if either feature is constant.
    """
    arrays_df = df.selectExpr(double_array(map(quoted, features)))
    pair_indices = dict(zip(all_pairs(features), combinations(range(len(features)), 2)))
    return correlate(arrays_df, dense_matrix, pair_indices).selectExpr(
        *PAIR_COLUMNS, "customers", "r AS pearson_r"
    )


def correlate(
    df: DataFrame,
    to_matrix: Callable[[pa.RecordBatch], np.ndarray],
    pair_indices: Mapping[Pair, tuple[int, int]],
) -> DataFrame:
    """Convert each batch of ``df`` to a matrix and correlate the columns in ``pair_indices``.

    The result includes ``customers`` (the count of rows with both values), the correlation ``r``,
    and the standard deviations ``std_x`` and ``std_y``.
    """
    left, right = np.array(list(pair_indices.values()), dtype=int).reshape(-1, 2).T
    feature_names = [[pair[side] for pair in pair_indices] for side in (0, 1)]

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_moments = (
            _compute_moments(to_matrix(batch), left, right)
            for batch in batches
            if len(left)
        )
        moments = reduce(_merge, batch_moments, np.zeros((len(MOMENTS), len(left))))
        name_arrays = [pa.array(names, pa.string()) for names in feature_names]
        yield pa.record_batch([*name_arrays, *moments], [*PAIR_COLUMNS, *MOMENTS])

    # Center the partition means on the largest partition's mean to avoid catastrophic cancellation.
    pair_window = f"OVER (PARTITION BY {', '.join(PAIR_COLUMNS)})"
    shifted_means = {
        axis: f"mean_{axis} - max_by(mean_{axis}, n) {pair_window}" for axis in "xy"
    }

    def covariance_expr(a: str, b: str) -> str:
        comoment = f"sum({a}{b} + n * {a} * {b}) - try_divide(sum(n * {a}) * sum(n * {b}), sum(n))"
        return f"try_divide({comoment}, sum(n))"

    agg_exprs = aliased_exprs(
        customers="bigint(sum(n))",
        covariance=covariance_expr("x", "y"),
        std_x=f"sqrt(greatest({covariance_expr('x', 'x')}, 0))",
        std_y=f"sqrt(greatest({covariance_expr('y', 'y')}, 0))",
    )
    corr_expr = "try_divide(covariance, std_x * std_y)"
    return (
        df.mapInArrow(compute_partition_moments, MOMENTS_DDL)
        .select("*", *aliased_exprs(**shifted_means))
        .groupBy(*PAIR_COLUMNS)
        .agg(*agg_exprs)
        .select(
            "*",
            *aliased_exprs(
                r=f"if(abs({corr_expr}) > 1, sign({corr_expr}), {corr_expr})"
            ),
        )
    )


def _compute_moments(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute ``MOMENTS`` for each pair over the rows where both values are present.

    Subtracting a reference row avoids catastrophic cancellation and gives a constant feature
    exactly zero variance.
    """
    present = ~np.isnan(matrix)
    reference_row = np.nan_to_num(matrix[present.sum(axis=1).argmax()])
    values = np.where(present, matrix - reference_row, 0.0)
    mask = present.astype(float)
    count = (mask.T @ mask)[left, right]
    sums = values.T @ mask
    sum_squares = np.square(values).T @ mask
    x = sums[left, right] / np.maximum(count, 1)
    y = sums[right, left] / np.maximum(count, 1)
    return np.array(
        [
            count,
            reference_row[left] + x,
            reference_row[right] + y,
            sum_squares[left, right] - count * x * x,
            sum_squares[right, left] - count * y * y,
            (values.T @ values)[left, right] - count * x * y,
        ]
    )


def _merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    count = first[0] + second[0]
    weight = second[0] / np.maximum(count, 1)
    dx, dy = mean_deltas = second[1:3] - first[1:3]
    comoments = (
        first[3:]
        + second[3:]
        + first[0] * weight * np.array([dx * dx, dy * dy, dx * dy])
    )
    return np.vstack([count, first[1:3] + weight * mean_deltas, comoments])
