"""Per-account summary statistics for each rolling series.

Non-skewed accounts are aggregated in the task that computes their series. Accounts too large for
one task are aggregated from value counts. Both paths produce the same exact statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.functions.arrays import register_module_by_value
from ledgerline.functions.expressions import double, if_constant, aliased_exprs, text
from ledgerline.operators.rolling import (
    DATE_ORDER,
    MONETARY_SERIES,
    ROLLING_SERIES,
    SERIES_INPUT_COLUMNS,
    compute_series_matrix,
    compute_series_by_account_size,
)
from ledgerline.operators.tables import melt_by_position
from ledgerline.partitioning.lookup import join_statistics
from ledgerline.partitioning.quantiles import exact_percentiles
from ledgerline.sources.schemas import ID
from ledgerline.sources.scratch import materialize

register_module_by_value(__name__)

STATISTICS = ["mean", "std", "min", "max", "median", "last", "trend"]
SUMMARY_METRICS = ["count", *STATISTICS]
ROLLING_FEATURES = [
    *(f"{statistic}_{series}" for series in ROLLING_SERIES for statistic in STATISTICS),
    *(f"cv_{series}" for series in ROLLING_SERIES),
]

# A mean within this fraction of the largest absolute value is rounding error and is treated as 0.
ZERO_MEAN_TOLERANCE = 1e-12


def summarize_series(bookings: DataFrame) -> DataFrame:
    """Compute the 96 ``ROLLING_FEATURES`` per account from materialized, prepared transactions.

    Nulls are ignored. The median is the lower median, the trend is the last value minus
    the first, and the coefficient of variation is null when the mean is 0.
    """
    columns = {name: name for name in ROLLING_FEATURES}
    columns |= {
        f"cv_{series}": f"try_divide(std_{series}, mean_{series})"
        for series in ROLLING_SERIES
    }
    return _compute_series_stats(bookings).select(ID, *aliased_exprs(**columns))


def series_medians(bookings: DataFrame) -> DataFrame:
    """Return the value count and lower median per account and series, omitting all-null series."""
    stack_args = ", ".join(
        f"{text(name)}, bigint(count_{name}), median_{name}" for name in ROLLING_SERIES
    )
    return (
        _compute_series_stats(bookings)
        .selectExpr(
            ID,
            f"stack({len(ROLLING_SERIES)}, {stack_args}) AS (series_name, value_count, median_value)",
        )
        .where("value_count > 0")
    )


def _compute_series_stats(bookings: DataFrame) -> DataFrame:
    """Compute all ``SUMMARY_METRICS`` per account as ``<metric>_<series>`` columns."""
    accounts = compute_series_by_account_size(bookings, defer_windows=True)
    return accounts.each(_summarise_sorted_accounts, _summarise_skewed_accounts).union()


def _summarise_sorted_accounts(rows: DataFrame) -> DataFrame:
    """Aggregate non-skewed accounts in a single pass, reusing the sort order from the lag step."""
    key = ID
    monetary_flags = np.isin(ROLLING_SERIES, MONETARY_SERIES)
    metric_columns = [
        f"{metric}_{name}" for name in ROLLING_SERIES for metric in SUMMARY_METRICS
    ]

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_key(batches, key):
            ids = table[key].combine_chunks()
            group_starts = np.flatnonzero(
                np.r_[True, ids.to_numpy()[1:] != ids.to_numpy()[:-1]]
            )
            matrix = compute_series_matrix(table)
            sorted_matrix = matrix.copy()
            for start, end in pairwise([*group_starts.tolist(), len(ids)]):
                sorted_matrix[:, start:end].sort()
            columns = [
                pa.array(metric_values, from_pandas=True)
                for series_args in zip(matrix, sorted_matrix, monetary_flags)
                for metric_values in _compute_group_stats(group_starts, *series_args)
            ]
            yield pa.record_batch(
                [ids.take(group_starts), *columns], [key, *metric_columns]
            )

    ddl = ", ".join(
        [
            f"{ID} {dict(rows.dtypes)[ID]}",
            *(f"{name} double" for name in metric_columns),
        ]
    )
    sorted_df = rows.sortWithinPartitions(ID, *DATE_ORDER)
    return sorted_df.select(*SERIES_INPUT_COLUMNS).mapInArrow(summarize_batches, ddl)


def _rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that all rows for a key are in the same table."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(keys.searchsorted(keys[-1]))
        if last_key_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffer, batch[:last_key_start]])
            buffer = []
        buffer.append(batch[last_key_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compute_group_stats(
    group_starts: np.ndarray,
    values: np.ndarray,
    sorted_values: np.ndarray,
    is_monetary: bool,
) -> np.ndarray:
    """Compute the ``SUMMARY_METRICS`` for each group in one series, using NaN for null.

    Within each group, ``values`` is in date order and ``sorted_values`` is in ascending order.
    """
    not_null = ~np.isnan(values)
    counts = np.add.reduceat(not_null, group_starts, dtype=np.int64)
    values = values[not_null]
    sorted_values = sorted_values[~np.isnan(sorted_values)]
    count = counts[counts > 0]
    group_ids = np.repeat(np.arange(len(count)), count)
    last_idx = count.cumsum() - 1
    first_idx = last_idx - count + 1
    minimum = sorted_values[first_idx]
    median = sorted_values[(first_idx + last_idx) // 2]
    maximum = sorted_values[last_idx]
    raw_mean = np.bincount(group_ids, values) / count
    if is_monetary:
        mean = np.bincount(group_ids, np.rint(values * 100)) / count / 100
    else:
        mean = np.where(
            np.abs(raw_mean) <= ZERO_MEAN_TOLERANCE * np.maximum(-minimum, maximum),
            0.0,
            raw_mean,
        )
    sum_sq_deviations = np.bincount(
        group_ids, np.square(values - raw_mean[group_ids])
    ) * (minimum < maximum)
    std = np.sqrt(sum_sq_deviations / np.where(count > 1, count - 1, np.nan))
    mean = np.where(minimum < maximum, mean, minimum)
    trend = values[last_idx] - values[first_idx]
    metrics = np.full((len(SUMMARY_METRICS), len(group_starts)), np.nan)
    metrics[:, counts > 0] = (
        count,
        mean,
        std,
        minimum,
        maximum,
        median,
        values[last_idx],
        trend,
    )
    return metrics


def _summarise_skewed_accounts(rows: DataFrame) -> DataFrame:
    """Aggregate skewed accounts from the value counts of each series.

    Most series are constant within a day, so counting values reduces the data to shuffle. Every
    metric is derived from those counts, so the series are computed only once.
    """
    keys = [ID, "series"]
    value_counts_df = materialize(
        melt_by_position(rows, ROLLING_SERIES, "series", "value", [ID, "place"])
        .where("value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(
            *aliased_exprs(times="count(*)", earliest="min(place)", latest="max(place)")
        )
    )
    medians_df = exact_percentiles(
        value_counts_df,
        keys,
        "value",
        {"median": 0.5},
        weight="times",
        interpolate=False,
    )
    grouped = join_statistics(value_counts_df, medians_df, keys, "inner").groupBy(*keys)
    pivot_exprs = {
        f"{metric}_{name}": f"max(if(series = {i}, {metric}, NULL))"
        for i, name in enumerate(ROLLING_SERIES)
        for metric in SUMMARY_METRICS
    }
    return (
        grouped.agg(*aliased_exprs(**_build_weighted_stat_exprs()))
        .groupBy(ID)
        .agg(*aliased_exprs(**pivot_exprs))
    )


def _build_weighted_stat_exprs() -> dict[str, str]:
    """Build the ``SUMMARY_METRICS`` as frequency-weighted aggregates over distinct series values.

    The median is within one standard deviation of the mean, so centering on it avoids
    catastrophic cancellation in the variance.
    """

    def build_weighted_mean(expr: str) -> str:
        return f"(sum({expr} * times) / sum(times))"

    is_monetary = f"series IN ({', '.join(str(ROLLING_SERIES.index(name)) for name in MONETARY_SERIES)})"
    tolerance = f"{double(ZERO_MEAN_TOLERANCE)} * greatest(-min(value), max(value))"
    rounded_mean = f"if(abs({build_weighted_mean('value')}) <= {tolerance}, 0D, {build_weighted_mean('value')})"
    mean = f"if({is_monetary}, {build_weighted_mean('rint(value * 100)')} / 100, {rounded_mean})"
    variance = f"{build_weighted_mean('pow(value - median, 2)')} - pow({build_weighted_mean('(value - median)')}, 2)"
    return {
        "count": "double(sum(times))",
        "mean": if_constant("value", "min(value)", mean),
        "std": f"sqrt(({variance}) * try_divide(sum(times), sum(times) - 1))",
        "min": "min(value)",
        "max": "max(value)",
        "median": "max(median)",
        "last": "max_by(value, latest)",
        "trend": "max_by(value, latest) - min_by(value, earliest)",
    }
