"""Trailing N-day window aggregates over a partition sorted by account and day."""

from __future__ import annotations

import numpy as np

from ledgerline.functions.arrays import register_module_by_value

register_module_by_value(__name__)


class TrailingWindows:
    """Per-account range windows covering each row's day and the preceding ``length - 1`` days.

    Rows must be sorted by account and day. Same-day rows share a window, which is computed once.
    """

    def __init__(self, accounts: np.ndarray, days: np.ndarray, length: int) -> None:
        # Space accounts a full window apart on one timeline, so one searchsorted covers them all.
        day_gaps = np.where(
            accounts[1:] == accounts[:-1], np.minimum(np.diff(days), length), length
        )
        is_day_start = np.r_[True, day_gaps > 0]
        day_starts = np.flatnonzero(is_day_start)
        timeline = np.r_[0, day_gaps.cumsum()][is_day_start]
        self._start = day_starts[timeline.searchsorted(timeline - length, "right")]
        self._end = np.r_[day_starts[1:], len(days)]
        self._of_row = is_day_start.cumsum() - 1

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return the exact sum of the integer values in each row's window."""
        prefix_sums = np.r_[0, values.cumsum()]
        return (prefix_sums[self._end] - prefix_sums[self._start])[self._of_row]

    def deviation(self, values: np.ndarray) -> np.ndarray:
        """Return the sample standard deviation of each row's window, with NaN representing null.

        Uses Welford's algorithm, vectorized across windows, to match Spark's rounding.
        """
        not_null = ~np.isnan(values)
        values = values[not_null]
        prefix_counts = np.r_[0, not_null.cumsum()]
        counts = prefix_counts[self._end] - prefix_counts[self._start]
        longest_first = np.argsort(-counts)
        start = prefix_counts[self._start][longest_first]
        mean, m2, m2_by_window = np.zeros((3, len(counts)))
        for offset, num_active in enumerate(
            len(counts) - np.bincount(counts).cumsum()[:-1]
        ):
            delta = values[start[:num_active] + offset] - mean[:num_active]
            mean_delta = delta / (offset + 1)
            mean[:num_active] += mean_delta
            m2[:num_active] += delta * (delta - mean_delta)
        m2_by_window[longest_first] = m2
        return np.sqrt(m2_by_window / np.where(counts > 1, counts - 1, np.nan))[
            self._of_row
        ]
