"""Equal-width binning and standard rules for choosing the bin count."""

from __future__ import annotations

# Values less than this fraction of a bin width below an edge are treated as on the edge.
EDGE_TOLERANCE = "1e-9D"
FALLBACK_BINS = 30


def bin_position(
    value: str, low: str = "low", high: str = "high", bins: str = "bins"
) -> str:
    """Return SQL for a value's unclamped bin index, or null if the range has zero width."""
    return f"floor(try_divide({value} - {low}, ({high} - {low}) / {bins}) + {EDGE_TOLERANCE})"


def bin_number(
    value: str, low: str = "low", high: str = "high", bins: str = "bins"
) -> str:
    """Return SQL for an in-range value's zero-based bin index. The last bin includes both edges."""
    return f"least(coalesce({bin_position(value, low, high, bins)}, 0L), {bins} - 1)"


def bin_edge(
    bin_index: str, low: str = "low", high: str = "high", bins: str = "bins"
) -> str:
    """Return SQL for a bin's lower edge, which is also the previous bin's upper edge."""
    return f"({low} + ({bin_index}) * (({high} - {low}) / {bins}))"


def chosen_bins(count: str, value_range: str, iqr: str) -> str:
    """Return SQL for the number of bins to use.

    Prefers the Freedman-Diaconis rule because its bin width is robust to outliers. Falls back to
    Sturges' rule when the IQR is zero.
    """
    fd_bins = _bin_count_for_width(value_range, _fd_width(count, iqr))
    return f"coalesce(nullif({fd_bins}, 0), nullif({_sturges_bins(count)}, 0), {FALLBACK_BINS})"


def bin_rules(count: str, value_range: str, iqr: str, std: str) -> dict[str, str]:
    """Return SQL for the bin widths and counts under four rules, plus the chosen count.

    A rule that is undefined for the data yields 0 bins.
    """
    scott_width = f"3.49D * {std} / cbrt(nullif({count}, 0))"
    return {
        "scott_width": scott_width,
        "fd_width": _fd_width(count, iqr),
        "sturges_bins": _sturges_bins(count),
        "sqrt_bins": f"ceil(sqrt({count}))",
        "scott_bins": _bin_count_for_width(value_range, scott_width),
        "fd_bins": _bin_count_for_width(value_range, _fd_width(count, iqr)),
        "chosen_bins": chosen_bins(count, value_range, iqr),
    }


def _fd_width(count: str, iqr: str) -> str:
    return f"2 * {iqr} / cbrt(nullif({count}, 0))"


def _sturges_bins(count: str) -> str:
    # Spark computes log2 as a ratio of logarithms, which can round to just above an integer.
    return f"if({count} > 0, ceil(log2({count}) + 1 - 1e-13D), 0L)"


def _bin_count_for_width(value_range: str, width: str) -> str:
    return f"coalesce(ceil(try_divide({value_range}, {width}) - {EDGE_TOLERANCE}), 0L)"
