"""Rolling statistics, lagged amounts and the balance change for each transaction.

Non-skewed accounts use plain window functions. For skewed accounts, rolling statistics are computed
from daily aggregates and joined back, and lags are computed over overlapping slices. Steps that
already convert non-skewed accounts to Arrow can compute the rolling statistics faster there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.functions.arrays import register_module_by_value
from ledgerline.functions.expressions import aliased_exprs, over
from ledgerline.functions.money import to_cents
from ledgerline.functions.trailing import TrailingWindows
from ledgerline.partitioning.accounts import AccountSplit
from ledgerline.partitioning.lags import add_lags
from ledgerline.partitioning.lookup import join_statistics
from ledgerline.sources.schemas import TRANSACTION_COLUMNS, ID

register_module_by_value(__name__)

ROLLING_SERIES = [
    "rolling_avg_7d",
    "rolling_avg_30d",
    "rolling_avg_90d",
    "rolling_std_7d",
    "rolling_std_30d",
    "rolling_spend_7d",
    "rolling_income_30d",
    "lag_1d",
    "lag_7d",
    "lag_30d",
    "rolling_spend_income_ratio",
    "rolling_balance_change",
]
# Series whose values are always a whole number of cents.
MONETARY_SERIES = [
    "rolling_spend_7d",
    "rolling_income_30d",
    "lag_1d",
    "lag_7d",
    "lag_30d",
    "rolling_balance_change",
]
MEAN_WINDOW_DAYS = (7, 30, 90)
STDDEV_WINDOW_DAYS = (7, 30)
LAGS = {
    "lag_1d": ("amount", 1),
    "lag_7d": ("amount", 7),
    "lag_30d": ("amount", 30),
    "previous_balance": ("balance", 1),
}

# Null dates map to a sentinel day that sorts first and never shares a window with dated rows.
DAY = "coalesce(bigint(unix_date(txn_date)), -1000000000000L)"
DATE_ORDER = ["day", "row_index"]
SPEND_RATIO_EXPR = "try_divide(rolling_spend_7d, rolling_income_30d)"
BALANCE_CHANGE_EXPR = f"({to_cents('balance')} - {to_cents('previous_balance')}) / 100"
LAGGED_SERIES = ["lag_1d", "lag_7d", "lag_30d", "rolling_balance_change"]
# Columns required by ``compute_series_matrix``.
SERIES_INPUT_COLUMNS = [ID, "day", "amount", "in_cents", *LAGGED_SERIES]

# Daily window inputs, in cents. Exact squares avoid catastrophic cancellation in the variance.
DAILY_AGGS = {
    "amounts": "count(amount)",
    "spent": f"sum(least({to_cents('amount')}, 0))",
    "received": f"sum(greatest({to_cents('amount')}, 0))",
}
DAILY_SUM_SQUARES_EXPR = (
    f"sum(CAST({to_cents('amount')} AS decimal(18, 0)) * {to_cents('amount')})"
)


def add_rolling_series(transactions: DataFrame) -> DataFrame:
    """Add the twelve ``ROLLING_SERIES`` columns to materialized, prepared transactions.

    An N-day window covers all transactions on the current row's day and the N - 1 preceding days.
    Lag offsets are in rows, not days.
    """
    return compute_series_by_account_size(transactions).union().drop("day", "place")


def compute_series_by_account_size(
    transactions: DataFrame, defer_windows: bool = False
) -> AccountSplit:
    """Compute the rolling series separately for non-skewed and skewed accounts.

    Adds a ``place`` column that increases in ``DATE_ORDER``. All rows of a non-skewed account are
    in one partition. With ``defer_windows``, only the ``SERIES_INPUT_COLUMNS`` are computed for
    those rows, for a task to pass to ``compute_series_matrix``.
    """
    accounts = AccountSplit.of(
        transactions.selectExpr(*TRANSACTION_COLUMNS, f"{DAY} AS day")
    )

    def transform_non_skewed(df: DataFrame) -> DataFrame:
        lagged_df = add_lags(df, [ID], DATE_ORDER, LAGS)
        if defer_windows:
            cents_expr = f"coalesce({to_cents('amount')}, 0)"
            input_exprs = aliased_exprs(
                in_cents=cents_expr, rolling_balance_change=BALANCE_CHANGE_EXPR
            )
            return lagged_df.select("*", *input_exprs)
        return _with_derived_series(_compute_rolling_windows(lagged_df))

    def transform_skewed(df: DataFrame) -> DataFrame:
        lagged_df = add_lags(df, [ID], DATE_ORDER, LAGS, accounts.busy_rows)
        daily_df = df.groupBy(ID, "day").agg(
            *aliased_exprs(**DAILY_AGGS, squares=DAILY_SUM_SQUARES_EXPR)
        )
        rolling_df = daily_df.select(
            ID,
            "day",
            *aliased_exprs(
                **build_rolling_window_exprs(), **_build_rolling_stddev_exprs()
            ),
        )
        return _with_derived_series(
            join_statistics(lagged_df, rolling_df, [ID, "day"], "left")
        )

    return accounts.each(transform_non_skewed, transform_skewed)


def compute_series_matrix(table: pa.Table) -> np.ndarray:
    """Return a matrix with one row per ``ROLLING_SERIES`` entry, using NaN for null.

    ``table`` must be sorted and contain every row of the accounts it covers.
    """
    series = {name: table[name].to_numpy() for name in SERIES_INPUT_COLUMNS}
    amount = series["amount"].astype(float)
    amount_cents = series["in_cents"]
    windows = {
        days: TrailingWindows(series[ID], series["day"], days)
        for days in MEAN_WINDOW_DAYS
    }
    for days in MEAN_WINDOW_DAYS:
        total = windows[days].total(amount_cents)
        count = windows[days].total(~np.isnan(amount))
        series[f"rolling_avg_{days}d"] = total / np.where(count, count, np.nan) / 100
    for days in STDDEV_WINDOW_DAYS:
        series[f"rolling_std_{days}d"] = windows[days].deviation(amount)
    series["rolling_spend_7d"] = spend = (
        windows[7].total(np.minimum(amount_cents, 0)) / 100
    )
    series["rolling_income_30d"] = income = (
        windows[30].total(np.maximum(amount_cents, 0)) / 100
    )
    series["rolling_spend_income_ratio"] = spend / np.where(income, income, np.nan)
    return np.array([series[name] for name in ROLLING_SERIES], dtype=float)


def build_rolling_window_exprs() -> dict[str, str]:
    """Build SQL for rolling means and sums over ``DAILY_AGGS`` grouped by account and ``day``."""
    window_exprs = {}
    for days in MEAN_WINDOW_DAYS:
        total = f"sum(spent + received) {_trailing_window(days)}"
        count = f"sum(amounts) {_trailing_window(days)}"
        window_exprs[f"rolling_avg_{days}d"] = f"try_divide({total}, {count}) / 100"
    window_exprs["rolling_spend_7d"] = f"sum(spent) {_trailing_window(7)} / 100"
    window_exprs["rolling_income_30d"] = f"sum(received) {_trailing_window(30)} / 100"
    return window_exprs


def _trailing_window(days: int) -> str:
    return over([ID], ["day"], f"RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW")


def _compute_rolling_windows(df: DataFrame) -> DataFrame:
    """Add rolling means, sums and standard deviations using window functions.

    Spark re-aggregates a sliding frame for each day, so sums are derived from running totals.
    """

    def build_rolling_total_expr(days: int, agg_expr: str) -> str:
        current_window, offset_window = (
            over(
                [ID],
                ["day"],
                f"RANGE BETWEEN UNBOUNDED PRECEDING AND {offset} PRECEDING",
            )
            for offset in (0, days)
        )
        return (
            f"({agg_expr} {current_window} - coalesce({agg_expr} {offset_window}, 0))"
        )

    window_exprs = {}
    for days in STDDEV_WINDOW_DAYS:
        window_exprs[f"rolling_std_{days}d"] = (
            f"stddev(amount) {_trailing_window(days)}"
        )
    for days in MEAN_WINDOW_DAYS:
        total = build_rolling_total_expr(days, "sum(in_cents)")
        count = build_rolling_total_expr(days, "count(in_cents)")
        window_exprs[f"rolling_avg_{days}d"] = f"try_divide({total}, {count}) / 100"
    window_exprs["rolling_spend_7d"] = (
        f"{build_rolling_total_expr(7, 'sum(least(in_cents, 0))')} / 100"
    )
    window_exprs["rolling_income_30d"] = (
        f"{build_rolling_total_expr(30, 'sum(greatest(in_cents, 0))')} / 100"
    )
    return df.selectExpr("*", f"{to_cents('amount')} AS in_cents").select(
        "*", *aliased_exprs(**window_exprs)
    )


def _build_rolling_stddev_exprs() -> dict[str, str]:
    stddev_exprs = {}
    for days in STDDEV_WINDOW_DAYS:
        count = f"sum(amounts) {_trailing_window(days)}"
        total = (
            f"CAST(sum(spent + received) {_trailing_window(days)} AS decimal(19, 0))"
        )
        numerator = f"double({count} * sum(squares) {_trailing_window(days)} - {total} * {total})"
        variance = f"try_divide({numerator}, {count} * ({count} - 1D))"
        stddev_exprs[f"rolling_std_{days}d"] = f"sqrt({variance}) / 100"
    return stddev_exprs


def _with_derived_series(df: DataFrame) -> DataFrame:
    columns = {
        name: name for name in [*TRANSACTION_COLUMNS, *ROLLING_SERIES, "day", "place"]
    }
    columns["rolling_spend_income_ratio"] = SPEND_RATIO_EXPR
    columns["rolling_balance_change"] = BALANCE_CHANGE_EXPR
    return df.select(*aliased_exprs(**columns))
