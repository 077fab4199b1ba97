"""Tests that rolling series summaries match pandas and are computed in a single pass."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.operators.rolling import (
    DATE_ORDER,
    ROLLING_SERIES,
    add_rolling_series,
    compute_series_matrix,
    compute_series_by_account_size,
)
from ledgerline.operators.rolling_summary import summarize_series
from ledgerline.sources.schemas import ID
from tests.support import generate_transactions, get_physical_plan, create_session


def assert_matches_pandas(summary, transactions) -> None:
    actual = summary.toArrow().to_pandas().set_index(ID).sort_index()
    series = (
        add_rolling_series(transactions).toArrow().to_pandas().sort_values("row_index")
    )
    by_account = series.groupby(ID)[ROLLING_SERIES]
    expected = {
        name: by_account.agg(name) for name in ("mean", "std", "min", "max", "last")
    }
    expected["median"] = by_account.quantile(0.5, interpolation="lower")
    expected["trend"] = by_account.last() - by_account.first()
    for statistic, values in expected.items():
        columns = [f"{statistic}_{name}" for name in ROLLING_SERIES]
        np.testing.assert_allclose(
            actual[columns], values, atol=1e-9, err_msg=statistic
        )


def generate_skewed_accounts(session):
    return generate_transactions(session, 60, 60).where(f"row_index div 2 % 60 <= {ID}")


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_summarizes_non_skewed_accounts_without_aggregation_state(spark, batch_rows):
    session = create_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    summary = summarize_series(generate_skewed_accounts(session))
    plan = get_physical_plan(summary)
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )
    assert_matches_pandas(summary, generate_skewed_accounts(session))


def test_skewed_account_series_are_not_recomputed(splitting):
    summary = summarize_series(generate_skewed_accounts(splitting))
    assert get_physical_plan(summary).count("Window [lag(") == 1
    assert_matches_pandas(summary, generate_skewed_accounts(splitting))


def test_summarizes_non_skewed_accounts_without_range_frames(spark):
    assert "RangeFrame" not in get_physical_plan(
        summarize_series(generate_skewed_accounts(spark))
    )


def test_deferred_series_exactly_match_window_function_results(spark):
    transactions = spark.range(4000).selectExpr(
        f"bigint(log(1.3D, id + 1)) AS {ID}",
        "if(id % 23 = 0, NULL, date_add(DATE'1969-10-01', pmod(hash(id), 200))) AS txn_date",
        "if(id % 7 = 0, NULL, if(id BETWEEN 50 AND 150, 0.1D, hash(-id) / 7e5D)) AS amount",
        "if(id % 5 = 0, NULL, id / 100) AS balance",
        "id AS row_index",
    )
    windowed, deferred = (
        compute_series_by_account_size(transactions, defer)
        .ordinary.orderBy(ID, *DATE_ORDER)
        .toArrow()
        for defer in (False, True)
    )
    for name, values in zip(
        ROLLING_SERIES, compute_series_matrix(deferred), strict=True
    ):
        np.testing.assert_array_equal(values, windowed[name].to_numpy(), err_msg=name)
