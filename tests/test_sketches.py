"""Test the error bounds of approximate results and the conditions that trigger alerts."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from ledgerline.operators.alerts import evaluate_alerts
from ledgerline.operators.density import density_curves
from ledgerline.operators.profile import COLUMN_NAME_COL, PERCENTILES
from ledgerline.operators.rolling import ROLLING_SERIES, add_rolling_series
from ledgerline.operators.rolling_summary import series_medians
from ledgerline.operators.sketches import find_frequent_items
from ledgerline.plans.activity.queries import approx_rolling_medians
from ledgerline.plans.dependence.queries import feature_densities
from ledgerline.plans.quality import queries as quality
from ledgerline.sources.schemas import ID
from tests.support import create_dataframe, run_reference_sql


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Return the path to a dataset that exceeds sketch capacity, or to the edge-case dataset."""
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def assert_approx_medians(medians: pd.DataFrame, series: pd.DataFrame) -> None:
    grouped_values = (
        series.melt(ID, ROLLING_SERIES).dropna().groupby([ID, "variable"])["value"]
    )
    medians = medians.set_index([ID, "series_name"]).to_dict("index")
    assert sorted(medians) == sorted(grouped_values.groups)
    for key, group in grouped_values:
        sorted_values = np.sort(group)
        actual = medians[key]
        median_index = math.ceil(len(sorted_values) / 2) - 1
        rank_tolerance = len(sorted_values) // 10_000
        assert actual["value_count"] == len(sorted_values)
        assert (
            sorted_values[median_index - rank_tolerance] - 1e-6
            <= actual["median_value"]
        )
        assert (
            actual["median_value"]
            <= sorted_values[median_index + rank_tolerance] + 1e-6
        )


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    transactions = pd.read_parquet(f"{data_dir}/account_transactions.parquet")
    profile = quality.approx_transaction_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(transactions)
    for row in profile:
        values = transactions[row.column_name].dropna().sort_values()
        assert (row.row_count, row.null_count) == (
            len(transactions),
            len(transactions) - len(values),
        )
        assert row.distinct_count == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for name, quantile in PERCENTILES.items():
            if row.column_name in ("amount", "balance"):
                left_index, right_index = (
                    values.searchsorted(row[name], side) for side in ("left", "right")
                )
                rank_tolerance = len(values) / 1000 + 1
                assert left_index < right_index
                assert (
                    left_index + 1 - rank_tolerance
                    <= quantile * len(values)
                    <= right_index + rank_tolerance
                )
            else:
                assert row[name] is None


def test_frequent_amounts_are_within_error_bounds(spark, data_dir):
    amounts = pd.read_parquet(
        f"{data_dir}/account_transactions.parquet"
    ).amount.dropna()
    exact = amounts.value_counts()
    tolerance = len(amounts) / 1000
    actual = dict(quality.approx_frequent_amounts(spark, data_dir).collect())
    assert (
        set(exact.index[exact >= 2 * tolerance])
        <= set(actual)
        <= set(exact.index[exact >= tolerance])
    )
    assert actual and actual == pytest.approx(
        exact[list(actual)].to_dict(), abs=tolerance
    )


def test_all_null_column_has_no_frequent_items(spark):
    assert (
        find_frequent_items(
            spark.range(9).selectExpr("double(NULL) AS x"), "x"
        ).collect()
        == []
    )


def test_medians_are_exact_below_ten_thousand_values(either, awkward_dir):
    series = run_reference_sql(awkward_dir, "rolling_features").to_pandas()
    medians_df = approx_rolling_medians(either, awkward_dir)
    assert dict(medians_df.dtypes)["value_count"] == "bigint"
    assert_approx_medians(medians_df.toPandas(), series)


def test_large_account_medians_are_within_error_bounds(spark):
    transactions_df = spark.range(300_000).selectExpr(
        f"1L AS {ID}",
        "id AS row_index",
        "date_add(DATE '2022-05-01', int(id / 3000)) AS txn_date",
        "hash(id) % 100000 / 100 AS amount",
        "hash(-id) % 900000 / 100 AS balance",
    )
    series = add_rolling_series(transactions_df).toArrow().to_pandas()
    assert_approx_medians(series_medians(transactions_df).toPandas(), series)


def test_density_curves_match_exact_kde(spark, awkward_dir):
    grouped_values = (
        run_reference_sql(awkward_dir, "feature_values")
        .to_pandas()
        .groupby("feature")["x"]
    )
    curves = feature_densities(spark, awkward_dir).toPandas().sort_values("point")
    pruning_report = run_reference_sql(
        awkward_dir, "correlated_feature_pruning"
    ).to_pandas()
    assert set(curves.feature) == set(pruning_report.feature[~pruning_report.dropped])
    for feature, curve in curves.groupby("feature"):
        x = grouped_values.get_group(feature).to_numpy()
        grid = np.linspace(x.min(), x.max(), 200)
        bandwidth = x.std(ddof=1) * len(x) ** -0.2
        kernels = np.exp(-(((grid[:, None] - x) / bandwidth) ** 2) / 2)
        exact = kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))
        np.testing.assert_allclose(curve.feature_value, grid, atol=1e-6)
        np.testing.assert_allclose(curve.density, exact, atol=1e-4 * exact.max())


def test_constant_or_null_groups_have_no_density_curve(spark):
    df = create_dataframe(
        spark, [(1, 4.0), (1, 4.0), (2, 5.0), (3, None)], "key int, x double"
    )
    assert density_curves(df, ["key"], "x").collect() == []


def test_each_alert_fires_on_expected_column(spark):
    df = spark.range(1000).selectExpr(
        "id AS row_index",
        "1D + id % 100 AS plain",
        "if(id < 50, NULL, 1D + id % 100) AS patchy",
        "double(id % 50) AS often_zero",
        "if(id = 0, 1e9D, 1D + id % 100) AS outlier",
        "if(id < 990, 'usual', 'rare') AS lopsided",
        "string(id % 200) AS notes",
        "'same' AS fixed",
    )
    assert {
        (row[COLUMN_NAME_COL], row.alert) for row in evaluate_alerts(df).collect()
    } == {
        ("row_index", "mostly_distinct"),
        ("patchy", "missing"),
        ("often_zero", "zeros"),
        ("outlier", "skewed"),
        ("lopsided", "imbalance"),
        ("notes", "high_cardinality"),
        ("fixed", "constant"),
    }


def test_alerts_flag_known_quality_issues_in_sample_data(spark, sample_dir):
    alerts = {row[:3] for row in quality.profile_alerts(spark, sample_dir).collect()}
    assert alerts >= {
        ("bank_customers", "income", "missing"),
        ("bank_customers", "age", "skewed"),
        ("account_transactions", "balance", "missing"),
        ("account_transactions", ID, "dominant_value"),
    }
