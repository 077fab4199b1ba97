"""Test that results are independent of group size limits and partition count."""

from __future__ import annotations

import pytest

from ledgerline.models.logistic import TrainingSet
from ledgerline.operators.bias import gender_t_test
from ledgerline.operators.periods import aggregate_period_activity
from ledgerline.operators.rolling_summary import series_medians, summarize_series
from ledgerline.selection import diagnostics
from ledgerline.selection.stages import select_linear
from ledgerline.session import run_concurrently
from ledgerline.settings import MAX_GROUP_ROWS
from ledgerline.sources.schemas import ID
from tests.support import NO_BROADCAST_CONFIG, assert_same_rows, column, create_session

CONSTANTS = {"one": 1.0, "tenth": 0.1, "salary": 1900.0, "debt": -7.77e8}


def bookings(spark, num_rows: int, account_expr: str, balance_expr: str):
    return spark.range(num_rows).selectExpr(
        f"bigint({account_expr}) AS {ID}",
        "id AS row_index",
        f"date_add(DATE '2022-05-01', int(id * 100 / {num_rows})) AS txn_date",
        "hash(id) % 100000 / 100 AS amount",
        f"{balance_expr} / 100 AS balance",
    )


@pytest.mark.parametrize("summarize", [summarize_series, series_medians])
def test_large_account_summary_is_unchanged_by_slicing(spark, summarize):
    def summarize_with_limit(max_group_rows: int):
        session = create_session(spark, {MAX_GROUP_ROWS.key: max_group_rows})
        return summarize(
            bookings(session, 200_000, "1", "hash(-id) % 900000")
        ).toArrow()

    assert_same_rows(
        *run_concurrently(
            spark,
            lambda: summarize_with_limit(50_000),
            lambda: summarize_with_limit(10**6),
        )
    )


def test_coefficient_of_variation_is_null_when_net_balance_change_is_zero(either):
    large_balance_expr = "if(id % 50 IN (0, 49), 12345, xxhash64(id) % 100000000000)"
    summary_df = summarize_series(
        bookings(either, 1000, "id div 50", large_balance_expr)
    )
    actual = summary_df.select(
        "mean_rolling_balance_change", "cv_rolling_balance_change"
    ).collect()
    assert actual == [(0.0, None)] * 20


@pytest.mark.parametrize("partitions", [4, 8, 16])
def test_constant_columns_are_detected_across_partitions(spark, partitions):
    constant_exprs = [f"{value}D AS {name}" for name, value in CONSTANTS.items()]
    df = spark.range(0, 196, 1, partitions).selectExpr(
        f"id AS {ID}",
        "int(id % 3 = 0) AS label",
        "if(id % 7 < 3, 'F', 'M') AS gender",
        *constant_exprs,
    )
    selection = select_linear(df, list(CONSTANTS))
    assert selection.apply(df).select(*CONSTANTS).first().asDict() == CONSTANTS
    effects_df = diagnostics.compute_transform_effects(df, selection)
    assert set(effects_df.drop("feature").collect()) == {(None, "none", None, 0)}
    screening_df = diagnostics.screen_features_by_label(df, list(CONSTANTS))
    assert set(column(screening_df, "label_correlation")) == {None}
    training_set = TrainingSet.of(df, {name: name for name in CONSTANTS})
    assert {term.train_std for term in training_set.terms} == {0}
    assert gender_t_test(df, "tenth").first().t_statistic is None


def test_period_activity_is_unchanged_without_broadcast_join(spark):
    def compute_activity(session):
        transactions_df = bookings(session, 3000, "id % 9", "hash(-id) % 900").drop(
            "amount"
        )
        customers_df = session.range(1, 12).selectExpr(
            f"id AS {ID}", "nullif(id - 4D, 2) AS income"
        )
        return aggregate_period_activity(
            transactions_df.selectExpr("*", "hash(row_index) % 5D AS amount"),
            customers_df,
        )

    assert_same_rows(
        compute_activity(create_session(spark, NO_BROADCAST_CONFIG)),
        compute_activity(spark),
    )
