"""Test reports against hand-calculated expected values on small datasets."""

from __future__ import annotations

import math
from datetime import date
from functools import partial

import pytest

from ledgerline.operators import profile
from ledgerline.operators.brackets import AgeBrackets
from ledgerline.plans.directory import discover_plans
from ledgerline.selection import diagnostics, reports
from ledgerline.selection.distance import distance_correlation
from ledgerline.selection.spearman import approximate_spearman, spearman
from ledgerline.selection.stages import select_linear
from ledgerline.session import run_concurrently
from ledgerline.sources.schemas import CUSTOMERS_SCHEMA
from tests.support import create_dataframe, write_extract

MISSING_AGE = 2147483647
may = partial(date, 2022, 5)

# Synthetic extract. bank_customers omits customers 8 and 9; each table's first row is duplicated.
EXTRACT = {
    "bank_customers": [
        *[(1, "F", 30, 1000.0)] * 2,
        (2, "M", 100, 2000.0),
        (3, "f", MISSING_AGE, None),
        (4, "F", 99, None),
        (5, None, None, None),
        (6, "M", 40, 2000.0),
    ],
    "loan_offers": [
        *[(1, may(1), "TakeUp", 100.0)] * 2,
        (2, None, "Declined", 300.0),
        (4, may(5), "takeup", None),
        (9, date(2022, 6, 2), "Declined", 50.0),
        (None, date(2022, 7, 1), None, 0.0),
    ],
    "account_transactions": [
        *[(3, may(1), 10.0, None, 1)] * 2,
        (3, may(2), 10.0, None, 2),
        (3, may(3), 30.0, None, 3),
        (3, may(4), 30.0, None, 4),
        (3, None, 50.0, None, 5),
        (1, date(2020, 12, 31), 1000.0, 1000.0, 1),
        (1, date(2021, 1, 3), -1500.0, None, 2),
        (1, date(2021, 1, 4), 400.0, None, 3),
        (4, may(5), 70.0, 70.0, 1),
        (8, may(6), None, 5.0, 1),
        (None, date(2023, 1, 1), 1.0, 1.0, 1),
    ],
}
SINGLE_FAILURE_COUNTS = dict.fromkeys(
    [
        "surplus_copy",
        "null_customer_id",
        "unknown_customer",
        "null_date",
        "null_amount",
    ],
    1,
)
EXPECTED_FAILURE_COUNTS = {
    ("bank_customers", 7): {
        "surplus_copy": 1,
        "null_customer_id": 0,
        "unknown_gender": 2,
        "unrealistic_age": 2,
        "null_income": 3,
    },
    ("loan_offers", 6): SINGLE_FAILURE_COUNTS | {"other_outcome": 2},
    ("account_transactions", 12): SINGLE_FAILURE_COUNTS | {"null_balance": 8},
}

# Maps each plan name to (filter condition, columns to compare, expected rows).
EXPECTED = {
    "table_counts": (
        "true",
        "dataset row_count distinct_ids",
        [
            ("customer", 7, 6),
            ("loans", 6, 5),
            ("transactions", 12, 5),
            ("prep_customer", 6, 6),
            ("prep_transactions", 10, 4),
        ],
    ),
    "transaction_date_range": (
        "true",
        "min_date max_date",
        [(date(2020, 12, 31), may(6))],
    ),
    "validate_raw_tables": (
        "true",
        "table_name check_name failing_rows total_rows",
        [
            (table, check, failing_rows, total_rows)
            for (table, total_rows), failure_counts in EXPECTED_FAILURE_COUNTS.items()
            for check, failing_rows in failure_counts.items()
        ],
    ),
    "preparation_job": (
        "true",
        "column_name rows_read rows_rejected rows_written faulty_before faulty_after",
        [
            ("income", 7, 0, 6, 3, 1),
            ("age", 7, 0, 6, 2, 1),
            ("balance", 12, 1, 10, 7, 5),
        ],
    ),
    "unrealistic_age_customers": (
        "true",
        "customer_id gender age income is_placeholder",
        [(2, "M", 100, 2000, False), (3, "f", MISSING_AGE, None, True)],
    ),
    "income_consistency": (
        "true",
        "customer_id row_count median_amount average_amount mode_amount additional_income",
        [(3, 5, 30, 26, 10, 40), (4, 1, 70, 70, 70, 0), (5, 1, None, None, None, None)],
    ),
    "additional_income_customers": ("true", "customer_id max_amount", [(3, 50)]),
    "income_mode_frequency": (
        "true",
        "customer_id mode_amount mode_count distinct_amount_count total_count",
        [(3, 30, 2, 3, 5)],
    ),
    "unresolved_income_credits": (
        "true",
        "customer_id row_index amount",
        [(3, 1, 10), (3, 2, 10), (3, 3, 30), (3, 4, 30), (3, 5, 50), (5, None, None)],
    ),
    "income_estimate_backtest": (
        "true",
        "estimator customers exact_hits mean_error mean_abs_error median_abs_pct_error",
        [
            ("mode", 1, 0, -600, 600, 60),
            *((name, 1, 0, -300, 300, 30) for name in ("median", "mean", "tiered")),
        ],
    ),
    "weekly_activity": (
        "customer_id IN (1, 2)",
        "customer_id week_number end_balance income_day overdraft_spent "
        "living_means income_spent_pct",
        [
            (1, 53, -500, 31, 1, 2500, 150),
            (1, 1, -100, None, 0, None, None),
            (2, None, None, None, 0, None, None),
        ],
    ),
    "consolidated_features": (
        "customer_id IN (1, 2, 8, 9)",
        "customer_id gender age avg_monthly_end_balance total_offers days_since_last_offer label",
        [
            (1, "F", 30, 450, 2, 121, 1),
            (2, "M", 40, 0, 1, 0, 0),
            (8, None, 0, 5, 0, 0, 0),
            (9, None, 0, 0, 1, 89, 0),
        ],
    ),
    "wide_consolidated_features": (
        "customer_id IN (1, 9)",
        "customer_id mean_lag_1d median_lag_1d last_lag_1d trend_lag_1d cv_lag_1d max_lag_7d",
        [(1, -250, -1500, -1500, -2500, -math.sqrt(50), 0), (9, 0, 0, 0, 0, 0, 0)],
    ),
    "point_in_time_features": (
        "true",
        "customer_id offers avg_amount_offered label txn_date balance lag_1d",
        [
            (1, 2, 100, 1, date(2021, 1, 4), -100, -1500),
            (4, 1, None, 0, None, None, None),
            (9, 1, 50, 0, None, None, None),
        ],
    ),
    "class_balance": (
        "true",
        "label customers customer_share offered_customers offered_share",
        [(0, 7, 7 / 8, 3, 3 / 4), (1, 1, 1 / 8, 1, 1 / 4)],
    ),
    "gender_bias_report": (
        "true",
        "gender_group customer_share offer_share taker_share takeup_rate",
        [("F", 0.25, 0.6, 1, 0.5), ("M", 0.25, 0.2, 0, 0), ("other", 0.5, 0.2, 0, 0)],
    ),
    "gender_offer_ttest": (
        "true",
        "degrees_of_freedom mean_female mean_male t_statistic p_value",
        [(2, 50, 150, -math.sqrt(0.4), 1 - math.sqrt(1 / 6))],
    ),
    "profile_offers": (
        "true",
        "column_name null_count distinct_count max_date max_length zero_count std_value p05 p95",
        [
            ("amount", 1, 4, None, None, 1, math.sqrt(13_000), 10, 260),
            ("customer_id", 1, 4, None, None, None, None, None, None),
            ("offer_date", 1, 4, date(2022, 7, 1), None, None, None, None, None),
            ("outcome", 1, 3, None, 8, None, None, None, None),
        ],
    ),
}


def assert_rows(df, columns: str, expected: list[tuple]) -> None:
    """Assert approximate row equality in any order; leading columns must be exact to pair rows."""
    actual = sorted(map(tuple, df.select(columns.split()).collect()), key=repr)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=repr)]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    extract_dir = write_extract(tmp_path_factory.mktemp("worked"), **EXTRACT)

    def run_plan(name: str):
        return spark.createDataFrame(
            discover_plans()[name](spark, extract_dir).toArrow()
        )

    return dict(
        zip(
            EXPECTED,
            run_concurrently(spark, *(partial(run_plan, name) for name in EXPECTED)),
        )
    )


@pytest.fixture(scope="module")
def features(spark):
    rows = [
        (1, 0, 1.0, 0.0, 3.0),
        (2, 0, 2.0, 0.0, 4.0),
        (3, 1, 3.0, 0.0, 1.0),
        (4, 1, 4.0, 8.0, 2.0),
    ]
    return create_dataframe(
        spark,
        rows,
        "customer_id bigint, label int, steps double, spike double, wave double",
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_plan_returns_expected_rows(results, name):
    condition, columns, expected = EXPECTED[name]
    assert_rows(results[name].where(condition), columns, expected)


def test_frequent_values_break_ties_by_code_point(spark):
    rows = [("a", 9.0), ("Z", 10.0), ("🙂", -0.5), ("Ｆ", -0.5), (None, None)]
    top_values_df = profile.get_frequent_values(
        create_dataframe(spark, rows, "word string, amount double"), top=3
    )
    expected = [
        ("amount", 1, "-0.50", 0.4),
        ("amount", 2, "10.00", 0.2),
        ("amount", 3, "9.00", 0.2),
    ]
    expected += [("word", 1, "Z", 0.2), ("word", 2, "a", 0.2), ("word", 3, "Ｆ", 0.2)]
    assert_rows(top_values_df, "column_name value_rank value_text share", expected)


def test_histogram_bins_are_half_open_and_last_bin_is_closed(spark):
    rows = [(value, 7.0) for value in (0.0, 0.29, 0.3, 0.9, 1.0, None)]
    histograms_df = profile.compute_measure_histograms(
        {"t": create_dataframe(spark, rows, "x double, same double")}, bins=10
    )
    expected = [
        ("x", 0, 0, 0.1, 1),
        ("x", 2, 0.2, 0.3, 1),
        ("x", 3, 0.3, 0.4, 1),
        ("x", 9, 0.9, 1, 2),
    ]
    assert_rows(
        histograms_df,
        "column_name bin_number bin_low bin_high value_count",
        [*expected, ("same", 0, 7, 7, 6)],
    )


def test_age_outlier_on_bracket_boundary_uses_upper_bracket_peers(spark, tmp_path):
    female_rows = [
        (n, "F", age, 100.0 * n)
        for n, age in enumerate([20, 21, 22, 23, 30, 30, 50, 70])
    ]
    rows = [
        *female_rows,
        (10, "M", MISSING_AGE, 350.0),
        (11, "M", 60, 699.99),
        (12, "M", 120, None),
    ]
    brackets = AgeBrackets.of(create_dataframe(spark, rows, CUSTOMERS_SCHEMA))
    assert_rows(
        brackets.age_counts(),
        "customer_id age peers",
        [(10, 30, 2), (10, 50, 1), (10, 60, 1)],
    )
    rule_columns = "iqr std_value sturges_bins sqrt_bins scott_bins fd_bins chosen_bins"
    assert_rows(brackets.age_bin_rules(), rule_columns, [(22.5, 15, 3, 2, 1, 2, 2)])
    assert_rows(
        brackets.age_histograms(),
        "bin_number bin_low bin_high peers",
        [(0, 30, 45, 2), (1, 45, 60, 2)],
    )
    extract_dir = write_extract(
        tmp_path, bank_customers=rows, account_transactions=[(12, None, 400.0, None, 1)]
    )
    cleaned_df = discover_plans()["exploratory_cleaning_job"](spark, extract_dir).where(
        "customer_id IN (10, 12)"
    )
    assert_rows(cleaned_df, "customer_id age income", [(10, 40, 350), (12, 120, 400)])


def test_counts_missing_values_and_null_patterns(spark):
    df = create_dataframe(
        spark, [(None, None), (1, None), (0, None), (1, 0.0)], "gender int, age double"
    )
    missing_df = diagnostics.count_missing_values(df, left_null=["gender"])
    columns = "column_name missing_count missing_pct zero_filled_count zero_filled_pct"
    assert_rows(missing_df, columns, [("age", 0, 0, 3, 75), ("gender", 1, 25, 0, 0)])
    expected_patterns = [("", 0, 1), ("age", 1, 2), ("age, gender", 2, 1)]
    assert_rows(
        diagnostics.count_null_patterns(df),
        "missing_columns missing_count customers",
        expected_patterns,
    )


def test_feature_histograms_variances_and_transform_effects(features):
    expected_bins = [
        ("spike", 0, 4, 3),
        ("spike", 3, 4, 1),
        ("steps", 0, 2, 2),
        ("steps", 1, 2, 2),
    ]
    assert_rows(
        diagnostics.compute_feature_histograms(features, ["steps", "spike"]),
        "feature bin_number chosen_bins customers",
        expected_bins,
    )
    variances_df = diagnostics.compute_variances(
        features.selectExpr("spike", "0.1D AS same")
    )
    assert_rows(
        variances_df,
        "column_name variance_value is_constant",
        [("same", 0, True), ("spike", 12, False)],
    )
    debt_df = features.selectExpr("*", "spike - 8 AS debt")
    effects_df = diagnostics.compute_transform_effects(
        debt_df, select_linear(debt_df, ["steps", "debt"])
    )
    expected = [
        ("debt", 2 / math.sqrt(3), "log1p", None, 3),
        ("steps", 0, "none", 0, 0),
    ]
    assert_rows(
        effects_df,
        "feature skewness transform_name skewness_after clipped_values",
        expected,
    )


def test_label_screening_counts_ties_as_half_in_auc(features):
    screening_df = diagnostics.screen_features_by_label(features, ["spike", "wave"])
    expected = [
        ("spike", 4, 0, 1 / math.sqrt(3), 0.75, False),
        ("wave", 1.5, 3.5, -math.sqrt(0.8), 0, True),
    ]
    assert_rows(
        screening_df,
        "feature mean_takers mean_others label_correlation auc leaks_label",
        expected,
    )


def test_pearson_report_and_correlation_gaps(features):
    feature_names = ["steps", "spike", "wave"]
    steps_spike_r = math.sqrt(0.6)
    expected = [
        ("steps", "spike", steps_spike_r, True, False),
        ("steps", "wave", -0.6, False, True),
    ]
    expected.append(("spike", "wave", -1 / math.sqrt(15), False, False))
    columns = "feature_1 feature_2 pearson_r is_high both_kept"
    assert_rows(
        reports.build_pearson_report(features, feature_names, threshold=0.6),
        columns,
        expected,
    )
    nonlinear_df = features.selectExpr("*", "steps + spike AS Curve")
    gaps_df = reports.compute_correlation_gaps(
        nonlinear_df, ["steps", "wave", "Curve"], threshold=0.8
    )
    abs_pearson_r = 7 / math.sqrt(5 * 77)
    assert_rows(
        gaps_df,
        "feature_1 feature_2 rho pearson_r gap",
        [("Curve", "wave", -0.6, -abs_pearson_r, 0.6 - abs_pearson_r)],
    )


def test_empty_input_returns_one_row_per_column_or_pair(features):
    empty_df = features.where("false")
    pairs = [("spike", "wave")]
    assert_rows(
        diagnostics.compute_variances(empty_df.select("wave")),
        "column_name is_constant",
        [("wave", True)],
    )
    missing_df = diagnostics.count_missing_values(empty_df.select("wave"), ["gender"])
    assert_rows(missing_df, "column_name zero_filled_count", [("wave", 0)])
    assert_rows(
        diagnostics.screen_features_by_label(empty_df, ["wave"]),
        "feature auc leaks_label",
        [("wave", None, False)],
    )
    for correlation_fn in (spearman, approximate_spearman):
        assert_rows(
            correlation_fn(empty_df, pairs),
            "feature_1 customers rho",
            [("spike", 0, None)],
        )
    assert_rows(
        distance_correlation(empty_df, pairs),
        "feature_1 distance_correlation",
        [("spike", 0)],
    )
