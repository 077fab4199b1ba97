"""Test correlation measures, their approximations and feature selection against reference results."""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ledgerline.functions.student import two_sided_p
from ledgerline.operators.consolidation import WIDE_FEATURES
from ledgerline.selection import pruning
from ledgerline.selection.binned_distance import approximate_distance_correlation
from ledgerline.selection.distance import distance_correlation
from ledgerline.selection.pairs import all_pairs, sorted_pairs
from ledgerline.selection.pearson import pearson
from ledgerline.selection.skew import Transform
from ledgerline.selection.spearman import approximate_spearman, spearman
from ledgerline.sources.schemas import ID
from tests import definitions
from tests.support import column, create_dataframe, run_plans, run_reference_sql


def generate_edge_case_features(num_rows: int) -> pd.DataFrame:
    """Generate features with ties, outliers, a large offset, nulls and zero variance."""
    rng = np.random.default_rng(4)
    base = rng.normal(size=num_rows)
    return pd.DataFrame(
        {
            "base": base,
            "bowl": base**2 + rng.normal(0, 0.1, num_rows),
            "constant": np.full(num_rows, 0.1),
            "far_off": 1e9 + np.round(base + rng.normal(0, 0.7, num_rows), 2),
            "flag": np.where(base > 1, np.nan, rng.random(num_rows) + base / 4 > 0.5),
            "heavy_tails": 1 / base,
            "mostly_zero": np.where(rng.random(num_rows) < 0.95, 0, np.exp(3 * base)),
            "one_off": (np.arange(num_rows) == 7).astype(float),
            "patchy": np.where(rng.random(num_rows) < 0.3, np.nan, -np.exp(base)),
        }
    ).rename_axis(ID)


def to_spark_dataframe(spark, features: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(features.reset_index()))


def compute_expected_scores(
    features: pd.DataFrame, correlation_fn: definitions.CorrelationFn, tolerance: float
) -> dict:
    exact = {
        (x, y): correlation_fn(features[x], features[y])
        for x, y in sorted_pairs(list(features))
    }
    return pytest.approx(exact, abs=tolerance)


SMALL_FEATURES = generate_edge_case_features(500)
FEATURE_PAIRS = all_pairs(list(SMALL_FEATURES))


def test_pearson(spark):
    correlations_df = pearson(
        to_spark_dataframe(spark, SMALL_FEATURES), list(SMALL_FEATURES)
    )
    actual = pruning.collect_correlations(correlations_df, "pearson_r")
    assert actual == compute_expected_scores(SMALL_FEATURES, definitions.pearson, 1e-7)


def test_spearman(either):
    actual = pruning.collect_correlations(
        spearman(to_spark_dataframe(either, SMALL_FEATURES), FEATURE_PAIRS), "rho"
    )
    assert actual == compute_expected_scores(SMALL_FEATURES, definitions.spearman, 1e-9)


def test_distance_correlation(either):
    correlations_df = distance_correlation(
        to_spark_dataframe(either, SMALL_FEATURES), FEATURE_PAIRS
    )
    actual = pruning.collect_correlations(correlations_df, "distance_correlation")
    assert actual == compute_expected_scores(
        SMALL_FEATURES, definitions.distance_correlation, 1e-7
    )


def test_approx_spearman_is_accurate_when_input_exceeds_sample_size(spark):
    features = generate_edge_case_features(60_000)
    for row in approximate_spearman(
        to_spark_dataframe(spark, features), FEATURE_PAIRS
    ).collect():
        x, y = definitions.drop_incomplete_pairs(
            features[row.feature_1], features[row.feature_2]
        )
        exact = definitions.spearman(x, y)
        assert (row.customers, row.rho) == (len(x), pytest.approx(exact, abs=0.001))
        assert exact is None or row.at_least <= abs(exact) <= row.at_most


def test_approx_distance_correlation_is_within_error_bounds(spark):
    features = generate_edge_case_features(1500)
    estimates = approximate_distance_correlation(
        to_spark_dataframe(spark, features), FEATURE_PAIRS
    ).collect()
    assert len(estimates) == len(FEATURE_PAIRS)
    for row in estimates:
        x, y = definitions.drop_incomplete_pairs(
            features[row.feature_1], features[row.feature_2]
        )
        exact = definitions.distance_correlation(x, y)
        assert (row.customers, row.distance_correlation) == (
            len(x),
            pytest.approx(exact, abs=0.01),
        )
        assert row.at_least - 1e-6 <= exact <= row.at_most + 1e-6


def test_approx_distance_correlation_is_accurate_for_tight_clusters(spark):
    signal = np.random.default_rng(6).permutation(1500) / 1500
    features = pd.DataFrame(
        {
            "beside_outlier": np.where(signal == 0.5, 15_000, signal),
            "signal": signal,
            "two_clusters": signal + 20 * (np.arange(1500) % 2),
        }
    ).rename_axis(ID)
    pairs = all_pairs(list(features))
    estimates_df = approximate_distance_correlation(
        to_spark_dataframe(spark, features), pairs
    )
    actual = pruning.collect_correlations(estimates_df, "distance_correlation")
    assert actual == compute_expected_scores(
        features, definitions.distance_correlation, 0.01
    )


def test_approx_distance_correlation_is_independent_of_partition_count(spark):
    df = to_spark_dataframe(spark, generate_edge_case_features(20_000))
    single_partition_scores, multi_partition_scores = (
        pruning.collect_correlations(
            approximate_distance_correlation(
                df.repartition(num_partitions), FEATURE_PAIRS
            ),
            "distance_correlation",
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_scores == pytest.approx(multi_partition_scores, abs=1e-5)


@pytest.mark.parametrize(
    "measure, exact",
    [
        (pruning.SPEARMAN, definitions.spearman),
        (pruning.DISTANCE, definitions.distance_correlation),
    ],
)
def test_screening_computes_exact_correlation_near_threshold(
    spark, caplog, measure, exact
):
    features = SMALL_FEATURES[["base", "bowl", "far_off"]]
    correlation = exact(features.base, features.far_off)
    df = to_spark_dataframe(spark, features)
    feature_names = list(features)
    caplog.set_level(logging.INFO, "ledgerline")
    for offset, expected_features in [
        (-1e-8, feature_names[:2]),
        (1e-8, feature_names),
    ]:
        decisions = pruning.prune_with_screening(
            df, feature_names, measure, correlation + offset
        )
        assert pruning.get_retained_features(decisions) == expected_features
    assert "for 1 of 3 pairs" in caplog.text


def test_screening_can_return_exact_max_correlation_per_feature(spark):
    feature_names = list(SMALL_FEATURES)
    correlation_fn = definitions.distance_correlation
    df = to_spark_dataframe(spark, SMALL_FEATURES)
    decisions = pruning.prune_with_screening(
        df, feature_names, pruning.DISTANCE, 0.85, exact_strongest=True
    )
    max_correlations = [
        max(
            (
                correlation_fn(SMALL_FEATURES[other], SMALL_FEATURES[name])
                for other in feature_names[:position]
            ),
            default=None,
        )
        for position, name in enumerate(feature_names)
    ]
    assert [decision.strongest for decision in decisions] == pytest.approx(
        max_correlations, abs=1e-7
    )


def test_prunes_feature_correlated_with_already_dropped_feature():
    correlations = {
        ("a", "b"): -0.9,
        ("b", "c"): 0.81,
        ("a", "c"): 0.1,
        ("a", "d"): 0.8,
    }
    decisions = pruning.prune_correlated_features(
        list("abcde"), correlations | {("a", "e"): None}, 0.8
    )
    assert [decision.first_match for decision in decisions] == [
        None,
        "a",
        "b",
        None,
        None,
    ]
    assert [decision.strongest for decision in decisions] == [
        None,
        0.9,
        0.81,
        0.8,
        None,
    ]


def test_transform_selection_at_skewness_thresholds():
    skewness_by_transform = {
        "reflect_log1p": [-1.01],
        "square": [-1.0, -0.01],
        "none": [None, -1e-15, 0.0, 0.5],
        "sqrt": [0.51, 1.0],
        "log1p": [1.01],
    }
    for name, skewness_values in skewness_by_transform.items():
        assert {Transform(skewness).name for skewness in skewness_values} == {name}


def test_reflect_transform_maps_value_above_fitted_max_to_zero(spark):
    assert (
        spark.sql(f"SELECT {Transform(-2.0, greatest=5.0).sql('9D')}").first()[0] == 0
    )


def test_p_values_match_closed_forms(spark):
    closed_forms = {
        1: lambda t: 1 - 2 * math.atan(t) / math.pi,
        2: lambda t: 1 - t / math.sqrt(2 + t * t),
        10**12: lambda t: math.erfc(t / math.sqrt(2)),
    }
    cases = [(dof, t) for dof in closed_forms for t in (-6.0, 0.0, 0.3, 2.0)]
    statistics_df = create_dataframe(spark, cases, "freedom bigint, t double")
    p_values_df = statistics_df.selectExpr("*", f"{two_sided_p('t', 'freedom')} AS p")
    actual = column(p_values_df, "p", "freedom", "t")
    assert actual == pytest.approx(
        [closed_forms[dof](abs(t)) for dof, t in cases], rel=1e-8, abs=0
    )


class TestWideSelection:
    """Compare the wide-table plans on the sample data with a pandas reference selection."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, spark, sample_dir):
        plan_names = ["wide_feature_job", "wide_selection_report"]
        plan_names += ["approx_spearman_wide", "approx_distance_correlation"]
        plan_names += ["wide_correlation_report", "wide_distribution_report"]
        return run_plans(spark, sample_dir, plan_names)

    @pytest.fixture(scope="class")
    @classmethod
    def wide(cls, sample_dir) -> pd.DataFrame:
        features = run_reference_sql(
            sample_dir, "wide_consolidated_features"
        ).to_pandas()
        features["gender"] = features["gender"].map({"M": 0.0, "F": 1.0})
        return features.set_index(ID).sort_index().astype(float)

    @pytest.fixture(scope="class")
    @classmethod
    def expected(cls, wide) -> tuple[pd.DataFrame, dict, dict]:
        """Return the transformed table, transform names, and each dropped feature's stage and match."""
        transformed = wide.copy()
        transforms = {}
        dropped = {}

        def prune(stage, order_fn, correlation_fn, threshold):
            candidates = order_fn(name for name in WIDE_FEATURES if name not in dropped)
            matches = definitions.find_redundant_features(
                transformed, candidates, correlation_fn, threshold
            )
            dropped.update(
                {feature: (stage, match) for feature, match in matches.items()}
            )

        prune("pearson_first", list, definitions.pearson, 0.8)
        for name in set(WIDE_FEATURES) - set(dropped):
            transforms[name], transformed[name] = definitions.reduce_skew(
                transformed[name]
            )
        prune("pearson_second", list, definitions.pearson, 0.85)
        prune("spearman", sorted, definitions.spearman, 0.8)
        prune("distance", sorted, definitions.distance_correlation, 0.85)
        return transformed, transforms, dropped

    def test_selection_report_matches_reference(self, results, expected):
        _, transforms, dropped = expected
        report = results["wide_selection_report"].sort_values("feature_position")
        assert list(report.itertuples(index=False)) == [
            (name, position, *dropped.get(name, ("kept", None)), transforms.get(name))
            for position, name in enumerate(WIDE_FEATURES, start=1)
        ]

    def test_stored_features_match_reference(self, results, expected):
        transformed, _, dropped = expected
        stored = results["wide_feature_job"].pivot(index=ID, columns="feature")
        assert set(stored.feature_value) == set(WIDE_FEATURES) - set(dropped)
        expected_values = transformed[stored.feature_value.columns]
        np.testing.assert_allclose(
            stored.feature_value, expected_values, rtol=1e-9, atol=1e-5
        )
        np.testing.assert_array_equal(stored.label.gender, transformed.label)

    def test_approx_spearman_matches_reference(self, results, wide):
        exact = wide[WIDE_FEATURES].round(6).corr("spearman")
        actual = results["approx_spearman_wide"].sort_values(["feature_1", "feature_2"])
        pairs = sorted_pairs(WIDE_FEATURES)
        assert list(zip(actual.feature_1, actual.feature_2)) == pairs
        np.testing.assert_allclose(
            actual.rho, [exact.at[pair] for pair in pairs], atol=0.01
        )

    def test_approx_distance_correlation_matches_reference(self, results, expected):
        transformed, _, dropped = expected
        previously_dropped = [
            name for name, (stage, _) in dropped.items() if stage != "distance"
        ]
        remaining = transformed.drop(columns=[*previously_dropped, "label"])
        actual = results["approx_distance_correlation"].set_index(
            ["feature_1", "feature_2"]
        )
        exact = compute_expected_scores(
            remaining, definitions.distance_correlation, 0.02
        )
        assert actual.distance_correlation.to_dict() == exact

    def test_correlation_report_matches_reference(self, results, wide, expected):
        transformed, _, dropped = expected
        stage_numbers = {
            "pearson_first": 1,
            "pearson_second": 3,
            "spearman": 4,
            "distance": 5,
        }
        last_stage_by_feature = {
            name: stage_numbers[dropped.get(name, ["distance"])[0]]
            for name in WIDE_FEATURES
        }
        pairs = sorted_pairs(WIDE_FEATURES)
        last_stages = np.array(
            [min(last_stage_by_feature[x], last_stage_by_feature[y]) for x, y in pairs]
        )

        def get_stage_correlations(stage: int, matrix: pd.DataFrame) -> np.ndarray:
            return np.where(
                last_stages >= stage, [matrix.at[pair] for pair in pairs], np.nan
            )

        pearson_raw = get_stage_correlations(1, wide.corr())
        pearson_transformed = get_stage_correlations(3, transformed.corr())
        rho = get_stage_correlations(4, transformed.round(6).corr("spearman"))
        actual = results["wide_correlation_report"].sort_values(
            ["feature_1", "feature_2"]
        )
        assert list(zip(actual.feature_1, actual.feature_2, actual.last_stage)) == [
            (*pair, stage) for pair, stage in zip(pairs, last_stages)
        ]
        gap = np.where(last_stages == 5, abs(rho) - abs(pearson_transformed), np.nan)
        actual_metrics = actual[["pearson_raw", "pearson_transformed", "rho", "gap"]].T
        np.testing.assert_allclose(
            actual_metrics, [pearson_raw, pearson_transformed, rho, gap], atol=1e-5
        )
        assert list(actual.is_high) == list(
            (abs(pearson_raw) > 0.8)
            | (abs(pearson_transformed) > 0.85)
            | (abs(rho) > 0.8)
        )
        assert list(actual.p_value.isna()) == list(actual.rho.isna())
        assert set(actual.customers) == {len(wide), wide.gender.count()}

    def test_distribution_report_matches_reference(self, results, wide, expected):
        transformed, transforms, _ = expected
        report = results["wide_distribution_report"].groupby("feature")
        assert report.transform_name.first().to_dict() == transforms
        for name, bins in report:
            values = wide[name].dropna().round(6)
            assert bins.customers.sum() == len(values)
            edges = [bins.bin_low.min(), bins.bin_high.max()]
            assert edges == pytest.approx([values.min(), values.max()], abs=1e-5)
            expected_skewness = [
                definitions.skewness(source[name]) for source in (wide, transformed)
            ]
            np.testing.assert_allclose(
                bins[["skewness", "skewness_after"]].iloc[0],
                expected_skewness,
                atol=1e-5,
            )
