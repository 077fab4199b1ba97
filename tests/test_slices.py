"""Test that sliced windows, ranks and percentiles match reference results and split large groups."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from ledgerline.partitioning.lags import add_lags
from ledgerline.partitioning.quantiles import exact_percentiles
from ledgerline.partitioning.ranks import add_average_ranks
from ledgerline.partitioning.slices import MAX_SLICES, Slices
from tests import definitions
from tests.support import column, create_dataframe, count_rows_per_task

DDL = "id int, team string, value double"
SPECIAL_CHARS_NAME = 'it\'s \\ "spread"'


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    rng = random.Random(3)
    values_by_team = {
        SPECIAL_CHARS_NAME: [rng.gauss(0, 50) for _ in range(1500)],
        "mostly_zero": [
            rng.choice([0.0] * 8 + [-0.0, rng.gauss(0, 1)]) for _ in range(700)
        ],
        "constant": [4.0] * 300,
        "single": [1.5],
    }
    pairs = [
        (team, value)
        for team, team_values in values_by_team.items()
        for value in team_values
    ]
    rng.shuffle(pairs)
    return [(row_id, *pair) for row_id, pair in enumerate(pairs)]


@pytest.fixture(scope="module")
def teams(values):
    return pd.DataFrame(values, columns=["id", "team", "value"]).groupby("team")


def test_large_groups_are_split_into_small_slices(splitting, values):
    df = create_dataframe(splitting, values, DDL)
    slices = Slices.plan(df, ["team"], ["id"])
    slice_sizes = column(slices.assign(df).groupBy(*slices.partition).count(), "count")
    assert sum(slice_sizes) == len(values)
    assert max(slice_sizes) < len(values) / 8


def test_small_tables_are_not_split(spark, values):
    assert not Slices.plan(create_dataframe(spark, values, DDL), ["team"], ["id"]).cuts


def test_large_table_with_small_groups_is_not_split(splitting):
    df = splitting.range(3000).selectExpr("id % 300 AS team", "id")
    assert not Slices.plan(df, ["team"], ["id"]).cuts


@pytest.mark.parametrize("first_ids", [None, [], [1, 2, 3, 5, 8, 8, 13, 600, 10_000]])
def test_running_totals_are_independent_of_slice_boundaries(
    splitting, values, teams, first_ids
):
    df = create_dataframe(splitting, values, DDL)
    if first_ids is None:
        slices = Slices.plan(df, ["team"], ["id"])
    else:
        slices = Slices(
            ["team"], ["id"], [(SPECIAL_CHARS_NAME, first_id) for first_id in first_ids]
        )
    totals = (
        slices.running_totals(slices.assign(df), upto="id").toPandas().sort_values("id")
    )
    assert totals.upto.tolist() == teams["id"].cumsum().tolist()
    assert totals.upto_total.tolist() == teams["id"].transform("sum").tolist()


def test_running_totals_with_max_slices(spark):
    df = spark.range(3 * MAX_SLICES).selectExpr("'a' AS team", "1 AS season", "id")
    boundaries = [("a", 1, 3 * slice_index) for slice_index in range(1, MAX_SLICES)]
    slices = Slices(["team", "season"], ["id"], boundaries)
    numbered_df = slices.running_totals(slices.assign(df), place="1")
    assert numbered_df.where("place = id + 1").count() == 3 * MAX_SLICES


def test_lags_cross_slice_boundaries(either, values, teams):
    lags = {"near": ("value", 1), "far": ("value", 30)}
    lagged_df = add_lags(
        create_dataframe(either, values, DDL), ["team"], ["id"], lags, len(values)
    )
    actual = lagged_df.toPandas().sort_values("id")
    np.testing.assert_array_equal(actual.near, teams["value"].shift(1))
    np.testing.assert_array_equal(actual.far, teams["value"].shift(30))
    assert (actual.groupby("team").place.diff().dropna() > 0).all()


def test_lags_distribute_single_group_across_tasks(splitting):
    df = splitting.range(8000).selectExpr("1 AS team", "id")
    lagged_df = add_lags(df, ["team"], ["id"], {"before": ("id", 30)}, 8000)
    assert max(count_rows_per_task(lagged_df)) < 8000 / 4


def test_tied_values_get_average_rank(either, values, teams):
    df = create_dataframe(either, values, DDL)
    ranked_df = add_average_ranks(df, Slices.plan(df, ["team"], ["value"]), "id")
    assert column(ranked_df, "rank", "id") == teams["value"].rank().tolist()


def test_ranks_with_single_boundary_at_minimum_value(spark):
    df = create_dataframe(
        spark,
        [(row_id, "a", value) for row_id, value in enumerate([0.0] * 5 + [1.0, 2.0])],
        DDL,
    )
    slices = Slices(["team"], ["value"], [("a", 0.0)])
    assert column(add_average_ranks(df, slices, "id"), "rank", "id") == [
        3,
        3,
        3,
        3,
        3,
        6,
        7,
    ]


def test_ranking_distributes_hot_key_across_tasks(splitting):
    df = splitting.range(4000).selectExpr(
        "id", "'a' AS team", "if(id < 3600, 0D, id) AS value"
    )
    ranked_df = add_average_ranks(df, Slices.plan(df, ["team"], ["value"]), "id")
    assert max(count_rows_per_task(ranked_df)) < 4000 / 4


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_percentiles_match_numpy(either, values, teams, method):
    quantiles = {"least": 0.0, "p05": 0.05, "middle": 0.5, "most": 1.0}
    df = create_dataframe(
        either, [*values, (-1, SPECIAL_CHARS_NAME, None), (-2, "empty", None)], DDL
    )
    actual_df = exact_percentiles(
        df, ["team"], "value", quantiles, interpolate=method == "linear"
    )
    assert {team: percentiles for team, *percentiles in actual_df.collect()} == {
        team: pytest.approx(
            np.quantile(group.value, list(quantiles.values()), method=method)
        )
        for team, group in teams
    }


def test_weighted_percentiles_treat_weights_as_frequencies(either):
    weighted_values = [(float(value), value % 7 + 1) for value in range(200)]
    df = create_dataframe(either, weighted_values, "value double, times int")
    actual = (
        exact_percentiles(df, [], "value", {"p30": 0.3}, weight="times").first().p30
    )
    assert actual == pytest.approx(np.quantile(np.repeat(*zip(*weighted_values)), 0.3))
