"""Tests for nearest-neighbour recall, scores and tie-breaking against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerline.llm.queries import embedding_neighbours
from ledgerline.llm.search import neighbours
from ledgerline.llm.search.kmeans_tree import KMeansTree
from ledgerline.llm.search.neighbours import SearchConfig, TreeIndex, nearest_neighbours
from tests.llm.corpus import sort_rows, collect_sorted_rows
from tests.support import create_dataframe

VECTORS_DDL = "vec_id bigint, embedding array<float>"


def brute_force_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    results = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        results += [
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        ]
    return sort_rows(results)


def recall(actual, expected) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_sample_data_meets_recall_target_with_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    actual = collect_sorted_rows(
        embedding_neighbours(spark, str(data_root / "sf0.1")).select(
            "query_id", "rank", "vec_id", "score"
        )
    )
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    assert [row[3] for row in actual] == pytest.approx(
        [np.dot(vectors[q], vectors[v]) for q, _, v, _ in actual], abs=1e-14
    )


def test_calibration_generalizes_and_skips_most_leaves_on_clustered_data(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16)) * rng.uniform(0.7, 1.4, (40, 1))
    noise = rng.normal(0, 0.3, (4000, 16))
    matrix = (centres[rng.integers(40, size=4000)] + noise).astype("f4")
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_dataframe(spark, vectors.items(), VECTORS_DDL)
    index = TreeIndex.build(
        vectors_df,
        SearchConfig(
            calibration_queries=100,
            sample_values=16 * 1500,
            leaf_size=16,
            shard_rows=500,
        ),
    )
    queries_df = index.usable(vectors_df.where("vec_id < 500"))
    calibration = index.calibrate(queries_df)
    assert index.leaf_rows.sum() == 4000 and calibration.visits < index.tree.leaves / 5
    actual = collect_sorted_rows(index.find(queries_df, calibration.visits))
    assert calibration.recall >= 0.95
    assert recall(actual, brute_force_neighbours(vectors, range(500), 20)) >= 0.9


def test_skewed_leaf_is_sharded_and_ties_break_by_lowest_id(any_size, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 16)
    matrix = np.random.default_rng(3).integers(1, 4, (300, 3)) * [1, -1, 1]
    matrix[::3] = [3, -3, 3]
    vectors = dict(enumerate(matrix.astype(float).tolist()))
    vectors_df = create_dataframe(any_size, vectors.items(), VECTORS_DDL)
    config = SearchConfig(neighbours=5, recall=1, leaf_size=8, shard_rows=20)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.where("vec_id < 50"), config
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        vectors, range(50), 5
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [-2.0, 1.0], 2: [0.0, 4.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [5.0, 5.0]),
        (2, [0.0, 4.0]),
        (0, [0.5, 9.0]),
    ]
    vectors_df = create_dataframe(spark, rows, VECTORS_DDL).selectExpr(
        "*", "1 AS score", "2 AS leaf", "3 AS shard"
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, vectors_df)
    ) == brute_force_neighbours(valid_vectors, valid_vectors, 20)


@pytest.mark.parametrize(
    "indexed, asked", [("false", "true"), ("true", "false"), ("vec_id = 0",) * 2]
)
def test_returns_no_rows_without_queries_or_candidates(spark, indexed, asked):
    vectors_df = create_dataframe(spark, [(0, [1.0]), (1, [2.0])], VECTORS_DDL)
    neighbours_df = nearest_neighbours(
        vectors_df.where(indexed), vectors_df.where(asked)
    )
    assert neighbours_df.collect() == [] and neighbours_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_traversal_visits_every_leaf_once():
    sample = np.random.default_rng(4).normal(size=(600, 5))
    tree = KMeansTree.fit(sample, branching=4, leaf_size=10)
    assert sorted(tree.best_bins_first(sample[0])) == list(range(tree.leaves))
    assert np.bincount(tree.leaf_of(sample)).max() <= 10
