"""Approximate nearest neighbour search by inner product, using a k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Adjacent leaves are
grouped into shards of bounded size, and an oversized leaf is split across several. A query is
routed only to the shards of the leaves it probes, and is scored only against those leaves.

The number of leaves to probe is calibrated: a sample of the queries is answered by brute force,
and the smallest probe count that reaches the target recall against that ground truth is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, row_number, size, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerline.llm.search.kmeans_tree import KMeansTree
from ledgerline.llm.support.arrays import RaggedArray, concat_ranges, run_starts
from ledgerline.llm.support.tables import materialize
from ledgerline.partitioning.lookup import join_lookup
from ledgerline.settings import get_shuffle_parallelism
from ledgerline.sources.local import create_local_dataframe

NEIGHBOURS_DDL = "query_id bigint, rank int, vec_id bigint, score double"
PROBES_DDL = "query_id bigint, embedding array<double>, shard bigint, leaves array<int>"
CANDIDATE_SCHEMA = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "float64", "leaf": "int32"}
)
QUERIES_PER_TASK = 2048
QUERY_BATCH_SIZE = 256
# Rounding in matrix products varies by position, so scores this near the top-k cutoff are rescored.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchConfig:
    """Index and search settings. The tree's hash sample has at most ``sample_values`` components.

    ``recall`` is calibrated on at most ``calibration_queries`` of the queries.
    """

    neighbours: int = 20
    recall: float = 0.95
    calibration_queries: int = 256
    sample_values: int = 2**22
    branching: int = 16
    leaf_size: int = 64
    shard_rows: int = 8192


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (inner product, as a double).

    Both inputs have ``vec_id`` and ``embedding``. A query never matches the vector with its own id,
    and returns all others if there are fewer than requested. Ties go to the smaller id.

    A row is ignored if its id or vector is null, or if the vector is zero, has a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the greatest vector.
    """
    index = TreeIndex.build(vectors, config)
    if index is None:
        return create_local_dataframe(vectors.sparkSession, [], NEIGHBOURS_DDL)
    valid_queries = materialize(index.usable(queries))
    return index.find(valid_queries, index.calibrate(valid_queries).visits)


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe per query, and its recall measured against brute force."""

    visits: int
    recall: float


@dataclass(frozen=True)
class TreeIndex:
    """``rows`` holds every vector with its leaf. A leaf's rows occupy consecutive shards."""

    search: SearchConfig
    tree: KMeansTree
    rows: DataFrame
    leaf_rows: np.ndarray
    first_shard: np.ndarray
    shard_count: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, config: SearchConfig = SearchConfig()
    ) -> TreeIndex | None:
        """Index all valid vectors, or return None if there are none."""
        valid_df = materialize(_clean_vectors(vectors))
        dim_counts = valid_df.groupBy(size("embedding").alias("length")).count()
        modal_dim = dim_counts.orderBy(desc("count"), "length").first()
        if modal_dim is None:
            return None
        valid_df = valid_df.where(size("embedding") == modal_dim.length)
        sample_size = max(config.sample_values // modal_dim.length, 1)
        sample_ids = (
            valid_df.select("vec_id").orderBy(xxhash64("vec_id")).limit(sample_size)
        )
        sample = (
            valid_df.join(broadcast(sample_ids), "vec_id").toArrow().sort_by("vec_id")
        )
        tree = KMeansTree.fit(
            _to_matrix(sample["embedding"]), config.branching, config.leaf_size
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = tree.leaf_of(_to_matrix(batch["embedding"]))
                yield batch.append_column("leaf", pa.array(leaves))

        indexed_df = materialize(
            valid_df.mapInArrow(
                assign_leaves, "vec_id bigint, embedding array<double>, leaf int"
            )
        )
        counts = indexed_df.groupBy("leaf").count().toArrow()
        leaf_rows = np.zeros(tree.leaves, np.int64)
        leaf_rows[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        return cls(
            config,
            tree,
            indexed_df,
            leaf_rows,
            *_assign_shards(leaf_rows, config.shard_rows),
        )

    def usable(self, queries: DataFrame) -> DataFrame:
        """Return the valid queries whose dimension matches the index."""
        return _clean_vectors(queries).where(
            size("embedding") == self.tree.centres.shape[1]
        )

    def calibrate(self, queries: DataFrame) -> Calibration:
        """Find the fewest probes that reach the target recall on a sample of the valid queries."""
        sampled_queries = queries.orderBy(xxhash64("vec_id")).limit(
            self.search.calibration_queries
        )
        sample = materialize(sampled_queries)
        ground_truth = (
            self._ranked(sample, self.tree.leaves).select("query_id", "leaf").toArrow()
        )
        if not ground_truth.num_rows:
            return Calibration(1, 1.0)
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        min_probes = []
        for query in sample.collect():
            leaf_ranks = (
                np.argsort(list(self.tree.best_bins_first(np.array(query.embedding))))
                + 1
            )
            min_probes.append(leaf_ranks[leaves[query_ids == query.vec_id]])
        min_probes = np.sort(np.concatenate(min_probes))
        num_probes = int(
            min_probes[max(math.ceil(self.search.recall * len(min_probes)), 1) - 1]
        )
        return Calibration(num_probes, float(np.mean(min_probes <= num_probes)))

    def find(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Return each valid query's top k from its first ``num_probes`` leaves (more if needed)."""
        return self._ranked(queries, num_probes).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _ranked(self, queries: DataFrame, num_probes: int) -> DataFrame:
        k = self.search.neighbours
        probes = materialize(self._probes(queries, num_probes))
        num_tasks = expr(f"int(ceil(count(*) / {QUERIES_PER_TASK})) AS tasks")
        tasks_per_shard = materialize(probes.groupBy("shard").agg(num_tasks))
        salted_probes = join_lookup(
            probes, tasks_per_shard, ["shard"], "inner"
        ).selectExpr(*probes.columns, "pmod(hash(query_id), tasks) AS task")
        replicated_vectors = join_lookup(
            self._sharded_rows(), tasks_per_shard, ["shard"], "inner"
        ).selectExpr(
            "vec_id",
            "embedding",
            "leaf",
            "shard",
            "explode(sequence(0, tasks - 1)) AS task",
        )
        cogrouped = salted_probes.groupBy("shard", "task").cogroup(
            replicated_vectors.groupBy("shard", "task")
        )
        candidates = cogrouped.applyInArrow(
            lambda shard_probes, shard: _search_shard(shard_probes, shard, k),
            from_arrow_schema(CANDIDATE_SCHEMA),
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked_df = candidates.withColumn("rank", row_number().over(rank_window))
        return ranked_df.where(f"rank <= {k}")

    def _sharded_rows(self) -> DataFrame:
        shard_ranges = zip(
            range(self.tree.leaves),
            self.first_shard.tolist(),
            self.shard_count.tolist(),
        )
        shards = create_local_dataframe(
            self.rows.sparkSession, shard_ranges, "leaf int, first bigint, count bigint"
        )
        return self.rows.join(broadcast(shards), "leaf").selectExpr(
            "vec_id",
            "embedding",
            "leaf",
            "first + pmod(xxhash64(vec_id), count) AS shard",
        )

    def _probes(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Return one row per query and probed shard, with the leaves to search in that shard."""
        tree = self.tree
        k = self.search.neighbours
        leaf_rows = self.leaf_rows.tolist()
        first_shard = self.first_shard
        shard_count = self.shard_count

        def select_leaves(query: np.ndarray) -> np.ndarray:
            leaves, num_rows = [], 0
            for leaf in tree.best_bins_first(query):
                leaves.append(leaf)
                num_rows += leaf_rows[leaf]
                if len(leaves) >= num_probes and num_rows > k:
                    break
            return np.sort(np.array(leaves, np.int32))

        def build_probes(batch: pa.RecordBatch) -> pa.RecordBatch:
            query_leaves = [
                select_leaves(query) for query in _to_matrix(batch["embedding"])
            ]
            leaves = np.concatenate(query_leaves)
            query_idx = np.repeat(
                np.arange(len(query_leaves)),
                [len(leaf_ids) for leaf_ids in query_leaves],
            )
            shards = concat_ranges(first_shard[leaves], shard_count[leaves])
            query_idx, leaves = np.repeat(
                [query_idx, leaves], shard_count[leaves], axis=1
            )
            starts = np.flatnonzero(run_starts(query_idx, shards))
            leaf_lists = RaggedArray(
                leaves.astype(np.int32), np.append(starts, len(leaves))
            ).to_lists()
            columns = [
                *batch.take(query_idx[starts]).columns,
                pa.array(shards[starts]),
                leaf_lists,
            ]
            return pa.record_batch(
                columns, ["query_id", "embedding", "shard", "leaves"]
            )

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(
                    build_probes, pa.table(batch).to_batches(QUERY_BATCH_SIZE)
                )

        repartitioned_df = queries.repartition(
            get_shuffle_parallelism(queries.sparkSession), "vec_id"
        )
        return repartitioned_df.mapInArrow(route_queries, PROBES_DDL)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    embedding_col = col("embedding").cast("array<double>")
    return (
        vectors.select(col("vec_id").cast("bigint"), embedding_col)
        .where(
            f"vec_id IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _assign_shards(
    leaf_rows: np.ndarray, shard_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's first shard and shard count. No shard exceeds about 2x ``shard_rows``."""
    return (np.cumsum(leaf_rows) - leaf_rows) // shard_rows, -(-leaf_rows // shard_rows)


def _search_shard(probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` vectors among the leaves it probes in one shard."""
    if not probes.num_rows or not shard.num_rows:
        return CANDIDATE_SCHEMA.empty_table()
    shard = _drop_excess_duplicates(shard.sort_by("leaf"), k)
    vectors = _to_matrix(shard["embedding"])
    vec_ids = shard["vec_id"].to_numpy()
    leaves = shard["leaf"].to_numpy()
    max_norm = np.linalg.norm(vectors, axis=1).max(initial=0)
    results = []
    for batch in probes.combine_chunks().to_batches(QUERY_BATCH_SIZE):
        queries = _to_matrix(batch["embedding"])
        query_ids = batch["query_id"].to_numpy()
        approx_scores = _leaf_inner_products(
            queries, RaggedArray.from_lists(batch["leaves"]), vectors, leaves
        )
        approx_scores[query_ids[:, None] == vec_ids] = -np.inf
        kth_score = np.partition(approx_scores, -min(k, len(vec_ids)), axis=1)[
            :, -min(k, len(vec_ids))
        ]
        cutoff = kth_score - ROUNDING_TOLERANCE * max_norm * np.linalg.norm(
            queries, axis=1
        )
        query_idx, vec_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = np.zeros(len(query_idx))
        for component in range(vectors.shape[1]):
            scores += queries[query_idx, component] * vectors[vec_idx, component]
        order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
        top_k = order[concat_ranges(0, np.bincount(query_idx)) < k]
        columns = [
            query_ids[query_idx[top_k]],
            vec_ids[vec_idx[top_k]],
            scores[top_k],
            leaves[vec_idx[top_k]],
        ]
        results.append(pa.record_batch(columns, schema=CANDIDATE_SCHEMA))
    return pa.Table.from_batches(results)


def _drop_excess_duplicates(shard: pa.Table, k: int) -> pa.Table:
    """Keep the ``k`` + 1 lowest ids among identical vectors, as no others can reach the top k."""
    vectors = _to_matrix(shard["embedding"])
    vector_bytes = RaggedArray.from_lengths(
        vectors.ravel(), [vectors.shape[1]] * len(vectors)
    ).to_bytes()
    group_ids = vector_bytes.dictionary_encode().indices.to_numpy()
    order = np.lexsort((shard["vec_id"].to_numpy(), group_ids))
    return shard.take(np.sort(order[concat_ranges(0, np.bincount(group_ids)) <= k]))


def _leaf_inner_products(
    queries: np.ndarray,
    query_leaves: RaggedArray,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return inner products in probed leaves and -inf elsewhere. Vectors must be sorted by leaf."""
    products = np.full((len(queries), len(vectors)), -np.inf)
    order = np.argsort(query_leaves.values, kind="stable")
    probed_leaves, starts = np.unique(query_leaves.values[order], return_index=True)
    queries_by_leaf = np.split(query_leaves.row_numbers()[order], starts[1:])
    for leaf, query_idx in zip(probed_leaves, queries_by_leaf, strict=True):
        start, end = np.searchsorted(leaves, [leaf, leaf + 1])
        products[query_idx, start:end] = queries[query_idx] @ vectors[start:end].T
    return products
