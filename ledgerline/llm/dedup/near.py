"""Near-duplicate detection using MinHash LSH, Bayesian candidate pruning and exact verification.

1. Documents with identical shingle sets are reduced to one representative.
2. Each LSH bucket joins the neighbourhood of its most central member, the pivot. Near duplicates
   share dozens of buckets but usually a single pivot, so their texts are shuffled only once.
3. Each neighbourhood is split into size-bounded blocks, and a task compares documents within a
   block. It skips pairs that are already connected and emits at most one edge per document.
4. Blocks in the same neighbourhood are compared with each other, unless both are already connected
   to the pivot. The cost of a large cluster of near duplicates is therefore linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, expr, struct

from ledgerline.llm.dedup.components import connected_components
from ledgerline.llm.dedup.minhash import MinHasher, MinHashConfig, Sketches
from ledgerline.llm.support.arrays import (
    RaggedArray,
    slice_bounds,
    rebatch_by_size,
    rebatch_by_group,
)
from ledgerline.llm.support.documents import (
    select_id_and_text,
    select_texts_with_unique_ids,
    deduplicate_by_id,
    wrap_rows_in_struct,
)
from ledgerline.llm.support.tables import Workspace, materialize
from ledgerline.partitioning.lookup import join_lookup
from ledgerline.settings import Setting

# Target bytes of text per block. A task holds two blocks and their shingles at a time.
BLOCK_BYTES = Setting("spark.ledgerline.nearDuplicateBlockBytes", 4 * 2**20)
# Per-document memory overhead in bytes, for the signature and band keys.
DOCUMENT_OVERHEAD = 1024
TILE_KEYS = ["pivot", "low_block", "high_block"]
SKETCH_DDL = "doc_id bigint, n_shingles bigint, digest binary, bytes bigint, buckets array<bigint>"


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    that are null or contain no words have no shingles and no edges. Rows are deduplicated by id,
    using the maximum text. Rows with a null id cannot be referenced and are excluded.
    """
    return _find_components(select_texts_with_unique_ids(docs), config)


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per connected component and all rows with a null id, preserving the columns."""
    unique_docs = deduplicate_by_id(docs)
    components = _find_components(
        select_id_and_text(unique_docs).where("doc_id IS NOT NULL"), config
    )
    duplicate_ids = components.where("NOT kept").select("doc_id")
    return join_lookup(
        wrap_rows_in_struct(unique_docs), duplicate_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def _find_components(texts: DataFrame, config: MinHashConfig) -> DataFrame:
    hasher = MinHasher(config)
    with Workspace(texts.sparkSession) as workspace:
        sketches = workspace.store(_compute_sketches(texts, hasher))
        sketches = join_lookup(
            sketches,
            workspace.store(_find_duplicate_shingle_sets(sketches)),
            ["digest"],
            "left",
        )
        sketches = sketches.withColumn("node", coalesce("first_id", "doc_id"))
        members = _assign_neighbourhoods(
            sketches.where("node = doc_id AND n_shingles > 0"), workspace
        )

        edges = _find_similarity_edges(
            texts, workspace.store(_plan_intra_block_comparisons(members)), hasher
        )
        components = connected_components(edges, workspace)
        if not members.where("blocks > 1").isEmpty():
            assignments = workspace.store(
                _plan_cross_block_comparisons(
                    members.where("blocks > 1"), components, workspace
                )
            )
            components = connected_components(
                components.unionByName(
                    _find_similarity_edges(texts, assignments, hasher)
                ),
                workspace,
            )

        return materialize(
            join_lookup(
                sketches.select("doc_id", "n_shingles", "node"),
                components,
                ["node"],
                "left",
            )
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(parent, node) AS component_id"
            )
            .selectExpr("*", "doc_id = component_id AS kept")
        )


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            sketches = hasher.sketch(batch["text"])
            buckets = RaggedArray.from_lengths(
                sketches.bands.ravel(), [sketches.bands.shape[1]] * len(batch)
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sketches.sets.lengths,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in sketches.sets
                ],
                "bytes": pc.add(
                    pc.binary_length(batch["text"]).cast("int64"), DOCUMENT_OVERHEAD
                ),
                "buckets": buckets.to_lists(),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(sketch_batches, SKETCH_DDL)


def _find_duplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    return (
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )


def _assign_neighbourhoods(sketches: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a row per document and neighbourhood, with its ``pivot`` and number of ``blocks``."""
    postings = sketches.selectExpr("doc_id", "bytes", "explode(buckets) AS bucket")
    bucket_sizes = workspace.store(
        postings.groupBy("bucket").count().where("count > 1")
    )
    candidates = workspace.store(
        join_lookup(postings, bucket_sizes, ["bucket"], "inner")
        .withColumn("centrality", F.sum("count").over(Window.partitionBy("doc_id")))
        .drop("count")
    )
    most_central_id = F.max(struct("centrality", "doc_id"))["doc_id"]
    pivots = workspace.store(
        candidates.groupBy("bucket").agg(most_central_id.alias("pivot"))
    )
    with_pivots = join_lookup(candidates, pivots, ["bucket"], "inner")
    members = workspace.store(with_pivots.select("pivot", "doc_id", "bytes").distinct())
    block_counts = members.groupBy("pivot").agg(
        expr(f"{_block_count(members, 'true')} AS blocks")
    )
    return join_lookup(members, workspace.store(block_counts), ["pivot"], "inner")


def _block_count(members: DataFrame, condition: str) -> str:
    blocks_by_size = f"ceil(sum(if({condition}, bytes, 0)) / {BLOCK_BYTES.get(members.sparkSession)})"
    return f"int(least({blocks_by_size}, count_if({condition})))"


def _plan_intra_block_comparisons(members: DataFrame) -> DataFrame:
    """Assign blocks for intra-block comparison, replicating the pivot to each to connect them."""
    blocks_sql = (
        "if(doc_id = pivot, sequence(0, blocks - 1), array(pmod(hash(doc_id), blocks)))"
    )
    return members.selectExpr(
        "doc_id", "pivot", f"explode({blocks_sql}) AS block"
    ).selectExpr(
        "*", "doc_id AS component", "block AS first_host", "block AS last_host"
    )


def _plan_cross_block_comparisons(
    members: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign blocks to compare documents not yet connected to their pivot with all other members.

    Blocks are recomputed, and those holding unconnected (``stray``) documents are numbered first.
    """
    with_components = join_lookup(
        members, components.toDF("doc_id", "own"), ["doc_id"], "left"
    )
    with_components = workspace.store(
        join_lookup(
            with_components, components.toDF("pivot", "core"), ["pivot"], "left"
        ).selectExpr(
            "doc_id",
            "pivot",
            "bytes",
            "coalesce(own, doc_id) AS component",
            "coalesce(own, doc_id) != coalesce(core, pivot) AS stray",
        )
    )
    block_counts = with_components.groupBy("pivot").agg(
        expr(f"{_block_count(members, 'stray')} AS strays"),
        expr(f"{_block_count(members, 'NOT stray')} AS cores"),
    )
    unresolved_pivots = workspace.store(block_counts.where("strays > 0"))
    return join_lookup(
        with_components, unresolved_pivots, ["pivot"], "inner"
    ).selectExpr(
        "doc_id",
        "pivot",
        "if(stray, pmod(hash(doc_id), strays), strays + pmod(hash(doc_id), cores)) AS block",
        "component",
        "0 AS first_host",
        "if(stray, strays + cores, strays) - 1 AS last_host",
    )


def _find_similarity_edges(
    texts: DataFrame, assignments: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Shuffle each text to its assigned tiles (block pairs) and return edges between components."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tiles in rebatch_by_group(batches, TILE_KEYS):
            text_bytes = pc.binary_length(batch["text"]).to_numpy()
            for chunk in slice_bounds(
                np.add.reduceat(text_bytes, [tile.start for tile in tiles])
            ):
                start, end = tiles[chunk][0].start, tiles[chunk][-1].stop
                tile_rows = [
                    np.arange(tile.start, tile.stop) - start for tile in tiles[chunk]
                ]
                yield _find_tile_edges(batch[start:end], tile_rows, hasher)

    return (
        join_lookup(texts, assignments, ["doc_id"], "inner")
        .selectExpr("*", "explode(sequence(first_host, last_host)) AS host")
        .selectExpr(
            "pivot",
            "least(block, host) AS low_block",
            "greatest(block, host) AS high_block",
            "block",
            "doc_id = pivot AS is_pivot",
            "component",
            "text",
        )
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, desc("is_pivot"))
        .mapInArrow(find_edges, "node bigint, parent bigint")
    )


def _find_tile_edges(
    batch: pa.RecordBatch, tiles: list[np.ndarray], hasher: MinHasher
) -> pa.RecordBatch:
    sketches = hasher.sketch(batch["text"])
    old_components = batch["component"].to_numpy()
    block, low_block, high_block = (
        batch[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    new_components = old_components.copy()
    for rows in tiles:
        left = rows[block[rows] == low_block[rows]]
        right = rows[block[rows] == high_block[rows]]
        _merge_components(new_components, rows, left, right, sketches, hasher)
    edges = np.unique(
        np.stack((old_components, new_components))[:, old_components != new_components],
        axis=1,
    )
    return pa.record_batch({"node": edges[0], "parent": edges[1]})


def _merge_components(
    components: np.ndarray,
    rows: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    sketches: Sketches,
    hasher: MinHasher,
) -> None:
    """Relabel ``rows`` connected by ``left``/``right`` matches with their minimum component id."""
    for row in left:
        right = right[right != row]
        candidates = right[components[right] != components[row]]
        if len(candidates) and len(matches := hasher.linked(sketches, row, candidates)):
            ids_to_merge = np.append(components[matches], components[row])
            components[rows[np.isin(components[rows], ids_to_merge)]] = (
                ids_to_merge.min()
            )
