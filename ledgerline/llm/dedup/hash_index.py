"""Exact deduplication using an extendible hash index stored in shared Parquet files.

A text's key is a prefix of its SHA-256. A bucket is a folder with the distinct texts whose keys
share a prefix, and the directory maps prefixes to buckets. Adding documents splits the buckets
that would overflow, doubling the directory if needed, and rewrites only the affected buckets.

Equal keys do not imply equal texts. The task that processes a bucket compares the texts byte for
byte, and resolves hash collisions by chaining.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from ledgerline.llm.support.arrays import run_starts
from ledgerline.llm.support.tables import materialize
from ledgerline.partitioning.lookup import join_lookup
from ledgerline.settings import get_shuffle_parallelism
from ledgerline.sources.local import create_local_dataframe
from ledgerline.sources.scratch import new_scratch_path

KEY_BITS = 60
# The directory has at most 2**24 slots. Beyond that, buckets exceed their target size.
MAX_DEPTH = 24
ENTRY_SIZE = "octet_length(text) + 32L AS size"
ENTRY_DDL = (
    "key bigint, text binary, keep_id bigint, group_size bigint, chain_length bigint"
)
BUCKET_LISTING_DDL = "bucket bigint, path string, bucket_bytes bigint, key_bits int"


def find_exact_duplicates(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its
    largest id. Duplicate rows are each counted and get the same result. A null id is kept only if
    all ids in its group are null. If ``index`` is given, its texts count towards the groups too.
    """
    index = index or HashIndex(docs.sparkSession, new_scratch_path(docs.sparkSession))
    return index.add(docs).groups_of(docs)


@dataclass(frozen=True)
class BucketDirectory:
    """Maps ``depth``-bit key prefixes to buckets. A bucket id is a 1 bit followed by its prefix."""

    slots: np.ndarray = field(default_factory=lambda: np.ones(1, np.int64))

    @classmethod
    def of(cls, buckets: np.ndarray) -> BucketDirectory:
        """Build a directory from buckets that together cover the whole key space."""
        unused_bits = _local_depths(buckets).max() - _local_depths(buckets)
        order = np.argsort(buckets << unused_bits)
        return cls(np.repeat(buckets[order], 1 << unused_bits[order]))

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits that select a slot."""
        return len(self.slots).bit_length() - 1

    def buckets_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id for each key."""
        return self.slots[keys >> (KEY_BITS - self.depth)]

    def split(
        self, keys: np.ndarray, sizes: np.ndarray, capacity: int, deepest: int
    ) -> BucketDirectory:
        """Split buckets until each fits within ``capacity`` or reaches depth ``deepest``."""
        directory = self
        while True:
            buckets, bucket_indices = np.unique(
                directory.buckets_of(keys), return_inverse=True
            )
            over_capacity = np.bincount(bucket_indices, sizes, len(buckets)) > capacity
            buckets_to_split = buckets[
                over_capacity & (_local_depths(buckets) < deepest)
            ]
            if not len(buckets_to_split):
                return directory
            if _local_depths(buckets_to_split).max() == directory.depth:
                directory = BucketDirectory(np.repeat(directory.slots, 2))
            slots = directory.slots.copy()
            indices = np.flatnonzero(np.isin(slots, buckets_to_split))
            next_bit = (
                indices >> (directory.depth - _local_depths(slots[indices]) - 1)
            ) & 1
            slots[indices] = 2 * slots[indices] + next_bit
            directory = BucketDirectory(slots)


@dataclass(frozen=True)
class HashIndex:
    """A snapshot of the index in ``folder``. Storage is append-only, so older snapshots stay valid.

    ``paths`` maps each non-empty bucket to its folder. Setting ``key_bits`` below 60 truncates the
    keys, which lengthens the collision chains but never changes the results.
    """

    spark: SparkSession
    folder: str
    bucket_bytes: int = 128 * 2**20
    key_bits: int = KEY_BITS
    directory: BucketDirectory = field(default_factory=BucketDirectory)
    paths: Mapping[int, str] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, name: str) -> HashIndex:
        """Load the snapshot that ``save`` stored under ``name``."""
        listing = (
            spark.read.parquet(f"{folder}/directories/{name}").toArrow().to_pydict()
        )
        paths = dict(zip(listing["bucket"], listing["path"], strict=True))
        return cls(
            spark,
            folder,
            bucket_bytes=listing["bucket_bytes"][0],
            key_bits=listing["key_bits"][0],
            directory=BucketDirectory.of(np.array(listing["bucket"])),
            paths={bucket: path for bucket, path in paths.items() if path},
        )

    def save(self, name: str) -> None:
        """Save the directory under a new name, so a later job can resume from this snapshot."""
        buckets = np.unique(self.directory.slots).tolist()
        listing = [
            (b, self.paths.get(b), self.bucket_bytes, self.key_bits) for b in buckets
        ]
        create_local_dataframe(self.spark, listing, BUCKET_LISTING_DDL).write.parquet(
            f"{self.folder}/directories/{name}"
        )

    def entries(self) -> DataFrame:
        """Return each distinct text with its key, largest id, row count, chain length and size."""
        return self._read(list(self.paths))

    def add(self, docs: DataFrame) -> HashIndex:
        """Merge ``docs`` into the index and return the new snapshot."""
        new_entries = self._keyed(docs).selectExpr(
            "key", "text", "doc_id AS keep_id", "1L AS group_size", "1L AS chain_length"
        )
        directory, new_keys, all_keys = self._make_room(new_entries)
        affected = set(self.directory.buckets_of(new_keys).tolist())
        affected |= self.paths.keys() - set(np.unique(directory.slots).tolist())
        output_path = f"{self.folder}/buckets/{uuid.uuid4().hex}"
        rows = new_entries.unionByName(
            self._read(sorted(affected & self.paths.keys())).drop("size")
        )
        merged = _merge_entries(rows, directory).selectExpr("*", ENTRY_SIZE)
        merged.write.partitionBy("bucket").parquet(output_path)

        written_keys = all_keys[
            np.isin(self.directory.buckets_of(all_keys), list(affected))
        ]
        paths = {
            bucket: path
            for bucket, path in self.paths.items()
            if bucket not in affected
        }
        written_buckets = np.unique(directory.buckets_of(written_keys)).tolist()
        paths |= {
            bucket: f"{output_path}/bucket={bucket}" for bucket in written_buckets
        }
        return replace(self, directory=directory, paths=paths)

    def groups_of(self, docs: DataFrame) -> DataFrame:
        """Return the ``find_exact_duplicates`` result for documents already in the index.

        ``add`` has already compared their bytes, so only texts with colliding keys are rechecked.
        """
        keyed_docs = self._keyed(docs)
        entries = self.entries()
        result_cols = ["keep_id", "group_size"]
        non_colliding = entries.where("chain_length = 1").select("key", *result_cols)
        matched = join_lookup(
            materialize(keyed_docs.drop("text")), non_colliding, ["key"], "inner"
        )
        colliding = entries.where("chain_length > 1").select(
            "key", "text", *result_cols
        )
        if not colliding.isEmpty():
            matched_by_text = join_lookup(
                keyed_docs, colliding, ["key", "text"], "inner"
            )
            matched = matched.unionByName(matched_by_text.drop("text"))
        return matched.selectExpr(
            "doc_id", *result_cols, "doc_id <=> keep_id AS kept", "text_sha256"
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        mask = (1 << KEY_BITS) - (1 << (KEY_BITS - self.key_bits))
        key_expr = f"bigint(conv(left(text_sha256, {KEY_BITS // 4}), 16, 10)) & {mask}L"
        return (
            docs.selectExpr(
                "bigint(doc_id) AS doc_id", "binary(coalesce(text, '')) AS text"
            )
            .selectExpr("*", "sha2(text, 256) AS text_sha256")
            .selectExpr("*", f"{key_expr} AS key")
        )

    def _read(self, buckets: list[int]) -> DataFrame:
        schema = f"{ENTRY_DDL}, size bigint"
        if not buckets:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(self.paths[bucket] for bucket in buckets)
        )

    def _make_room(
        self, new_entries: DataFrame
    ) -> tuple[BucketDirectory, np.ndarray, np.ndarray]:
        """Return the resized directory and the start keys of the updated and all non-empty ranges.

        Sizes are aggregated over key ranges a few times finer than the buckets. Bucket capacity is
        capped so that there is a bucket for every task.
        """
        key_stats = materialize(
            new_entries.selectExpr("key", ENTRY_SIZE, "true AS new")
            .unionByName(self.entries().selectExpr("key", "size", "false AS new"))
            .groupBy("key")
            .agg(F.max("size").alias("size"), F.max("new").alias("new"))
        )
        total_bytes = key_stats.agg(F.sum("size")).first()[0] or 1
        capacity = min(
            self.bucket_bytes,
            math.ceil(total_bytes / get_shuffle_parallelism(self.spark)),
        )
        depth = min(
            max((total_bytes // capacity).bit_length() + 2, self.directory.depth),
            MAX_DEPTH,
        )
        range_stats = (
            key_stats.groupBy(shiftright("key", KEY_BITS - depth).alias("prefix"))
            .agg(F.sum("size").alias("size"), F.max("new").alias("new"))
            .toArrow()
        )
        start_keys = range_stats["prefix"].to_numpy() << (KEY_BITS - depth)
        directory = self.directory.split(
            start_keys, range_stats["size"].to_numpy(), capacity, depth
        )
        return directory, start_keys[range_stats["new"].to_numpy()], start_keys


def _merge_entries(entries: DataFrame, directory: BucketDirectory) -> DataFrame:
    """Merge entries into one per distinct text, with a map-side combine before the shuffle."""

    def with_bucket(batch: pa.RecordBatch) -> pa.RecordBatch:
        buckets = directory.buckets_of(batch["key"].to_numpy())
        return batch.append_column("bucket", pa.array(buckets))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (with_bucket(_build_collision_chains(batch)) for batch in batches)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_chain = []
        for batch in batches:
            merged = _build_collision_chains(
                pa.concat_batches([*last_chain, _build_collision_chains(batch)])
            )
            last_chain_start = merged.num_rows - merged["chain_length"][-1].as_py()
            last_chain = [merged[last_chain_start:]]
            yield with_bucket(merged[:last_chain_start])
        yield from map(with_bucket, last_chain)

    schema = f"{ENTRY_DDL}, bucket bigint"
    partitioned = (
        entries.mapInArrow(combine, schema)
        .repartition("bucket")
        .sortWithinPartitions("key")
    )
    return partitioned.mapInArrow(merge_partition, schema)


def _build_collision_chains(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Merge entries with identical texts and sort the result by key.

    Each iteration appends the first unresolved entry of every key to that key's collision chain,
    and resolves the entries with identical bytes to it.
    """
    keys = entries["key"].to_numpy()
    texts = entries["text"]
    representatives = np.arange(entries.num_rows)
    unresolved = np.argsort(keys, kind="stable")
    while len(unresolved):
        is_first = run_starts(keys[unresolved])
        representatives[unresolved] = unresolved[is_first][np.cumsum(is_first) - 1]
        remaining = unresolved[~is_first]
        is_collision = pc.not_equal(
            texts.take(remaining), texts.take(representatives[remaining])
        )
        unresolved = remaining[is_collision.to_numpy(zero_copy_only=False)]
    groups = (
        pa.table(
            entries.drop_columns("text").append_column(
                "link", pa.array(representatives)
            )
        )
        .group_by(["key", "link"], use_threads=False)
        .aggregate([("keep_id", "max"), ("group_size", "sum")])
        .sort_by("key")
    )
    chain_lengths = np.unique(groups["key"].to_numpy(), return_counts=True)[1]
    return pa.record_batch(
        {
            "key": groups["key"].combine_chunks(),
            "text": texts.take(groups["link"].combine_chunks()),
            "keep_id": groups["keep_id_max"].combine_chunks(),
            "group_size": groups["group_size_sum"].combine_chunks(),
            "chain_length": np.repeat(chain_lengths, chain_lengths),
        }
    )


def _local_depths(buckets: np.ndarray) -> np.ndarray:
    """Return the number of bits in each bucket's prefix."""
    return np.frexp(buckets)[1].astype(np.int64) - 1
