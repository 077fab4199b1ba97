"""Pack documents into training sequences with best-fit decreasing bin packing.

Each document is split into full-window chunks and a remainder. Remainders are assigned, longest
first, to the open window with the smallest remaining capacity that fits them, so no document is
split more often than its length requires.

Each task packs its own partition in pools with a bounded token count, so no shuffle is needed. A
few thousand mixed-length documents per pool keep padding well under one percent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from ledgerline.llm.support.arrays import RaggedArray, concat_ranges, rebatch_by_size
from ledgerline.llm.support.documents import select_id_and_text
from ledgerline.llm.tokens.byte_pairs import BytePairTokenizer

ID_TYPE = "<u4"
PIECES_DDL = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary, "
    "sequence_id bigint, offset bigint"
)
# A sequence id is the partition id followed by a per-partition counter of this many bits.
SEQUENCE_BITS = 32


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    window: int = 1024,
    eos_id: int = 0,
    pool_tokens: int = 2**24,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens, returning one row per chunk.

    Each document is tokenized and terminated with ``eos_id``; ``doc_tokens`` is the total count.
    A chunk covers ``length`` tokens from ``start``, stored in ``ids`` as little-endian uint32.
    It is placed at ``offset`` in sequence ``sequence_id``, whose chunks are contiguous.

    Null or empty text yields only ``eos_id``. All rows are packed, including duplicates and rows
    with a null id. Ties in chunk length are broken by ascending document id. Sequence assignment
    depends on the partitioning of ``docs`` but not on row order within a partition, so task
    retries are deterministic.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        chunks = (
            _chunk_documents(
                batch.drop_columns("text"),
                encode(batch["text"]).ending_in(eos_id),
                window,
            )
            for batch in rebatch_by_size(batches)
        )
        num_sequences = 0
        for pool in _iter_pools(chunks, pool_tokens):
            window_ids, offsets = best_fit_decreasing(pool["length"].to_numpy(), window)
            sequence_ids = pa.array(
                pool["first_id"].to_numpy() + num_sequences + window_ids
            )
            packed = pool.drop_columns("first_id").append_column(
                "sequence_id", sequence_ids
            )
            yield from packed.append_column("offset", pa.array(offsets)).to_batches()
            num_sequences += int(window_ids.max()) + 1

    first_id_expr = (
        f"shiftleft(bigint(spark_partition_id()), {SEQUENCE_BITS}) AS first_id"
    )
    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.selectExpr("*", first_id_expr).mapInArrow(
        pack_partition, PIECES_DDL
    )


def assemble_sequences(chunks: DataFrame, window: int = 1024) -> DataFrame:
    """Combine the chunks from ``pack_documents`` into one row per sequence for a data loader.

    ``ids`` is padded with id 0 to ``window``, unless ``length`` is a power of two. ``doc_ids`` and
    ``offsets`` give the document boundaries for the attention mask.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = (
        "aggregate(parts.ids, binary(''), (so_far, part) -> concat(so_far, part))"
    )
    padded_bytes = (
        f"{np.dtype(ID_TYPE).itemsize} * if(bit_count(length) = 1, length, {window})"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "length",
            f"rpad({concatenated_ids}, int({padded_bytes}), x'00') AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


class OpenWindows:
    """Open windows indexed by remaining capacity, using a segment tree of window counts."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = defaultdict(list)

    def put(self, window: int, remaining: int) -> None:
        """Add a window with the given remaining capacity."""
        self._by_room[remaining].append(window)
        self._count(remaining, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` tokens with its remaining capacity, if any fits."""
        node = self._leaves + length
        while not self._counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        self._count(remaining, -1)
        return self._by_room[remaining].pop(), remaining

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._counts[node] += delta
            node >>= 1


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's window id and offset. Lengths must be between 1 and ``capacity``."""
    window_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        window, remaining = open_windows.take_tightest(length) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        window_ids[index], offsets[index] = window, capacity - remaining
        if remaining > length:
            open_windows.put(window, remaining - length)
    return window_ids, offsets


def _chunk_documents(
    metadata: pa.RecordBatch, ids: RaggedArray, window: int
) -> pa.RecordBatch:
    """Split each document into full-window chunks and a remainder."""
    chunk_counts = -(-ids.lengths // window)
    doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
    start = concat_ranges(0, chunk_counts) * window
    doc_tokens = ids.lengths[doc_indices]
    length = np.minimum(doc_tokens - start, window)
    return pa.record_batch(
        {
            **{
                name: metadata[name].take(doc_indices) for name in metadata.schema.names
            },
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens,
            "ids": RaggedArray.from_lengths(
                ids.values.astype(ID_TYPE), length
            ).to_bytes(),
        }
    )


def _iter_pools(
    chunks: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    pool, num_tokens = [], 0
    for batch in chunks:
        pool.append(batch)
        num_tokens += batch["length"].to_numpy().sum()
        if num_tokens >= pool_tokens:
            yield pa.Table.from_batches(pool)
            pool, num_tokens = [], 0
    if pool:
        yield pa.Table.from_batches(pool)
