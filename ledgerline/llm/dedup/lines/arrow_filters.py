"""Candidate line generation using numpy inside Spark tasks.

Implements the same steps as ``sql_filters``. There, Spark interprets SQL lambdas token by token
and shuffles a row per prefix token; here both steps operate on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ledgerline.llm.dedup.lines.match import LINE_KEYS, LineMatch
from ledgerline.llm.support.arrays import RaggedArray, concat_ranges, rebatch_by_size
from ledgerline.llm.support.tables import Workspace
from ledgerline.llm.support.words import Words, hash_strings
from ledgerline.partitioning.lookup import compute_salts_per_key
from ledgerline.partitioning.sums import sum_over_partitions
from ledgerline.settings import get_shuffle_parallelism

BITMAP_WORDS = 3
POSTINGS_PER_GROUP = 100_000
SKETCH_DDL = "doc_id bigint, line_no int, digest binary, size bigint, prefix array<int>, bitmap binary"
POSTING_DTYPE = np.dtype(
    [
        ("token", "i4"),
        ("doc_id", "i8"),
        ("line_no", "i4"),
        ("size", "i4"),
        ("place", "i4"),
        ("bitmap", "u8", BITMAP_WORDS),
    ]
)


def sketches(texts: DataFrame, match: LineMatch, workspace: Workspace) -> DataFrame:
    """Compute each line's ``digest``, ``size`` in distinct tokens, ``prefix`` and ``bitmap``."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(match.cells, np.int64)
        for batch in rebatch_by_size(batches):
            words = Words.at_white_space(batch["text"])
            word_counts = np.bincount(
                words.texts.values, minlength=len(words.vocabulary)
            )
            np.add.at(
                counts,
                (hash_strings(words.vocabulary) % match.cells).astype(np.intp),
                word_counts,
            )
        return counts

    counts = sum_over_partitions(texts.select("text"), count_tokens, match.cells)
    frequency_bins = (4 * np.log2(1 + counts)).astype(np.uint8)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _sketch_batch(batch, frequency_bins, match)
            for batch in rebatch_by_size(batches)
        )

    return texts.mapInArrow(sketch_partition, SKETCH_DDL)


def suspects(line_sketches: DataFrame, match: LineMatch) -> DataFrame:
    """Return the prefix tokens each line shares with another line, if the pair passes all filters.

    Postings are partitioned by token into groups of bounded size and shuffled as packed blocks. If
    a token is too frequent to fit in a group, all of its lines are treated as candidates.
    """
    tokens = line_sketches.selectExpr("explode(prefix) AS token", *LINE_KEYS)
    hot_tokens = compute_salts_per_key(tokens.select("token")).select("token")
    hot_token_ids = hot_tokens.toArrow()["token"].to_numpy()
    num_groups = max(
        tokens.count() // POSTINGS_PER_GROUP,
        get_shuffle_parallelism(line_sketches.sparkSession),
    )

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in map(_build_postings, batches):
            postings = postings[~np.isin(postings["token"], hot_token_ids)]
            postings = postings.take(np.argsort(postings["token"] % num_groups))
            group_ids, sizes = np.unique(
                postings["token"] % num_groups, return_counts=True
            )
            blocks = RaggedArray.from_lengths(
                postings.view(np.uint8), sizes * POSTING_DTYPE.itemsize
            )
            yield pa.record_batch({"group": group_ids, "postings": blocks.to_bytes()})

    def find_candidates(blocks: pa.Table) -> pa.Table:
        postings = RaggedArray.from_bytes(
            blocks["postings"].combine_chunks(), POSTING_DTYPE
        ).values
        candidates = _filter_candidate_postings(postings, match)
        return pa.table({name: candidates[name] for name in ["token", *LINE_KEYS]})

    packed = line_sketches.drop("digest").mapInArrow(
        pack_postings, "group int, postings binary"
    )
    candidates = packed.groupBy("group").applyInArrow(
        find_candidates, "token int, doc_id bigint, line_no int"
    )
    return candidates.unionByName(tokens.join(broadcast(hot_tokens), "token"))


def _sketch_batch(
    batch: pa.RecordBatch, frequency_bins: np.ndarray, match: LineMatch
) -> pa.RecordBatch:
    doc_lines = pc.split_pattern(batch["text"], "\n")
    words = Words.at_white_space(doc_lines.flatten())
    hashes = hash_strings(words.vocabulary)
    codes = frequency_bins[hashes % match.cells].astype(np.uint64) << 56 | hashes >> 8
    codes, ranks = np.unique(codes, return_inverse=True)
    sorted_ranks = words.texts.with_values(ranks[words.texts.values]).distinct()[0]

    bits = (codes % (64 * BITMAP_WORDS)).astype(np.intp)[sorted_ranks.values]
    bitmaps = np.zeros(len(sorted_ranks) * BITMAP_WORDS, np.int64)
    np.bitwise_xor.at(
        bitmaps,
        sorted_ranks.row_numbers() * BITMAP_WORDS + (bits >> 6),
        1 << (bits & 63),
    )

    (p, q), sizes = match.ratio, sorted_ranks.lengths
    prefix_lengths = sizes * (q - p) // q + (sizes > 0)
    prefixes = (
        codes[
            sorted_ranks.values[
                concat_ranges(sorted_ranks.offsets[:-1], prefix_lengths)
            ]
        ]
        >> 24
    )
    lines = doc_lines.flatten().cast(pa.binary()).to_numpy(zero_copy_only=False)
    columns = {
        "doc_id": batch["doc_id"].take(doc_lines.value_parent_indices()),
        "line_no": concat_ranges(0, doc_lines.value_lengths().to_numpy()).astype(
            np.int32
        ),
        "digest": list(map(xxhash.xxh3_128_digest, lines)),
        "size": sizes,
        "prefix": RaggedArray.from_lengths(
            prefixes.astype(np.int32), prefix_lengths
        ).to_lists(),
        "bitmap": RaggedArray.from_lengths(
            bitmaps, [BITMAP_WORDS] * len(sizes)
        ).to_bytes(),
    }
    return pa.record_batch(columns).filter(sizes >= match.min_tokens)


def _build_postings(batch: pa.RecordBatch) -> np.ndarray:
    prefixes = RaggedArray.from_lists(batch["prefix"])
    lines = np.zeros(batch.num_rows, POSTING_DTYPE)
    for name in [*LINE_KEYS, "size"]:
        lines[name] = batch[name].to_numpy()
    lines["bitmap"] = RaggedArray.from_bytes(batch["bitmap"], "u8").values.reshape(
        -1, BITMAP_WORDS
    )
    postings = np.repeat(lines, prefixes.lengths)
    postings["token"], postings["place"] = prefixes.values, concat_ranges(
        0, prefixes.lengths
    )
    return postings


def _filter_candidate_postings(postings: np.ndarray, match: LineMatch) -> np.ndarray:
    """Return the postings that pass the filters against another posting of the same token.

    Sorting by token and size makes those that pass the length filter contiguous. Each posting
    probes its range in growing chunks until it finds a match or exhausts the range.
    """
    keys = postings["token"].astype(np.int64) << 32 | postings["size"]
    postings = postings.take(np.argsort(keys))
    keys = np.sort(keys)
    (p, q), sizes = match.ratio, postings["size"].astype(np.int64)
    remaining = sizes - postings["place"]
    bitmaps = np.ascontiguousarray(postings["bitmap"].T)
    cursor = np.searchsorted(keys, keys - sizes * (q - p) // q)
    end = np.searchsorted(
        keys, keys + np.minimum(sizes * (q - p) // p, 2**31), side="right"
    )

    is_candidate = np.zeros(len(keys), bool)
    active = np.flatnonzero(end - cursor > 1)
    while len(active):
        chunk_sizes = np.minimum(
            end[active] - cursor[active], 1 + POSTINGS_PER_GROUP // len(active)
        )
        a, b = np.repeat(active, chunk_sizes), concat_ranges(
            cursor[active], chunk_sizes
        )
        size_sum = sizes[a] + sizes[b]
        passing = np.flatnonzero(
            match.enough_shared(np.minimum(remaining[a], remaining[b]), size_sum)
        )
        a, b, size_sum = a[passing], b[passing], size_sum[passing]
        hamming_distances = sum(
            np.bitwise_count(word[a] ^ word[b]) for word in bitmaps
        ).astype(np.int64)
        is_candidate[a[match.few_differing(hamming_distances, size_sum) & (a != b)]] = (
            True
        )
        cursor[active] += chunk_sizes
        active = active[(cursor[active] < end[active]) & ~is_candidate[active]]
    return postings[is_candidate]
