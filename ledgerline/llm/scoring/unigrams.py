"""Baseline text scoring with a smoothed unigram model.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded lookup table of the
most frequent words is shipped to each task. This scores most tokens, including all hot keys,
without a shuffle; the remaining words are joined against the full vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ledgerline.functions.expressions import double, aliased_exprs
from ledgerline.llm.scoring.word_pass import Columns, split_lowercase_words
from ledgerline.llm.support.arrays import SLICE_BYTES, rebatch_by_size
from ledgerline.llm.support.documents import select_id_and_text
from ledgerline.llm.support.tables import materialize
from ledgerline.llm.support.words import Words

# A task aggregates and flushes its per-batch counts whenever its buffer reaches this many rows.
MAX_BUFFERED_COUNTS = 1_000_000
MAX_COMMON_WORD_LENGTH = 40


@dataclass(frozen=True)
class CommonWordScorer:
    """Provides each text's common-word sums and rare-word list for ``compute_word_columns``."""

    table: pa.Table
    smoothing: float
    ddl: ClassVar[str] = (
        "words bigint, known bigint, log_counts double, "
        "rare array<struct<word: string, times: bigint>>"
    )

    def for_task(self) -> Callable[[Words], Columns]:
        """Return the per-task scorer. Rare words are treated as out-of-vocabulary at this stage."""
        return self._columns

    def _columns(self, words: Words) -> Columns:
        counts = np.append(self.table["uses"].to_numpy(), 0)[
            words.places_in(self.table["word"])
        ]
        tokens = words.texts
        rare_tokens = tokens.where((counts == 0)[tokens.values])
        distinct_rare, rare_counts = rare_tokens.distinct()
        fields = [words.vocabulary.take(distinct_rare.values), pa.array(rare_counts)]
        entries = pa.StructArray.from_arrays(fields, ["word", "times"])
        return {
            "words": tokens.lengths,
            "known": tokens.lengths - rare_tokens.lengths,
            "log_counts": tokens.with_values(
                np.log10(counts + self.smoothing)[tokens.values]
            ).sums(),
            "rare": pa.ListArray.from_arrays(
                pa.array(distinct_rare.offsets, pa.int32()), entries
            ),
        }


@dataclass(frozen=True)
class UnigramModel:
    """Unigram counts, stored in ``table`` (``word``, ``uses``). Each text adds one end token."""

    table: DataFrame
    common: CommonWordScorer
    texts: int
    tokens: int
    distinct_tokens: int

    def scores(self, partial_scores: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` and ``score`` per id, including one end token per text.

        ``partial_scores`` is the materialized output of ``compute_word_columns`` with ``common``.
        The score sums log10((c + s) / (N + s (V + 1))), where c is the token's corpus count, s the
        smoothing constant, N the total token count and V the vocabulary size. Rows with the same
        id, including null, are summed.
        """
        smoothing = self.common.smoothing
        log_end = math.log10(self.texts + self.common.smoothing)
        log_total = math.log10(self.tokens + smoothing * (self.distinct_tokens + 1))
        base_cols = aliased_exprs(
            n_tokens="words + 1",
            n_known=f"known + {int(self.texts > 0)}",
            score=f"log_counts + {double(log_end)} - (words + 1) * {double(log_total)}",
        )
        correction_cols = aliased_exprs(
            n_tokens="0L",
            n_known="times",
            score=f"times * log10(1 + uses / {double(smoothing)})",
        )
        rare_words = partial_scores.selectExpr("doc_id", "inline(rare)")
        return (
            rare_words.join(self.table.hint("shuffle_hash"), "word")
            .select("doc_id", *correction_cols)
            .unionByName(partial_scores.select("doc_id", *base_cols))
            .groupBy("doc_id")
            .agg(
                *(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "score"))
            )
        )


def fit_unigrams(
    docs: DataFrame, smoothing: float = 0.1, common_words: int = 400_000
) -> UnigramModel:
    """Count words in all rows, including duplicates. A null text contributes only an end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in rebatch_by_size(batches, 2 * SLICE_BYTES):
            words = split_lowercase_words(batch["text"])
            counts = np.bincount(words.texts.values, minlength=len(words.vocabulary))
            buffer.append(
                pa.record_batch({"word": words.vocabulary, "uses": counts}).filter(
                    counts > 0
                )
            )
            if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS:
                yield from _sum_word_counts(buffer)
                buffer = []
        yield from _sum_word_counts(buffer)

    partial_counts = (
        select_id_and_text(docs)
        .select("text")
        .mapInArrow(count_partition, "word string, uses bigint")
    )
    # Nearly all words a task emits are distinct, so further map-side aggregation would not help.
    word_counts = materialize(
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    (num_words, num_distinct), num_docs = (
        word_counts.agg(F.sum("uses"), count("*")).first(),
        docs.count(),
    )
    scorer = CommonWordScorer(
        _get_most_frequent_words(word_counts, common_words), smoothing
    )
    return UnigramModel(
        word_counts,
        scorer,
        num_docs,
        (num_words or 0) + num_docs,
        num_distinct + (num_docs > 0),
    )


def _sum_word_counts(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    if not counts:
        return []
    by_word = pa.Table.from_batches(counts).group_by("word", use_threads=False)
    return (
        by_word.aggregate([("uses", "sum")])
        .rename_columns(["word", "uses"])
        .to_batches()
    )


def _get_most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words, in whole log-frequency buckets."""
    short_words = word_counts.where(f"octet_length(word) <= {MAX_COMMON_WORD_LENGTH}")
    bucket = expr("int(8 * log2(uses))")
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    within_limit = np.cumsum([num_words for _, num_words in histogram]) <= limit
    top_buckets = [
        row[0] for row, fits in zip(histogram, within_limit, strict=True) if fits
    ]
    return short_words.where(bucket.isin(top_buckets)).toArrow().combine_chunks()
