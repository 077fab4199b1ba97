"""Split texts into words once and compute all word-derived columns in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.llm.support.arrays import SLICE_BYTES, rebatch_by_size
from ledgerline.llm.support.documents import select_id_and_text
from ledgerline.llm.support.words import Words

Columns = Mapping[str, pa.Array | np.ndarray]


class WordColumns(Protocol):
    """A provider of columns derived from a text's words, with its output schema in ``ddl``."""

    ddl: str

    def for_task(self) -> Callable[[Words], Columns]:
        """Return the function that computes the columns. Called once per task."""


def split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return Words.at_white_space(pc.ascii_lower(texts))


def compute_word_columns(docs: DataFrame, *providers: WordColumns) -> DataFrame:
    """Return ``doc_id`` and the providers' columns, computed from each row's full text.

    A null text is treated as having no words.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_fns = [provider.for_task() for provider in providers]
        for batch in rebatch_by_size(batches, 2 * SLICE_BYTES):
            words = split_lowercase_words(batch["text"])
            columns = {"doc_id": batch["doc_id"]}
            for column_fn in column_fns:
                columns |= column_fn(words)
            yield pa.record_batch(columns)

    output_schema = ", ".join(
        ["doc_id bigint", *(provider.ddl for provider in providers)]
    )
    return select_id_and_text(docs).mapInArrow(process_partition, output_schema)
