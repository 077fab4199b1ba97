"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCS_DDL = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words\n\n\nand lines \n",
    "ÄÖ straße, 東京 🙂🙂   x y \x00 ﻿ ▁mark",
    "it's we'll <|endoftext|> </s> 12 345",
]
# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "score",
    "spans",
    "line",
    "removed",
    "remainder",
    "key",
    "salt",
    "count",
    "a.b",
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to test name collisions."""
    extra_columns = [lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return create_dataframe(spark, rows, DOCS_DDL).select(
        "*", *extra_columns, lit(None).cast("string").alias("lang")
    )


def generate_words(num_words: int, seed: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return [
        "".join("ketomarisu"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))


def replace_random_words(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    rng, result = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        result[index] = f"new{rng.randrange(50)}"
    return result


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
