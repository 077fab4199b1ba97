"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is materialized as Parquet on shared storage and read back as the next stage's ``docs``,
so losing an executor only requires recomputing part of one stage.

All stages except the last preserve the input columns, and stages that modify the text recompute
``n_chars``. Empty input produces empty output. Nulls in other columns are passed through.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES SEQUENCES
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ledgerline.llm.dedup.lines.removal import remove_lines, find_duplicate_lines
from ledgerline.llm.dedup.near import drop_near_duplicates
from ledgerline.llm.filters.quality import fit_quality, select_by_quality
from ledgerline.llm.filters.secrets import mask_secrets
from ledgerline.llm.queries import (
    READABLE,
    graded_labels,
    read_table,
    standard_tokenizer,
)
from ledgerline.llm.support.tables import materialize
from ledgerline.llm.tokens.packing import assemble_sequences, pack_documents
from ledgerline.session import get_session


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, and those with null text or no words.

    Duplicate rows and rows with a null ID are scored like any other row.
    """
    model = fit_quality(docs, graded_labels(read_table(spark, sf_dir, "labels")))
    return select_by_quality(docs, model, READABLE)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left blank as a result.

    Rows with null or empty text or a null ID are unchanged. Duplicate rows get the same edits.
    """
    return _recompute_n_chars(remove_lines(docs, find_duplicate_lines(docs)))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per cluster of near-duplicate documents.

    Clusters are connected components at 80% similarity of five-word shingles. Rows with null or
    empty text or a null ID are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the text. All rows are kept, and null text stays null."""
    return _recompute_n_chars(mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into segments of 1024-token sequences. Null text yields only EOS."""
    return pack_documents(docs, standard_tokenizer())


STAGES = [
    ("quality_classifier", keep_readable),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("secret_scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialized segments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, and write its padded sequences as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("sequences", help="a new folder for the result")
    arguments = parser.parse_args(argv)
    assemble_sequences(run(get_session(), arguments.tables)).write.parquet(
        arguments.sequences
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
