"""Preprocessing of document tables for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, max_by, struct

from ledgerline.llm.support.tables import materialize
from ledgerline.partitioning.lookup import join_lookup

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 8 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Send texts to Python in small Arrow batches, unless the session already sets a batch size.

    A task holds several off-heap copies of a batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, TEXT_BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and the sanitized ``text``."""
    return docs.select(
        col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )


def select_texts_with_unique_ids(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the sanitized ``text``, drop null ids and deduplicate by id."""
    return deduplicate_by_id(select_id_and_text(docs).where("doc_id IS NOT NULL"))


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and nest all columns in the struct ``row`` to avoid name collisions."""
    return docs.select(col("doc_id").cast("bigint"), struct("*").alias("row"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each id. All rows with a null id are kept.

    The initial check for duplicates shuffles only the ids.
    """
    id_counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = id_counts.where("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    wrapped_df = wrap_rows_in_struct(docs)
    duplicate_ids = materialize(duplicate_ids)
    unique_df = join_lookup(wrapped_df, duplicate_ids, ["doc_id"], "left_anti")
    deduplicated_df = (
        join_lookup(wrapped_df, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct("row.text")).alias("row"))
    )
    return unique_df.unionByName(deduplicated_df).select("row.*")
