"""Entry points that run each corpus operator on a Parquet directory with production parameters.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) for a
subset of the documents, and ``embeddings`` (vec_id, embedding). Long values are reported as digests
so that runs can be compared; the underlying operators return the full values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from ledgerline.functions.expressions import text
from ledgerline.llm.dedup.hash_index import find_exact_duplicates
from ledgerline.llm.dedup.lines.removal import line_removal_report, find_duplicate_lines
from ledgerline.llm.dedup.minhash import MinHashConfig
from ledgerline.llm.dedup.near import find_near_duplicates
from ledgerline.llm.filters.quality import fit_quality, grade_documents
from ledgerline.llm.filters.secrets import PATTERNS, Scanner, find_secrets
from ledgerline.llm.filters.toxicity import fit_toxicity, score_toxicity
from ledgerline.llm.scoring.attention import NetworkConfig
from ledgerline.llm.scoring.language_model import (
    SubwordEncoder,
    fit_language_model,
    score_texts,
)
from ledgerline.llm.scoring.unigrams import fit_unigrams
from ledgerline.llm.scoring.word_pass import compute_word_columns
from ledgerline.llm.search.neighbours import nearest_neighbours
from ledgerline.llm.support.documents import (
    select_texts_with_unique_ids,
    configure_arrow_batch_size,
)
from ledgerline.llm.support.tables import materialize
from ledgerline.llm.tokens.byte_pairs import BytePairTokenizer
from ledgerline.llm.tokens.files import vocabulary_file
from ledgerline.llm.tokens.packing import pack_documents
from ledgerline.llm.tokens.sentence_pieces import (
    SentencePieceModel,
    decode_ids,
    encode_documents,
)

# Ordinal grades derived from the labels: junk, readable but toxic, readable and non-toxic.
JUNK, READABLE, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session's Arrow batch size for long texts and read a Parquet table."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def standard_tokenizer() -> BytePairTokenizer:
    """Load the byte-level BPE tokenizer used for sequence packing and the language model."""
    return BytePairTokenizer.load(vocabulary_file("byte_bpe_50k.json"))


def graded_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``grade``, null for null quality. Null toxicity counts as non-toxic."""
    readable_grade_sql = f"if(toxic = 1, {READABLE}, {CLEAN})"
    grade_sql = f"CASE quality WHEN 0 THEN {JUNK} WHEN 1 THEN {readable_grade_sql} END"
    return labels.selectExpr("doc_id", f"{grade_sql} AS grade")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``num_folds``, equals ``fold``."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1024-token training sequences."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), standard_tokenizer()
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document match counts by pattern, their span digest, and all spans as text."""

    def filter_spans_sql(*kinds: str) -> str:
        return f"filter(spans, span -> span.kind IN ({', '.join(map(text, kinds))}))"

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    kinds = [pattern.kind for pattern in PATTERNS]
    docs = read_table(spark, data_dir, "documents")
    return find_secrets(docs, Scanner(whole_matches=True)).selectExpr(
        "doc_id",
        *(f"bigint(size({filter_spans_sql(kind)})) AS n_{kind}" for kind in kinds),
        f"sha2({format_spans_sql(filter_spans_sql(*kinds))}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding a quarter of the labels out of training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    scores = score_toxicity(docs, model, threshold=0.3)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 85% similarity of three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinHashConfig(shingle_words=3, threshold=0.85))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and attention models.

    A tenth of the documents are held out of training. Rows are deduplicated by id, keeping the
    maximum text value. Rows with a null id are dropped.
    """
    docs = select_texts_with_unique_ids(read_table(spark, data_dir, "documents"))
    is_held_out = in_fold(0, 10)
    unigrams = fit_unigrams(docs.where(~is_held_out))
    encoder = SubwordEncoder(standard_tokenizer())
    features = materialize(compute_word_columns(docs, unigrams.common, encoder))
    model = fit_language_model(
        features.where(~is_held_out), NetworkConfig(encoder.tokens)
    )
    baseline = unigrams.scores(features).withColumnRenamed("score", "base_score")
    return baseline.join(score_texts(features, model), "doc_id").select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigrams.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being readable, and keep flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, graded_labels(read_table(spark, data_dir, "labels")))
    return grade_documents(docs, model, READABLE)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is kept."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the lines that share 80% of their tokens with an earlier line."""
    docs = read_table(spark, data_dir, "documents")
    return line_removal_report(docs, find_duplicate_lines(docs))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = SentencePieceModel(vocabulary_file("piece_bpe_32k.model"))
    return encode_documents(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode_ids("ids", model), 256).alias("decoded_sha256"),
    )
