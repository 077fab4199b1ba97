"""Tests that queries with a SQL equivalent return the same rows as that SQL in DuckDB."""

from __future__ import annotations

import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline.llm import queries, statements
from tests.support import assert_same_rows


def stated(data_dir: str, sql: str) -> pa.Table:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 10 == 0 for doc_id in table["doc_id"].to_pylist()
    ]
    with duckdb.connect() as conn:
        conn.register("documents", table.append_column("held_out", pa.array(held_out)))
        return pa.table(conn.sql(sql))


def test_exact_duplicate_groups(spark, sample_dir):
    expected = stated(sample_dir, statements.EXACT_DUPLICATE_GROUPS)
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)


def test_language_model_scores(spark, sample_dir):
    expected = stated(sample_dir, statements.UNIGRAM_BASELINE)
    scores = queries.language_model_scores(spark, sample_dir).toArrow()
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert 10 ** (-held_out.score.sum() / held_out.n_subwords.sum()) < 250
