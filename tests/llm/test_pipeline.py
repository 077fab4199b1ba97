"""End-to-end tests that packed sequences reflect every stage. The texts and key are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm.queries import read_table
from ledgerline.llm.support.tables import materialize
from ledgerline.llm.tokens.files import vocabulary_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from tests.support import create_dataframe

FAKE_SECRET_KEY = "9f3c1e7a5b0d48c2a6e1f7b3d905c84e"


def test_pipeline_handles_injected_cases_and_keeps_clean_documents(
    spark, sample_dir, tmp_path
):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_df = (
        docs.join(labels.where("quality = 1"), "doc_id")
        .where("lang = 'en'")
        .orderBy("doc_id")
    )
    words = " ".join(row.text for row in high_quality_df.collect()).split()
    first, second, third = (" ".join(words[start::100][:300]) for start in range(3))
    cases = {
        5000: (first, first),
        5001: (first, None),
        5002: (f"{first} more\n{second}", second),
        5003: (first.replace(" the ", " the\n"), None),
        5004: (f'{third} token = "{FAKE_SECRET_KEY}"', f'{third} token = "[SECRET]"'),
        5005: ("BUY!! NOW!! " * 100, None),
    }
    injected_df = create_dataframe(
        spark,
        [(i, text, "en", "test", len(text)) for i, (text, _) in cases.items()],
        docs.schema,
    )
    docs.union(injected_df).write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    decoded_texts = {
        doc_id: reference_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert {i: decoded_texts.get(i) for i in cases} == {
        i: expected for i, (_, expected) in cases.items()
    }
    labels_pdf = labels.toPandas().assign(
        kept=lambda pdf: pdf.doc_id.isin(decoded_texts)
    )
    retention_rates = labels_pdf.groupby("quality").kept.mean()
    assert retention_rates[0] == 0 and retention_rates[1] > 0.8


EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 6)], 9000),
    (None, "no id"),
    *[(1, "twice")] * 2,
]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, sample_dir, name, stage
):
    expected_by_stage = {
        "quality_classifier": EDGE_CASE_ROWS[4:],
        "minhash_near_dedup": EDGE_CASE_ROWS[:-1],
    }
    expected_rows = expected_by_stage.get(name, EDGE_CASE_ROWS)
    docs, expected = (
        documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        for rows in (EDGE_CASE_ROWS, expected_rows)
    )
    result = materialize(stage(spark, docs, sample_dir))
    assert result.dtypes == docs.dtypes and collect_sorted_rows(
        result
    ) == collect_sorted_rows(expected)


def test_empty_input_produces_no_sequences(spark, sample_dir, tmp_path, monkeypatch):
    for name in ("documents", "labels"):
        empty_df = read_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(corpus_pipeline, "get_session", lambda: spark)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences")])
    assert spark.read.parquet(str(tmp_path / "sequences")).collect() == []
