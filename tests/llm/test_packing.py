"""Tests for sequence packing: token preservation, utilization and best-fit decreasing placement."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm.queries import packed_pieces
from ledgerline.llm.tokens.byte_pairs import BytePairTokenizer
from ledgerline.llm.tokens.files import vocabulary_file
from ledgerline.llm.tokens.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    load_sample_texts,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    *" \n\t\r'  \x85.1é²ª東🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    "Word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library_ids():
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encode(tokenizer):
    return tokenizer.encoder()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_pretokenization_preserves_token_ids(encode, library_ids, texts):
    assert [ids.tolist() for ids in encode(pa.array(texts))] == [
        library_ids(t) for t in texts
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        BytePairTokenizer.load(vocabulary_file("word_bpe_49k.json"))


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 70))
def test_best_fit_decreasing_matches_linear_scan(data, capacity):
    lengths = np.array(data.draw(st.lists(st.integers(1, capacity), min_size=1)))
    windows, offsets = best_fit_decreasing(lengths, capacity)
    fill_levels = {}
    for piece in np.argsort(-lengths, kind="stable"):
        best_fill = max(
            (f for f in fill_levels.values() if f + lengths[piece] <= capacity),
            default=0,
        )
        assert offsets[piece] == fill_levels.get(windows[piece], 0) == best_fill
        fill_levels[windows[piece]] = best_fill + lengths[piece]


def test_edge_case_rows_are_packed_without_token_loss(spark, tokenizer, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(30_000, 1)),
        (None, "no id"),
        *[(21, "twice")] * 2,
    ]
    pieces = pack_documents(
        documents(spark, rows), tokenizer, window=50, pool_tokens=100
    )
    expected = []
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 0], "<u4")
        expected += [
            (doc_id, start, len(ids), ids[start : start + 50].tobytes())
            for start in range(0, len(ids), 50)
        ]
    assert collect_sorted_rows(
        pieces.select("doc_id", "start", "doc_tokens", "ids")
    ) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(pieces)
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_packing_is_independent_of_row_order(spark, tokenizer):
    rows = [(doc_id, "word " * (doc_id % 7)) for doc_id in range(40)]
    forward_result, reversed_result = (
        collect_sorted_rows(
            pack_documents(
                documents(spark, ordered_rows).coalesce(1), tokenizer, window=16
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_sequence_ids_are_unique_after_coalesce(spark, tokenizer):
    docs = spark.range(0, 6, 1, 3).selectExpr("id AS doc_id", "'' AS text")
    pieces = pack_documents(docs, tokenizer, window=1).coalesce(1).collect()
    assert len({piece.sequence_id for piece in pieces}) == 6


def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, tokenizer, library_ids
):
    rows = [(1, " a" * 9), (2, " b" * 2), (3, " c" * 7)]
    pieces = pack_documents(documents(spark, rows).coalesce(1), tokenizer, window=14)
    a, b, c = library_ids(" a b c")
    actual = {
        row.length: (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.offsets)
        for row in assemble_sequences(pieces, window=14).collect()
    }
    assert actual == {
        13: ([*[a] * 9, 0, b, b, 0, 0], [1, 2], [0, 10]),
        8: ([*[c] * 7, 0], [3], [0]),
    }


def test_sample_data_is_packed_with_high_utilization(spark, sample_dir, library_ids):
    ids_by_doc = {
        doc_id: [*library_ids(text), 0]
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    covered_positions = defaultdict(list)
    fill_levels = defaultdict(int)
    for piece in packed_pieces(spark, sample_dir).orderBy("offset").collect():
        token_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids),
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.offset == fill_levels[piece.sequence_id]
        covered_positions[piece.doc_id] += range(
            piece.start, piece.start + piece.length
        )
        fill_levels[piece.sequence_id] += piece.length
    assert all(
        sorted(covered_positions[doc_id]) == list(range(len(token_ids)))
        for doc_id, token_ids in ids_by_doc.items()
    )
    assert (
        max(fill_levels.values()) == 1024
        and np.mean(list(fill_levels.values())) > 0.99 * 1024
    )
