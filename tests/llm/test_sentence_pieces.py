"""Tests that encoding and decoding match the sentencepiece library."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ledgerline.llm.queries import sentence_piece_digests
from ledgerline.llm.support.arrays import RaggedArray
from ledgerline.llm.support.words import CachedWordEncoder
from ledgerline.llm.tokens.files import vocabulary_file
from ledgerline.llm.tokens.sentence_pieces import (
    SentencePieceModel,
    decode_ids,
    encode_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    load_sample_texts,
)

FRAGMENTS = [
    *"ab=-▁ \n\t1é東🙂\U0010fffd\x00",
    "aaaa",
    "=====",
    " " * 17,
    "the",
    "ing",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(vocabulary_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(vocabulary_file("piece_bpe_32k.model"))
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encode_matches_sentencepiece(model, library, texts):
    ids = CachedWordEncoder(model.encode_words).encode(
        model.cut_into_words(pa.array(texts))
    )
    assert [row.tolist() for row in ids] == library.encode(texts)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(model, library, rows):
    texts = model.decode(RaggedArray.from_lists(pa.array(rows, pa.list_(pa.int32()))))
    assert texts.to_pylist() == [library.decode(row) for row in rows]


def test_decode_rejects_out_of_range_token_id(model):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        model.decode(RaggedArray.from_lists(pa.array([[5, 32_000]])))


def test_edge_case_rows_round_trip(spark, model, library):
    long_text = generate_text(30_000, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", ""),
        "a" * 200_001,
        " " * 200_003 + "x",
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(50, "twice")] * 2]
    encoded_df = encode_documents(documents(spark, rows), model)
    expected = [
        (i, ids := library.encode(text or ""), library.decode(ids)) for i, text in rows
    ]
    assert collect_sorted_rows(
        encoded_df.select("*", decode_ids("ids", model))
    ) == sort_rows(expected)
    empty_df = encode_documents(documents(spark, []), model)
    assert empty_df.select(decode_ids("ids", model)).collect() == []


def test_sample_data_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for doc_id, text in load_sample_texts(sample_dir).items():
        ids = library.encode(text)
        values = (",".join(map(str, ids)), library.decode(ids))
        expected.append(
            (doc_id, len(ids), *(sha256(v.encode()).hexdigest() for v in values))
        )
    assert collect_sorted_rows(sentence_piece_digests(spark, sample_dir)) == sort_rows(
        expected
    )
