"""Tests for attention model causality, normalization and training, and for the unigram baseline."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from ledgerline.llm.scoring.attention import AttentionNetwork, NetworkConfig, windows
from ledgerline.llm.scoring.language_model import (
    SubwordEncoder,
    TrainingConfig,
    fit_language_model,
    score_texts,
)
from ledgerline.llm.scoring.unigrams import fit_unigrams
from ledgerline.llm.scoring.word_pass import compute_word_columns
from ledgerline.llm.support.arrays import RaggedArray
from ledgerline.llm.support.documents import select_texts_with_unique_ids
from ledgerline.llm.support.tables import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import column

SMALL_MODEL_SHAPE = NetworkConfig(tokens=7, width=4, context=5, classes=3)


def tokenize_subwords(docs, tokenizer):
    return compute_word_columns(docs, SubwordEncoder(tokenizer))


def compute_unigram_scores(docs, unigrams):
    return unigrams.scores(
        materialize(
            compute_word_columns(select_texts_with_unique_ids(docs), unigrams.common)
        )
    )


def generate_story(seed: int) -> str:
    """Generate "<animal> like <food>" sentences in which the first word determines the last."""
    pairs = [("cats", "fish"), ("dogs", "bones"), ("cows", "grass"), ("bees", "honey")]
    return "".join(
        f" {animal} like {food}"
        for animal, food in random.Random(seed).choices(pairs, k=300)
    )


@pytest.fixture(scope="module")
def model(spark, tokenizer):
    docs = documents(spark, [(seed, generate_story(seed)) for seed in range(600)])
    tokenized_df = materialize(tokenize_subwords(docs.coalesce(2), tokenizer))
    return fit_language_model(
        tokenized_df, NetworkConfig(tokenizer.size + 1), TrainingConfig(batch=32)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    params = rng.normal(0, 0.5, len(SMALL_MODEL_SHAPE.initial(np.ones(3))))
    inputs = rng.integers(7, size=(4, 5))
    classes = rng.integers(3, size=(4, 5))
    loss_mask = rng.random((4, 5)) < 0.8

    def loss(weights: np.ndarray) -> float:
        return (
            -AttentionNetwork(SMALL_MODEL_SHAPE, weights)
            .forward(inputs)
            .log_probabilities(classes)[loss_mask]
            .sum()
        )

    network = AttentionNetwork(SMALL_MODEL_SHAPE, params)
    gradients = network.backward(network.forward(inputs), classes, loss_mask)
    gradients["embedding"] = np.eye(7)[inputs.ravel()].T @ gradients["embedding"]
    numerical_gradients = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    np.testing.assert_allclose(
        np.concatenate([g.ravel() for g in gradients.values()]),
        numerical_gradients,
        atol=1e-6,
    )


def test_attention_is_causal():
    network = AttentionNetwork(SMALL_MODEL_SHAPE, SMALL_MODEL_SHAPE.initial(np.ones(3)))
    odds = network.forward(np.array([[1, 2, 3, 4, 5], [1, 2, 3, 0, 6]])).odds.reshape(
        3, 2, 5
    )
    np.testing.assert_allclose(odds[:, 0, :3], odds[:, 1, :3], rtol=1e-6)
    assert not np.allclose(odds[:, 0, 3], odds[:, 1, 3])


@pytest.mark.parametrize("stride", [1, 3, 5])
def test_windows_count_each_token_once_with_correct_context(stride):
    lengths = [0, 3, 4, 5, 7, 8, 31]
    ids = RaggedArray.from_lengths(np.arange(1, sum(lengths) + 1), lengths).ending_in(0)
    seen = [[] for _ in lengths]
    for batch in windows(ids, 5, stride, batch=4):
        for row, step in zip(*np.nonzero(batch.counted)):
            context = [0, *seen[batch.texts[row]]]
            position = batch.first + step
            assert (
                batch.inputs[row, : position + 1].tolist() == context[-position - 1 :]
            )
            assert position >= min(5 - stride, len(context) - 1)
            seen[batch.texts[row]].append(batch.targets[row, step])
    assert seen == [row.tolist() for row in ids]


def test_next_token_probabilities_sum_to_one(model):
    output = AttentionNetwork(model.shape, model.parameters).forward(
        np.arange(model.shape.context)[None]
    )
    token_probs = (output.odds / output.totals)[model.classes] * np.exp(
        model.log_shares
    )[:, None]
    np.testing.assert_allclose(token_probs.sum(axis=0), 1, rtol=1e-5)


def test_attention_learns_dependencies_beyond_previous_token(spark, tokenizer, model):
    tokenized_df = tokenize_subwords(
        documents(spark, [(0, generate_story(9999))]), tokenizer
    )
    sentence_perplexity = 10 ** (-score_texts(tokenized_df, model).first().score / 300)
    assert 4 <= sentence_perplexity < 6


def test_edge_case_rows_are_scored_independently(spark, tokenizer, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 5)]),
        (None, "one"),
        *[(50, "one")] * 2,
    ]
    tokenized_df = tokenize_subwords(documents(spark, rows).coalesce(2), tokenizer)
    scored = score_texts(tokenized_df, model).collect()
    assert len(scored) == len(rows) and all(-math.inf < row.score < 0 for row in scored)
    for equivalent_ids in ((0, 1), (None, 4, 50)):
        assert (
            np.ptp([row.score for row in scored if row.doc_id in equivalent_ids]) < 1e-4
        )


def test_empty_training_set_gives_near_uniform_distribution(spark, tokenizer):
    empty_df = documents(spark, [])
    config = replace(SMALL_MODEL_SHAPE, tokens=tokenizer.size + 1)
    untrained = fit_language_model(tokenize_subwords(empty_df, tokenizer), config)
    empty_text_df = tokenize_subwords(documents(spark, [(1, "")]), tokenizer)
    assert score_texts(empty_text_df, untrained).first().score == pytest.approx(
        -4.7, abs=0.1
    )
    assert (
        score_texts(tokenize_subwords(empty_df, tokenizer), untrained).collect() == []
    )
    unigrams = fit_unigrams(empty_df)
    assert compute_unigram_scores(documents(spark, [(1, "a b")]), unigrams).first() == (
        1,
        3,
        0,
        pytest.approx(0),
    )
    assert compute_unigram_scores(empty_df, unigrams).collect() == []


@pytest.mark.parametrize("common_words", [0, 40, 10_000])
def test_unigram_scores_are_independent_of_common_word_limit(spark, common_words):
    def tokenize(text: str | None) -> list:
        return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), "end"]

    texts = [
        *EDGE_CASE_TEXTS,
        "ONE Äö " + "x" * 99,
        *(generate_text(200, seed) for seed in range(20)),
    ]
    counts = Counter(token for text in texts[::2] for token in tokenize(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    docs = documents(spark, [*enumerate(texts), (4, "one"), (None, "no id")])
    unigrams = fit_unigrams(
        documents(spark, enumerate(texts[::2])), common_words=common_words
    )
    scores = compute_unigram_scores(docs, unigrams)
    counts_by_doc = [[counts[token] for token in tokenize(text)] for text in texts]
    assert column(scores, "n_tokens", "doc_id") == [
        len(token_counts) for token_counts in counts_by_doc
    ]
    assert column(scores, "n_known", "doc_id") == [
        np.count_nonzero(token_counts) for token_counts in counts_by_doc
    ]
    expected = [
        sum(math.log10((count + 0.1) / total) for count in token_counts)
        for token_counts in counts_by_doc
    ]
    assert column(scores, "score", "doc_id") == pytest.approx(expected)
