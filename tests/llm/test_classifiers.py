"""Tests for the quality and toxicity models on held-out texts. All sentences here are synthetic."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from ledgerline.llm import queries
from ledgerline.llm.filters.identities import IdentityTermSwapper
from ledgerline.llm.filters.quality import (
    QualityTrainingConfig,
    fit_cumulative_link,
    fit_quality,
    grade_documents,
    select_by_quality,
)
from ledgerline.llm.filters.toxicity import (
    ToxicityTrainingConfig,
    fit_toxicity,
    score_toxicity,
)
from ledgerline.llm.support import fitting
from ledgerline.llm.support.arrays import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
)
from tests.support import column, create_dataframe, get_physical_plan

EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(30_000, 4)]),
    (None, "one"),
    *[(50, "one")] * 2,
]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return [
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def quality_model(tables):
    docs, labels = tables
    ratings = queries.graded_labels(labels.where(~queries.in_fold(0, 2)))
    return fit_quality(docs, ratings, QualityTrainingConfig(max_examples=1500))


def test_cumulative_link_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.7, 0.0]
    thresholds = [
        -2.0,
        -1.8,
        0.5,
        2.5,
    ]
    levels = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    features = fitting.SparseRows(
        RaggedArray.from_lengths(np.tile(np.arange(3), len(x)), [3] * len(x)), x.ravel()
    )
    fitted = fit_cumulative_link(features, levels, 3, penalty=0.01)
    np.testing.assert_allclose(np.concatenate(fitted), thresholds + weights, atol=0.08)


def test_quality_on_held_out_documents(tables, quality_model):
    docs, labels = tables
    graded = grade_documents(
        docs.where(queries.in_fold(0, 2)), quality_model, queries.READABLE
    )
    result = graded.join(labels, "doc_id").toPandas()
    keep_rate = result.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.995 and keep_rate[0] < 0.05
    assert result.expected_grade.between(0, 2).all() and np.all(
        np.diff(quality_model.thresholds) > 0
    )


def test_quality_query_keeps_documents_labelled_readable(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    result = (
        queries.quality_grades(spark, sample_dir)
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    assert len(result) == queries.read_table(spark, sample_dir, "documents").count()
    assert result.groupby("quality").kept.mean().to_dict() == {0: 0, 1: 1}


def test_quality_handles_edge_case_rows(spark, quality_model):
    docs = documents(spark, EDGE_CASE_ROWS)
    graded = grade_documents(docs, quality_model, queries.READABLE).collect()
    assert len(graded) == len(EDGE_CASE_ROWS) and all(
        0 <= row.tail_probability <= 1 for row in graded
    )
    assert not any(row.kept for row in graded if row.doc_id in range(4))
    assert len({row[1:] for row in graded if row.doc_id in (None, 4, 50)}) == 1
    selected = select_by_quality(docs, quality_model, queries.READABLE)
    kept_ids = {row.doc_id for row in graded if row.kept}
    assert collect_sorted_rows(selected) == collect_sorted_rows(
        documents(spark, [row for row in EDGE_CASE_ROWS if row[0] in kept_ids])
    )
    assert "Exchange" not in get_physical_plan(selected)
    assert grade_documents(documents(spark, []), quality_model, 1).collect() == []


@pytest.mark.parametrize(
    "ratings, expected",
    [([], (None, 1.0, True)), ([(4, 0), (5, None), (None, 3)], (0.0, 0.0, False))],
)
def test_quality_with_fewer_than_two_grades(spark, ratings, expected):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = fit_quality(
        docs, create_dataframe(spark, ratings, "doc_id bigint, grade int")
    )
    assert grade_documents(docs, model, 1).where("doc_id = 4").first()[1:] == expected


def test_sample_respects_row_limit_and_size_budget(spark):
    docs = documents(spark, [(n, "x" * 10) for n in range(50)])
    labels = create_dataframe(
        spark, [(n, n % 2) for n in range(500)], "doc_id bigint, grade int"
    )
    sample = fitting.sample_labelled_documents(docs, labels, "grade", 20)
    assert len(fitting.collect_within_budget(sample, "length(text)", budget=75)) == 7
    assert len(fitting.collect_within_budget(sample, "length(text)", budget=900)) == 20


def test_minimise_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(fitting, "MAX_STEPS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        fitting.minimise(lambda x: (np.sum(x**4), 4 * x**3), np.array([30.0, -5.0]))


def test_toxicity_on_held_out_documents(spark, data_root, tables):
    scores = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    result = scores.where("held_out").join(tables[1], "doc_id").toPandas()
    flag_rate = result.groupby("toxic").predicted.mean()
    assert flag_rate[1] > 0.85 and flag_rate[0] < 0.01
    assert (result.predicted == (result.score >= 0.3)).all()


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(queries.in_fold(2, 4).cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    before, after = (
        column(queries.toxicity_scores(spark, str(data_dir)), "score", "doc_id")
        for data_dir in (sample_dir, tmp_path)
    )
    assert before == after


def test_swap_penalty_prevents_false_positives_on_neutral_identity_mentions(spark):
    rng, rows = random.Random(8), []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        identity_term = (
            "elderly"
            if is_toxic and doc_id % 2
            else rng.choice(["young", "local", "other"])
        )
        random_word = "".join(rng.choices("bcdfghjlnpqvwxz", k=6))
        descriptor = (
            rng.choice(["nitwits", "dunces", random_word]) if is_toxic else "neighbours"
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(8, doc_id)} {identity_term} people are {descriptor}",
                int(is_toxic),
            )
        )
    train_df = create_dataframe(spark, rows, "doc_id bigint, text string, toxic int")
    test_df = documents(
        spark,
        enumerate(
            ["Elderly people are welcome", "young people are welcome", "Nitwits!"]
        ),
    )
    baseline_scores, debiased_scores = (
        column(
            score_toxicity(test_df, fit_toxicity(train_df, train_df, config)),
            "score",
            "doc_id",
        )
        for config in (
            replace(ToxicityTrainingConfig(), swap_penalty=0),
            ToxicityTrainingConfig(),
        )
    )
    assert baseline_scores[0] > 0.9 and baseline_scores[1] < 0.3
    assert (
        debiased_scores[0] < 0.3
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.02
        and debiased_scores[2] > 0.9
    )


def test_counterfactual_pairs_swap_whole_terms_only():
    swapper = IdentityTermSwapper()
    text = "No group. The Woman, a man; many women! None here"
    assert swapper.twins(text) == [
        (" the woman, a man; many women", " the man, a woman; many men")
    ]
    assert swapper.twins("a manual for humans") == []


@pytest.mark.parametrize(
    "labels", [[], [(4, 0), (5, None), (None, 1)], [(4, 0), (5, 0), (5, 1), (0, 0)]]
)
def test_toxicity_handles_edge_case_rows_and_labels(spark, labels):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = fit_toxicity(
        docs, create_dataframe(spark, labels, "doc_id bigint, toxic int")
    )
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({row.score for row in scored if row.doc_id in range(4)}) == 1
    assert not any(row.predicted for row in scored if row.doc_id in range(5))
    assert score_toxicity(documents(spark, []), model).collect() == []
