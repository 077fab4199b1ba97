"""Text quality grading using ordinal regression with a cumulative logit link.

All grades share one weight vector over hashed text features. Ordered thresholds map the resulting
latent score to grades: P(grade >= g) = sigmoid(score - threshold of g).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, exp, lit

from ledgerline.llm.support.arrays import RaggedArray, run_starts, iter_column_slices
from ledgerline.llm.support.documents import sanitize_text
from ledgerline.llm.support.fitting import (
    SparseRows,
    featurize_sample,
    collect_within_budget,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from ledgerline.llm.support.tables import Workspace
from ledgerline.llm.support.words import Words, hash_strings, mix64

# A word shape has one symbol per run of the same character class. Non-ASCII bytes count as letters.
SHAPE_CHAR_CLASSES = {
    "a": range(ord("a"), ord("z") + 1),
    "A": range(ord("A"), ord("Z") + 1),
    "0": b"0123456789",
}
MAX_WORD_LENGTH = 12
FEATURES_PER_WORD = 4


@dataclass(frozen=True)
class QualityTrainingConfig:
    """The sample is capped at ``max_examples`` documents and ``max_entries`` feature values."""

    max_examples: int = 10_000
    max_entries: int = 4_000_000
    hash_bits: int = 16
    weight_penalty: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model over the ascending training ``grades``; all but the lowest have a threshold."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the latent score of the full text, on the same scale as the thresholds."""

        @arrow_udf("double")
        def latent_score(texts: pa.Array) -> pa.Array:
            matrices = (
                text_features(chunk, len(self.weights))
                for chunk in iter_column_slices(texts)
            )
            return pa.array(
                np.concatenate([matrix.times(self.weights) for matrix in matrices])
            )

        return latent_score(sanitize_text(text))

    def tail_probability(self, score: Column, min_grade: int) -> Column:
        """Return P(grade >= ``min_grade``), or 1 if the model was trained without ratings."""
        grade_index = int(np.searchsorted(self.grades, min_grade))
        if grade_index == 0 or grade_index == len(self.grades):
            return lit(float(grade_index == 0))
        return 1 / (1 + exp(float(self.thresholds[grade_index - 1]) - score))

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade, or null if trained without ratings."""
        expected = lit(float(self.grades[0]) if len(self.grades) else None).cast(
            "double"
        )
        for prev_grade, grade in zip(self.grades.tolist(), self.grades[1:].tolist()):
            expected += (grade - prev_grade) * self.tail_probability(score, grade)
        return expected


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit a model to ``ratings``, which has ``doc_id`` and an integer ``grade`` (higher is better).

    Ratings with a null id or grade are ignored. If an id has several ratings, the highest is used.
    """
    width = 1 << config.hash_bits
    sample = sample_labelled_documents(docs, ratings, "grade", config.max_examples)
    with Workspace(docs.sparkSession) as workspace:
        featurized = workspace.store(
            featurize_sample(sample, lambda texts: text_features(texts, width))
        )
        examples = collect_within_budget(
            featurized, "size(features.values)", config.max_entries
        )
    grades, levels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(width))
    features = SparseRows.from_arrow(examples["features"])
    thresholds, weights = fit_cumulative_link(
        features, levels, width, config.weight_penalty
    )
    return QualityModel(grades, thresholds, weights)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    A row is kept if its tail probability, P(grade >= ``min_grade``), is at least
    ``min_probability``. Null text is graded as empty, and text without words is never kept. All
    rows are graded, including duplicates and rows with a null id.
    """
    scored = docs.select(
        "doc_id", model.score("text").alias("score"), _has_words().alias("worded")
    )
    probability = model.tail_probability(col("score"), min_grade)
    return scored.select(
        "doc_id",
        model.expected_grade(col("score")).alias("expected_grade"),
        probability.alias("tail_probability"),
        (col("worded") & (probability >= min_probability)).alias("kept"),
    )


def select_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` keeps, with all columns and without a shuffle."""
    probability = model.tail_probability(model.score("text"), min_grade)
    return docs.where(_has_words() & (probability >= min_probability))


def text_features(texts: pa.Array, width: int) -> SparseRows:
    """Return a unit vector per text: the square roots of its hashed features' relative frequencies.

    Each word contributes four features: its lowercase form, its shape, its length, and whether it
    repeats the previous word or an earlier bigram.
    """
    words = Words.at_white_space(texts)
    vocabulary = words.vocabulary
    tokens = words.texts.values
    lengths = np.minimum(pc.utf8_length(vocabulary).to_numpy(), MAX_WORD_LENGTH)

    def hash_features(feature_type: int, codes: np.ndarray) -> np.ndarray:
        return (
            mix64(codes.astype(np.uint64) * FEATURES_PER_WORD + feature_type) % width
        ).astype(np.int32)

    token_features = [
        hash_features(0, hash_strings(pc.utf8_lower(vocabulary)))[tokens],
        hash_features(1, hash_strings(_word_shapes(vocabulary)))[tokens],
        hash_features(2, lengths)[tokens],
        hash_features(3, np.arange(3))[_repetition_codes(words.texts)],
    ]
    counts = SparseRows.counting(
        RaggedArray(
            np.stack(token_features, axis=1).ravel(),
            words.texts.offsets * FEATURES_PER_WORD,
        )
    )
    totals = np.repeat(words.texts.lengths * FEATURES_PER_WORD, counts.columns.lengths)
    return SparseRows(
        counts.columns, np.sqrt(counts.values / totals).astype(np.float32)
    )


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, width: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by penalised maximum likelihood. Levels must be contiguous from 0.

    A level's probability is the difference of two tail probabilities, so out-of-order thresholds
    have zero likelihood and the optimiser never accepts them.
    """
    n_thresholds = levels.max()

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bounds = np.concatenate(([-np.inf], params[:n_thresholds], [np.inf]))
        weights = params[n_thresholds:]
        gaps = np.diff(bounds)
        if gaps.min() <= 0:
            return np.inf, params
        scores = features.times(weights)
        lower_margin = scores - bounds[levels]
        upper_margin = bounds[levels + 1] - scores
        gap_factor = -np.expm1(-gaps)
        loss = np.sum(
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)[levels]
        )
        gap_grad = (np.exp(-gaps) / gap_factor)[levels]
        lower_grad = sigmoid(-lower_margin) + gap_grad
        upper_grad = -sigmoid(-upper_margin) - gap_grad
        threshold_grad = (
            np.bincount(levels, lower_grad)[1:] + np.bincount(levels, upper_grad)[:-1]
        )
        weight_grad = (
            features.transposed_times(-lower_grad - upper_grad, width)
            + penalty * weights
        )
        return loss + penalty / 2 * (weights @ weights), np.concatenate(
            (threshold_grad, weight_grad)
        )

    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_params = np.concatenate(
        (np.log(cumulative_probs / (1 - cumulative_probs)), np.zeros(width))
    )
    fitted_params = minimise(objective, initial_params, tolerance=1e-5)
    return fitted_params[:n_thresholds], fitted_params[n_thresholds:]


def _has_words() -> Column:
    return coalesce(col("text").rlike(r"\S"), lit(False))


def _word_shapes(words: pa.Array) -> pa.Array:
    byte_to_class = np.where(np.arange(256) < 128, np.arange(256), ord("a")).astype(
        np.uint8
    )
    for symbol, byte_values in SHAPE_CHAR_CLASSES.items():
        byte_to_class[list(byte_values)] = ord(symbol)
    utf8 = RaggedArray.from_bytes(words)
    char_classes = utf8.with_values(byte_to_class[utf8.values])
    return char_classes.where(
        run_starts(char_classes.values, char_classes.row_numbers())
    ).to_bytes()


def _repetition_codes(texts: RaggedArray) -> np.ndarray:
    """Encode each word as 2 if it repeats the previous word, 1 if it repeats a bigram, else 0."""
    rows = texts.row_numbers()
    tokens = texts.values.astype(np.uint64) + 1
    prev_tokens = np.where(run_starts(rows), 0, np.roll(tokens, 1))
    bigram_hashes = mix64(prev_tokens << 32 | tokens) + rows.astype(np.uint64)
    is_repeated = np.ones(len(tokens), np.int64)
    is_repeated[np.unique(bigram_hashes, return_index=True)[1]] = 0
    return np.where(prev_tokens == tokens, 2, is_repeated)
