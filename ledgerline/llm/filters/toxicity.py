"""A toxicity classifier trained to be invariant to identity terms.

Abusive text often names its target, so a naive classifier learns to flag any mention of a group.
Each labelled sentence with an identity term is therefore paired with a term-swapped counterfactual,
and the loss penalises their logit difference (counterfactual logit pairing; Garg et al., AIES 2019).

The model is a logistic regression on words and word stems chosen by supervised feature selection.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, log

from ledgerline.llm.filters.identities import IDENTITY_TERMS, IdentityTermSwapper
from ledgerline.llm.support.arrays import (
    RaggedArray,
    rebatch_by_size,
    iter_column_slices,
)
from ledgerline.llm.support.documents import sanitize_text
from ledgerline.llm.support.fitting import (
    SPARSE_ROW_DDL,
    SparseRows,
    featurize_sample,
    collect_within_budget,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from ledgerline.llm.support.tables import Workspace
from ledgerline.llm.support.words import Words, hash_strings
from ledgerline.session import run_concurrently

STEM_LENGTHS = (3, 5, 7)
# Just enough regularisation to keep the intercept finite when all labels are the same.
INTERCEPT_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """The sample is capped at ``max_examples`` documents and ``max_entries`` feature values.

    Counterfactual pairs have a separate ``max_entries`` budget. Up to ``max_features`` features are
    selected from those over-represented in toxic texts with a likelihood-ratio statistic of at
    least ``min_evidence``. ``swap_penalty`` weights each pair's squared logit difference relative
    to one example's log loss.
    """

    max_examples: int = 20_000
    max_entries: int = 4_000_000
    max_features: int = 20_000
    min_evidence: float = 11.0
    weight_penalty: float = 0.1
    swap_penalty: float = 5.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes and their weights, followed by the text-length weight and intercept."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            matrices = (
                design_matrix(chunk, self.features)
                for chunk in iter_column_slices(texts)
            )
            return pa.array(
                sigmoid(
                    np.concatenate([matrix.times(self.weights) for matrix in matrices])
                )
            )

        return toxicity(sanitize_text(text))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Labels containing a null are ignored, and an id with conflicting labels counts as toxic. An empty
    text is always added as a negative example, so a model trained without labels flags nothing.
    """
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.store(
            sample_labelled_documents(docs, labels, "toxic", config.max_examples)
        )
        features = _select_features(sample, config)
        swapper = IdentityTermSwapper(config.identity_terms)
        examples, pairs = run_concurrently(
            docs.sparkSession,
            lambda: workspace.store(
                featurize_sample(sample, lambda texts: design_matrix(texts, features))
            ),
            lambda: workspace.store(
                _build_counterfactual_pairs(sample, features, swapper)
            ),
        )
        examples = collect_within_budget(
            examples, "size(features.values)", config.max_entries
        )
        pairs = collect_within_budget(
            pairs, "size(own.values) + size(twin.values)", config.max_entries
        )
    weights = _fit(
        SparseRows.from_arrow(examples["features"]),
        examples["label"].to_numpy() > 0,
        [SparseRows.from_arrow(pairs[column]) for column in ("own", "twin")],
        len(features) + 2,
        config,
    )
    return ToxicityModel(features, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    Scores depend only on the text, and null text is treated as empty. All rows are scored,
    including duplicates and rows with a null id.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def design_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build a row per text: log2(1 + count) of the sorted ``features``, log length and intercept."""
    tokens, hashes = _extract_words_and_features(texts)
    columns = (
        pc.index_in(pa.array(hashes.values), pa.array(features))
        .fill_null(-1)
        .to_numpy()
    )
    counts = SparseRows.counting(
        tokens.expand(hashes.with_values(columns).where(columns >= 0))
    )
    log_counts = counts.columns.with_values(np.log2(1 + counts.values))
    return SparseRows(
        counts.columns.ending_in(len(features)).ending_in(len(features) + 1),
        log_counts.ending_in(np.log1p(tokens.lengths / 100)).ending_in(1).values,
    )


def _extract_words_and_features(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the token ids of each text and the term and stem hashes of each vocabulary word."""
    words = Words.at_white_space(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    terms = Words.from_lists(pc.split_pattern_regex(lowercased, r"[^\pL\pM\pN]+"))
    term_lengths = pc.utf8_length(terms.vocabulary).to_numpy()
    stem_hashes = [
        hash_strings(pc.utf8_slice_codeunits(terms.vocabulary, 0, n)) + n
        for n in STEM_LENGTHS
    ]
    hashes = np.stack([hash_strings(terms.vocabulary), *stem_hashes], axis=1).view(
        np.int64
    )
    has_feature = term_lengths[:, None] >= np.array([1, *STEM_LENGTHS])
    term_features = RaggedArray.from_lengths(
        hashes[has_feature], has_feature.sum(axis=1)
    )
    return words.texts, terms.texts.expand(term_features)


def _select_features(sample: DataFrame, config: ToxicityTrainingConfig) -> np.ndarray:
    """Select features over-represented in toxic texts, using a likelihood-ratio test (G-test)."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            tokens, hashes = _extract_words_and_features(batch["text"])
            features, feature_indices = np.unique(hashes.values, return_inverse=True)
            doc_features = tokens.expand(
                hashes.with_values(feature_indices)
            ).distinct()[0]
            is_toxic = np.repeat(batch["label"].to_numpy() > 0, doc_features.lengths)
            columns = {
                "feature": features,
                "toxic": np.bincount(
                    doc_features.values[is_toxic], minlength=len(features)
                ),
                "harmless": np.bincount(
                    doc_features.values[~is_toxic], minlength=len(features)
                ),
            }
            yield pa.record_batch(columns)

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "harmless")]
    with Workspace(sample.sparkSession) as workspace:
        partial_counts = sample.mapInArrow(
            count_features, "feature bigint, toxic bigint, harmless bigint"
        )
        counts = workspace.store(partial_counts.groupBy("feature").agg(*sum_exprs))
        toxic_total, harmless_total = counts.agg(*sum_exprs).first()
        if not toxic_total or not harmless_total:
            return np.empty(0, np.int64)
        toxic_rate = toxic_total / (toxic_total + harmless_total)
        doc_frequency = col("toxic") + col("harmless")
        g_statistic = 2 * sum(
            coalesce(
                col(name) * log(col(name) / (doc_frequency * expected_rate)), lit(0.0)
            )
            for name, expected_rate in (
                ("toxic", toxic_rate),
                ("harmless", 1 - toxic_rate),
            )
        )
        is_overrepresented = col("toxic") > doc_frequency * toxic_rate
        significant_features = counts.where(
            is_overrepresented & (g_statistic >= config.min_evidence)
        )
        top_features = significant_features.orderBy(
            g_statistic.desc(), "feature"
        ).limit(config.max_features)
        return np.sort(top_features.select("feature").toArrow()["feature"].to_numpy())


def _build_counterfactual_pairs(
    sample: DataFrame, features: np.ndarray, swapper: IdentityTermSwapper
) -> DataFrame:
    """Return feature vectors for each sentence with an identity term and for its counterfactual."""

    def featurize_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            docs = zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True
            )
            if pairs := [
                (doc_id, *pair) for doc_id, text in docs for pair in swapper.twins(text)
            ]:
                doc_ids, *sentence_columns = map(pa.array, zip(*pairs, strict=True))
                original, counterfactual = (
                    design_matrix(sentences, features).to_arrow()
                    for sentences in sentence_columns
                )
                yield pa.record_batch(
                    {"doc_id": doc_ids, "own": original, "twin": counterfactual}
                )

    return sample.mapInArrow(
        featurize_pairs, f"doc_id bigint, own {SPARSE_ROW_DDL}, twin {SPARSE_ROW_DDL}"
    )


def _fit(
    examples: SparseRows,
    is_toxic: np.ndarray,
    pairs: Sequence[SparseRows],
    width: int,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Fit weights that minimise log loss plus the L2 and counterfactual logit pairing penalties."""
    original, counterfactual = pairs
    l2_penalties = np.append(
        np.full(width - 1, config.weight_penalty), INTERCEPT_PENALTY
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = examples.times(weights)
        empty_text_logit = weights[-1]
        loss = np.logaddexp(
            0, np.append(np.where(is_toxic, -logits, logits), empty_text_logit)
        ).sum()
        gradient = examples.transposed_times(sigmoid(logits) - is_toxic, width)
        gradient[-1] += sigmoid(empty_text_logit)

        logit_diffs = original.times(weights) - counterfactual.times(weights)
        pairing_grad = original.transposed_times(
            logit_diffs, width
        ) - counterfactual.transposed_times(logit_diffs, width)
        loss += (
            config.swap_penalty * (logit_diffs @ logit_diffs)
            + l2_penalties @ weights**2 / 2
        )
        return (
            loss,
            gradient + 2 * config.swap_penalty * pairing_grad + l2_penalties * weights,
        )

    return minimise(objective, np.zeros(width))
