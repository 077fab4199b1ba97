"""Train a small causal attention model on a full corpus and score texts with it.

A token's probability is factorised as P(class | preceding tokens) * P(token | class), and the
network predicts the first term. This avoids a full-vocabulary softmax, making it cheap enough to
train on and score every token. Classes and within-class probabilities come from corpus counts.

Training runs for one epoch in a few phases, each on a disjoint subset of the texts. In each phase,
every task trains a model replica on its partition, and the replicas are averaged, weighted by
token count.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgerline.llm.scoring.attention import AttentionNetwork, NetworkConfig, windows
from ledgerline.llm.scoring.word_pass import Columns
from ledgerline.llm.support.arrays import RaggedArray, rebatch_by_size
from ledgerline.llm.support.words import Words
from ledgerline.llm.tokens.byte_pairs import BytePairTokenizer
from ledgerline.partitioning.sums import sum_over_partitions

SCORING_BATCH_SIZE = 256
# A token's clustering features are its predecessor counts, in this many arbitrary buckets.
PREDECESSOR_GROUPS = 32
CLUSTERING_STEPS = 15
COUNT_SMOOTHING = 0.1
PHASE_RESOLUTION = 4096
GRADIENT_CLIP = 1.0
# Timescale, in steps per task, of the inverse square root learning rate decay.
SETTLING_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``phases`` lists the cumulative fractions of the texts after which replicas are averaged. Early
    phases are short because replicas that diverge from a random initialisation average poorly.
    """

    phases: Sequence[float] = (1 / 32, 1 / 4, 1.0)
    batch: int = 128
    learning_rate: float = 0.01
    weight_decay: float = 0.02
    embedding_rate: float = 0.4


@dataclass(frozen=True)
class LanguageModel:
    """Network parameters, plus each token's class, log P(token | class) and relative frequency."""

    shape: NetworkConfig
    parameters: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    frequencies: np.ndarray

    def log10_probabilities(self, ids: RaggedArray, stride: int) -> np.ndarray:
        """Return the log10 probability of each text, including its end token.

        A text with no words consists of the end token alone.
        """
        network = AttentionNetwork(self.shape, self.parameters)
        totals = np.zeros(len(ids))
        for batch in windows(ids, self.shape.context, stride, SCORING_BATCH_SIZE):
            fwd = network.forward(batch.inputs, batch.first)
            class_log_probs = fwd.log_probabilities(self.classes[batch.targets])
            token_log_probs = class_log_probs + self.log_shares[batch.targets]
            np.add.at(
                totals,
                batch.texts,
                np.einsum("ij,ij->i", token_log_probs, batch.counted),
            )
        return totals / math.log(10)


@dataclass(frozen=True)
class SubwordEncoder:
    """Provides ``ids`` for ``compute_word_columns``: subword ids then the end token, as bytes."""

    tokenizer: BytePairTokenizer
    ddl: ClassVar[str] = "ids binary"

    @property
    def tokens(self) -> int:
        """The vocabulary size, including the end token, which has the highest id."""
        return self.tokenizer.size + 1

    def for_task(self) -> Callable[[Words], Columns]:
        """Create the per-task encoder. Each word is encoded with a leading space."""
        word_cache = self.tokenizer.word_memo()
        id_dtype = _id_type(self.tokens)

        def encode(words: Words) -> Columns:
            ids = word_cache.encode(
                Words(pc.binary_replace_slice(words.vocabulary, 0, 0, " "), words.texts)
            )
            downcast_ids = ids.with_values(ids.values.astype(id_dtype))
            return {"ids": downcast_ids.ending_in(self.tokens - 1).to_bytes()}

        return encode


def fit_language_model(
    encoded_docs: DataFrame,
    config: NetworkConfig,
    train_config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on materialized ``SubwordEncoder`` output, including duplicate rows and null ids.

    Empty input gives a near-uniform token distribution. The weights depend on the partitioning.
    """
    model = _initialise_model(_count_predecessors(encoded_docs, config), config)
    id_hash = pmod(xxhash64("doc_id"), lit(PHASE_RESOLUTION)) / PHASE_RESOLUTION
    for low, high in pairwise((0.0, *train_config.phases)):
        model = _train(
            model, encoded_docs.where((id_hash >= low) & (id_hash < high)), train_config
        )
    return model


def score_texts(
    encoded_docs: DataFrame, model: LanguageModel, overlap: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``n_subwords`` and the log10 probability ``score`` for each row.

    Windows overlap, so each token is scored once with at least ``overlap`` tokens of context where
    available. All rows are scored, including duplicates and rows with a null id.
    """
    if not 0 <= overlap < model.shape.context:
        raise ValueError("The overlap must be shorter than the model's context")

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, by="ids"):
            ids = _unpack_token_ids(batch, model.shape)
            scores = model.log10_probabilities(ids, model.shape.context - overlap)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_subwords": ids.lengths, "score": scores}
            )

    output_schema = "doc_id bigint, n_subwords bigint, score double"
    return encoded_docs.select("doc_id", "ids").mapInArrow(
        score_partition, output_schema
    )


def _id_type(vocab_size: int) -> str:
    return "<u2" if vocab_size <= 2**16 else "<u4"


def _unpack_token_ids(batch: pa.RecordBatch, config: NetworkConfig) -> RaggedArray:
    return RaggedArray.from_bytes(batch["ids"], _id_type(config.tokens))


def _count_predecessors(encoded_docs: DataFrame, config: NetworkConfig) -> np.ndarray:
    size = config.tokens * PREDECESSOR_GROUPS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size)
        for batch in rebatch_by_size(batches, by="ids"):
            ids = _unpack_token_ids(batch, config).values.astype(np.int32)
            np.add.at(
                counts,
                ids * PREDECESSOR_GROUPS + np.roll(ids, 1) % PREDECESSOR_GROUPS,
                1.0,
            )
        return counts

    return sum_over_partitions(
        encoded_docs.select("ids"), count_partition, size
    ).reshape(config.tokens, -1)


def _initialise_model(counts: np.ndarray, config: NetworkConfig) -> LanguageModel:
    """Build the initial model, clustering tokens into classes by their predecessor counts.

    Clusters are seeded with the most frequent tokens and assigned by maximum likelihood.
    """
    smoothed = counts + COUNT_SMOOTHING / PREDECESSOR_GROUPS
    token_counts = smoothed.sum(axis=1)
    seed_tokens = np.argsort(-token_counts, kind="stable")[: config.classes]
    histograms = smoothed[seed_tokens]
    for _ in range(CLUSTERING_STEPS):
        classes = np.argmax(
            smoothed @ np.log(histograms.T / histograms.sum(axis=1)), axis=1
        )
        classes[seed_tokens] = np.arange(config.classes)
        histograms = np.stack(
            [np.bincount(classes, column) for column in smoothed.T], axis=1
        )
    class_counts = histograms.sum(axis=1)
    parameters = config.initial(class_counts / token_counts.sum())
    return LanguageModel(
        config,
        parameters,
        classes,
        np.log(token_counts / class_counts[classes]),
        token_counts / token_counts.sum(),
    )


def _train(
    model: LanguageModel, encoded_docs: DataFrame, train_config: TrainingConfig
) -> LanguageModel:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        trainer = _LocalTrainer(model, train_config)
        num_tokens = 0
        for batch in rebatch_by_size(batches, by="ids"):
            ids = _unpack_token_ids(batch, model.shape)
            trainer.learn(ids)
            num_tokens += len(ids.values)
        return np.append(
            (trainer.parameters - model.parameters) * num_tokens, np.float64(num_tokens)
        )

    totals = sum_over_partitions(
        encoded_docs.select("ids"), train_partition, len(model.parameters) + 1
    )
    mean_delta = (totals[:-1] / max(totals[-1], 1)).astype(np.float32)
    return replace(model, parameters=model.parameters + mean_delta)


class _LocalTrainer:
    """Trains one task's model replica, using SGD for embeddings and AdamW for the other weights.

    Frequent tokens receive many gradients per batch, so their learning rates are scaled down.
    """

    def __init__(self, model: LanguageModel, train_config: TrainingConfig) -> None:
        self.parameters = model.parameters.copy()
        self._model, self._training = model, train_config
        self._network = AttentionNetwork(model.shape, self.parameters)
        self._embedding = self._network.parts["embedding"]
        self._dense = self.parameters[: -self._embedding.size]
        self._mean, self._square = np.zeros((2, len(self._dense)), np.float32)
        self._steps = 0
        tokens_per_batch = train_config.batch * model.shape.context
        expected_counts = model.frequencies * tokens_per_batch
        self._rates = (train_config.embedding_rate / (1 + expected_counts)).astype(
            np.float32
        )
        self._columns = np.tile(np.arange(model.shape.width // 2), tokens_per_batch)

    def learn(self, ids: RaggedArray) -> None:
        context = self._model.shape.context
        for batch in windows(
            ids, context, context, self._training.batch, seed=self._steps
        ):
            fwd = self._network.forward(batch.inputs)
            target_classes = self._model.classes[batch.targets]
            gradients = self._network.backward(fwd, target_classes, batch.counted)
            self._step_embedding(batch.inputs.ravel(), gradients.pop("embedding"))
            self._step_dense(
                np.concatenate([grad.ravel() for grad in gradients.values()])
            )

    def _step_embedding(self, ids: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a clipped SGD step, using a complex view to update two components per operation."""
        half_width = self._model.shape.width // 2
        updates = gradients.clip(-GRADIENT_CLIP, GRADIENT_CLIP, out=gradients)
        updates *= self._rates.take(ids)[:, None]
        flat_idx = (
            np.repeat(ids * half_width, half_width)
            + self._columns[: len(ids) * half_width]
        )
        embedding = self._embedding.view(np.complex64).ravel()
        np.subtract.at(embedding, flat_idx, updates.view(np.complex64).ravel())

    def _step_dense(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        direction = bias_correction * self._mean / (np.sqrt(self._square) + 1e-8)
        learning_rate = self._training.learning_rate / math.sqrt(
            1 + self._steps / SETTLING_STEPS
        )
        self._dense -= learning_rate * (
            direction + self._training.weight_decay * self._dense
        )
