"""Fitting a linear model on a bounded sample of labelled documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from ledgerline.llm.support.arrays import RaggedArray, rebatch_by_size
from ledgerline.llm.support.documents import select_id_and_text

# Deterministic sampling order, independent of the examples' texts and labels.
SAMPLE_HASH = "xxhash64(doc_id, 'sample')"
SPARSE_ROW_DDL = "struct<columns: array<int>, values: array<float>>"
LBFGS_HISTORY_SIZE = 8
MAX_STEPS = 2000


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR layout: the column indices and values of each row's entries."""

    columns: RaggedArray
    values: np.ndarray

    @classmethod
    def counting(cls, features: RaggedArray) -> SparseRows:
        """Count the occurrences of each feature index per row. Indices must be below 2**31."""
        return cls(*features.distinct())

    @classmethod
    def from_arrow(cls, column: pa.Array) -> SparseRows:
        """Build from an Arrow column of type ``SPARSE_ROW_DDL``."""
        columns, values = map(RaggedArray.from_lists, column.flatten())
        return cls(columns.with_values(columns.values.astype(np.intp)), values.values)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow column of type ``SPARSE_ROW_DDL``."""
        fields = [
            self.columns,
            self.columns.with_values(self.values.astype(np.float32)),
        ]
        return pa.StructArray.from_arrays(
            [field.to_lists() for field in fields], ["columns", "values"]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return self.columns.with_values(
            weights.take(self.columns.values) * self.values
        ).sums()

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per original row."""
        weighted_values = np.repeat(row_weights, self.columns.lengths) * self.values
        return np.bincount(self.columns.values, weighted_values, width).astype(
            np.float64
        )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled documents by hash, as ``doc_id``, ``label`` and ``text``.

    Rows with a null id or label are ignored. An id with several labels or texts keeps the greatest.
    The sampled labels are broadcast to avoid shuffling the corpus.
    """
    typed_labels = labels.select(
        col("doc_id").cast("bigint"), col(label).cast("int").alias("label")
    )
    sampled_labels = (
        typed_labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(expr(SAMPLE_HASH))
        .limit(limit)
    )
    sampled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def featurize_sample(
    sample: DataFrame, features: Callable[[pa.Array], SparseRows]
) -> DataFrame:
    """Replace ``text`` with ``features`` in the output of ``sample_labelled_documents``."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            column = features(batch["text"]).to_arrow()
            yield batch.drop_columns("text").append_column("features", column)

    return sample.mapInArrow(
        featurize_batches, f"doc_id bigint, label int, features {SPARSE_ROW_DDL}"
    )


def collect_within_budget(
    examples: DataFrame, size: str, budget: int
) -> pa.RecordBatch:
    """Collect the first materialized examples, by sample hash, whose total size fits ``budget``."""
    sizes = (
        examples.selectExpr(f"{SAMPLE_HASH} AS draw", f"{size} AS size")
        .toArrow()
        .sort_by("draw")
    )
    cutoff = np.searchsorted(np.cumsum(sizes["size"].to_numpy()), budget, side="right")
    if cutoff < sizes.num_rows:
        examples = examples.where(
            f"{SAMPLE_HASH} < {sizes['draw'][int(cutoff)].as_py()}"
        )
    table = examples.toArrow().sort_by("doc_id")
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -x))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    start: np.ndarray,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimise a smooth convex ``objective``, which returns its value and gradient, with L-BFGS.

    Stops once the relative improvement is within ``tolerance``, or raises after ``MAX_STEPS``.
    """
    params, (loss, gradient) = start, objective(start)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_inverse_hessian_times(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(abs(loss), 1):
            return params
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    raise RuntimeError(f"The fit did not converge in {MAX_STEPS} steps")


def _inverse_hessian_times(
    gradient: np.ndarray, history: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    pairs = list(history)
    direction = gradient.copy()
    alphas = []
    if not pairs:
        return direction / max(np.linalg.norm(direction), 1)
    for step, grad_delta in reversed(pairs):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = pairs[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(pairs, reversed(alphas), strict=True):
        direction += (alpha - (grad_delta @ direction) / (step @ grad_delta)) * step
    return direction
