"""Single-layer causal self-attention in NumPy: forward pass, backward pass and context windows.

The network predicts the class of the next token. Reductions along a short axis are slow in NumPy,
so sums use matrix products, and softmax relies on bounded logits instead of subtracting the
maximum. ``exp2`` replaces ``exp`` because it is twice as fast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerline.llm.support.arrays import RaggedArray, concat_ranges

LOG2_E = 1 / math.log(2)
MAX_ATTENTION_LOGIT = 40.0
SEED = 5
# Token embeddings must start well separated, or attention converges before it learns to use them.
INIT_SCALES = {
    "embedding": 0.5,
    "position": 0.1,
    "affinity": 0.03,
    "value": 0.1,
    "output": 0.1,
}


@dataclass(frozen=True)
class NetworkConfig:
    """Vocabulary size, embedding width (must be even), context length and output class count."""

    tokens: int
    width: int = 16
    context: int = 16
    classes: int = 32

    def layout(self) -> dict[str, tuple[int, ...]]:
        """Return the parameter shapes, in the order they are stored in the flat vector."""
        return {
            "position": (self.context, self.width),
            "affinity": (self.width, self.width),
            "distance": (self.context,),
            "value": (self.width, self.width),
            "output": (self.width, self.classes),
            "bias": (self.classes,),
            "embedding": (self.tokens, self.width),
        }

    def split(self, flat_params: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter vector into named views."""
        layout = self.layout()
        parts = np.split(
            flat_params, np.cumsum([np.prod(shape) for shape in layout.values()])[:-1]
        )
        return {
            name: part.reshape(layout[name])
            for name, part in zip(layout, parts, strict=True)
        }

    def initial(self, class_priors: np.ndarray) -> np.ndarray:
        """Initialise parameters to predict the class priors and attend to nearby positions."""
        size = sum(np.prod(shape) for shape in self.layout().values())
        flat_params = np.random.default_rng(SEED).standard_normal(size, np.float32)
        params = self.split(flat_params)
        for name, scale in INIT_SCALES.items():
            params[name] *= scale
        params["bias"][:] = np.log(class_priors)
        params["distance"][:] = -np.log1p(np.arange(self.context))
        return flat_params


@dataclass(frozen=True)
class ContextWindows:
    """A batch of context windows, one per row of ``inputs``.

    ``targets`` (next tokens) and ``counted`` (loss mask) cover positions from ``first`` onwards.
    """

    texts: np.ndarray
    inputs: np.ndarray
    first: int
    targets: np.ndarray
    counted: np.ndarray


def windows(
    ids: RaggedArray, context: int, stride: int, batch: int, seed: int | None = None
) -> Iterator[ContextWindows]:
    """Yield batches of sliding windows in which each token is an unmasked target exactly once.

    Each text ends with the same end token, which also serves as the input before its first token.
    Windows start ``stride`` apart. After a text's first window, overlapping tokens are masked and
    only provide context. Windows are shuffled if ``seed`` is given.
    """
    counts = 1 + np.maximum(-(-(ids.lengths - context) // stride), 0)
    text_idx = np.repeat(np.arange(len(ids)), counts)
    starts = concat_ranges(0, counts) * stride
    padded = np.concatenate(
        (ids.values[-1:], ids.values, np.zeros(context, ids.values.dtype))
    )
    spans = np.lib.stride_tricks.sliding_window_view(padded, context + 1)
    overlaps = np.where(starts > 0, context - stride, 0)
    ends = ids.lengths[text_idx] - starts
    order = np.arange(len(text_idx))
    if seed is not None:
        np.random.default_rng(seed).shuffle(order)
    for overlap in np.unique(overlaps).tolist():
        rows = order[overlaps[order] == overlap]
        row_text_idx = text_idx[rows]
        tokens = spans[ids.offsets[text_idx[rows]] + starts[rows]]
        inputs = tokens[:, :-1].astype(np.intp)
        targets = tokens[:, overlap + 1 :].astype(np.intp)
        mask = np.arange(overlap, context) < ends[rows, None]
        for start in range(0, len(rows), batch):
            chunk = slice(start, start + batch)
            yield ContextWindows(
                row_text_idx[chunk], inputs[chunk], overlap, targets[chunk], mask[chunk]
            )


class AttentionNetwork:
    """Causal self-attention network that reads a flat parameter vector without copying it."""

    def __init__(self, config: NetworkConfig, flat_params: np.ndarray) -> None:
        self.shape = config
        self.parts = config.split(flat_params)
        self._distances = np.subtract.outer(
            np.arange(config.context), np.arange(config.context)
        )

    def forward(self, inputs: np.ndarray, start_pos: int = 0) -> ForwardPass:
        """Run the forward pass for window positions from ``start_pos`` onwards.

        Each position attends to itself and all earlier positions.
        """
        params, width = self.parts, self.shape.width
        x = params["embedding"].take(inputs, axis=0)
        x += params["position"]
        keys = np.ascontiguousarray(x.transpose(0, 2, 1))
        query_inputs = x[:, start_pos:].reshape(-1, width)
        queries = (query_inputs @ params["affinity"]).reshape(len(x), -1, width)
        attention = queries @ keys
        np.exp2(
            attention.clip(-MAX_ATTENTION_LOGIT, MAX_ATTENTION_LOGIT, out=attention),
            out=attention,
        )
        attention *= (
            np.exp(params["distance"])[self._distances] * (self._distances >= 0)
        )[start_pos:]
        attention /= _broadcast_row_sums(attention)
        attn_output = (attention @ x).reshape(-1, width)
        hidden = attn_output @ params["value"]
        hidden += query_inputs
        np.tanh(hidden, out=hidden)
        exp_logits = (LOG2_E * params["output"].T) @ hidden.T
        exp_logits += LOG2_E * params["bias"][:, None]
        np.exp2(exp_logits, out=exp_logits)
        return ForwardPass(
            x,
            keys,
            queries,
            attention,
            attn_output,
            hidden,
            exp_logits,
            exp_logits.sum(axis=0),
        )

    def backward(
        self, fwd: ForwardPass, target_classes: np.ndarray, loss_mask: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the masked loss over full windows.

        The ``embedding`` gradient has one row per input token. The arrays in ``fwd`` are
        overwritten to keep the working set in the CPU cache, so ``fwd`` cannot be reused.
        """
        params = self.parts
        shape = fwd.x.shape
        width = self.shape.width
        weights = loss_mask.ravel().astype(fwd.odds.dtype)
        grad_logits = np.multiply(fwd.odds, weights / fwd.totals, out=fwd.odds)
        grad_logits.ravel()[fwd.cells(target_classes)] -= weights
        gradients = {
            "output": (grad_logits @ fwd.hidden).T,
            "bias": grad_logits @ weights,
        }

        tanh_deriv = np.subtract(
            1, np.square(fwd.hidden, out=fwd.hidden), out=fwd.hidden
        )
        grad_preact = np.multiply(
            tanh_deriv, grad_logits.T @ params["output"].T, out=tanh_deriv
        )
        gradients["value"] = fwd.mixed.T @ grad_preact
        grad_attn_output = np.matmul(
            grad_preact, params["value"].T.copy(), out=fwd.mixed
        ).reshape(shape)

        grad_scores = grad_attn_output @ fwd.keys
        grad_scores -= _broadcast_row_sums(grad_scores * fwd.attention)
        grad_scores *= fwd.attention
        causal_mask = self._distances >= 0
        batch_ones = np.ones(len(fwd.x), fwd.x.dtype)
        grad_attn_bias = np.tensordot(batch_ones, grad_scores, 1)
        gradients["distance"] = np.bincount(
            self._distances[causal_mask], grad_attn_bias[causal_mask]
        )

        grad_scores *= math.log(2)
        grad_x = grad_preact.reshape(shape)
        grad_x += fwd.attention.transpose(0, 2, 1) @ grad_attn_output
        grad_x += grad_scores.transpose(0, 2, 1) @ fwd.queries
        grad_queries = np.matmul(grad_scores, fwd.x, out=fwd.queries).reshape(-1, width)
        gradients["affinity"] = fwd.x.reshape(-1, width).T @ grad_queries
        grad_x += (grad_queries @ params["affinity"].T.copy()).reshape(shape)
        gradients["position"] = np.tensordot(batch_ones, grad_x, 1)
        gradients["embedding"] = grad_x.reshape(-1, width)
        return {name: gradients[name] for name in params}


@dataclass(frozen=True)
class ForwardPass:
    """Forward-pass activations. ``odds`` holds exp(logits), with shape (classes, positions)."""

    x: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    mixed: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray

    def cells(self, classes: np.ndarray) -> np.ndarray:
        """Return the flat index into ``odds`` of each position's class."""
        return classes.ravel() * classes.size + np.arange(classes.size)

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each position's class."""
        return np.log(self.odds.take(self.cells(classes)) / self.totals).reshape(
            classes.shape
        )


def _broadcast_row_sums(matrices: np.ndarray) -> np.ndarray:
    """Return the row sums, broadcast to the input shape."""
    size = matrices.shape[-1]
    sums = matrices.reshape(-1, size) @ np.ones((size, size), matrices.dtype)
    return sums.reshape(matrices.shape)
