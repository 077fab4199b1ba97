"""Ragged arrays backed by flat numpy arrays, and Arrow rebatching to bound task memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Processing a slice of texts takes a few dozen times its size in memory.
SLICE_BYTES = 2 * 2**20


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        """Split ``values`` into consecutive rows of the given lengths."""
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow column of numeric lists. A null list becomes an empty row."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.from_lengths(lists.flatten().to_numpy(), lengths)

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: DTypeLike = "u1") -> RaggedArray:
        """Reinterpret a non-null string or binary column as rows of ``dtype`` values."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        """Return an array with new values and the same offsets."""
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        starts = self.offsets.take(indices)
        lengths = self.lengths.take(indices)
        return RaggedArray.from_lengths(
            self.values.take(concat_ranges(starts, lengths)), lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by ``mask``, preserving every row."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def expand(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the row of ``lookup`` that it indexes."""
        gathered = lookup.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def ending_in(self, value: float | np.ndarray) -> RaggedArray:
        """Append ``value`` to every row. Accepts a scalar or one value per row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return RaggedArray(values, self.offsets + np.arange(len(self.offsets)))

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Concatenate these rows with those of ``other``."""
        offsets = np.concatenate((self.offsets, other.offsets[1:] + self.offsets[-1]))
        return RaggedArray(np.concatenate((self.values, other.values)), offsets)

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted distinct values and counts. Values must be in [0, 2**31)."""
        packed_keys, counts = np.unique(
            self.row_numbers() << 31 | self.values, return_counts=True
        )
        offsets = np.searchsorted(packed_keys, np.arange(len(self.offsets)) << 31)
        return (
            RaggedArray((packed_keys & (2**31 - 1)).astype(np.int32), offsets),
            counts,
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row as a double."""
        totals = np.zeros(len(self))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary column holding each row's raw bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any key changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def slice_bounds(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of rows whose sizes add up to about ``limit``. A row is never split."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    bounds = [*np.flatnonzero(run_starts(slice_ids)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(bounds))


def iter_column_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield a non-null string column in slices of about ``SLICE_BYTES``."""
    yield from (
        texts[row_slice]
        for row_slice in slice_bounds(pc.binary_length(texts).to_numpy())
    )
    _release_arrow_memory()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes of the column ``by``."""
    for batch in batches:
        sizes = pc.binary_length(batch[by]).to_numpy()
        yield from (batch[row_slice] for row_slice in slice_bounds(sizes, limit))
    _release_arrow_memory()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Yield batches of whole groups with each group's slice. Input must be sorted by ``keys``."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = np.flatnonzero(
            run_starts(*(pending[key].to_numpy() for key in keys))
        ).tolist()
        if len(bounds) > 1:
            yield pending[: bounds[-1]], [
                slice(start, end) for start, end in pairwise(bounds)
            ]
            pending = pending[bounds[-1] :]
    if pending is not None and pending.num_rows:
        yield pending, [slice(0, pending.num_rows)]


def _release_arrow_memory() -> None:
    """Release Arrow's freed buffers, which a reused worker would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()
