"""Tree aggregation of large per-partition vectors, without collecting them all on one node."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.functions.arrays import (
    pack_matrix,
    register_module_by_value,
    unpack_matrix,
)

register_module_by_value(__name__)

BLOCK_SIZE = 8192
# Tasks merged per group in the first reduce stage. Two stages therefore scale to a million tasks.
REDUCE_FAN_IN = 1024
BLOCKS_DDL = "team bigint, block bigint, numbers binary"


def sum_over_partitions(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    vector_size: int,
) -> np.ndarray:
    """Apply ``partition_fn`` to each non-empty partition and sum the vectors element-wise."""
    block_ids = np.arange(max(-(-vector_size // BLOCK_SIZE), 1))

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            matrix = np.zeros((len(block_ids), BLOCK_SIZE))
            matrix.ravel()[:vector_size] = partition_fn(chain([first_batch], batches))
            group_ids = np.full(
                len(block_ids), TaskContext.get().partitionId() // REDUCE_FAN_IN
            )
            yield pa.record_batch(
                {
                    "team": group_ids,
                    "block": block_ids,
                    "numbers": pack_matrix(matrix, block_ids),
                }
            )

    blocks_df = df.mapInArrow(compute_blocks, BLOCKS_DDL)
    partial_sums_df = blocks_df.groupBy("team", "block").applyInArrow(
        _sum_batches, BLOCKS_DDL
    )
    totals = (
        partial_sums_df.groupBy("block")
        .applyInArrow(_sum_batches, BLOCKS_DDL)
        .toArrow()
    )
    matrix = np.zeros((len(block_ids), BLOCK_SIZE))
    matrix[totals["block"].to_numpy()] = unpack_matrix(totals["numbers"], BLOCK_SIZE)
    return matrix.ravel()[:vector_size]


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1, BLOCK_SIZE))
    for batch in batches:
        total += unpack_matrix(batch["numbers"], BLOCK_SIZE).sum(axis=0)
    yield batch[:1].drop_columns("numbers").append_column(
        "numbers", pack_matrix(total, np.arange(1))
    )
