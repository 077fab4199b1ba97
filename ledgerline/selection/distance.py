"""Exact distance correlation over all customers, without a cross join.

Distance correlation (Szekely, Rizzo and Bakirov, 2007) is defined on the pairwise distance matrix
of all customers. Only two quantities from that matrix are needed:

* each customer's sum of distances to all others, computed from running totals;
* the sum of ``|dx| * |dy|`` over all pairs of customers.

For the second, each feature's ranks are split into equal-sized tiles, so two features form a grid.
Customer pairs in the same strip (a row or column of the grid) are summed by the task that holds
that strip, in ``O(m log m)`` time. For all other pairs, the grid cells determine the signs of
``dx`` and ``dy``, so four sums per cell are enough. A feature's strip is shuffled once per group
of paired features, with only their values and tiles.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerline.functions.arrays import (
    cell_matrix,
    pack_matrix,
    register_module_by_value,
    unpack_matrix,
)
from ledgerline.functions.expressions import (
    PRECEDING_FRAME,
    constant_array,
    aliased_exprs,
    over,
)
from ledgerline.partitioning.slices import Slices
from ledgerline.selection.pairs import (
    PAIR_COLUMNS,
    PAIR_DDL,
    Pair,
    PairedSeries,
    group_cells_by_customer,
)
from ledgerline.settings import MAX_GROUP_ROWS, get_shuffle_parallelism
from ledgerline.sources.local import create_local_dataframe
from ledgerline.sources.schemas import ID

register_module_by_value(__name__)

# A strip ID is tile * number of pair groups + group index. Rows with a negative ID hold per-task
# partial ``TOTALS`` instead.
STRIP_DDL = "strip int, values binary, tiles binary"
PAIRS_PER_GROUP = 8
TOTALS_TASKS = 8

# Each name lists the factors of a product: n is 1, x and y are the centred values, and a and b are
# the customer's distance sums in x and y. Some sums are needed per grid cell, others only per pair.
GRID_SUMS = ["n", "x", "y", "xy"]
TOTALS = ["xx", "yy", "a", "b", "ab", "aa", "bb"]
CELL_SUMS = [*GRID_SUMS, *TOTALS]
# A signed sum is the sum over the strip's lower cells minus the sum over its higher cells.
# `within` is the sum of |dx| * |dy| inside the strip.
CELL_VALUES = [*CELL_SUMS, *(f"signed_{name}" for name in GRID_SUMS), "within"]
CELL_DDL = ", ".join(
    [
        PAIR_DDL,
        "x_tile bigint",
        "y_tile bigint",
        *(f"{name} double" for name in CELL_VALUES),
    ]
)


@dataclass(frozen=True)
class PairGroup:
    """Pairs that share ``series`` on the same axis; ``partners`` holds each pair's other series."""

    series: int
    along_x: bool
    pairs: list[Pair]
    partners: list[int]


def distance_correlation(table: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Per pair: ``distance_correlation``, which is 0 unless both features vary."""
    spark = table.sparkSession
    paired = PairedSeries.of(table, pairs)
    if not paired.customers or not pairs:
        zero_rows = [(*pair, 0.0) for pair in pairs]
        return create_local_dataframe(
            spark, zero_rows, f"{PAIR_DDL}, distance_correlation double"
        )
    num_series = len(paired.series)
    pair_indices = paired.slots
    # A tile size limit of at least sqrt(customers) keeps the grid smaller than the table.
    max_tile_rows = max(MAX_GROUP_ROWS.get(spark), math.isqrt(paired.customers))
    num_tiles = max(1, math.ceil(paired.customers / max_tile_rows))
    rows_per_tile = max(1, math.ceil(paired.customers / num_tiles))
    pair_groups = _group_pairs(
        pair_indices, sides=(True, False) if num_tiles > 1 else (True,)
    )

    def build_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(pair_indices), len(TOTALS)))
        for batch in batches:
            values, tiles, distance_sums = (
                cell_matrix(batch, field, num_series)
                for field in ("value", "tile", "distance")
            )
            totals += _compute_batch_totals(
                np.nan_to_num(values), np.nan_to_num(distance_sums), pair_indices
            )
            yield from _split_into_strips(values, tiles, pair_groups)
        strip_id = pa.array(
            [-1 - TaskContext.get().partitionId() % TOTALS_TASKS], pa.int32()
        )
        yield pa.record_batch(
            {"strip": strip_id, "values": [totals.tobytes()], "tiles": [b""]}
        )

    def aggregate_strip(strip: pa.Table) -> pa.Table:
        tile, group_index = divmod(strip["strip"][0].as_py(), len(pair_groups))
        if tile >= 0:
            return _sum_pair_group(strip, pair_groups[group_index], tile, num_tiles)
        task_totals = unpack_matrix(strip["values"], len(TOTALS)).reshape(
            -1, len(pair_indices), len(TOTALS)
        )
        totals = dict(zip(TOTALS, task_totals.sum(axis=0).T, strict=True))
        return _build_cell_table(list(pair_indices), -1, np.array([-1]), totals)

    cells_df = (
        group_cells_by_customer(
            _compute_distance_sums(paired, rows_per_tile), "value", "tile", "distance"
        )
        .mapInArrow(build_strips, STRIP_DDL)
        .repartitionById(get_shuffle_parallelism(spark), "strip")
        .groupBy("strip")
        .applyInArrow(aggregate_strip, CELL_DDL)
    )
    return _compute_correlation_from_cells(cells_df)


def _group_pairs(
    pair_indices: Mapping[Pair, tuple[int, int]], sides: Sequence[bool]
) -> list[PairGroup]:
    pairs_by_series = defaultdict(list)
    for pair, (x, y) in pair_indices.items():
        for along_x in sides:
            pairs_by_series[x if along_x else y, along_x].append(
                (pair, y if along_x else x)
            )
    return [
        PairGroup(
            series, along_x, *map(list, zip(*members[start : start + PAIRS_PER_GROUP]))
        )
        for (series, along_x), members in pairs_by_series.items()
        for start in range(0, len(members), PAIRS_PER_GROUP)
    ]


def _compute_distance_sums(paired: PairedSeries, rows_per_tile: int) -> DataFrame:
    """Return each centred value with its tile and its sum of distances to the rest of its series."""
    means = constant_array(
        paired.statistics("array(avg(value))", 1).ravel().tolist(), "double"
    )
    centred_df = paired.cells().withColumn(
        "value", expr(f"value - get({means}, series)")
    )
    slices = Slices.plan(
        centred_df, ["series"], ["value", ID], paired.cell_count, paired.customers
    )
    distance_expr = "value * (2 * place - place_total) + upto_total - 2 * upto"
    # A constant series leaves only floating-point error, so set sums within this tolerance to 0.
    tolerance_expr = "1e-9D * abs(value) * place_total"
    return slices.running_totals(
        slices.assign(centred_df), place="1", upto="value"
    ).selectExpr(
        ID,
        "series",
        "value",
        f"(place - 1) div {rows_per_tile} AS tile",
        f"if({distance_expr} > {tolerance_expr}, {distance_expr}, 0D) AS distance",
    )


def _compute_batch_totals(
    values: np.ndarray,
    distance_sums: np.ndarray,
    pair_indices: Mapping[Pair, tuple[int, int]],
) -> np.ndarray:
    """Compute the ``TOTALS`` for a batch of customers, with one row per pair."""
    x, y = np.array(list(pair_indices.values())).T
    sum_squares = np.square(values).sum(axis=0)
    sums = distance_sums.sum(axis=0)
    products = distance_sums.T @ distance_sums
    return np.column_stack(
        [
            sum_squares[x],
            sum_squares[y],
            sums[x],
            sums[y],
            products[x, y],
            products[x, x],
            products[y, y],
        ]
    )


def _split_into_strips(
    values: np.ndarray, tiles: np.ndarray, pair_groups: list[PairGroup]
) -> Iterator[pa.RecordBatch]:
    """Split a batch of customers into one packed block per pair group and tile."""
    for group_index, group in enumerate(pair_groups):
        series_tiles = tiles[:, group.series]
        row_indices = np.argsort(series_tiles)[: np.isfinite(series_tiles).sum()]
        unique_tiles, offsets = np.unique(series_tiles[row_indices], return_index=True)
        columns = {
            "strip": pa.array(unique_tiles * len(pair_groups) + group_index).cast(
                pa.int32()
            ),
            "values": pack_matrix(
                values[:, [group.series, *group.partners]][row_indices], offsets
            ),
            "tiles": pack_matrix(
                tiles[:, group.partners][row_indices], offsets, np.int32
            ),
        }
        yield pa.record_batch(columns)


def _sum_pair_group(
    strip: pa.Table, group: PairGroup, tile: int, num_tiles: int
) -> pa.Table:
    """Compute an x strip's cell sums. For a y strip, sum only customer pairs in different x tiles."""
    shared_values, *partner_columns = unpack_matrix(
        strip["values"], 1 + len(group.pairs)
    ).T
    partner_tiles = unpack_matrix(strip["tiles"], len(group.pairs), np.int32).T
    x_tile, y_tiles = (
        (tile, np.arange(num_tiles)) if group.along_x else (-1, np.array([tile]))
    )
    sums = {
        name: np.zeros((len(group.pairs), len(y_tiles)))
        for name in [*GRID_SUMS, "within"]
    }
    for row, (partner_values, cell_indices) in enumerate(
        zip(partner_columns, partner_tiles, strict=True)
    ):
        ranks = (
            np.unique(partner_values, return_inverse=True)[1]
            if group.along_x
            else cell_indices
        )
        sums["within"][row, 0] = sum_distance_products(
            shared_values, partner_values, ranks
        )
        if group.along_x:
            for name, weights in zip(
                GRID_SUMS,
                (None, shared_values, partner_values, shared_values * partner_values),
                strict=True,
            ):
                sums[name][row] = np.bincount(cell_indices, weights, num_tiles)
    for name in GRID_SUMS:
        prefix_sums = sums[name].cumsum(axis=1)
        sums[f"signed_{name}"] = 2 * prefix_sums - sums[name] - prefix_sums[:, -1:]
    return _build_cell_table(group.pairs, x_tile, y_tiles, sums)


def _build_cell_table(
    pairs: list[Pair], x_tile: int, y_tiles: np.ndarray, sums: Mapping[str, np.ndarray]
) -> pa.Table:
    """Build a table with one row per pair and y tile, defaulting missing sums to 0."""
    num_rows = len(pairs) * len(y_tiles)
    keys = [
        *np.repeat(pairs, len(y_tiles), axis=0).T,
        np.full(num_rows, x_tile),
        np.resize(y_tiles, num_rows),
    ]
    values = [
        sums[name].ravel() if name in sums else np.zeros(num_rows)
        for name in CELL_VALUES
    ]
    return pa.table([*keys, *values], [*PAIR_COLUMNS, "x_tile", "y_tile", *CELL_VALUES])


def sum_distance_products(u: np.ndarray, v: np.ndarray, ranks: np.ndarray) -> float:
    """Sum ``|du| * |dv|`` over all pairs of points whose ``ranks`` differ.

    ``ranks`` holds non-negative integers that are non-decreasing in ``v``. A pair is counted at the
    most significant bit where its ranks differ: the point with that bit set has the larger ``v``,
    and with the points sorted by ``u``, prefix sums give all of its products at once.
    """
    order = np.argsort(u)
    u, v, ranks = u[order], v[order], ranks[order]
    total = 0.0
    for bit in reversed(range(int(ranks.max()).bit_length())):
        is_set = (ranks >> bit & 1).astype(bool)
        upper = np.flatnonzero(is_set)
        lower = np.flatnonzero(~is_set)
        u_low = u[lower]
        v_low = v[lower]
        u_up = u[upper]
        v_up = v[upper]
        # Points that share all higher bits form a contiguous group.
        group_edges = np.flatnonzero(np.diff(ranks >> (bit + 1), prepend=-1, append=-1))
        lower_edges = np.searchsorted(lower, group_edges)
        upper_counts = np.diff(group_edges - lower_edges)
        num_lower_before = upper - np.arange(len(upper))
        # The four terms of (u_up - u_low) * (v_up - v_low), negated when the lower point sorts later.
        terms = (
            (np.ones(len(lower)), u_up * v_up),
            (u_low, -v_up),
            (v_low, -u_up),
            (u_low * v_low, np.ones(len(upper))),
        )
        for lower_factor, upper_factor in terms:
            prefix_sums = np.concatenate(([0.0], lower_factor.cumsum()))
            boundary_sums = prefix_sums[lower_edges[:-1]] + prefix_sums[lower_edges[1:]]
            total += upper_factor @ (
                2 * prefix_sums[num_lower_before] - boundary_sums.repeat(upper_counts)
            )
        u = np.concatenate((u_low, u_up))
        v = np.concatenate((v_low, v_up))
        ranks = np.concatenate((ranks[lower], ranks[upper]))
    return total


def _compute_correlation_from_cells(cells_df: DataFrame) -> DataFrame:
    """Combine the between-strip and within-strip products, and compute the distance correlation."""
    preceding_window = over([*PAIR_COLUMNS, "y_tile"], ["x_tile"], PRECEDING_FRAME)
    n, x, y, xy = (f"sum(signed_{name}) {preceding_window}" for name in GRID_SUMS)
    between_strips = f"coalesce(xy * {n} - x * {y} - y * {x} + n * {xy}, 0)"
    totals_df = (
        cells_df.selectExpr("*", f"within + {between_strips} AS products")
        .groupBy(*PAIR_COLUMNS)
        .agg(
            *aliased_exprs(
                **{name: f"sum({name})" for name in [*CELL_SUMS, "products"]}
            )
        )
    )

    def covariance_expr(products: str, p: str, q: str) -> str:
        return f"greatest(2 * ({products}) - 2 * {p}{q} / n + {p} * {q} / n / n, 0)"

    cov_xy = covariance_expr("products", "a", "b")
    var_x = covariance_expr("n * xx - x * x", "a", "a")
    var_y = covariance_expr("n * yy - y * y", "b", "b")
    squared_correlation = f"if(a > 0 AND b > 0, try_divide({cov_xy}, sqrt({var_x}) * sqrt({var_y})), NULL)"
    correlation = f"sqrt(least(coalesce({squared_correlation}, 0), 1))"
    return totals_df.select(
        *PAIR_COLUMNS, *aliased_exprs(distance_correlation=correlation)
    )
