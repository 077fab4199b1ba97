"""Feature pairs with pairwise deletion: each pair uses only customers with both values non-null."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from ledgerline.functions.expressions import double_array, aliased_exprs, quoted
from ledgerline.sources.schemas import ID

Pair = tuple[str, str]
PAIR_COLUMNS = ["feature_1", "feature_2"]
PAIR_DDL = "feature_1 string, feature_2 string"
CUSTOMER_SAMPLE_SIZE = 1024


def all_pairs(features: Sequence[str]) -> list[Pair]:
    """Return all feature pairs, preserving input order within each pair."""
    return list(combinations(features, 2))


def sorted_pairs(features: Sequence[str]) -> list[Pair]:
    """Return all feature pairs, sorted by name within each pair."""
    return all_pairs(sorted(features))


@dataclass(frozen=True)
class PairedSeries:
    """Value series for a set of feature pairs, masked so both series in a pair share the same nulls.

    Ranks depend on which rows are included, so a feature paired with one that has nulls gets an
    extra series that excludes those customers. ``series`` holds the SQL expressions, and ``slots``
    maps each pair to the indices of its two series.
    """

    table: DataFrame
    series: list[str]
    slots: dict[Pair, tuple[int, int]]
    customers: int

    @classmethod
    def of(cls, df: DataFrame, pairs: Sequence[Pair]) -> PairedSeries:
        """Build the series for ``pairs``, detecting features with nulls in a single pass."""
        features = sorted({feature for pair in pairs for feature in pair})
        counts_expr = double_array(f"count({quoted(feature)})" for feature in features)
        num_customers, non_null_counts = df.selectExpr("count(*)", counts_expr).first()
        features_with_nulls = {
            feature
            for feature, count in zip(features, non_null_counts)
            if count < num_customers
        }
        index_by_expr: dict[str, int] = {}

        def register_series(feature: str, partner: str) -> int:
            expr = f"double({quoted(feature)})"
            if partner in features_with_nulls:
                expr = f"nvl2({quoted(partner)}, {expr}, NULL)"
            return index_by_expr.setdefault(expr, len(index_by_expr))

        pair_indices = {
            (x, y): (register_series(x, y), register_series(y, x)) for x, y in pairs
        }
        return cls(df, list(index_by_expr), pair_indices, num_customers)

    @property
    def cell_count(self) -> int:
        """The total number of values, including nulls."""
        return self.customers * len(self.series)

    def arrays(self) -> DataFrame:
        """Return one array per customer containing the value of each series."""
        return self.table.selectExpr(double_array(self.series))

    def cells(self) -> DataFrame:
        """Explode to one row per customer and non-null ``value``, with its ``series`` index."""
        explode_expr = f"posexplode({double_array(self.series)}) AS (series, value)"
        return self.table.selectExpr(ID, explode_expr).where("value IS NOT NULL")

    def sampled_values(self) -> list[np.ndarray]:
        """Sample about 1,000 customers and return each series' sorted values as candidate split points."""
        num_buckets = max(1, -(-self.customers // CUSTOMER_SAMPLE_SIZE))
        sample_df = self.table.where(f"pmod(xxhash64({ID}), {num_buckets}) = 0").limit(
            2 * CUSTOMER_SAMPLE_SIZE
        )
        arrays = (
            sample_df.selectExpr(double_array(self.series))
            .toArrow()
            .column(0)
            .combine_chunks()
        )
        flat_values = arrays.flatten().to_numpy(zero_copy_only=False)
        matrix = flat_values.reshape(len(arrays), len(self.series))
        return [np.sort(values[~np.isnan(values)]) for values in matrix.T]

    def statistics(self, agg_expr: str, num_stats: int) -> np.ndarray:
        """Evaluate an aggregate of ``value`` and return a matrix with one row per series.

        ``agg_expr`` must produce an array of length ``num_stats``. An empty series gets zeros.
        """
        stats_table = (
            self.cells()
            .groupBy("series")
            .agg(*aliased_exprs(numbers=agg_expr))
            .toArrow()
        )
        matrix = np.zeros((len(self.series), num_stats))
        for series_index, stats in zip(stats_table["series"], stats_table["numbers"]):
            matrix[series_index.as_py()] = stats.values.to_numpy()
        return matrix


def group_cells_by_customer(cells_df: DataFrame, *fields: str) -> DataFrame:
    """Collect cells into one row per customer, as an array with at most one struct per series."""
    collect_expr = f"collect_list(struct(series, {', '.join(fields)}))"
    return (
        cells_df.repartition(ID)
        .groupBy(ID)
        .agg(*aliased_exprs(cells=collect_expr))
        .select("cells")
    )
