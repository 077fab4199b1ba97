"""Split transactions by account size to isolate skewed accounts.

Nearly all accounts have a few dozen transactions, which fit in an array. A collection account,
however, can hold a third of the bank's rows and needs skew handling. Both paths produce the same
results, so estimated account sizes are sufficient.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerline.partitioning.lookup import find_hot_keys, join_lookup
from ledgerline.sources.schemas import ID
from ledgerline.sources.scratch import materialize

DataFrameTransform = Callable[[DataFrame], DataFrame]

# Up to this many skewed accounts are listed in an IN filter, which is pushed down to the file scan.
MAX_NAMED_ACCOUNTS = 1_000


@dataclass(frozen=True)
class AccountSplit:
    """Rows split into non-skewed (``ordinary``) and skewed (``busy``) accounts.

    ``busy_rows`` is the estimated row count of the skewed accounts.
    """

    ordinary: DataFrame
    busy: DataFrame | None = None
    busy_rows: int = 0

    @classmethod
    def of(cls, transactions: DataFrame) -> AccountSplit:
        """Split materialized ``transactions`` by account size. Customer IDs must be non-null."""
        hot_keys_df = find_hot_keys(transactions.select(ID))
        hot_key_counts = dict(hot_keys_df.take(MAX_NAMED_ACCOUNTS + 1))
        if not hot_key_counts:
            return cls(transactions)
        if len(hot_key_counts) <= MAX_NAMED_ACCOUNTS:
            is_skewed = col(ID).isin(sorted(hot_key_counts))
            return cls(
                transactions.where(~is_skewed),
                transactions.where(is_skewed),
                sum(hot_key_counts.values()),
            )
        hot_keys_df = materialize(hot_keys_df)
        return cls(
            join_lookup(transactions, hot_keys_df, [ID], "left_anti"),
            join_lookup(transactions, hot_keys_df, [ID], "left_semi"),
            hot_keys_df.selectExpr("sum(key_rows)").first()[0],
        )

    def each(
        self, ordinary: DataFrameTransform, busy: DataFrameTransform
    ) -> AccountSplit:
        """Apply the ``ordinary`` transform to non-skewed accounts and ``busy`` to skewed ones."""
        skewed_df = None if self.busy is None else busy(self.busy)
        return replace(self, ordinary=ordinary(self.ordinary), busy=skewed_df)

    def union(self) -> DataFrame:
        """Union both parts into a single DataFrame."""
        return (
            self.ordinary if self.busy is None else self.ordinary.unionByName(self.busy)
        )
