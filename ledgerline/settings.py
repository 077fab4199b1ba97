"""Tuning settings read from the Spark session. They affect query plans, never results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured on the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this, such as high-volume accounts, are split across multiple tasks.
MAX_GROUP_ROWS = Setting("spark.ledgerline.maxGroupRows", 100_000)
# Lookup tables larger than this many bytes are shuffled instead of broadcast.
MAX_LOOKUP_BYTES = Setting("spark.ledgerline.maxLookupBytes", 32 * 2**20)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that a shuffle stage can use."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
