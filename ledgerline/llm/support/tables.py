"""Intermediate tables, written to the cluster's shared storage so they survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.scratch import new_scratch_path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and reload it. The files are kept so results can be read lazily."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession))


class Workspace:
    """A scratch directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table that is readable until the block exits."""
        return _write_and_reload(df, f"{self._folder}/{uuid.uuid4().hex}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
