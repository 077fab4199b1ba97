"""Smoke test of the catalog on a cluster's storage, to run before writing production tables."""

from __future__ import annotations

import uuid
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.jobs.preparation import RAW_TABLES
from ledgerline.session import run_concurrently
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.local import create_local_dataframe
from ledgerline.sources.scratch import new_scratch_path

REPORT_DDL = "dataset string, route string, row_count bigint, distinct_rows bigint, column_count int"


def check_storage(catalog: Catalog) -> DataFrame:
    """Round-trip each raw dataset through a table and a directory, and report the counts.

    Each dataset is saved twice to check that saves overwrite. The offers table is then rewritten
    without the outcome column to check that the schema can change. The tables are created in a
    temporary database, which is dropped at the end.
    """
    spark = catalog.spark
    scratch_dir = new_scratch_path(catalog.spark)
    database = f"storage_check_{uuid.uuid4().hex}"

    def build_scratch_catalog(storage_type: str) -> Catalog:
        entries = {
            name: {
                "type": "copy",
                "filepath": f"{scratch_dir}/folders/{name}",
                "table": f"{database}.{name}" if storage_type == "table" else None,
                "format": catalog.entry(name).format,
            }
            for name in RAW_TABLES.values()
        }
        return Catalog(spark, entries)

    def run_round_trip(name: str, storage_type: str) -> list[tuple]:
        df = catalog.load(name)
        scratch_catalog = build_scratch_catalog(storage_type)
        for _ in range(2):
            scratch_catalog.save(name, df)
        results = [
            (name, storage_type, *_compute_table_counts(scratch_catalog.load(name)))
        ]
        if (name, storage_type) == ("loans", "table"):
            scratch_catalog.save(name, df.drop("outcome"))
            results.append(
                (name, "replaced", *_compute_table_counts(scratch_catalog.load(name)))
            )
        return results

    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_dir}/tables'")
    try:
        checks = [
            partial(run_round_trip, *case)
            for case in product(RAW_TABLES.values(), ("table", "folder"))
        ]
        results = [row for rows in run_concurrently(spark, *checks) for row in rows]
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
    return create_local_dataframe(spark, results, REPORT_DDL)


def _compute_table_counts(df: DataFrame) -> tuple[int, int, int]:
    count_exprs = aliased_exprs(
        row_count="coalesce(sum(count), 0)", distinct_rows="count(*)"
    )
    return (*df.groupBy(*df.columns).count().agg(*count_exprs).first(), len(df.columns))
