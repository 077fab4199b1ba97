"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerline import settings
from ledgerline.plans.directory import discover_plans, build_standalone_sql
from ledgerline.sources.schemas import (
    CUSTOMERS_SCHEMA,
    OFFERS_SCHEMA,
    TRANSACTIONS_SCHEMA,
)

RAW_FILES = {
    "bank_customers": CUSTOMERS_SCHEMA,
    "loan_offers": OFFERS_SCHEMA,
    "account_transactions": TRANSACTIONS_SCHEMA,
    "customer_updates": CUSTOMERS_SCHEMA,
    "transaction_updates": TRANSACTIONS_SCHEMA,
}

SMALL_GROUP_CONFIG = {settings.MAX_GROUP_ROWS.key: 24}
NO_BROADCAST_CONFIG = {
    settings.MAX_LOOKUP_BYTES.key: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}
SMALL_LOOKUP_CONFIG = NO_BROADCAST_CONFIG | {settings.MAX_LOOKUP_BYTES.key: 2000}


def create_session(spark: SparkSession, config: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, str(value))
    return session


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_extract(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the five raw Parquet files. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_FILES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in RAW_FILES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, plan_name: str) -> pa.Table:
    """Run a plan's reference SQL in DuckDB and return the result."""
    return run_sql(data_dir, build_standalone_sql(plan_name))


def run_plans(
    spark: SparkSession, data_dir: str, plan_names: Sequence[str]
) -> dict[str, pd.DataFrame]:
    """Run the named plans concurrently, since a single plan leaves most cores idle."""
    plans = discover_plans()
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda name: plans[name](spark, data_dir).toArrow().to_pandas(), plan_names
        )
        return dict(zip(plan_names, results))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any order, with a 1e-6 tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in double_cols:
        assert not pc.any(pc.is_nan(actual[name])).as_py(), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-6,
            err_msg=name,
        )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    sorted_rows = sorted(df.collect(), key=lambda row: [row[key] for key in order_by])
    return [row[name] for row in sorted_rows]


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return pc.value_counts(partition_ids).field("counts").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle records written by its final plan."""

    def count_records_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            count_records_written(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan().executedPlan())


def generate_transactions(
    spark: SparkSession, num_accounts: int, rows_per_account: int
) -> DataFrame:
    """Generate one transaction per account per day. Every seventh row has a null balance."""
    return spark.range(0, num_accounts * rows_per_account, 1, 2).selectExpr(
        f"id div {rows_per_account} AS customer_id",
        f"date_add(DATE '2022-05-01', int(id % {rows_per_account})) AS txn_date",
        "-double(id % 90) AS amount",
        "if(id % 7 = 3, NULL, double(id)) AS balance",
        "2 * id AS row_index",
    )
