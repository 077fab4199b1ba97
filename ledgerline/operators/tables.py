"""DataFrame reshaping helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import (
    constant_array,
    double_array,
    quoted,
    struct,
    text,
)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled_union(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a column with each row's source table name."""
    labelled_dfs = [
        df.selectExpr(f"{text(name)} AS {label_col}", "*")
        for name, df in tables.items()
    ]
    return union_all(*labelled_dfs)


def melt(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns into (name, value) rows, casting the values to double."""
    melted_df = melt_by_position(df, columns, name_col, value_col, keep)
    return melted_df.selectExpr(
        *keep, f"{column_name_at_expr(columns, name_col)} AS {name_col}", value_col
    )


def melt_by_position(
    df: DataFrame,
    columns: Sequence[str],
    position_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot like ``melt``, but label columns by index, which is cheaper to group and sort by."""
    # Spark's `stack` falls back to interpreted execution for more than 50 columns.
    explode_expr = (
        f"posexplode({double_array(f'double({quoted(column)})' for column in columns)})"
    )
    return df.selectExpr(*keep, f"{explode_expr} AS ({position_col}, {value_col})")


def column_name_at_expr(columns: Sequence[str], position_expr: str) -> str:
    """Build SQL that maps a column index to its name."""
    return f"{constant_array(columns, 'string')}[{position_expr}]"


def aggregate_to_rows(
    df: DataFrame, label_col: str, aggs_by_label: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute multiple aggregates in one pass and return one row per label.

    ``aggs_by_label`` maps each label to its aggregates. Any that a label omits are null in its row.
    """
    agg_names = dict.fromkeys(name for aggs in aggs_by_label.values() for name in aggs)
    structs = ", ".join(
        struct(
            **{label_col: text(label)},
            **{name: aggs.get(name, "NULL") for name in agg_names},
        )
        for label, aggs in aggs_by_label.items()
    )
    return df.selectExpr(f"array({structs}) AS laid_out").selectExpr("inline(laid_out)")
