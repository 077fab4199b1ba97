"""Compute exact column profiles of raw data, including duplicates, nulls and spelling variants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from ledgerline.functions.expressions import double, double_array, aliased_exprs, text
from ledgerline.functions.money import to_cents, format_cents
from ledgerline.operators.histograms import count_bins, fixed_bins
from ledgerline.operators.tables import labelled_union, melt, union_all
from ledgerline.partitioning.quantiles import exact_percentiles
from ledgerline.sources.local import create_local_dataframe
from ledgerline.sources.schemas import TRANSACTION_KEY, ID
from ledgerline.sources.scratch import materialize

COLUMN_NAME_COL = "column_name"
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Aggregates over a column's distinct values (including null) and their `occurrences`.
COUNT_AGGS = {
    "row_count": "sum(occurrences)",
    "null_count": "sum(if(number IS NULL AND text IS NULL, occurrences, 0))",
    "distinct_count": "count(number) + count(text)",
}
NON_NULL_COUNT_EXPR = "sum(nvl2(value, occurrences, 0))"
# Compute moments about an initial estimate of the mean to avoid catastrophic cancellation.
SUM_DEVIATIONS_EXPR = "sum(occurrences * (value - centre))"
SUM_SQUARED_DEVIATIONS_EXPR = f"sum(occurrences * pow(value - centre, 2)) - try_divide(pow({SUM_DEVIATIONS_EXPR}, 2), {NON_NULL_COUNT_EXPR})"
STATISTICS_BY_KIND = {
    "identifier": {},
    "measure": {
        "zero_count": "sum(if(value = 0, occurrences, 0))",
        "negative_count": "sum(if(value < 0, occurrences, 0))",
        "min_value": "min(value)",
        "max_value": "max(value)",
        "mean_value": f"max(centre) + try_divide({SUM_DEVIATIONS_EXPR}, {NON_NULL_COUNT_EXPR})",
        "std_value": f"sqrt(try_divide({SUM_SQUARED_DEVIATIONS_EXPR}, {NON_NULL_COUNT_EXPR} - 1))",
    },
    "date": {
        f"{agg}_date": f"date_from_unix_date(int({agg}(number)))"
        for agg in ("min", "max")
    },
    "text": {f"{agg}_length": f"{agg}(length(text))" for agg in ("min", "max")},
}


def classify_columns(df: DataFrame) -> dict[str, str]:
    """Classify each column as an identifier, a measure, a date or text."""
    kind_by_type = {"date": "date", "string": "text"}
    return {
        name: (
            "identifier"
            if name in TRANSACTION_KEY
            else kind_by_type.get(data_type, "measure")
        )
        for name, data_type in df.dtypes
    }


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns that are not identifiers."""
    return [name for name, kind in classify_columns(df).items() if kind == "measure"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column, with counts and the statistics for the column kinds present.

    All statistics are derived from value counts. This takes one scan of the measure columns, whose
    counts are materialized for the percentiles, and one scan of the remaining columns.
    """
    column_kinds = classify_columns(df)
    measure_columns = get_measure_columns(df)
    date_and_text_aggs = {
        name: f"if({COLUMN_NAME_COL} IN ({', '.join(map(text, columns))}), {agg_expr}, NULL)"
        for kind in ("date", "text")
        if (
            columns := [
                column for column in column_kinds if column_kinds[column] == kind
            ]
        )
        for name, agg_expr in STATISTICS_BY_KIND[kind].items()
    }
    partial_profiles = []
    if measure_columns:
        partial_profiles.append(_profile_measures(df.select(measure_columns)))
    if other_columns := df.drop(*measure_columns).columns:
        value_counts = _value_counts(df.select(other_columns), with_nulls=True)
        partial_profiles.append(
            _aggregate_per_column(
                value_counts, other_columns, COUNT_AGGS | date_and_text_aggs
            )
        )
    count_columns = [*COUNT_AGGS, "zero_count", "negative_count"]
    sign_count_defaults = {
        name: (0, 0) if name in measure_columns else (None, None)
        for name in column_kinds
    }
    default_rows = [
        (name, 0, 0, 0, *sign_count_defaults[name]) for name in column_kinds
    ]
    schema_ddl = ", ".join(
        [f"{COLUMN_NAME_COL} string", *(f"{name} bigint" for name in count_columns)]
    )
    # Each partial profile covers a subset of statistics and columns. The defaults only take effect
    # if the input is empty.
    combined_stats = union_all(
        *partial_profiles,
        create_local_dataframe(df.sparkSession, default_rows, schema_ddl),
    )
    return combined_stats.groupBy(COLUMN_NAME_COL).agg(
        *aliased_exprs(**{name: f"max({name})" for name in combined_stats.columns[1:]})
    )


def _profile_measures(df: DataFrame) -> DataFrame:
    scale_factors = ", ".join(
        "100" if data_type == "double" else "1" for _, data_type in df.dtypes
    )
    value_expr = f"number / array({scale_factors})[position] AS value"
    value_counts = materialize(_value_counts(df, with_nulls=True)).selectExpr(
        "*", value_expr
    )
    mean_expr = expr(f"try_divide(sum(occurrences * value), {NON_NULL_COUNT_EXPR})")
    column_stats = sorted(
        value_counts.groupBy("position").agg(count("*"), mean_expr).collect()
    )
    total_distinct = sum(distinct_count for _, distinct_count, _ in column_stats)
    means_array = double_array(double(mean) for *_, mean in column_stats)
    percentiles = exact_percentiles(
        value_counts,
        ["position"],
        "value",
        PERCENTILES,
        weight="occurrences",
        size=total_distinct,
    )
    counts_with_means = value_counts.selectExpr(
        "*", f"get({means_array}, position) AS centre"
    )
    return union_all(
        _aggregate_per_column(
            counts_with_means, df.columns, COUNT_AGGS | STATISTICS_BY_KIND["measure"]
        ),
        percentiles.selectExpr(
            f"{_column_name_expr(df.columns)} AS {COLUMN_NAME_COL}", *PERCENTILES
        ),
    )


def get_frequent_values(df: DataFrame, top: int = 10) -> DataFrame:
    """Return each column's most frequent values as strings, with their share of all rows."""
    format_by_type = {
        "string": "text",
        "date": "string(date_from_unix_date(int(number)))",
    }
    format_by_type["double"] = format_cents("number")
    when_clauses = " ".join(
        f"WHEN {position} THEN {format_by_type.get(data_type, 'string(number)')}"
        for position, (_, data_type) in enumerate(df.dtypes)
    )
    # Spark applies the top-N limit within each task before shuffling for this window.
    rank_expr = "row_number() OVER (PARTITION BY position ORDER BY occurrences DESC, value_text)"
    return (
        _value_counts(df)
        .selectExpr(
            "position", f"CASE position {when_clauses} END AS value_text", "occurrences"
        )
        .selectExpr("*", f"{rank_expr} AS value_rank")
        .where(f"value_rank <= {top}")
        .selectExpr(
            f"{_column_name_expr(df.columns)} AS {COLUMN_NAME_COL}",
            "value_rank",
            "value_text",
            "occurrences",
            f"try_divide(occurrences, {df.count()}L) AS share",
        )
    )


def compute_measure_histograms(
    tables: Mapping[str, DataFrame], bins: int = 50
) -> DataFrame:
    """Compute a histogram for every measure column in the given tables."""
    keys = ["table_name", COLUMN_NAME_COL]
    melted_tables = {
        name: melt(df, get_measure_columns(df), COLUMN_NAME_COL, "value")
        for name, df in tables.items()
    }
    values = labelled_union("table_name", melted_tables).where("value IS NOT NULL")
    return count_bins(
        values, fixed_bins(values, keys, "value", bins), keys, "value"
    ).drop("bins")


def count_customers(df: DataFrame) -> DataFrame:
    """Count rows and distinct customer ids, treating null as one id."""
    customer_counts = df.groupBy(ID).count()
    return customer_counts.agg(
        *aliased_exprs(row_count="coalesce(sum(count), 0)", distinct_ids="count(*)")
    )


def compute_cardinality_stats(df: DataFrame) -> DataFrame:
    """Compute each column's distinct count, top frequency and entropy in nats.

    Columns with no non-null values are omitted.
    """
    agg_exprs = {
        "distinct_count": "count(*)",
        "top_count": "max(occurrences)",
        "entropy": "ln(sum(occurrences)) - sum(occurrences * ln(occurrences)) / sum(occurrences)",
    }
    return _aggregate_per_column(_value_counts(df), df.columns, agg_exprs)


def _aggregate_per_column(
    value_counts: DataFrame, columns: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    aliased_aggs = aliased_exprs(
        **{COLUMN_NAME_COL: _column_name_expr(columns)}, **agg_exprs
    )
    return value_counts.groupBy("position").agg(*aliased_aggs).drop("position")


def _value_counts(df: DataFrame, with_nulls: bool = False) -> DataFrame:
    """Count the ``occurrences`` of each value per column, using one shuffle of narrow rows."""
    number_expr_by_type = {
        "string": "bigint(NULL)",
        "date": "bigint(unix_date({0}))",
        "double": to_cents("{0}"),
    }
    stack_args = ", ".join(
        f"{position}, {number_expr_by_type.get(data_type, 'bigint({0})').format(name)}, "
        + (name if data_type == "string" else "string(NULL)")
        for position, (name, data_type) in enumerate(df.dtypes)
    )
    return (
        df.selectExpr(
            f"stack({len(df.columns)}, {stack_args}) AS (position, number, text)"
        )
        .where("true" if with_nulls else "number IS NOT NULL OR text IS NOT NULL")
        .groupBy("position", "number", "text")
        .agg(*aliased_exprs(occurrences="count(*)"))
    )


def _column_name_expr(columns: Sequence[str]) -> str:
    return f"elt(position + 1, {', '.join(map(text, columns))})"
