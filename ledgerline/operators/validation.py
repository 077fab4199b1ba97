"""Data quality checks for the raw tables, and before/after metrics for cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import aliased_exprs
from ledgerline.operators.offers import DECLINED, TAKEN_UP
from ledgerline.operators.tables import aggregate_to_rows, labelled_union
from ledgerline.parameters import DEFAULTS
from ledgerline.sources.schemas import HAS_CUSTOMER_ID, ID

NULL_CUSTOMER_REASON = "null_customer_id"
REPAIR_COUNT_COLUMNS = [
    "rows_read",
    "rows_rejected",
    "rows_written",
    "faulty_before",
    "faulty_after",
]


def check_raw_tables(
    customers: DataFrame,
    offers: DataFrame,
    transactions: DataFrame,
    age_threshold: int = DEFAULTS.age_threshold,
) -> DataFrame:
    """Count the failing rows per table and check. A row may fail multiple checks."""
    customer_ids_df = customers.select(ID).distinct()
    customer_checks = {
        "unknown_gender": "(gender IN ('M', 'F')) IS NOT TRUE",
        "unrealistic_age": f"age >= {age_threshold}",
        "null_income": "income IS NULL",
    }
    offer_checks = {
        "null_date": "offer_date IS NULL",
        "null_amount": "amount IS NULL",
        "other_outcome": f"(outcome IN ('{TAKEN_UP}', '{DECLINED}')) IS NOT TRUE",
    }
    transaction_checks = {
        "null_date": "txn_date IS NULL",
        "null_amount": "amount IS NULL",
        "null_balance": "balance IS NULL",
    }
    reports = {
        "bank_customers": _count_failures(customers, customer_checks, None),
        "loan_offers": _count_failures(offers, offer_checks, customer_ids_df),
        "account_transactions": _count_failures(
            transactions, transaction_checks, customer_ids_df
        ),
    }
    return labelled_union("table_name", reports)


def get_rejected_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows with a null customer ID as JSON, with their source table and rejection reason."""
    record_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    columns = aliased_exprs(reason=f"'{NULL_CUSTOMER_REASON}'", record=record_expr)
    rejected_dfs = {
        name: df.where(f"{ID} IS NULL").select(*columns) for name, df in tables.items()
    }
    return labelled_union("table_name", rejected_dfs)


def count_repairs(
    raw_df: DataFrame, prepared_df: DataFrame, invalid_conditions: Mapping[str, str]
) -> DataFrame:
    """Compute the ``REPAIR_COUNT_COLUMNS`` for each column in ``invalid_conditions``.

    ``invalid_conditions`` maps each column to a SQL predicate that matches its invalid values.
    """

    def count_by_column(
        df: DataFrame, invalid_count_col: str | None = None, **total_exprs: str
    ) -> DataFrame:
        aggs_by_column = {
            column: total_exprs
            | (
                {invalid_count_col: f"count_if({condition})"}
                if invalid_count_col
                else {}
            )
            for column, condition in invalid_conditions.items()
        }
        return aggregate_to_rows(df, "column_name", aggs_by_column)

    invalid_df = raw_df.where(
        f"{HAS_CUSTOMER_ID} AND ({' OR '.join(invalid_conditions.values())})"
    ).distinct()
    return (
        count_by_column(
            raw_df, rows_read="count(*)", rows_rejected=f"count(*) - count({ID})"
        )
        .join(count_by_column(invalid_df, "faulty_before"), "column_name")
        .join(
            count_by_column(prepared_df, "faulty_after", rows_written="count(*)"),
            "column_name",
        )
        .select("column_name", *REPAIR_COUNT_COLUMNS)
    )


def _count_failures(
    df: DataFrame, row_checks: Mapping[str, str], customer_ids_df: DataFrame | None
) -> DataFrame:
    """Count the failing rows per check, aggregating by customer before the join to avoid skew."""
    count_exprs = {
        name: f"sum(if({condition}, copies, 0))"
        for name, condition in row_checks.items()
    }
    count_exprs["surplus_copy"] = "sum(copies - 1)"
    per_customer_df = (
        df.groupBy(*df.columns)
        .agg(*aliased_exprs(copies="count(*)"))
        .groupBy(ID)
        .agg(*aliased_exprs(**count_exprs, all_rows="sum(copies)"))
    )
    failure_exprs = {
        NULL_CUSTOMER_REASON: f"if({ID} IS NULL, all_rows, 0)",
        **{name: name for name in count_exprs},
    }
    if customer_ids_df is not None:
        per_customer_df = per_customer_df.join(
            customer_ids_df.selectExpr(ID, "true AS listed"), ID, "left"
        )
        failure_exprs["unknown_customer"] = (
            f"if({HAS_CUSTOMER_ID} AND listed IS NULL, all_rows, 0)"
        )
    total_expr = "coalesce(sum(all_rows), 0)"
    aggs_by_check = {
        name: {"failing_rows": f"coalesce(sum({expr}), 0)", "total_rows": total_expr}
        for name, expr in failure_exprs.items()
    }
    return aggregate_to_rows(per_customer_df, "check_name", aggs_by_check)
