"""Jobs that validate and clean the raw tables to produce the prepared tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerline.functions.expressions import quoted
from ledgerline.operators.balances import repair_balances
from ledgerline.operators.brackets import repair_ages_by_histogram
from ledgerline.operators.customers import clean_customers
from ledgerline.operators.incomes import fill_missing_incomes
from ledgerline.operators.tables import labelled_union
from ledgerline.operators.validation import (
    check_raw_tables,
    count_repairs,
    get_rejected_rows,
)
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.session import run_concurrently
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw, load_raw_all_columns
from ledgerline.sources.schemas import TRANSACTION_COLUMNS, CUSTOMERS_SCHEMA
from ledgerline.sources.scratch import materialize

# Maps the bank's source table names to raw dataset names.
RAW_TABLES = {
    "bank_customers": "customer",
    "loan_offers": "loans",
    "account_transactions": "transactions",
}


def load_raw_tables(
    catalog: Catalog, parameters: Parameters = DEFAULTS
) -> dict[str, DataFrame]:
    """Load customers, offers and transactions, failing on a missing column or type mismatch."""
    return {
        table: load_raw(catalog, dataset, parameters)
        for table, dataset in RAW_TABLES.items()
    }


def validate(catalog: Catalog, parameters: Parameters = DEFAULTS) -> None:
    """Save 'validation_report' and write rows without a customer to 'quarantine'."""
    tables = load_raw_tables(catalog, parameters)
    report = check_raw_tables(*tables.values(), parameters.age_threshold)
    run_concurrently(
        catalog.spark,
        lambda: catalog.save("validation_report", report),
        lambda: catalog.save("quarantine", get_rejected_rows(tables)),
    )


def store_customers(catalog: Catalog, parameters: Parameters = DEFAULTS) -> None:
    """Save customers with imputed incomes and repaired ages as 'prep_customer'."""
    transactions = load_raw(catalog, "transactions", parameters)

    def clean(customers: DataFrame) -> DataFrame:
        return clean_customers(customers, transactions, parameters.age_threshold)

    catalog.save("prep_customer", _load_clean_customers(catalog, parameters, clean))


def store_transactions(catalog: Catalog, parameters: Parameters = DEFAULTS) -> None:
    """Save transactions with repaired balances as 'prep_transactions'."""
    catalog.save("prep_transactions", _load_repaired_transactions(catalog, parameters))


def prepare(catalog: Catalog, parameters: Parameters = DEFAULTS) -> None:
    """Validate the raw schemas, then save the prepared customer and transaction tables.

    The raw tables are not modified, and any extra columns are passed through unchanged.
    """
    for dataset in ("customer", "transactions"):
        load_raw(catalog, dataset, parameters)
    run_concurrently(
        catalog.spark,
        lambda: store_customers(catalog, parameters),
        lambda: store_transactions(catalog, parameters),
    )


def prepare_by_histogram(catalog: Catalog, parameters: Parameters = DEFAULTS) -> None:
    """Clean both tables with the exploratory method and write them to the prepared dataset paths.

    Ages are repaired first, using histogram bins of the reported incomes. Incomes are then imputed.
    """
    transactions = load_raw(catalog, "transactions", parameters)

    def clean(customers: DataFrame) -> DataFrame:
        with_ages = materialize(
            repair_ages_by_histogram(customers, parameters.age_threshold)
        )
        return fill_missing_incomes(with_ages, transactions)

    def save_customers() -> None:
        catalog.save_folder(
            "prep_customer", _load_clean_customers(catalog, parameters, clean)
        )

    def save_transactions() -> None:
        catalog.save_folder(
            "prep_transactions", _load_repaired_transactions(catalog, parameters)
        )

    run_concurrently(catalog.spark, save_customers, save_transactions)


def repair_report(catalog: Catalog, parameters: Parameters = DEFAULTS) -> DataFrame:
    """Return data quality counts for each repaired column.

    Includes the rows read, rejected and written, and the invalid values before and after repair.
    """
    customer_conditions = {
        "income": "income IS NULL",
        "age": f"age >= {parameters.age_threshold}",
    }
    comparisons = [
        ("customer", "prep_customer", customer_conditions),
        ("transactions", "prep_transactions", {"balance": "balance IS NULL"}),
    ]
    reports = {
        prepared: count_repairs(
            load_raw(catalog, raw, parameters),
            catalog.load(prepared),
            invalid_conditions,
        )
        for raw, prepared, invalid_conditions in comparisons
    }
    return labelled_union("dataset", reports)


def _load_clean_customers(
    catalog: Catalog, parameters: Parameters, clean_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    customers = load_raw_all_columns(catalog, "customer", parameters)
    safe_names = _get_safe_column_names(customers, CUSTOMERS_SCHEMA.names)
    return (
        clean_fn(customers.toDF(*safe_names))
        .select(safe_names)
        .toDF(*customers.columns)
    )


def _load_repaired_transactions(catalog: Catalog, parameters: Parameters) -> DataFrame:
    transactions = load_raw_all_columns(catalog, "transactions", parameters)
    safe_names = _get_safe_column_names(transactions, TRANSACTION_COLUMNS)
    column_mapping = dict(zip(map(str.lower, transactions.columns), safe_names))
    order_col = column_mapping.get(
        parameters.order_column.lower(), quoted(parameters.order_column)
    )
    repaired = repair_balances(
        transactions.toDF(*safe_names), order_col, parameters.exact_backfill
    )
    return repaired.select(safe_names).toDF(*transactions.columns)


def _get_safe_column_names(df: DataFrame, schema_cols: list[str]) -> list[str]:
    """Return the column names, aliasing extra columns to avoid collisions during cleaning."""
    return [
        name if name in schema_cols else f"further_{i}"
        for i, name in enumerate(df.columns)
    ]
