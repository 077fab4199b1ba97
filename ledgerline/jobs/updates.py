"""Jobs that incrementally merge extracts into the stored tables.

Extracts are numbered from 0. Each step upserts only the changed rows, versioned by extract number,
and reads only data written by earlier extracts or earlier steps. Merges are therefore idempotent:
rerunning an extract after a failure at any point produces the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgerline.operators.balances import compute_balance_upserts
from ledgerline.operators.consolidation import (
    ACCOUNT_FEATURES,
    consolidate,
    summarize_accounts,
    with_offers,
)
from ledgerline.operators.customers import clean_customers, repair_ages
from ledgerline.operators.incomes import fill_missing_incomes
from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.session import run_concurrently
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.sources.revisions import VersionedTable, upsert_rows
from ledgerline.sources.schemas import TRANSACTION_COLUMNS, ID
from ledgerline.sources.scratch import materialize


def merge_extract(
    catalog: Catalog, extract_id: int, parameters: Parameters = DEFAULTS
) -> None:
    """Merge an extract into the raw, prepared and consolidated tables."""
    if extract_id and not catalog.revised("current_consolidated").has(extract_id - 1):
        raise ValueError(
            f"Extract {extract_id - 1} must be merged in full before extract {extract_id}"
        )
    merge_raw_tables(catalog, extract_id, parameters)
    update_customers(catalog, extract_id, parameters)
    update_consolidated(catalog, extract_id, parameters)


def merge_raw_tables(
    catalog: Catalog, extract_id: int, parameters: Parameters = DEFAULTS
) -> None:
    """Upsert an extract's customers into 'stored_customers' and merge its transactions."""
    customers = load_raw(
        catalog, "customer_updates" if extract_id else "customer", parameters
    )
    run_concurrently(
        catalog.spark,
        lambda: catalog.revised("stored_customers").write(
            customers.distinct(), extract_id
        ),
        lambda: merge_bookings(catalog, extract_id, parameters),
    )


def merge_bookings(
    catalog: Catalog, extract_id: int, parameters: Parameters = DEFAULTS
) -> None:
    """Upsert an extract into 'stored_transactions' (raw) and 'current_transactions' (repaired).

    An update replaces the entire stored row. The repair step already deduplicates, so the raw
    rows are reconstructed from its output.
    """
    incoming = load_raw(
        catalog, "transaction_updates" if extract_id else "transactions", parameters
    )
    current_table = catalog.revised("current_transactions")
    existing = current_table.read(before=extract_id, near=incoming)
    current_table.write(
        compute_balance_upserts(existing, incoming, parameters.exact_backfill),
        extract_id,
    )
    upserted = current_table.changes(extract_id).where("origin != 'kept'")
    raw = upserted.withColumn("balance", expr("if(was_repaired, NULL, balance)"))
    catalog.revised("stored_transactions").write(
        raw.select(*TRANSACTION_COLUMNS), extract_id
    )


def update_customers(
    catalog: Catalog, extract_id: int, parameters: Parameters = DEFAULTS
) -> None:
    """Update the cleaned 'current_customers' after an extract's raw rows have been merged.

    Incomes are re-imputed only for customers affected by the extract. Age repair is rerun for
    all customers, since one new income can shift every income bracket.
    """
    customer_table = catalog.revised("stored_customers")
    transaction_table = catalog.revised("stored_transactions")
    customers = customer_table.read(before=extract_id + 1)
    current_table = catalog.revised("current_customers")
    previous = current_table.read(before=extract_id)
    if previous is None:
        transactions = transaction_table.read(before=extract_id + 1)
        current_table.write(
            clean_customers(customers, transactions, parameters.age_threshold),
            extract_id,
        )
        return
    affected = materialize(
        customers.join(
            _get_affected_customer_ids(extract_id, customer_table, transaction_table),
            ID,
            "left_semi",
        )
    )
    transactions = transaction_table.read(before=extract_id + 1, near=affected)
    unaffected = customers.join(affected, ID, "left_anti").drop("income")
    with_incomes = fill_missing_incomes(affected, transactions).unionByName(
        unaffected.join(previous.select(ID, "income"), ID)
    )
    cleaned = repair_ages(materialize(with_incomes), parameters.age_threshold)
    current_table.write(cleaned.subtract(previous), extract_id)


def update_consolidated(
    catalog: Catalog, extract_id: int, parameters: Parameters = DEFAULTS
) -> None:
    """Update 'current_consolidated' after an extract's customers and balances have been merged.

    Only accounts with a changed transaction or customer record are re-aggregated. Offer features
    are recomputed for all customers, because they count days up to the reference date.
    """
    customer_table = catalog.revised("current_customers")
    transaction_table = catalog.revised("current_transactions")
    customers = customer_table.read(before=extract_id + 1)
    offers = load_raw(catalog, "loans", parameters)
    current_table = catalog.revised("current_consolidated")
    previous = current_table.read(before=extract_id)
    if previous is None:
        transactions = transaction_table.read(before=extract_id + 1)
        current_table.write(
            consolidate(customers, transactions, offers, parameters), extract_id
        )
        return
    affected_ids = materialize(
        _get_affected_customer_ids(extract_id, customer_table, transaction_table)
    )
    transactions = transaction_table.read(before=extract_id + 1, near=affected_ids)
    recomputed = summarize_accounts(affected_ids, customers, transactions, parameters)
    unchanged = previous.selectExpr(ID, *ACCOUNT_FEATURES).join(
        affected_ids, ID, "left_anti"
    )
    consolidated = with_offers(
        unchanged.unionByName(recomputed), offers, parameters
    ).fillna(0)
    current_table.write(consolidated.exceptAll(previous), extract_id)


def merged_transactions(catalog: Catalog, extract_id: int) -> DataFrame:
    """Return the repaired transactions as of an incremental extract.

    The ``origin`` column marks each row as 'added', 'replaced' or 'kept' by that extract.
    """
    current_table = catalog.revised("current_transactions")
    previous = current_table.read(before=extract_id).withColumn("origin", lit("kept"))
    merged = upsert_rows(
        previous, current_table.changes(extract_id), current_table.keys
    )
    return merged.select(*TRANSACTION_COLUMNS, "origin")


def merged_customers(catalog: Catalog, extract_id: int) -> DataFrame:
    """Return the cleaned customers as of an incremental extract.

    The ``origin`` column marks each row as 'added', 'replaced' or 'kept' by that extract.
    """
    raw_table = catalog.revised("stored_customers")
    cleaned = catalog.revised("current_customers").read(before=extract_id + 1)
    origin_expr = "CASE WHEN arrived AND known THEN 'replaced' WHEN arrived THEN 'added' ELSE 'kept' END"
    return (
        cleaned.join(
            raw_table.changes(extract_id).selectExpr(ID, "true AS arrived"), ID, "left"
        )
        .join(
            raw_table.read(before=extract_id).selectExpr(ID, "true AS known"),
            ID,
            "left",
        )
        .selectExpr(*cleaned.columns, f"{origin_expr} AS origin")
    )


def _get_affected_customer_ids(
    extract_id: int, customer_table: VersionedTable, transaction_table: VersionedTable
) -> DataFrame:
    """Return the IDs of customers whose record or transactions changed in an extract."""
    customer_ids = customer_table.changes(extract_id).select(ID)
    account_ids = transaction_table.changes(extract_id).select(ID)
    return customer_ids.union(account_ids).distinct()
