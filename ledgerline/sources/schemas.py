"""Required schemas for the raw tables and primary keys for the versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerline.functions.expressions import quoted

ID = "customer_id"
HAS_CUSTOMER_ID = f"{ID} IS NOT NULL"
TRANSACTION_KEY = [ID, "row_index"]
TRANSACTION_COLUMNS = [*TRANSACTION_KEY, "txn_date", "amount", "balance"]

CUSTOMERS_SCHEMA = (
    StructType()
    .add(ID, LongType())
    .add("gender", StringType())
    .add("age", IntegerType())
    .add("income", DoubleType())
)
OFFERS_SCHEMA = (
    StructType()
    .add(ID, LongType())
    .add("offer_date", DateType())
    .add("outcome", StringType())
    .add("amount", DoubleType())
)
TRANSACTIONS_SCHEMA = (
    StructType()
    .add(ID, LongType())
    .add("txn_date", DateType())
    .add("amount", DoubleType())
    .add("balance", DoubleType())
    .add("row_index", LongType())
)

RAW_SCHEMAS = {
    "customer": CUSTOMERS_SCHEMA,
    "loans": OFFERS_SCHEMA,
    "transactions": TRANSACTIONS_SCHEMA,
    "customer_updates": CUSTOMERS_SCHEMA,
    "transaction_updates": TRANSACTIONS_SCHEMA,
}

# Primary key columns of each upserted dataset. Datasets without a key are append-only.
VERSIONED_TABLE_KEYS = {
    "stored_customers": [ID],
    "stored_transactions": TRANSACTION_KEY,
    "current_customers": [ID],
    "current_transactions": TRANSACTION_KEY,
    "current_consolidated": [ID],
    "ingested_transactions": [],
    "ingest_quarantine": [],
    "live_balances": TRANSACTION_KEY,
    "live_monthly_activity": [ID, "month_number"],
    "live_offer_features": [ID],
    "live_incomes": [ID],
    "live_rolling_windows": [ID, "txn_date"],
    "live_scored_bookings": TRANSACTION_KEY,
    "live_scores": [ID],
}

# Column names in the bank's source system, where they differ by more than case.
SOURCE_COLUMN_NAMES = {
    ID: "id",
    "offer_date": "date",
    "txn_date": "date",
    "row_index": "__index_level_0__",
}
# For dates supplied as timestamps: the column that retains the timestamp, and SQL for its UTC date.
TIMESTAMP_COLUMN_NAMES = {"offer_date": "offered_at", "txn_date": "booked_at"}
UTC_DATE_EXPRS = {
    TimestampType(): "date_from_unix_date(int(floor(unix_seconds({}) / 86400)))",
    TimestampNTZType(): "date({})",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    dataset_name: str,
    allow_compatible_types: bool = False,
    order_column: str = "row_index",
) -> DataFrame:
    """Select the required columns under their standard names, followed by any extra columns.

    With ``allow_compatible_types``, integers may have any width and dates may be timestamps, which
    are converted to their UTC date. ``order_column`` is the fallback for a missing ``row_index``.
    Raises ``SchemaError`` if a required column is missing or has the wrong type.
    """
    fields = resolve_source_fields(
        df, schema, dataset_name, allow_compatible_types, order_column
    )
    standard_exprs, timestamp_exprs = [], []
    for field, expected in zip(fields, schema, strict=True):
        expr = quoted(field.name)
        if field.dataType in UTC_DATE_EXPRS:
            timestamp_exprs.append(f"{expr} AS {TIMESTAMP_COLUMN_NAMES[expected.name]}")
            expr = UTC_DATE_EXPRS[field.dataType].format(expr)
        elif field.dataType != expected.dataType:
            expr = f"bigint({expr})"
        standard_exprs.append(f"{expr} AS {expected.name}")
    known_columns = {
        *schema.names,
        *(field.name.lower() for field in fields if field.name != order_column),
    }
    extra_columns = [
        quoted(column) for column in df.columns if column.lower() not in known_columns
    ]
    return df.selectExpr(*standard_exprs, *timestamp_exprs, *extra_columns)


def resolve_source_fields(
    df: DataFrame,
    schema: StructType,
    dataset_name: str,
    allow_compatible_types: bool = False,
    order_column: str = "row_index",
) -> StructType:
    """Return the source field matching each field in ``schema``, or raise ``SchemaError``."""
    fields_by_name = {field.name.lower(): field for field in df.schema}
    fields, errors = [], []
    for expected in schema:
        field = fields_by_name.get(expected.name) or fields_by_name.get(
            SOURCE_COLUMN_NAMES.get(expected.name)
        )
        if field is None and expected.name == "row_index":
            field = fields_by_name.get(order_column.lower())
        if field is None:
            errors.append(f"column {expected.name} is missing")
        elif (
            field.dataType == expected.dataType
            or allow_compatible_types
            and _is_compatible_type(field, expected)
        ):
            fields.append(field)
        else:
            actual_type = field.dataType.simpleString()
            expected_type = expected.dataType.simpleString()
            errors.append(f"column {field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"Dataset '{dataset_name}': " + "; ".join(errors))
    return StructType(fields)


def _is_compatible_type(field: StructField, expected: StructField) -> bool:
    if expected.dataType == DateType():
        return field.dataType in UTC_DATE_EXPRS
    return all(isinstance(f.dataType, IntegralType) for f in (field, expected))
