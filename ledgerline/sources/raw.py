"""Load raw tables, validating their schemas and standardizing their column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.parameters import DEFAULTS, Parameters
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.schemas import RAW_SCHEMAS, conform_to_schema


def load_raw(
    catalog: Catalog, name: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Load a raw dataset's standard columns, raising ``SchemaError`` if validation fails."""
    return load_raw_all_columns(catalog, name, parameters).select(
        RAW_SCHEMAS[name].names
    )


def load_raw_all_columns(
    catalog: Catalog, name: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Like ``load_raw``, but keep any extra columns after the standard ones."""
    df, schema = catalog.load(name), RAW_SCHEMAS[name]
    return conform_to_schema(
        df, schema, name, parameters.accept_wider_types, parameters.order_column
    )
