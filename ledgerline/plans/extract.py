"""Loading and preparation steps shared across plans."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.jobs.preparation import store_transactions
from ledgerline.operators.balances import repair_balances
from ledgerline.operators.consolidation import FEATURES, combine_sources, encode_gender
from ledgerline.operators.customers import clean_customers
from ledgerline.operators.incomes import fill_missing_incomes
from ledgerline.selection.stages import Selection, select_linear
from ledgerline.session import run_concurrently
from ledgerline.sources.catalog import Catalog
from ledgerline.sources.raw import load_raw
from ledgerline.sources.schemas import ID
from ledgerline.sources.scratch import materialize


class Extract:
    """A directory of raw files and the tables that a single plan derives from it."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.catalog = Catalog.for_extract(spark, data_dir)

    def raw(self, name: str) -> DataFrame:
        """Load a raw table by name."""
        return load_raw(self.catalog, name)

    def customers(self) -> DataFrame:
        """Clean and materialize the customer table."""
        customers_df = self.raw("customer")
        transactions_df = self.raw("transactions")
        return materialize(clean_customers(customers_df, transactions_df))

    def incomes(self) -> DataFrame:
        """Materialize only customer IDs and incomes, with missing incomes imputed."""
        reported_incomes_df = self.raw("customer").select(ID, "income")
        return materialize(
            fill_missing_incomes(reported_incomes_df, self.raw("transactions"))
        )

    def stored_bookings(self) -> DataFrame:
        """Write and reload the repaired transactions, for steps that read them multiple times."""
        store_transactions(self.catalog)
        return self.catalog.load("prep_transactions")

    def bookings(self) -> DataFrame:
        """Return the repaired transactions without saving them, for single-pass period aggregation."""
        return repair_balances(self.raw("transactions"))

    def combined(self, wide: bool = False) -> DataFrame:
        """Join all sources into one row per customer, leaving numeric nulls unfilled."""
        customers_df, transactions_df, offers_df = run_concurrently(
            self.catalog.spark,
            self.customers,
            self.stored_bookings if wide else self.bookings,
            lambda: self.raw("loans"),
        )
        return combine_sources(customers_df, transactions_df, offers_df, wide=wide)

    def consolidated(self, wide: bool = False) -> DataFrame:
        """Return one row per customer, with numeric nulls filled with 0."""
        return self.combined(wide).fillna(0)

    def store_consolidated(self, wide: bool = False) -> DataFrame:
        """Write the consolidated table and read it back."""
        self.catalog.save("consolidated", self.consolidated(wide))
        return self.catalog.load("consolidated")

    @cached_property
    def encoded(self) -> DataFrame:
        """The consolidated table with gender encoded as 0 or 1."""
        return materialize(encode_gender(self.consolidated()))

    @cached_property
    def wide_encoded(self) -> DataFrame:
        """The wide table with gender encoded as 0, 1 or null."""
        return encode_gender(self.store_consolidated(wide=True), unknown_as_null=True)

    @cached_property
    def selection(self) -> Selection:
        """The features retained by Pearson pruning, and their transforms."""
        return select_linear(self.encoded, FEATURES)

    @cached_property
    def features(self) -> DataFrame:
        """The table of retained features with their transforms applied."""
        return self.selection.apply(self.encoded)
