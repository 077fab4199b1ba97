"""A dataset registry that lets jobs load and save datasets by name instead of by path."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.revisions import COMPACT_PARQUET_OPTIONS, VersionedTable
from ledgerline.sources.schemas import VERSIONED_TABLE_KEYS
from ledgerline.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

DEFAULT_REGISTRY_PATH = Path(__file__).with_name("standard_registry.yml")
# Dataset types that are stored as a directory of numbered revisions.
VERSIONED_TYPES = ("upserted", "streamed")
PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")


@dataclass(frozen=True)
class CatalogEntry:
    """A dataset's location and format. Outside ``VERSIONED_TYPES``, ``type`` is a free-form label."""

    type: str
    filepath: str | None
    table: str | None
    format: str

    @classmethod
    def parse(cls, name: str, config: Mapping[str, str | None]) -> CatalogEntry:
        """Build an entry, raising ``ValueError`` for missing or unknown fields or no location."""
        expected = {field.name for field in fields(cls)}
        missing = sorted(expected - set(config))
        unknown = sorted(set(config) - expected)
        if missing or unknown:
            raise ValueError(
                f"Dataset '{name}': missing fields {missing}, unknown fields {unknown}"
            )
        if not (config["table"] or config["filepath"]):
            raise ValueError(f"Dataset '{name}' needs a table or a filepath")
        return cls(**config)


class Catalog:
    """Named datasets backed by a metastore table or a directory. The table takes precedence."""

    def __init__(
        self, spark: SparkSession, entries: Mapping[str, Mapping[str, str | None]]
    ):
        self.spark = spark
        self._entries = {
            name: CatalogEntry.parse(name, config) for name, config in entries.items()
        }

    @classmethod
    def from_yaml(
        cls, spark: SparkSession, path: str | Path, **variables: str
    ) -> Catalog:
        """Read a registry file, replacing ``{name}`` in its values with ``variables[name]``."""

        def resolve_placeholder(match: re.Match) -> str:
            if match[1] not in variables:
                raise ValueError(f"The registry {path} needs a value for {match[0]}")
            return variables[match[1]]

        entries = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
        for config in entries.values():
            for key, value in config.items():
                config[key] = (
                    PLACEHOLDER_PATTERN.sub(resolve_placeholder, value)
                    if isinstance(value, str)
                    else value
                )
        return cls(spark, entries)

    @classmethod
    def for_extract(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Catalog:
        """Load the default registry for a raw data directory. Output defaults to a new scratch path."""
        output_dir = output_dir or new_scratch_path(spark)
        return cls.from_yaml(
            spark, DEFAULT_REGISTRY_PATH, data=str(data_dir), output=str(output_dir)
        )

    def entry(self, name: str) -> CatalogEntry:
        """Return a dataset's catalog entry, raising ``KeyError`` if it is not registered."""
        if name not in self._entries:
            raise KeyError(
                f"Unknown dataset '{name}'; the registry has {sorted(self._entries)}"
            )
        return self._entries[name]

    def folder(self, name: str) -> str:
        """Return the path of a file-based dataset."""
        filepath = self.entry(name).filepath
        if not filepath:
            raise ValueError(f"Dataset '{name}' has no filepath")
        return filepath

    def load(self, name: str) -> DataFrame:
        """Read a dataset as defined by its catalog entry, regardless of its name or schema."""
        entry = self.entry(name)
        if entry.table:
            return self.spark.table(entry.table)
        if entry.type not in VERSIONED_TYPES:
            return self.load_folder(name)
        df = self.revised(name).read()
        if df is None:
            raise FileNotFoundError(f"Dataset '{name}' has not been stored yet")
        return df

    def load_folder(self, name: str) -> DataFrame:
        """Read a dataset by path and format, even if it also has a table."""
        return self.spark.read.load(self.folder(name), self.entry(name).format)

    def save(self, name: str, df: DataFrame) -> None:
        """Overwrite a dataset, including its schema, and log its row count."""
        entry = self.entry(name)
        if entry.type in VERSIONED_TYPES and not entry.table:
            raise ValueError(
                f"Dataset '{name}' is {entry.type}, so it only takes revisions"
            )
        self._write(name, df, entry.table)

    def save_folder(self, name: str, df: DataFrame) -> None:
        """Overwrite a dataset's directory, even if it also has a table, and log its row count."""
        self._write(name, df, None)

    def revised(self, name: str) -> VersionedTable:
        """Return the ``VersionedTable`` for a dataset that is updated by upsert or append."""
        entry = self.entry(name)
        if (
            entry.type not in VERSIONED_TYPES
            or entry.table
            or entry.format != "parquet"
        ):
            raise ValueError(
                f"Dataset '{name}' must be a Parquet folder of a type in {VERSIONED_TYPES}"
            )
        return VersionedTable(
            self.spark, self.folder(name), VERSIONED_TABLE_KEYS.get(name, [])
        )

    def _write(self, name: str, df: DataFrame, table: str | None) -> None:
        writer = df.write.format(self.entry(name).format).mode("overwrite")
        writer = writer.option("overwriteSchema", "true")
        if self.entry(name).format == "parquet":
            writer = writer.options(**COMPACT_PARQUET_OPTIONS)
        if table:
            writer.saveAsTable(table, **self._location(table))
        else:
            writer.save(self.folder(name))
        # Counting the saved rows reads only file footers. An Observation would be even cheaper,
        # but in Spark 4.1 it leaves the session unable to apply newly fitted MLlib models.
        if log.isEnabledFor(logging.INFO):
            saved_df = self.spark.table(table) if table else self.load_folder(name)
            log.info("Saved %s: %d rows", name, saved_df.count())

    def _location(self, table: str) -> dict[str, str]:
        """Return writer options that pin a session-catalog table to its default location.

        Spark refuses to create a managed table over files left by an interrupted run, but does
        overwrite an explicit path. Other catalogs manage their own table locations.
        """
        *namespace, unqualified_name = table.split(".")
        if len(namespace) > 1:
            return {}
        database = namespace[0] if namespace else self.spark.catalog.currentDatabase()
        return {
            "path": f"{self.spark.catalog.getDatabase(database).locationUri}/{unqualified_name}"
        }
