"""Shared streaming utilities: the file source, checkpointing and the upsert sink.

No stream uses a watermark, because transactions posted months late must still be processed. Each
stream stores its checkpoint alongside its target table and resumes from it on restart.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.sources.catalog import Catalog
from ledgerline.sources.revisions import VersionedTable
from ledgerline.sources.schemas import RAW_SCHEMAS, resolve_source_fields


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval``, the stream processes available files and stops."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def read_file_stream(
    catalog: Catalog, dataset_name: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Read a raw dataset as a file stream with the declared types and standard column names."""
    schema = _resolve_stream_schema(catalog, dataset_name)
    reader = catalog.spark.readStream.format(catalog.entry(dataset_name).format).schema(
        schema
    )
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    # The file source only accepts a single file if its path is a glob pattern.
    parent, _, basename = catalog.folder(dataset_name).rstrip("/").rpartition("/")
    return reader.load(f"{parent or '.'}/{{{basename}}}").toDF(
        *RAW_SCHEMAS[dataset_name].names
    )


def upsert_stream(
    table: VersionedTable,
    stream_df: DataFrame,
    trigger_config: TriggerConfig,
    transform_batch: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamingQuery:
    """Write each micro-batch of ``stream_df`` to ``table``, applying ``transform_batch`` if given.

    Batches are stored as versions 1, 2 and so on, so a batch replayed after a restart overwrites
    its own version. ``transform_batch`` receives the batch and its version number.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        table.write(
            transform_batch(batch_df, version) if transform_batch else batch_df, version
        )

    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{table.folder}/_checkpoint")
        .trigger(**trigger_options)
        .start()
    )


def _resolve_stream_schema(catalog: Catalog, dataset_name: str) -> StructType:
    """Resolve the declared schema against existing files, since unmatched columns would read as null."""
    try:
        existing_df = catalog.load_folder(dataset_name)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return RAW_SCHEMAS[dataset_name]
        raise
    return resolve_source_fields(existing_df, RAW_SCHEMAS[dataset_name], dataset_name)
