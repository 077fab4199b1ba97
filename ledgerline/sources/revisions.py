"""Upserts and idempotent appends on plain Parquet directories."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from ledgerline.functions.expressions import over
from ledgerline.partitioning.lookup import fits_broadcast, split_by_keys
from ledgerline.sources.schemas import TRANSACTION_KEY, HAS_CUSTOMER_ID, ID

log = logging.getLogger(__name__)

# Tiered compaction: this many revisions form a snapshot, this many snapshots a larger one, etc.
SNAPSHOT_INTERVAL = 8
# Small row groups with sorted keys let a reader skip most of a file.
ROW_GROUP_BYTES = 16 * 2**20
# Zstandard compression, plus delta encoding for ascending numbers and timestamps within an account.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
# Maximum number of account IDs in an IN predicate pushed down to the file scan.
MAX_NAMED_ACCOUNTS = 5_000


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table of numbered revision directories. The latest revision of a key wins.

    Without ``keys``, the table is append-only. Each revision writes only its own rows and never
    modifies an earlier directory. Retrying an interrupted revision overwrites the same directory,
    and ``read(before=n)`` still returns the state it started from, so replaying an extract or
    micro-batch is idempotent.

    Revisions are compacted into progressively larger snapshots. Both the number of directories to
    read and the write amplification grow only logarithmically with the number of revisions.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str] = ()
    snapshot_every: int = SNAPSHOT_INTERVAL

    def write(self, df: DataFrame, revision: int) -> None:
        """Write ``df`` as a revision, superseding any existing rows with the same keys."""
        sort_columns = [
            key for key in self.keys or TRANSACTION_KEY if key in df.columns
        ]
        self._fold(revision - 1, sort_columns)
        df = df.sortWithinPartitions(sort_columns) if sort_columns else df
        _write_with_success_marker(df, f"{self.folder}/revision={revision}")
        log.info("Stored revision %d of %s", revision, self.folder)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table, or its state before a revision. Return ``None`` if it had no revisions.

        With ``near``, only rows for the accounts in that DataFrame are guaranteed to be returned.
        If there are few enough, predicate pushdown skips the row groups and pages of all others.
        """
        paths = self._paths(before)
        if not paths:
            return None
        return self._merge(
            paths, "true" if near is None else _build_account_predicate(near)
        )

    def has(self, revision: int) -> bool:
        """Return whether a revision has been committed."""
        return revision in self._complete("revision", None)

    def changes(self, revision: int) -> DataFrame:
        """Return the rows inserted or updated by a revision."""
        return self.spark.read.parquet(f"{self.folder}/revision={revision}")

    def companion(self, name: str, keys: Sequence[str] = ()) -> VersionedTable:
        """Return an auxiliary table in a subdirectory, for state needed to update this table."""
        return replace(self, folder=f"{self.folder}/{name}", keys=keys)

    def _merge(self, paths: list[str], predicate: str) -> DataFrame:
        if not self.keys or len(paths) == 1:
            return self.spark.read.parquet(*paths).where(predicate)
        base_df = self.spark.read.parquet(paths[0]).where(predicate)
        delta_dfs = [
            self.spark.read.schema(base_df.schema)
            .parquet(path)
            .selectExpr("*", f"{age} AS part_age")
            for age, path in enumerate(reversed(paths[1:]))
        ]
        updates_df = reduce(DataFrame.union, delta_dfs).where(predicate)
        if len(delta_dfs) > 1:
            recency_expr = f"rank() {over(self.keys, ['part_age'])} AS recency"
            updates_df = updates_df.selectExpr("*", recency_expr).where("recency = 1")
        return upsert_rows(base_df, updates_df.select(base_df.columns), self.keys)

    def _fold(self, revision: int, sort_columns: list[str]) -> None:
        """Compact revisions into a snapshot ending at ``revision``, if one is due."""
        if (
            self._span(revision) == 1
            or revision in self._complete("snapshot", None)
            or not self.has(revision)
        ):
            return
        snapshot_df = self._merge(
            self._paths(revision + 1, after=revision - self._span(revision)), "true"
        )
        _write_with_success_marker(
            snapshot_df.orderBy(sort_columns or snapshot_df.columns),
            f"{self.folder}/snapshot={revision}",
        )

    def _span(self, revision: int) -> int:
        """Return the number of revisions covered by the snapshot ending at ``revision``.

        This is the largest power of ``snapshot_every`` that divides ``revision``.
        """
        span = 1
        while revision > 0 and revision % (span * self.snapshot_every) == 0:
            span *= self.snapshot_every
        return span

    def _paths(self, before: int | None, after: int = -1) -> list[str]:
        """Return the fewest paths covering revisions between the exclusive bounds, oldest first."""
        snapshots = set(self._complete("snapshot", before))
        revisions, paths = (
            sorted(snapshots.union(self._complete("revision", before))),
            [],
        )
        while revisions and (revision := revisions.pop()) > after:
            if revision in snapshots:
                paths.append(f"{self.folder}/snapshot={revision}")
                revisions = [
                    earlier
                    for earlier in revisions
                    if earlier <= revision - self._span(revision)
                ]
            else:
                paths.append(f"{self.folder}/revision={revision}")
        return paths[::-1]

    def _complete(self, prefix: str, before: int | None) -> list[int]:
        """List revision or snapshot numbers with a ``_SUCCESS`` marker, ignoring partial writes."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.folder}/{prefix}=*/_SUCCESS"
        )
        markers = pattern.getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        ).globStatus(pattern)
        dir_names = [marker.getPath().getParent().getName() for marker in markers or []]
        revisions = sorted(int(name.partition("=")[2]) for name in dir_names)
        return [
            revision for revision in revisions if before is None or revision < before
        ]


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on ``keys``."""
    other_keys_df = other_df.selectExpr(*(f"{key} AS other_{key}" for key in keys))
    return df.join(other_keys_df, [expr(f"{key} <=> other_{key}") for key in keys], how)


def upsert_rows(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the result of upserting ``updates_df`` into ``target_df`` on ``keys``.

    Target rows are shuffled only if they may have changed. The rest keep their order, so
    per-account aggregations can combine them map-side.
    """
    update_keys_df = updates_df.select(*keys)
    if fits_broadcast(update_keys_df):
        return filter_by_keys(
            target_df, broadcast(update_keys_df), keys, "left_anti"
        ).unionByName(updates_df)
    candidates_df, unchanged_df = split_by_keys(target_df, update_keys_df)
    retained_df = unchanged_df.union(
        filter_by_keys(candidates_df, update_keys_df, keys, "left_anti")
    )
    return retained_df.unionByName(updates_df)


def _build_account_predicate(batch_df: DataFrame) -> str:
    """Build a SQL predicate matching the accounts in ``batch_df``, or all rows if there are too many."""
    accounts_df = batch_df.where(HAS_CUSTOMER_ID).select(ID).distinct()
    ids = accounts_df.limit(MAX_NAMED_ACCOUNTS + 1).toArrow()[ID]
    if len(ids) > MAX_NAMED_ACCOUNTS:
        return "true"
    return (
        f"{ID} IN ({', '.join(f'{account_id}L' for account_id in ids.to_pylist())})"
        if len(ids)
        else "false"
    )


def _write_with_success_marker(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` and write a ``_SUCCESS`` marker, even if the cluster disables markers."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer = writer.options(**COMPACT_PARQUET_OPTIONS).option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    writer.parquet(path, mode="overwrite")
