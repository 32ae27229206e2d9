"""Versioned Parquet tables that stay readable during overwrites and updates.

Every write goes to a new folder and becomes visible only once its commit marker exists. A failed job therefore
leaves the previous data intact, and rewriting a version is idempotent. This module never deletes data;
versions older than the last two snapshot versions are never read again, even on replay, and can be vacuumed.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityshade.operators.relational import max_row_per_key, union_batches
from cityshade.workspace import get_folder_size, glob_paths, touch

COMMIT_MARKER = "_COMMITTED"

# Upserts are merged on read. After this many, the next upsert triggers compaction.
UPSERTS_PER_MERGE = 16

# Upserted rows are sorted by a hash bucket of their keys, so that selective lookups benefit from data skipping.
NUM_BUCKETS = 1 << 16
_BUCKET_COLUMN = "_bucket"


class _Version(NamedTuple):
    number: int
    is_snapshot: bool
    folder: str


class VersionedTable:
    """A versioned table stored in `folder`. Supports upserts if it has `keys`, and appends otherwise."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str] = ()):
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)

    def exists(self, before: int | None = None) -> bool:
        """Return whether a committed version exists, optionally considering only versions older than `before`."""
        return bool(self._live_versions(before))

    def location(self) -> str:
        """Return a path or glob pattern covering the latest snapshot and all subsequent appends."""
        folders = [version.folder for version in self._live_versions()]
        folder_names = ",".join(folder.rpartition("/")[2] for folder in folders)
        return (
            folders[0]
            if len(folders) == 1
            else f"{folders[0].rpartition('/')[0]}/{{{folder_names}}}"
        )

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        To scan less of a keyed table, filter to the keys in `matching` (a materialized DataFrame) or select `columns`.
        """
        versions = self._live_versions(before)
        if not versions:
            raise FileNotFoundError(f"No table has been written to {self.folder}")
        if not self.keys:
            return self.spark.read.parquet(*(version.folder for version in versions))
        df = self._stacked(versions)
        if matching is not None and _BUCKET_COLUMN in df.columns:
            buckets = matching.agg(F.collect_set(self._bucket())).first()[0]
            # With more buckets than this, nearly every Parquet page is scanned anyway.
            if len(buckets) < NUM_BUCKETS // 16:
                df = df.where(
                    f"{_BUCKET_COLUMN} IN ({', '.join(map(str, buckets)) or 'NULL'})"
                )
        if columns:
            df = df.select(*self.keys, *columns, "_version")
        if matching is not None:
            df = df.join(matching.select(*self.keys), self.keys, "left_semi")
        return (df if len(versions) == 1 else self._latest(df)).drop(
            "_version", _BUCKET_COLUMN
        )

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame backed by the written files."""
        return self._commit(
            df, self._next_version() if version is None else version, "snapshot"
        )

    def append(self, df: DataFrame) -> None:
        """Atomically append `df` to a table without keys."""
        self._commit(df, self._next_version(), "added")

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return a DataFrame backed by the written files."""
        previous_versions = self._live_versions(before=version)
        if not previous_versions:
            return self._commit_by_bucket(df, version, "snapshot")
        committed_df = self._commit_by_bucket(df, version, "changes")
        if len(previous_versions) > UPSERTS_PER_MERGE:
            self._merge(version)
        return committed_df

    def _merge(self, version: int) -> None:
        """Compact the change files, or write a new snapshot once repeatedly compacting them would cost more."""
        live_versions = self._live_versions(before=version + 1)
        snapshot_size, *change_sizes = (
            get_folder_size(self.spark, v.folder) for v in live_versions
        )
        kind, to_compact = (
            ("snapshot", live_versions)
            if sum(change_sizes) ** 2 >= snapshot_size * sum(change_sizes[1:])
            else ("merged", live_versions[1:])
        )
        self._commit_by_bucket(
            self._latest(self._stacked(to_compact)).drop("_version"), version, kind
        )

    def _stacked(self, versions: Sequence[_Version]) -> DataFrame:
        reader = self.spark.read.schema(
            self.spark.read.parquet(versions[0].folder).schema
        )
        return union_batches(
            reader.parquet(v.folder).withColumn("_version", F.lit(v.number))
            for v in versions
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return max_row_per_key(versions_df, self.keys, ["_version"])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(NUM_BUCKETS)).cast("int")

    def _commit_by_bucket(self, df: DataFrame, version: int, kind: str) -> DataFrame:
        bucketed_df = (
            df.withColumn(_BUCKET_COLUMN, self._bucket())
            .repartition(_BUCKET_COLUMN)
            .sortWithinPartitions(_BUCKET_COLUMN)
        )
        return self._commit(bucketed_df, version, kind).drop(_BUCKET_COLUMN)

    def _commit(self, df: DataFrame, version: int, kind: str) -> DataFrame:
        folder = f"{self.folder}/v{version:010d}-{kind}-{uuid.uuid4().hex}"
        df.write.parquet(folder)
        touch(self.spark, f"{folder}/{COMMIT_MARKER}")
        return self.spark.read.schema(df.schema).parquet(folder)

    def _next_version(self) -> int:
        return max((version.number + 1 for version in self._live_versions()), default=0)

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """Return the latest snapshot and subsequent commits, oldest first, deduplicated by version number."""
        live_versions: dict[int, _Version] = {}
        include_changes = True
        for folder in reversed(glob_paths(self.spark, f"{self.folder}/v[0-9]*-*-*")):
            number, kind, _ = folder.rpartition("/v")[2].split("-")
            version = _Version(int(number), kind == "snapshot", folder)
            is_candidate = (before is None or version.number < before) and (
                include_changes or version.is_snapshot
            )
            if is_candidate and glob_paths(self.spark, f"{folder}/{COMMIT_MARKER}"):
                live_versions.setdefault(version.number, version)
                include_changes = kind != "merged"
                if version.is_snapshot:
                    break
        return sorted(live_versions.values())


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in `folder` with `df` and return a DataFrame backed by the written files."""
    return VersionedTable(df.sparkSession, folder).replace(df)
