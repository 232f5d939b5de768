"""Versioned tables that are updated by appending immutable versions.

Each change is written to a new subfolder, named after its source delivery or batch and committed
by an atomic rename. Readers never see partial writes, an interrupted write preserves the previous
state, and writes are idempotent by label. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, substring_index
from pyspark.sql.types import StructType

from wordtide.operators.joins import broadcast_if_small
from wordtide.paths import child_names, exists, make_folder, publishing

# Compact into a snapshot after this many changes to bound the cost of a read.
CHANGES_PER_SNAPSHOT = 16

MergeFunction = Callable[[DataFrame], DataFrame]


class Version(NamedTuple):
    """A committed subfolder containing either a full snapshot or an incremental change."""

    number: int
    is_snapshot: bool
    label: str

    @classmethod
    def parse(cls, folder_name: str) -> Version:
        number, kind, label = folder_name.removeprefix("version=").split("-", 2)
        return cls(int(number), kind == "snapshot", unquote(label))

    @property
    def folder_name(self) -> str:
        kind = "snapshot" if self.is_snapshot else "change"
        return f"version={self.number:09d}-{kind}-{quote(self.label, safe='')}"


class VersionedTable:
    """A versioned, merge-on-read Parquet table.

    ``merge`` receives the rows of all live versions, with the version number in column ``version``;
    see `latest_per_key` and `sum_per_key`. Without it the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.merge = merge
        self._versions: list[Version] | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first.

        The listing is cached and refreshed only if a writer has started the next version.
        """
        if self._versions is None or exists(
            self.spark, self._claim(len(self._versions))
        ):
            names = child_names(self.spark, self.path)
            self._versions = [
                Version.parse(name) for name in names if name.startswith("version=")
            ]
        return self._versions

    def has(self, label: str) -> bool:
        """Return whether a version with ``label`` has been committed."""
        return any(version.label == label for version in self.versions())

    def apply(self, changes: DataFrame, label: str) -> None:
        """Merge ``changes`` into the table, skipping the write if ``label`` is already committed."""
        self._publish(changes, label, is_snapshot=False)
        if len(versions_since_snapshot(self.versions())) > CHANGES_PER_SNAPSHOT:
            self._compact(f"{label}-merged")

    def replace(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with ``df``, skipping the write if ``label`` is already committed."""
        self._publish(df, label, is_snapshot=True)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._state(self.versions())

    def read_before(self, label: str, keys: DataFrame | None = None) -> DataFrame:
        """Read the state just before ``label``, or the current state if it is not yet committed.

        If ``keys``, a materialized DataFrame of key columns, is given, only matching rows are merged.
        """
        return self._state(self._versions_before(label), keys)

    def changes(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        changes_df = self._rows(
            [self._folder(v) for v in self.versions() if v.label == label]
        )
        return changes_df.select(*self.schema.names)

    def _versions_before(self, label: str | None) -> list[Version]:
        return list(takewhile(lambda version: version.label != label, self.versions()))

    def _claim(self, version_number: int) -> str:
        return f"{self.path}/_begun/{version_number}"

    def _compact(self, label: str) -> None:
        if self.merge:
            self._publish(self.read(), label, is_snapshot=True)

    def _write_files(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)

    def _read_files(self, folders: list[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("version", "string")
        return self.spark.read.load(folders, "parquet", schema, basePath=self.path)

    def _publish(self, df: DataFrame, label: str, is_snapshot: bool) -> None:
        versions = self.versions()
        if any(version.label == label for version in versions):
            return
        version = Version(len(versions), is_snapshot, label)
        make_folder(self.spark, self._claim(version.number))
        with publishing(self.spark, self._folder(version)) as staging_path:
            self._write_files(df.select(*self.schema.names), staging_path)
        self._versions = [*versions, version]

    def _folder(self, version: Version) -> str:
        return f"{self.path}/{version.folder_name}"

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, adding each row's version number in column ``version``."""
        if not folders:
            columns = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return (
                self.spark.range(0)
                .select(*columns, col("id").alias("version"))
                .limit(0)
            )
        df = self._read_files(list(folders))
        return df.withColumn("version", substring_index("version", "-", 1).cast("long"))

    def _state(
        self, versions: Sequence[Version], keys: DataFrame | None = None
    ) -> DataFrame:
        live_versions = versions_since_snapshot(versions)
        df = self._rows(self._live_folders(versions))
        if keys is not None and live_versions:
            df = df.join(broadcast_if_small(keys), keys.columns, "left_semi")
        if self.merge and not all(version.is_snapshot for version in live_versions):
            df = self.merge(df)
        return df.select(*self.schema.names)

    def _live_folders(self, versions: Sequence[Version]) -> list[str]:
        return [self._folder(version) for version in versions_since_snapshot(versions)]


def latest_per_key(*keys: str, deleted: Column | None = None) -> MergeFunction:
    """Build an upsert merge: keep each key's latest row, dropping it if it matches ``deleted``."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, "version")]
        latest_df = df.groupBy(*keys).agg(
            *(max_by(c, "version").alias(c) for c in value_cols)
        )
        return latest_df if deleted is None else latest_df.filter(~deleted)

    return merge


def sum_per_key(*keys: str) -> MergeFunction:
    """Build an additive merge: sum each key's values across versions."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, "version")]
        return df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in value_cols))

    return merge


def versions_since_snapshot(versions: Sequence[Version]) -> Sequence[Version]:
    """Return the latest snapshot and subsequent changes, or all versions if there is no snapshot."""
    snapshot_indices = [
        index for index, version in enumerate(versions) if version.is_snapshot
    ]
    return versions[max(snapshot_indices, default=0) :]
