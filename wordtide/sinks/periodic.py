"""Tables partitioned by period, so a batch reads and rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

from wordtide.paths import child_names
from wordtide.sinks.versioned import (
    MergeFunction,
    Version,
    VersionedTable,
    versions_since_snapshot,
)


class PeriodicTable(VersionedTable):
    """A `VersionedTable` whose versions are range-partitioned on the integer column ``period``.

    A snapshot covers only the partitions that changed since the previous snapshot. Each partition
    is read from its latest snapshot plus a few subsequent deltas, regardless of the length of the
    table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: str,
        periods_per_part: int,
        merge: MergeFunction | None = None,
    ) -> None:
        super().__init__(spark, path, schema, merge)
        self.period = period
        self.periods_per_part = periods_per_part
        self._listed: dict[Version, set[int]] = {}

    def read_periods(
        self, periods: Collection[int], before: str | None = None
    ) -> DataFrame:
        """Read unmerged rows for ``periods``, optionally only from versions prior to ``before``."""
        partitions = {period // self.periods_per_part for period in periods}
        df = self._rows(self._live_folders(self._versions_before(before), partitions))
        return df.filter(period_filter(self.period, periods)).select(*self.schema.names)

    def _parts(self, version: Version) -> set[int]:
        if version not in self._listed:
            names = child_names(self.spark, self._folder(version))
            self._listed[version] = {
                int(name[5:]) for name in names if name.startswith("part=")
            }
        return self._listed[version]

    def _live_folders(
        self, versions: Sequence[Version], partitions: Collection[int] | None = None
    ) -> list[str]:
        needed = (
            set().union(*map(self._parts, versions))
            if partitions is None
            else set(partitions)
        )
        paths = []
        for version in reversed(versions):
            if not needed:
                break
            matched = needed & self._parts(version)
            paths += [
                f"{self._folder(version)}/part={partition}"
                for partition in sorted(matched)
            ]
            if version.is_snapshot:
                needed -= matched
        return paths

    def _compact(self, label: str) -> None:
        versions = self.versions()
        deltas = [
            version
            for version in versions_since_snapshot(versions)
            if not version.is_snapshot
        ]
        df = self._rows(
            self._live_folders(versions, set().union(*map(self._parts, deltas)))
        )
        self._publish(self.merge(df) if self.merge else df, label, is_snapshot=True)

    def _write_files(self, df: DataFrame, path: str) -> None:
        partitioned = df.withColumn(
            "part", floor(F.col(self.period) / self.periods_per_part)
        )
        sorted_df = partitioned.hint("rebalance", "part").sortWithinPartitions(
            "part", self.period
        )
        sorted_df.write.partitionBy("part").parquet(path)

    def _read_files(self, paths: list[str]) -> DataFrame:
        return super()._read_files(paths).drop("part")


def distinct_periods(batch: DataFrame, col: str) -> set[int]:
    """Collect the distinct periods in ``col``, bounded by table layout rather than batch size."""
    return {row[0] for row in batch.select(col).distinct().collect()}


def period_filter(col: str, periods: Collection[int]) -> Column:
    """Build a literal ``IN`` predicate on ``periods`` for partition pruning and page skipping."""
    return expr(
        f"`{col}` IN ({', '.join(map(str, sorted(periods)))})" if periods else "false"
    )
