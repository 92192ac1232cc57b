"""Versioned Parquet tables whose interrupted updates are safe to retry.

Each version is a directory that becomes visible once its commit marker is written. Earlier versions are immutable,
so an update's cost is proportional to its size and readers never see a partial update. Version numbers are
contiguous, so the latest is found with a few existence checks instead of listing an ever-growing directory.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.joins import split_by_keys, union_all
from shelfcast.sources import files
from shelfcast.sources.tables import create_local_dataframe, write_table

COMMIT_MARKER = "_committed"

# Change sets up to this size are broadcast without pre-filtering the snapshot.
_FEW_CHANGES_BYTES = 100_000


def count_versions(is_committed: Callable[[int], bool]) -> int:
    """Count the committed versions, numbered contiguously from 0, using exponential search."""
    upper = 1
    while is_committed(upper - 1):
        upper *= 2
    return bisect_left(
        range(upper - 1),
        True,
        lo=upper // 2,
        key=lambda version: not is_committed(version),
    )


@dataclass(frozen=True)
class VersionedTable:
    """An append-only table with schema ``ddl``, stored as ``version=<n>`` partitions under ``path``."""

    spark: SparkSession
    path: str
    ddl: str

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return files.exists(
            self.spark, files.join_path(self._folder(version), COMMIT_MARKER)
        )

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        ddl = f"{self.ddl}, version bigint"
        if not versions:
            return create_local_dataframe(self.spark, [], ddl)
        return (
            self.spark.read.schema(ddl)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def size_in_bytes(self, versions: Sequence[int]) -> int:
        """Return the total on-disk size of the given versions."""
        return sum(
            files.size_in_bytes(self.spark, self._folder(version))
            for version in versions
        )

    def write(self, rows: DataFrame, version: int) -> None:
        """Commit ``rows`` as ``version``, overwriting any partial output from an earlier attempt."""
        write_table(rows.to(StructType.fromDDL(self.ddl)), self._folder(version))
        files.write_text(
            self.spark, files.join_path(self._folder(version), COMMIT_MARKER), ""
        )

    def _folder(self, version: int) -> str:
        return files.join_path(self.path, f"version={version}")


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, stored as a snapshot and a change log.

    After ``max_changes`` updates the table is compacted into a new snapshot, which bounds the read cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: Sequence[str],
        max_changes: int = 20,
    ):
        self.key = list(key)
        self._max_changes = max_changes
        self._snapshots = VersionedTable(spark, files.join_path(path, "snapshots"), ddl)
        self._changes = VersionedTable(
            spark, files.join_path(path, "changes"), f"{ddl}, withdrawn boolean"
        )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has never been written."""
        return (
            count_versions(
                lambda version: self._changes.has(version)
                or self._snapshots.has(version)
            )
            - 1
        )

    def read(self) -> DataFrame:
        """Return the current rows, shuffling only the snapshot rows that a change may affect."""
        snapshot_versions, change_versions = self._current_parts()
        snapshot = self._snapshots.read(snapshot_versions).drop("version")
        if not change_versions:
            return snapshot
        changes = self._changes.read(change_versions)
        can_broadcast = (
            self._changes.size_in_bytes(change_versions) <= _FEW_CHANGES_BYTES
        )
        candidates, *unmatched = (
            [snapshot] if can_broadcast else split_by_keys(snapshot, changes, self.key)
        )
        unchanged = union_all(
            [candidates.join(changes, self.key, "left_anti"), *unmatched]
        )
        if len(change_versions) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("version"))
            )
            changes = changes.withColumn("age", recency_rank).filter(F.col("age") == 1)
        return union_all([unchanged, changes.filter(~F.col("withdrawn"))]).select(
            *snapshot.columns
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table contents by writing ``rows`` as a new snapshot."""
        self._snapshots.write(rows, self.version + 1)

    def upsert(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``withdrawn``."""
        version = self.version + 1
        changes = [rows.withColumn("withdrawn", F.lit(False))]
        if withdrawn is not None:
            changes.append(withdrawn.select(*self.key, F.lit(True).alias("withdrawn")))
        self._changes.write(union_all(changes), version)
        if len(self._current_parts()[1]) >= self._max_changes:
            self._snapshots.write(self.read(), version)

    def _current_parts(self) -> tuple[list[int], list[int]]:
        latest = self.version
        snapshot_version = next(
            (
                version
                for version in range(latest, -1, -1)
                if self._snapshots.has(version)
            ),
            -1,
        )
        return [snapshot_version] if snapshot_version >= 0 else [], list(
            range(snapshot_version + 1, latest + 1)
        )
