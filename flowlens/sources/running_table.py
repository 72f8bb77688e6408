"""An incremental Parquet table with idempotent batch writes that rewrite only the affected partitions."""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.partitioning import repartition_by_size
from flowlens.sources.filesystem import list_names
from flowlens.sources.manifests import (
    commit_manifest,
    read_latest_manifest,
    list_manifest_versions,
)

# The (folder, tier) pairs of one partition, oldest first. The tier is the folder's compaction level.
_Parts = list[tuple[str, int]]


@dataclass(frozen=True)
class IncrementalTable:
    """A table partitioned by period, with a manifest per batch that lists each partition's active folders.

    Writing the manifest commits a batch, so interrupted writes are invisible to readers and replayed batches
    are skipped. Batch ids must be increasing, and only a single writer is supported.

    ``combine`` reduces rows from several batches to one row per key, for example by summing; without it the
    table is append-only. ``period`` is a SQL expression that derives the partition date from the key, such as
    a row's month. When a batch leaves a partition with more than ``max_folders`` folders in one tier, it
    compacts them into one folder in the next tier. This keeps reads fast and write amplification logarithmic.

    If the key columns are given as ``keys``, rows are repartitioned to limit task size before they are combined.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    max_folders: int = 8
    period: str | None = None
    keys: Sequence[str] = ()

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids, oldest first."""
        return list_manifest_versions(self.spark, self.path)

    def next_batch_id(self) -> int:
        """Return the next batch id, for writers that do not assign their own."""
        return max(self.batch_ids(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` or a later batch has been committed."""
        return batch_id < self.next_batch_id()

    def note(self, name: str) -> object:
        """Return field ``name`` of the latest manifest, or None. ``touched`` lists the batch's affected periods."""
        return (read_latest_manifest(self.spark, self.path) or {}).get(name)

    def add(self, changes: DataFrame, batch_id: int, **metadata: object) -> None:
        """Atomically commit a batch of ``changes`` with its ``metadata``. Expects at most one row per key."""
        if self.has(batch_id):
            return
        partitions = self._periods()
        written = self._write(changes, batch_id)
        for period, folder in written.items():
            partitions.setdefault(period, []).append((folder, 0))
        to_compact = {
            period: parts
            for period in written
            if (parts := self._due_for_merging(partitions[period]))
        }
        if to_compact:
            compacted = self._write(
                self._combined(self._scan(to_compact.values())), batch_id
            )
            for period, parts in to_compact.items():
                tier = max(tier for _, tier in parts) + 1
                partitions[period][-len(parts) :] = (
                    [(compacted[period], tier)] if period in compacted else []
                )
        commit_manifest(
            self.spark,
            self.path,
            batch_id,
            periods=partitions,
            touched=sorted(written),
            **metadata,
        )

    def replace(
        self,
        df: DataFrame,
        batch_id: int,
        periods: Collection[str] | None = None,
        **metadata: object,
    ) -> None:
        """Overwrite the table, or the given ``periods``, with ``df``. Readers see the old data until the commit."""
        if self.has(batch_id):
            return
        existing = self._periods()
        retained = (
            {}
            if periods is None
            else {
                period: parts
                for period, parts in existing.items()
                if period not in periods
            }
        )
        written = {
            period: [(folder, 1)]
            for period, folder in self._write(df, batch_id).items()
        }
        affected = sorted(written.keys() | (existing.keys() - retained.keys()))
        commit_manifest(
            self.spark,
            self.path,
            batch_id,
            periods=retained | written,
            touched=affected,
            **metadata,
        )

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to ``periods``. It is empty before the first commit."""
        selected = [
            parts
            for period, parts in self._periods().items()
            if periods is None or period in periods
        ]
        compacted_df = self._scan([parts for parts in selected if len(parts) == 1])
        uncompacted = [parts for parts in selected if len(parts) > 1]
        return (
            compacted_df.unionByName(self._combined(self._scan(uncompacted)))
            if uncompacted
            else compacted_df
        )

    def _periods(self) -> dict[str, _Parts]:
        return self.note("periods") or {}

    def _due_for_merging(self, parts: _Parts) -> _Parts:
        """Select the newest folders for compaction, cascading up while each tier would exceed ``max_folders``."""
        num_selected, tier = 0, 0
        while (tier_size := sum(level == tier for _, level in parts)) + (
            num_selected > 0
        ) > self.max_folders:
            num_selected, tier = num_selected + tier_size, tier + 1
        return parts[len(parts) - num_selected :]

    def _write(self, df: DataFrame, batch_id: int) -> dict[str, str]:
        """Write ``df`` to a new batch folder and return the relative path of each partition, keyed by period."""
        batch_dir = f"batch_{batch_id}_{uuid.uuid4().hex[:12]}"
        period_df = df.withColumn(
            "period", F.expr(self.period) if self.period else F.lit("all")
        )
        rebalanced_df = (
            period_df.hint("rebalance", "period") if self.period else period_df
        )
        rebalanced_df.write.parquet(f"{self.path}/{batch_dir}", partitionBy="period")
        folders = (
            entry
            for entry in list_names(self.spark, f"{self.path}/{batch_dir}")
            if entry.startswith("period=")
        )
        return {
            folder.removeprefix("period="): f"{batch_dir}/{folder}"
            for folder in folders
        }

    def _scan(self, periods: Collection[_Parts]) -> DataFrame:
        paths = (f"{self.path}/{folder}" for parts in periods for folder, _ in parts)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _combined(self, df: DataFrame) -> DataFrame:
        if not self.combine:
            return df
        return self.combine(repartition_by_size(df, self.keys) if self.keys else df)
