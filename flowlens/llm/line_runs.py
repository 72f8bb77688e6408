"""Store the hashes of previously seen corpus lines as levelled sorted runs.

A run is a Parquet table of ``digest`` and ``owner``, bucketed and sorted by digest. Digests are unique across runs.
Each batch is shuffled once into the same buckets and then sort-merge joined against each run, so stored runs are
never shuffled. The layout follows O'Neil et al., "The log-structured merge-tree" (1996).
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources.filesystem import absolute_path
from flowlens.sources.manifests import (
    commit_manifest,
    read_latest_manifest,
    read_manifest,
)


class Run(NamedTuple):
    """Metadata for a sorted run: its directory name, level and number of merged batches."""

    name: str
    level: int
    batches: int


class LineRuns:
    """An LSM tree of line hashes stored under ``path``, which may be new. Concurrent writers are not supported.

    Each batch adds a run to level 0. Once there are ``fanout`` of those, they are compacted into level 1. Each
    level from 1 up has a single run, ``fanout`` times as large as the previous one, and is compacted into the next
    when full, so a batch is joined against logarithmically many runs. A batch becomes visible once its manifest is
    committed. Directories not referenced by the latest manifest are left for a retention policy to clean up.

    ``buckets`` is fixed by the first batch, and defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._path = absolute_path(spark, path)
        self._fanout = fanout
        manifest = read_latest_manifest(spark, path) or {}
        self._buckets = (
            manifest.get("buckets")
            or buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._latest_batch = manifest.get("version", -1)
        self.runs = [Run(*run) for run in manifest.get("runs", ())]

    def add(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Insert each unseen ``digest`` with its smallest ``owner`` in ``lines``, and return the inserted rows.

        Batch ids increase from 0. Replaying a batch inserts nothing and returns the same rows.
        """
        if existing_manifest := read_manifest(self._spark, self._path, batch_id):
            return self._read(Run(*existing_manifest["own_run"]))
        if batch_id < self._latest_batch:
            raise ValueError(
                f"Batch {batch_id} comes too late: batch {self._latest_batch} has been added"
            )
        unseen = lines.groupBy("digest").agg(F.min("owner").alias("owner"))
        for run in self.runs:
            unseen = unseen.join(self._read(run).hint("merge"), "digest", "left_anti")
        batch_run = self._write(unseen, level=0, batches=1)
        runs = self._compact([*self.runs, batch_run])
        commit_manifest(
            self._spark,
            self._path,
            batch_id,
            buckets=self._buckets,
            runs=runs,
            own_run=batch_run,
        )
        self.runs, self._latest_batch = runs, batch_id
        return self._read(batch_run)

    def claims(self) -> DataFrame:
        """Return every stored ``digest`` with its ``owner``. At least one batch must have been added."""
        return self._read_all(self.runs)

    def _compact(self, runs: list[Run]) -> list[Run]:
        def count_batches_up_to(level: int) -> int:
            return sum(run.batches for run in runs if run.level <= level)

        target_level = 0
        while count_batches_up_to(target_level) >= self._fanout ** (target_level + 1):
            target_level += 1
        if target_level == 0:
            return runs
        merged = self._read_all([run for run in runs if run.level <= target_level])
        return [
            *(run for run in runs if run.level > target_level),
            self._write(merged, target_level, count_batches_up_to(target_level)),
        ]

    def _write(self, line_owners: DataFrame, level: int, batches: int) -> Run:
        run = Run(f"level{level}-{uuid.uuid4().hex}", level, batches)
        writer = (
            line_owners.repartition(self._buckets, "digest")
            .write.bucketBy(self._buckets, "digest")
            .sortBy("digest")
        )
        with self._catalog_entry() as table:
            writer.saveAsTable(table, format="parquet", path=f"{self._path}/{run.name}")
        return run

    def _read(self, run: Run) -> DataFrame:
        location = f"{self._path}/{run.name}".replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (digest BINARY, owner BIGINT) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    def _read_all(self, runs: list[Run]) -> DataFrame:
        return reduce(DataFrame.union, map(self._read, runs))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since Spark only reads bucketing metadata from its catalog."""
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
