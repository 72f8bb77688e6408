"""Incremental loading of the flow detail table, one delivery at a time."""

import posixpath
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators.aggregates import group_sums
from flowlens.operators.cleaning import require_columns
from flowlens.plans.flows.detail import DETAIL_KEYS, MEASURES, flow_detail
from flowlens.sources.inputs import read_files, list_table_files
from flowlens.sources.manifests import read_all_manifests
from flowlens.sources.running_table import IncrementalTable
from flowlens.sources.schemas import ARRIVALS, ARRIVAL_COLUMNS

_SCHEMA = (
    "year int, region string, country string, country_label string, poe string, state string, "
    "total_arrivals bigint, male_arrivals bigint, female_arrivals bigint"
)


class IncrementalFlowDetail:
    """A persisted flow detail table that tracks which files have been ingested.

    A delivery is a batch of files, regardless of the dates and timestamps they contain. File names and totals are
    committed atomically, so they stay consistent after an interruption. Files must be immutable once delivered.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        entry_points: DataFrame,
        countries: DataFrame,
    ) -> None:
        self._spark = spark
        self._registers = (entry_points, countries)
        self._table = IncrementalTable(
            spark,
            path,
            _SCHEMA,
            combine=lambda df: group_sums(df, DETAIL_KEYS, list(MEASURES.values())),
            period="make_date(year, 1, 1)",
            keys=DETAIL_KEYS,
        )

    def loaded_deliveries(self) -> list[list[str]]:
        """Return the file list of each loaded delivery, oldest first."""
        manifests = read_all_manifests(
            self._spark, self._table.path, "files array<string>"
        )
        return [row.files for row in sorted(manifests.collect())]

    def load_new_files(self, data_dir: str) -> None:
        """Ingest new arrival files without rereading those already loaded. Each subdirectory is one delivery."""
        loaded_files = {
            file for delivery in self.loaded_deliveries() for file in delivery
        }
        files_by_delivery = defaultdict(list)
        for file in list_table_files(self._spark, data_dir, ARRIVALS):
            if file not in loaded_files:
                files_by_delivery[posixpath.dirname(file)].append(file)
        for files in files_by_delivery.values():
            self._load(read_files(self._spark, data_dir, ARRIVALS, files), files)

    def read(self) -> DataFrame:
        """Return the flow detail for all loaded deliveries."""
        return self._table.read()

    def _load(self, arrivals: DataFrame, files: Sequence[str]) -> None:
        require_columns(arrivals, ARRIVAL_COLUMNS, ARRIVALS.name)
        self._table.add(
            flow_detail(arrivals, *self._registers),
            self._table.next_batch_id(),
            files=files,
        )
