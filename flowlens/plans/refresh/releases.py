"""Versioned releases of the published tables, each with a diff of its metrics against the previous release.

A release is a ``release_<n>`` folder of CSV tables. It is committed once ``manifests/<n>.json`` exists, and is
immutable after that.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.concurrency import run_concurrently
from flowlens.functions.columns import fill_missing
from flowlens.operators.aggregates import group_sum
from flowlens.operators.cleaning import drop_invalid, filter_equals
from flowlens.operators.partitioning import repartition_by_size
from flowlens.operators.reshape import fold
from flowlens.plans.economy.publishing import publish_headline, publish_ranks
from flowlens.plans.facts import ROUTE_KEYS, preaggregate_gdp, preaggregate_arrivals
from flowlens.plans.flows.detail import (
    DETAIL_KEYS,
    MEASURES,
    enrich_routes,
    select_flow_detail,
    sum_route_counts,
)
from flowlens.plans.flows.publishing import publish_detail
from flowlens.plans.ingest import loading
from flowlens.plans.ingest.inspection import FILE_DEDUP_KEYS, with_digest
from flowlens.plans.refresh.condensed import RefreshInputs
from flowlens.sources.csv_files import csv_sink
from flowlens.sources.filesystem import exists
from flowlens.sources.manifests import commit_manifest, read_latest_manifest
from flowlens.sources.parquet_files import parquet_sink
from flowlens.sources.workspace import stage

# Key columns that identify a metric. Each table has only a subset of them.
_METRIC_KEYS = (
    "output_name",
    "year",
    "quarter",
    "region",
    "country",
    "country_label",
    "poe",
    "sector",
    "measure",
)
# The key columns and measure columns of each table.
_TABLE_SPECS = {
    "flow_detail": (
        ("year", "region", "country", "country_label", "poe"),
        tuple(MEASURES.values()),
    ),
    "headline_gdp_vs_arrivals": (("year", "quarter"), ("gdp", "tourist_arrivals")),
    "sector_ranks": (("year", "sector"), ("value", "rank")),
}
# The sub-folder of a release that holds its tables and changes as Parquet.
_TYPED_FOLDER = "typed"
# Prefix for columns that hold the previous value of a measure.
_OLD_PREFIX = "old_"

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


@dataclass(frozen=True)
class ReleaseStore:
    """Manages the releases in ``folder``, numbered from 1. Requires a single writer."""

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, str | None]:
        """Return the latest committed release number (0 if there is none) and its input version."""
        manifest = read_latest_manifest(self.spark, self.folder) or {"version": 0}
        return manifest["version"], manifest.get("inputs")

    def publish(
        self, inputs: RefreshInputs, files: DataFrame, inputs_version: str | None = None
    ) -> None:
        """Write the next release from ``inputs`` and the delivered ``files``.

        If no release exists, first write a baseline release of ``inputs`` only, reusing the same aggregates.
        Every release reloads all files, so an interruption or rerun cannot double-count one.
        """
        latest = self.latest()[0]
        number = max(latest, 1) + 1
        target = self._release(number)
        delivered_arrivals, delivered_gdp = _load_deliveries(files, target)
        flows, national_arrivals = run_concurrently(
            self.spark,
            lambda: _store_typed_copy(
                _build_flows_with_deliveries(inputs, delivered_arrivals),
                target,
                "flow_detail",
            ),
            lambda: stage(group_sum(inputs.arrivals, ["date"], "arrivals")),
        )
        if not latest:
            baseline_flows = _store_typed_copy(
                _get_baseline_flows(flows, inputs), self._release(1), "flow_detail"
            )
            _publish_tables(
                baseline_flows,
                national_arrivals,
                inputs.gdp,
                inputs.sectors,
                self._release(1),
            )
            commit_manifest(self.spark, self.folder, 1, inputs=None)

        arrivals = _union_by_name(
            national_arrivals,
            preaggregate_arrivals(delivered_arrivals.select("date", "arrivals")),
        )
        gdp = _union_by_name(
            inputs.gdp,
            preaggregate_gdp(delivered_gdp.withColumnRenamed("quarter", "date")),
        )
        _publish_tables(
            flows.select(*DETAIL_KEYS, *MEASURES.values()),
            arrivals,
            gdp,
            inputs.sectors,
            target,
        )
        changes = self._compare(
            number, None if latest else _get_affected_rows(flows, inputs)
        )
        csv_sink(_store_typed_copy(changes, target, "changes"), f"{target}/changes")
        commit_manifest(self.spark, self.folder, number, inputs=inputs_version)

    def changes(self, number: int) -> DataFrame:
        """Return the new or changed metrics of a release, with their ``old_value`` and ``new_value``."""
        path = f"{self._release(number)}/{_TYPED_FOLDER}/changes"
        return (
            self.spark.read.parquet(path)
            if exists(self.spark, f"{path}/_SUCCESS")
            else self._compare(number)
        )

    def _compare(self, number: int, paired_flows: DataFrame | None = None) -> DataFrame:
        """Diff a release's stored tables against the previous release, reusing ``paired_flows`` if given."""
        pairs = {} if paired_flows is None else {"flow_detail": paired_flows}
        for name in _TABLE_SPECS:
            if name not in pairs:
                pairs[name] = _pair_versions(
                    name, self._table(number - 1, name), self._table(number, name)
                )
        diffs = (_get_changed_metrics(name, paired) for name, paired in pairs.items())
        return reduce(_union_by_name, diffs).select(
            *_METRIC_KEYS, "old_value", "new_value"
        )

    def _table(self, number: int, name: str) -> DataFrame:
        """Read the typed copy of a table, or pivot it from the long format used by older releases."""
        path = f"{self._release(number)}/{_TYPED_FOLDER}/{name}"
        if exists(self.spark, path):
            return self.spark.read.parquet(path)
        keys, measures = _TABLE_SPECS[name]
        metrics = filter_equals(
            self.spark.read.parquet(f"{self._release(number)}/figures"),
            output_name=name,
        )
        return metrics.groupBy(*keys).pivot("measure", list(measures)).max("figure")

    def _release(self, number: int) -> str:
        return f"{self.folder}/release_{number}"


def _load_deliveries(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load arrivals and GDP from the deduplicated files, storing them and any quarantined rows under ``folder``."""
    first_file_ids = (
        with_digest(files)
        .groupBy("dataset", *FILE_DEDUP_KEYS)
        .agg(F.min("file_id").alias("file_id"))
    )
    unique_files = files.join(
        parquet_sink(first_file_ids, f"{folder}/loaded_files"), "file_id", "left_semi"
    )
    (arrivals, _), (gdp, _) = run_concurrently(
        files.sparkSession,
        lambda: loading.store_records(
            loading.load_arrival_files(unique_files), f"{folder}/delivered_arrivals"
        ),
        lambda: loading.store_records(
            loading.load_gdp_files(unique_files), f"{folder}/delivered_gdp"
        ),
    )
    return arrivals, gdp


def _build_flows_with_deliveries(
    inputs: RefreshInputs, tallies: DataFrame
) -> DataFrame:
    """Build the flow detail from ``inputs`` and the delivered ``tallies``, whose routes are flagged ``delivered``.

    Each measure also has its baseline value from ``inputs`` only, which is null if they lack the route or the count.
    """
    baseline, delivered = (
        drop_invalid(sum_route_counts(df), ROUTE_KEYS)
        for df in (inputs.arrivals, tallies)
    )
    old_columns = {
        _OLD_PREFIX
        + measure: (
            F.col(count) if count in baseline.columns else F.lit(None).cast("bigint")
        )
        for count, measure in MEASURES.items()
    }
    baseline, delivered = baseline.withColumns(old_columns).drop(
        *MEASURES
    ), delivered.withColumn("delivered", F.lit(True))
    # Both joins use a shuffle hash join to avoid sorting the routes. The build side is small and has unique keys.
    routes = baseline.join(
        delivered.hint("shuffle_hash"), ["year", *ROUTE_KEYS], "full"
    ).withColumns(
        {
            count: fill_missing(_OLD_PREFIX + measure, 0) + fill_missing(count, 0)
            for count, measure in MEASURES.items()
        }
    )
    # Like the current values, the old values are counted once per listing of their origin.
    enriched = enrich_routes(
        routes, inputs.entry_points.hint("shuffle_hash"), inputs.origins
    ).withColumns(
        {name: F.col(name) * fill_missing("listings", 1) for name in old_columns}
    )
    # Cluster the delivered routes so that readers filtering on them can skip other Parquet pages. Sorting by origin
    # improves compression, both on disk and in the shuffles that sort and compare the rows.
    sort_keys = "delivered", "country", "year", "region", "total_arrivals"
    return select_flow_detail(enriched, *old_columns, "delivered").sortWithinPartitions(
        *sort_keys
    )


def _get_baseline_flows(flows: DataFrame, inputs: RefreshInputs) -> DataFrame:
    """Extract the flow detail for ``inputs`` only from the output of ``_build_flows_with_deliveries``."""
    available_measures = [
        measure
        for count, measure in MEASURES.items()
        if count in inputs.arrivals.columns
    ]
    baseline = drop_invalid(flows, [_OLD_PREFIX + "total_arrivals"])
    return baseline.select(
        *DETAIL_KEYS,
        *(F.col(_OLD_PREFIX + name).alias(name) for name in available_measures),
    )


def _get_affected_rows(flows: DataFrame, inputs: RefreshInputs) -> DataFrame:
    """Return the ``_build_flows_with_deliveries`` rows that may have changed, deduplicated as entry points can repeat."""
    keys, measures = _TABLE_SPECS["flow_detail"]
    # A count column missing from the inputs is new in every row, so filter only if all are present.
    if set(MEASURES) <= set(inputs.arrivals.columns):
        flows = filter_equals(flows, delivered=True)
    return repartition_by_size(
        flows.select(*(_OLD_PREFIX + name for name in measures), *measures, *keys), keys
    ).distinct()


def _store_typed_copy(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write and return the typed Parquet copy of a table for the release in ``folder``."""
    return parquet_sink(df, f"{folder}/{_TYPED_FOLDER}/{name}")


def _publish_tables(
    flows: DataFrame,
    arrivals: DataFrame,
    gdp: DataFrame,
    sectors: DataFrame,
    folder: str,
) -> None:
    """Write the three tables under ``folder``, plus typed copies of the national tables for diffing releases."""
    run_concurrently(
        flows.sparkSession,
        lambda: publish_detail(flows, folder),
        lambda: _store_typed_copy(
            publish_headline(arrivals, gdp, folder), folder, "headline_gdp_vs_arrivals"
        ),
        lambda: _store_typed_copy(
            publish_ranks(gdp, sectors, folder), folder, "sector_ranks"
        ),
    )


def _pair_versions(output_name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two versions of a table into one row per key, with both the ``old`` and ``new`` values."""
    keys, measures = _TABLE_SPECS[output_name]
    is_new = F.col("is_new")
    combined = _union_by_name(
        old.withColumn("is_new", F.lit(False)), new.withColumn("is_new", F.lit(True))
    )
    available_measures = [name for name in measures if name in new.columns]
    old_values = (
        F.max(F.when(~is_new, F.col(name))).alias(_OLD_PREFIX + name)
        for name in available_measures
    )
    new_values = (
        F.max(F.when(is_new, F.col(name))).alias(name) for name in available_measures
    )
    return (
        repartition_by_size(combined.select("is_new", *available_measures, *keys), keys)
        .groupBy(*keys)
        .agg(*old_values, *new_values)
    )


def _get_changed_metrics(output_name: str, paired: DataFrame) -> DataFrame:
    """Unpivot ``paired`` to one row per metric and keep the new or changed ones."""
    keys, measures = _TABLE_SPECS[output_name]
    available_measures = [name for name in measures if name in paired.columns]

    def build_value_pair(name: str) -> Column:
        old_value, new_value = (
            F.col(column).cast("double") for column in (_OLD_PREFIX + name, name)
        )
        return F.struct(
            old_value.alias("old_value"), new_value.alias("new_value")
        ).alias(name)

    value_pairs = paired.select(*keys, *map(build_value_pair, available_measures))
    metrics = fold(value_pairs, keys, available_measures, "measure", "figure").select(
        *keys, "measure", "figure.*"
    )
    changed = metrics.filter(
        F.isnull("old_value") | (F.col("old_value") != F.col("new_value"))
    )
    return changed.withColumn("output_name", F.lit(output_name))
