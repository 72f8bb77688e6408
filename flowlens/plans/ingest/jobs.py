"""Entry points for the ingest jobs. They write under ``output_dir``, or a new shared directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.concurrency import run_concurrently
from flowlens.operators.cleaning import rejected_rows
from flowlens.plans.economy.publishing import publish_headline
from flowlens.plans.facts import parse_gdp_value, parse_count_column
from flowlens.plans.ingest import exports, inspection, loading, yearly_table
from flowlens.plans.reporting import store_rejected_rows
from flowlens.sources.csv_files import scan_csv_typed, csv_sink
from flowlens.sources.formats import Formats
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.parquet_files import parquet_sink
from flowlens.sources.schemas import (
    ARRIVALS,
    COUNT_COLUMNS,
    GDP,
    SOURCE_FILES,
    ARRIVAL_COLUMNS,
)
from flowlens.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def ingest_arrival_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the arrival source files into one typed table, and quarantine rejected records."""
    records = loading.load_arrival_files(read_table(spark, data_dir, SOURCE_FILES))
    return _store_and_get_accepted(
        records, f"{resolve_output_folder(spark, output_dir)}/delivered_arrivals"
    )


def ingest_gdp_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the GDP source files into one typed table, and quarantine rejected records."""
    records = loading.load_gdp_files(read_table(spark, data_dir, SOURCE_FILES))
    return _store_and_get_accepted(
        records, f"{resolve_output_folder(spark, output_dir)}/delivered_gdp"
    )


def ingest_country_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the country source files into a common schema, skipping files that lack a required column."""
    records = loading.load_country_files(read_table(spark, data_dir, SOURCE_FILES))
    return _store_and_get_accepted(
        records, f"{resolve_output_folder(spark, output_dir)}/delivered_countries"
    )


def ingest_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Formats | None = None,
) -> DataFrame:
    """Run the headline job on CSV exports with their own date formats, and return daily control totals for all rows.

    Each export is a subdirectory of its table, with its date format in ``formats`` (see ``sources.formats``).
    """
    arrivals, gdp = read_tables(spark, data_dir, ARRIVALS, GDP, formats=formats)
    arrival_count = parse_count_column(arrivals, "arrivals")
    gdp_value = parse_gdp_value(gdp)
    # Scan and parse each fact table once. Its three consumers need only daily totals and rows without a valid date.
    (daily_arrivals, undated_arrivals), (daily_gdp, undated_gdp) = run_concurrently(
        spark,
        lambda: exports.sum_by_day(arrivals, "arrivals", arrival_count),
        lambda: exports.sum_by_day(gdp, "value", gdp_value, by=["series", "sector"]),
    )
    folder = resolve_output_folder(spark, output_dir)
    _, rejected_arrivals, rejected_gdp = run_concurrently(
        spark,
        lambda: publish_headline(daily_arrivals, daily_gdp, folder),
        lambda: store_rejected_rows(undated_arrivals, ARRIVALS.name, folder),
        lambda: store_rejected_rows(undated_gdp, GDP.name, folder),
    )
    arrival_totals = exports.compute_control_totals(
        daily_arrivals, rejected_arrivals, ARRIVALS.name, "arrivals", arrival_count
    )
    return arrival_totals.union(
        exports.compute_control_totals(
            daily_gdp, rejected_gdp, GDP.name, "value", gdp_value
        )
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every source file, so that corrections can be requested from providers before loading."""
    return inspection.source_file_audit(read_table(spark, data_dir, SOURCE_FILES))


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every source file to detect schema drift within a dataset."""
    return inspection.infer_file_schemas(read_table(spark, data_dir, SOURCE_FILES))


def arrivals_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw arrivals as CSV, and read them back with typed columns."""
    arrivals = read_table(spark, data_dir, ARRIVALS)
    columns = [name for name in ARRIVAL_COLUMNS if name in arrivals.columns]
    path = f"{resolve_output_folder(spark, output_dir)}/arrivals_export"
    csv_sink(arrivals.select(*columns), path)
    column_types = {
        "date": "date",
        **{name: "count" for name in COUNT_COLUMNS if name in columns},
    }
    return scan_csv_typed(spark, path, column_types)


def clean_arrivals_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: int | None = 2022,
) -> DataFrame:
    """Write cleaned arrivals partitioned by year, quarantine invalid-date rows, then rebuild the year ``rebuild``."""
    arrivals = read_table(spark, data_dir, ARRIVALS)
    folder = resolve_output_folder(spark, output_dir)
    table_path = f"{folder}/clean_arrivals"
    run_concurrently(
        spark,
        lambda: yearly_table.store_years(arrivals, table_path),
        lambda: parquet_sink(
            rejected_rows(arrivals), f"{folder}/clean_arrivals_quarantine"
        ),
    )
    if rebuild is not None:
        yearly_table.rebuild_year(arrivals, table_path, rebuild)
    return yearly_table.read_years(spark, table_path)


def _store_and_get_accepted(records: DataFrame, path: str) -> DataFrame:
    accepted, quarantined = loading.store_records(records, path)
    rejections_per_file = quarantined.groupBy("reason", "file_id").agg(
        F.count("record_no").alias("lines")
    )
    for reason, file_count, line_count, example_file_id in (
        rejections_per_file.groupBy("reason")
        .agg(F.count("*"), F.sum("lines"), F.min("file_id"))
        .collect()
    ):
        log.warning(
            "Set aside %d lines of %d files, such as file %d: %s",
            line_count,
            file_count,
            example_file_id,
            reason,
        )
    return accepted
