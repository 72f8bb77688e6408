"""Entry points for the data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.concurrency import run_concurrently
from flowlens.operators.cleaning import filter_equals
from flowlens.plans.quality import inputs, registers, tallies
from flowlens.plans.reporting import report_unmatched
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.parquet_files import parquet_sink
from flowlens.sources.schemas import (
    ARRIVALS,
    COUNTRIES,
    ENTRY_POINTS,
    GDP,
    REGION_MAP,
    SECTOR_CATALOG,
    SUPER_REGION_CODES,
    TOURISM_SECTORS,
)
from flowlens.sources.workspace import resolve_output_folder


def rejected_date_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the arrival and GDP rows that all jobs drop for lacking a valid date, so that they can be fixed."""
    rejected = inputs.rejected_date_rows(*read_tables(spark, data_dir, ARRIVALS, GDP))
    return parquet_sink(
        rejected, f"{resolve_output_folder(spark, output_dir)}/rejected_date_rows"
    )


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, nulls and distinct values of the raw inputs to detect changes in a feed."""
    tables = (ARRIVALS, GDP, TOURISM_SECTORS)
    return inputs.input_profile(
        {table.name: read_table(spark, data_dir, table) for table in tables}
    )


def sector_tree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each sector's reported GDP equals the sum of its sub-sectors."""
    return inputs.sector_tree_check(*read_tables(spark, data_dir, GDP, SECTOR_CATALOG))


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entry points and origins missing from the dimension tables, with the arrivals affected."""
    unmatched = registers.find_unmatched_keys(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS, COUNTRIES)
    )

    def report_dimension(dimension: str) -> None:
        report_unmatched(
            filter_equals(unmatched, dimension=dimension).select("key_value"), dimension
        )

    run_concurrently(
        spark, lambda: report_dimension("poe"), lambda: report_dimension("country")
    )
    return unmatched


def entry_point_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known entry point for each misspelt name, so that its arrivals can be recovered."""
    return registers.entry_point_name_suggestions(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    )


def arrivals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw arrivals with the published flow totals."""
    return registers.arrivals_reconciliation(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS, COUNTRIES)
    )


def region_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much countries listed on two continents inflate the published region totals."""
    return registers.region_double_counting(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS, COUNTRIES)
    )


def super_region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag origins whose super-region mapping differs between charts."""
    tables = read_tables(
        spark, data_dir, ARRIVALS, COUNTRIES, REGION_MAP, SUPER_REGION_CODES
    )
    return registers.super_region_comparison(*tables)


def repeated_arrival_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate arrival records and measure how much they inflate the totals."""
    return tallies.repeated_arrival_rows(read_table(spark, data_dir, ARRIVALS))


def gender_count_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where missing or inconsistent gender counts distort the gender split."""
    return tallies.gender_count_mismatches(read_table(spark, data_dir, ARRIVALS))


def daily_arrival_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in an entry point's daily arrivals that are likely data entry errors."""
    return tallies.detect_daily_arrival_spikes(read_table(spark, data_dir, ARRIVALS))


def quarterly_totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how soon after quarter end each state's total becomes reliable, given late-arriving data."""
    return tallies.compute_quarterly_completeness(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    )
