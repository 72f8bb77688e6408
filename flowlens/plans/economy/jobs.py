"""Entry points for the economy jobs. Publishing jobs write under ``output_dir``, or a new shared folder if unset.

``formats`` specifies the date format of CSV inputs, as described in ``sources.formats``.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.concurrency import run_concurrently
from flowlens.operators.cleaning import ALL, filter_equals, rejected_rows
from flowlens.plans.economy import coverage, national, publishing, sectors, states
from flowlens.plans.facts import FIRST_YEAR, LAST_YEAR
from flowlens.plans.reporting import store_rejected_rows
from flowlens.sources.formats import Formats
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.schemas import ARRIVALS, ENTRY_POINTS, GDP, TOURISM_SECTORS
from flowlens.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def sector_gdp_vs_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series: str = ALL,
    strict: bool = False,
    formats: Formats | None = None,
) -> DataFrame:
    """Publish quarterly tourism sector GDP and arrivals, with growth rates for both.

    In ``strict`` mode, an unparseable date fails the job before any write. Otherwise the row is dropped.
    """
    arrivals, gdp, tourism_sectors = read_tables(
        spark, data_dir, ARRIVALS, GDP, TOURISM_SECTORS, formats=formats
    )
    if strict:
        _require_parseable_dates(arrivals, ARRIVALS.name)
        _require_parseable_dates(gdp, GDP.name)
    return publishing.publish_growth(
        arrivals, gdp, tourism_sectors, resolve_output_folder(spark, output_dir), series
    )


def headline_gdp_vs_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Formats | None = None,
) -> DataFrame:
    """Publish quarterly national GDP and arrivals, and write both inputs' rejected rows under the same folder."""
    arrivals, gdp = read_tables(spark, data_dir, ARRIVALS, GDP, formats=formats)
    folder = resolve_output_folder(spark, output_dir)
    published, *_ = run_concurrently(
        spark,
        lambda: publishing.publish_headline(arrivals, gdp, folder),
        lambda: store_rejected_rows(arrivals, ARRIVALS.name, folder),
        lambda: store_rejected_rows(gdp, GDP.name, folder),
    )
    return published


def headline_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-on-year growth of national GDP and arrivals."""
    return national.headline_gdp_vs_arrivals(
        *read_tables(spark, data_dir, ARRIVALS, GDP), with_growth=True
    )


def growth_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarter-on-quarter growth of arrivals and national GDP for the line chart."""
    quarterly = national.headline_gdp_vs_arrivals(
        *read_tables(spark, data_dir, ARRIVALS, GDP)
    )
    return national.compute_growth_comparison(quarterly)


def recovery_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase arrivals and national GDP to 100 at their first common quarter."""
    quarterly = national.headline_gdp_vs_arrivals(
        *read_tables(spark, data_dir, ARRIVALS, GDP)
    )
    return national.recovery_index(quarterly)


def sector_ranks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    series: str = ALL,
    formats: Formats | None = None,
) -> DataFrame:
    """Publish each tourism sector's GDP and rank per year."""
    gdp, tourism_sectors = read_tables(
        spark, data_dir, GDP, TOURISM_SECTORS, formats=formats
    )
    folder = resolve_output_folder(spark, output_dir)
    published, gdp_row_count, sector_row_count = run_concurrently(
        spark,
        lambda: publishing.publish_ranks(
            gdp, tourism_sectors, folder, first, last, series
        ),
        gdp.count,
        tourism_sectors.count,
    )
    ranked_sector_count, ranked_year_count = published.agg(
        F.count_distinct("sector"), F.count_distinct("year")
    ).first()
    log.info("Read %d GDP rows and %d tourism sectors", gdp_row_count, sector_row_count)
    log.info("Ranked %d sectors over %d years", ranked_sector_count, ranked_year_count)
    return published


def sector_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    series: str = ALL,
    formats: Formats | None = None,
) -> DataFrame:
    """Publish sector ranks, then read them back to publish each sector's GDP change over the period."""
    gdp, tourism_sectors = read_tables(
        spark, data_dir, GDP, TOURISM_SECTORS, formats=formats
    )
    return publishing.publish_change(
        gdp,
        tourism_sectors,
        resolve_output_folder(spark, output_dir),
        first,
        last,
        series,
    )


def sector_composition(
    spark: SparkSession,
    data_dir: str,
    order: Sequence[str] = sectors.STACK_ORDER,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    series: str = ALL,
) -> DataFrame:
    """Compute each sector's share of yearly tourism GDP as bands for the stacked area chart."""
    totals = sectors.aggregate_sector_gdp(
        *read_tables(spark, data_dir, GDP, TOURISM_SECTORS), first, last, series
    )
    return sectors.compute_sector_composition(totals, order)


def state_sector_ranks(
    spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Rank the tourism sectors within each state and year, with their prior-year rank."""
    tables = read_tables(spark, data_dir, GDP, TOURISM_SECTORS)
    return sectors.state_sector_ranks(*tables, first, last)


def tourism_share_of_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tourism sectors' share of each state's quarterly GDP."""
    return sectors.tourism_share_of_gdp(
        *read_tables(spark, data_dir, GDP, TOURISM_SECTORS)
    )


def state_gdp_vs_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join GDP and arrivals by state and quarter, with growth rates for both."""
    quarterly = states.join_state_gdp_and_arrivals(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS, GDP)
    )
    return states.state_gdp_vs_arrivals(quarterly)


def state_gdp_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of quarterly GDP on arrivals for each state."""
    quarterly = states.join_state_gdp_and_arrivals(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS, GDP)
    )
    return states.fit_state_gdp_regression(quarterly)


def sector_arrivals_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between each state's arrivals and the GDP of its tourism sectors."""
    tables = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS, GDP, TOURISM_SECTORS)
    return states.sector_arrivals_correlation(*tables)


def like_for_like_gdp_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national GDP growth, adjusted for missing and duplicate state reports."""
    return coverage.like_for_like_gdp_growth(read_table(spark, data_dir, GDP))


def gdp_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state's unreported quarters, with an estimate of the GDP missing from the national total."""
    return coverage.gdp_reporting_gaps(read_table(spark, data_dir, GDP))


def _require_parseable_dates(df: DataFrame, table: str) -> None:
    invalid_row = (
        filter_equals(rejected_rows(df), reason="unparseable").select("date").first()
    )
    if invalid_row is not None:
        raise ValueError(f"Unparseable date in {table}: {invalid_row.date!r}")
