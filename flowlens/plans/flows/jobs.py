"""Entry points for the flow jobs. Jobs that publish write under ``output_dir``, or a new shared directory.

``formats`` specifies the date format of CSV inputs, as described in ``sources.formats``.
"""

from pyspark.sql import DataFrame, SparkSession

from flowlens.concurrency import run_concurrently
from flowlens.plans.flows import detail as flows
from flowlens.plans.flows.incremental import IncrementalFlowDetail
from flowlens.plans.flows.origins import resolve_origins
from flowlens.plans.flows.publishing import publish_flows
from flowlens.plans.flows.reading import read_detail, read_origins
from flowlens.plans.reporting import report_preview
from flowlens.sources.csv_files import csv_sink, publish_csv
from flowlens.sources.formats import Formats
from flowlens.sources.inputs import read_optional_table, read_tables
from flowlens.sources.schemas import (
    ARRIVALS,
    COUNTRIES,
    ENTRY_POINTS,
    GENDER_COUNT_COLUMNS,
    REGION_MAP,
)
from flowlens.sources.workspace import resolve_output_folder


def flow_detail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    one_region_per_country: bool = False,
    formats: Formats | None = None,
) -> DataFrame:
    """Publish yearly arrivals by region, origin and entry point, along with country and region totals.

    A country that is listed on two continents counts in both, unless ``one_region_per_country`` is set.
    """
    arrivals, entry_points = read_tables(
        spark, data_dir, ARRIVALS, ENTRY_POINTS, formats=formats
    )
    origins = read_origins(spark, data_dir, one_region_per_country)
    return publish_flows(
        arrivals, entry_points, origins, resolve_output_folder(spark, output_dir)
    )


def flow_detail_fallback_regions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Formats | None = None,
) -> DataFrame:
    """Publish the three flow tables using fallback regions, without country metadata or gender counts."""
    arrivals, entry_points = read_tables(
        spark, data_dir, ARRIVALS, ENTRY_POINTS, formats=formats
    )
    origins = resolve_origins(
        countries=None, region_map=read_optional_table(spark, data_dir, REGION_MAP)
    )
    return publish_flows(
        arrivals.drop(*GENDER_COUNT_COLUMNS),
        entry_points,
        origins,
        resolve_output_folder(spark, output_dir),
    )


def flow_country_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Formats | None = None,
) -> DataFrame:
    """Publish total arrivals per origin and entry point across all years."""
    totals = flows.flow_country_totals(
        read_detail(spark, data_dir, by_year=False, formats=formats)
    )
    return publish_csv(
        totals, f"{resolve_output_folder(spark, output_dir)}/flow_country_totals"
    )


def flow_region_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: Formats | None = None,
) -> DataFrame:
    """Publish total arrivals per world region across all years."""
    summary = flows.flow_region_summary(
        read_detail(spark, data_dir, by_year=False, formats=formats)
    )
    return publish_csv(
        summary, f"{resolve_output_folder(spark, output_dir)}/flow_region_summary"
    )


def flow_detail_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the flow detail in report order, with row numbers for pagination."""
    columns = [*flows.DETAIL_KEYS, "total_arrivals"]
    detail = read_detail(spark, data_dir).select(*columns)
    export_df = flows.sort_for_report(detail, position="position").select(
        "position", *columns
    )
    path = f"{resolve_output_folder(spark, output_dir)}/flow_detail_sorted_export"
    run_concurrently(
        spark,
        lambda: csv_sink(export_df, path),
        lambda: report_preview(export_df, "the flow export"),
    )
    return export_df


def flow_rollup_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up flows by year, region and state, individually and combined, into one table whose totals reconcile."""
    return flows.flow_rollup_grains(read_detail(spark, data_dir))


def enriched_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each arrival record with entry point and origin attributes for ad hoc analysis."""
    return flows.enriched_arrivals(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS, COUNTRIES)
    )


def incremental_flow_detail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally update the stored flow detail, reading only arrival files added since the last run.

    Set ``inbox`` to the arrivals' source directory if they are not in ``data_dir`` with the dimension tables.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/incremental_flow_detail"
    detail_table = IncrementalFlowDetail(
        spark, path, *read_tables(spark, data_dir, ENTRY_POINTS, COUNTRIES)
    )
    detail_table.load_new_files(inbox or data_dir)
    return detail_table.read()
