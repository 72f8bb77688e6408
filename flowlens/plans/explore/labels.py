"""Tooltips and axis labels for charts of routes and entry points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing, recode
from flowlens.functions.numbers import percent, round_percent, row_total
from flowlens.functions.text import (
    clean_code,
    compose_label,
    format_count,
    format_percent,
    short_name,
    truncate_label,
)
from flowlens.operators.aggregates import group_sums
from flowlens.operators.windows import share_of_total
from flowlens.plans.facts import (
    aggregate_by_entry_point,
    aggregate_by_origin,
    aggregate_by_route,
    parse_arrivals,
    join_entry_points,
)
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.schemas import (
    ARRIVALS,
    COUNTRIES,
    COUNT_COLUMNS,
    ENTRY_POINTS,
    GENDER_COUNT_COLUMNS,
)

_FACILITY_LABELS = {"Air": "Airport", "Sea": "Seaport", "Land": "Land crossing"}


def origin_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's total arrivals with its official name and a short chart label."""
    arrivals, countries = read_tables(spark, data_dir, ARRIVALS, COUNTRIES)
    country_names = countries.select(
        clean_code("three_letter_country_code").alias("country"), "country_name"
    ).distinct()
    label = fill_missing(short_name("country_name"), F.col("country"))
    return (
        aggregate_by_origin(arrivals)
        .join(country_names, "country", "left")
        .withColumn("label", label)
    )


def entry_point_axis_labels(
    spark: SparkSession, data_dir: str, max_length: int = 15
) -> DataFrame:
    """Return each entry point's total arrivals with its full name and a truncated axis label."""
    return aggregate_by_entry_point(read_table(spark, data_dir, ARRIVALS)).withColumn(
        "label", truncate_label("poe", max_length)
    )


def entry_point_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry point's total arrivals with a display label for its facility type."""
    arrivals, entry_points = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    totals = join_entry_points(aggregate_by_entry_point(arrivals), entry_points, "type")
    return totals.withColumn(
        "facility", recode("type", _FACILITY_LABELS, "Entry point")
    )


def entry_point_total_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each entry point's yearly total as a bar label."""
    totals = aggregate_by_entry_point(read_table(spark, data_dir, ARRIVALS), "year")
    return totals.withColumn("label", format_count("arrivals"))


def route_share_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each origin's share of an entry point's arrivals as a percentage label."""
    shares = share_of_total(
        aggregate_by_route(read_table(spark, data_dir, ARRIVALS)),
        "arrivals",
        ["poe"],
        bounded=True,
    )
    return shares.withColumn("label", format_percent("share_pct"))


def route_tooltips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tooltip text for each route and year."""
    tooltip = compose_label(
        F.col("country"),
        " via ",
        F.col("poe"),
        " (",
        F.col("year"),
        "): ",
        format_count("arrivals"),
        " arrivals",
    )
    return aggregate_by_route(read_table(spark, data_dir, ARRIVALS), "year").withColumn(
        "tooltip", tooltip
    )


def gender_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each entry point's yearly arrivals covered by gender counts, as a whole percentage."""
    totals = group_sums(
        parse_arrivals(read_table(spark, data_dir, ARRIVALS)),
        ["poe", "year"],
        COUNT_COLUMNS,
    )
    coverage_pct = round_percent(percent(row_total(GENDER_COUNT_COLUMNS), "arrivals"))
    return totals.select("poe", "year", coverage_pct.alias("covered_pct"))
