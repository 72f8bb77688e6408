"""Cleaning rules for the two fact tables, shared by all jobs to keep their results consistent.

Rows without a valid date are dropped. Rows are not deduplicated, because busy entry points send multiple records
for the same day and origin, and those counts are additive.

Jobs with multiple outputs pre-aggregate each fact table first. The result has the raw table's layout, with numeric
counts and amounts, and produces the same output for any plan at quarterly or coarser grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.dates import (
    extract_year,
    month_start,
    parse_date,
    quarter_start,
)
from flowlens.functions.numbers import parse_count, parse_number
from flowlens.functions.text import country_code
from flowlens.operators.aggregates import group_sum, group_sums
from flowlens.operators.cleaning import (
    MALFORMED,
    derive,
    drop_invalid,
    filter_equals,
    with_valid_dates,
)
from flowlens.sources.schemas import COUNT_COLUMNS

# Year range covered by the published tables and charts.
FIRST_YEAR, LAST_YEAR = 2020, 2023
# Travel modes in chart stacking order.
TRAVEL_MODES = ("Sea", "Air", "Land")
# GDP codes for the constant-price series, the whole-economy sector and the method that reports by industry.
CONSTANT_PRICES = "abs"
HEADLINE_SECTOR = "p0"
PRODUCTION_METHOD = "production"

ROUTE_KEYS = ("poe", "country")
# Column holding the number of raw rows in each pre-aggregated row.
SOURCE_ROWS_COLUMN = "source_rows"


def parse_count_column(arrivals: DataFrame, column: str) -> Column:
    """Return a count column of raw or pre-aggregated ``arrivals`` as an integer, or null if invalid."""
    return (
        F.col(column)
        if dict(arrivals.dtypes)[column] == "bigint"
        else parse_count(column)
    )


def parse_gdp_value(gdp: DataFrame) -> Column:
    """Return the ``value`` of raw or pre-aggregated ``gdp`` as a decimal, or null if invalid."""
    return (
        F.col("value") if SOURCE_ROWS_COLUMN in gdp.columns else parse_number("value")
    )


def source_rows(fact_df: DataFrame) -> Column:
    """Return the source row count for each row of a raw or pre-aggregated fact table."""
    return (
        F.col(SOURCE_ROWS_COLUMN) if SOURCE_ROWS_COLUMN in fact_df.columns else F.lit(1)
    )


def preaggregate_arrivals(arrivals: DataFrame, period: str = "quarter") -> DataFrame:
    """Sum arrivals by ``period`` and raw entry point and origin values. Invalid date strings are preserved."""
    agg_exprs = (
        fill_missing(F.sum(parse_count_column(arrivals, name)), 0).alias(name)
        for name in COUNT_COLUMNS
        if name in arrivals.columns
    )
    return _preaggregate(arrivals, ROUTE_KEYS, period, *agg_exprs)


def preaggregate_gdp(gdp: DataFrame) -> DataFrame:
    """Sum GDP to national totals by quarter, series, sector and method. Invalid date strings are preserved."""
    return _preaggregate(
        gdp,
        ["series", "sector", "method"],
        "quarter",
        F.sum(parse_gdp_value(gdp)).alias("value"),
    )


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Keep the rows with a valid ``date``; add its ``year`` and the first day of its ``quarter`` and ``month``."""
    valid_df = with_valid_dates(df)
    return derive(
        valid_df,
        year=extract_year("date"),
        quarter=quarter_start("date"),
        month=month_start("date"),
    )


def parse_arrivals(arrivals: DataFrame, bad_count: int | None = 0) -> DataFrame:
    """Return arrival records with valid dates and integer counts.

    Missing or invalid counts become ``bad_count``. Entry point and origin values are not normalized.
    """
    counts = {
        name: fill_missing(parse_count_column(arrivals, name), bad_count)
        for name in COUNT_COLUMNS
        if name in arrivals.columns
    }
    return derive(with_calendar_columns(arrivals), **counts)


def normalize_arrivals(arrivals: DataFrame, bad_count: int | None = 0) -> DataFrame:
    """Return parsed arrivals with ``country`` trimmed and upper-cased, or null if blank."""
    return derive(parse_arrivals(arrivals, bad_count), country=country_code("country"))


def get_route_arrivals(arrivals: DataFrame, bad_count: int | None = 0) -> DataFrame:
    """Return normalized arrivals that have both route keys: an entry point, registered or not, and an origin."""
    return drop_invalid(normalize_arrivals(arrivals, bad_count), ROUTE_KEYS)


def aggregate_by_entry_point(
    arrivals: DataFrame, *periods: str, with_unnamed: bool = False
) -> DataFrame:
    """Sum arrivals by entry point, registered or not, and calendar ``periods``.

    Rows with a null entry point are included only if ``with_unnamed`` is true.
    """
    filtered_arrivals = arrivals if with_unnamed else drop_invalid(arrivals, ["poe"])
    return group_sum(parse_arrivals(filtered_arrivals), ["poe", *periods], "arrivals")


def aggregate_by_origin(arrivals: DataFrame, *periods: str) -> DataFrame:
    """Sum arrivals by origin and calendar ``periods``, excluding rows without an origin."""
    return group_sum(
        drop_invalid(normalize_arrivals(arrivals), ["country"]),
        ["country", *periods],
        "arrivals",
    )


def aggregate_by_route(arrivals: DataFrame, *periods: str) -> DataFrame:
    """Sum arrivals by route and calendar ``periods``."""
    return group_sum(get_route_arrivals(arrivals), [*ROUTE_KEYS, *periods], "arrivals")


def join_entry_points(
    totals: DataFrame, entry_points: DataFrame, *columns: str
) -> DataFrame:
    """Left join ``columns`` from the entry point table, leaving nulls for unregistered entry points.

    The entry point table grows with the data, so Spark chooses the join strategy. Pass aggregated totals rather
    than raw records: after aggregation, even the busiest entry point has few rows, which avoids shuffle skew.
    """
    return totals.join(entry_points.select("poe", *columns), "poe", "left")


def with_state(
    totals: DataFrame, entry_points: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add the entry point's ``state`` and ``extra_columns``, dropping rows with no matching state."""
    return totals.join(
        drop_invalid(entry_points, ["state"]).select("poe", "state", *extra_columns),
        "poe",
    )


def aggregate_by_state(
    parsed_arrivals: DataFrame,
    entry_points: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str] = ("arrivals",),
) -> DataFrame:
    """Sum the ``measures`` of parsed arrivals by state and ``keys``."""
    entry_point_totals = group_sums(parsed_arrivals, ["poe", *keys], measures)
    return group_sums(
        with_state(entry_point_totals, entry_points), ["state", *keys], measures
    )


def parse_gdp(gdp: DataFrame) -> DataFrame:
    """Return GDP records with valid dates and ``value`` parsed as a decimal, or null if invalid."""
    return derive(with_calendar_columns(gdp), value=parse_gdp_value(gdp))


def get_headline_gdp(gdp: DataFrame) -> DataFrame:
    """Return parsed GDP records for the whole economy at constant prices."""
    return parse_gdp(filter_equals(gdp, series=CONSTANT_PRICES, sector=HEADLINE_SECTOR))


def get_state_gdp(gdp: DataFrame) -> DataFrame:
    """Return parsed GDP records at constant prices, excluding rows without a state."""
    return parse_gdp(
        drop_invalid(filter_equals(gdp, series=CONSTANT_PRICES), ["state"])
    )


def sum_reported_gdp(parsed_gdp: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum parsed GDP values by ``keys``. Groups with no valid value are treated as unreported and dropped."""
    return drop_invalid(
        parsed_gdp.groupBy(*keys).agg(F.sum("value").alias("value")), ["value"]
    )


def _preaggregate(
    fact_df: DataFrame, keys: Sequence[str], period: str, *agg_exprs: Column
) -> DataFrame:
    group_keys = [name for name in (*keys, MALFORMED) if name in fact_df.columns]
    with_period_start = fact_df.withColumn(
        "_opens", F.trunc(parse_date("date"), period)
    )
    grouped = with_period_start.groupBy(
        *group_keys,
        "_opens",
        F.when(F.isnull("_opens"), F.col("date")).cast("string").alias("date")
    )
    totals = grouped.agg(
        *agg_exprs, F.sum(source_rows(fact_df)).alias(SOURCE_ROWS_COLUMN)
    )
    return totals.withColumn(
        "date", F.coalesce(F.col("_opens").cast("string"), "date")
    ).drop("_opens")
