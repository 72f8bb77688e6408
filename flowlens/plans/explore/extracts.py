"""Row-level extracts of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.numbers import row_total
from flowlens.operators.aggregates import distinct_rows
from flowlens.operators.cleaning import (
    derive,
    drop_invalid,
    filter_equals,
    filter_optional,
    filter_year,
    filter_year_range,
    project,
    rejected_rows,
)
from flowlens.operators.joins import (
    enrich_country,
    inner_enrich,
    left_enrich,
    lookup,
    semi_filter,
)
from flowlens.plans.facts import (
    CONSTANT_PRICES,
    FIRST_YEAR,
    HEADLINE_SECTOR,
    LAST_YEAR,
    ROUTE_KEYS,
    parse_gdp,
    parse_arrivals,
)
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.schemas import (
    ARRIVALS,
    COUNTRIES,
    ENTRY_POINTS,
    GDP,
    GENDER_COUNT_COLUMNS,
    SOURCE_FILES,
    TOURISM_SECTORS,
)

_ARRIVAL_COLUMNS = (*ROUTE_KEYS, "date", "arrivals")
_GDP_COLUMNS = ("state", "quarter", "series", "sector", "value")


def delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files and their timestamps without reading file contents."""
    columns = ["received_at", "dataset", "file_id", "file_name"]
    return project(
        read_table(spark, data_dir, SOURCE_FILES),
        columns,
        {"received_at": "delivered_at"},
    )


def tallies_of_year(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return the parsed arrival records for one year."""
    return parse_arrivals(
        filter_year(read_table(spark, data_dir, ARRIVALS), "date", year)
    ).select(*_ARRIVAL_COLUMNS)


def tally_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reporting delay in days for each arrival record with a valid date."""
    arrivals = parse_arrivals(read_table(spark, data_dir, ARRIVALS))
    received_on = F.to_date("received_at")
    delays = derive(
        arrivals, received_on=received_on, delay_days=F.datediff(received_on, "date")
    )
    return delays.select(*_ARRIVAL_COLUMNS, "received_on", "delay_days")


def undated_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full arrival records that lack a valid date, to be sent back to their entry points."""
    return rejected_rows(read_table(spark, data_dir, ARRIVALS))


def completed_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid arrival totals from the sum of the gender counts, falling back to 0."""
    arrivals = parse_arrivals(read_table(spark, data_dir, ARRIVALS), bad_count=None)
    total = fill_missing(fill_missing("arrivals", row_total(GENDER_COUNT_COLUMNS)), 0)
    return arrivals.select(
        *ROUTE_KEYS,
        "date",
        total.alias("arrivals"),
        F.col("arrivals").isNull().alias("completed")
    )


def tallies_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the state to each arrival record with a valid date.

    The ``matched`` flag distinguishes a missing state from an unregistered entry point.
    """
    arrivals, entry_points = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    parsed_arrivals = parse_arrivals(arrivals).select(*_ARRIVAL_COLUMNS)
    return left_enrich(
        parsed_arrivals, entry_points.select("poe", "state"), "poe", indicator="matched"
    )


def tallies_with_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each arrival record with a valid date once per continent listed for its origin."""
    arrivals, countries = read_tables(spark, data_dir, ARRIVALS, COUNTRIES)
    return enrich_country(parse_arrivals(arrivals), countries).select(
        *_ARRIVAL_COLUMNS, "continent_name", "country_name"
    )


def gdp_of_years(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the parsed GDP records for a range of years."""
    return parse_gdp(
        filter_year_range(
            read_table(spark, data_dir, GDP), "date", first_year, last_year
        )
    ).select(*_GDP_COLUMNS)


def gdp_of_sector(
    spark: SparkSession,
    data_dir: str,
    series: str = CONSTANT_PRICES,
    sector: str = HEADLINE_SECTOR,
) -> DataFrame:
    """Return the parsed records for one series and sector, by default headline GDP at constant prices."""
    return parse_gdp(
        filter_equals(read_table(spark, data_dir, GDP), series=series, sector=sector)
    ).select(*_GDP_COLUMNS)


def tourism_gdp_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed GDP records for tourism sectors, including those with padded sector codes."""
    gdp, sectors = read_tables(spark, data_dir, GDP, TOURISM_SECTORS)
    return parse_gdp(semi_filter(gdp, sectors, "sector", bounded=True)).select(
        *_GDP_COLUMNS
    )


def described_tourism_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GDP records used in the sector ranking, enriched with sector descriptions."""
    gdp, sectors = read_tables(spark, data_dir, GDP, TOURISM_SECTORS)
    enriched_gdp = inner_enrich(
        gdp, sectors.select("sector", "desc_en"), "sector", bounded=True
    )
    return parse_gdp(enriched_gdp).select(*_GDP_COLUMNS, "desc_en")


def gdp_with_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the state abbreviation and ISO code from the entry point table to each GDP record."""
    gdp, entry_points = read_tables(spark, data_dir, GDP, ENTRY_POINTS)
    return lookup(
        parse_gdp(gdp).select(*_GDP_COLUMNS), entry_points, "state", ["abb", "iso"]
    )


def reported_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw series and sector values that each state reports."""
    return distinct_rows(
        read_table(spark, data_dir, GDP), ["state", "series", "sector"]
    )


def entry_points_of_mode(
    spark: SparkSession, data_dir: str, mode: str = "Air"
) -> DataFrame:
    """List the registered entry points for one travel mode. ``All`` disables the filter."""
    return filter_optional(
        read_table(spark, data_dir, ENTRY_POINTS), "type", mode
    ).select("poe", "state", "type")


def mappable_entry_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entry points that have the coordinates and travel mode required for a map marker."""
    columns = ["poe", "lat", "long", "type"]
    return drop_invalid(read_table(spark, data_dir, ENTRY_POINTS), columns).select(
        *columns
    )
