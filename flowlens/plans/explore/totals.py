"""Totals, shares and pivot tables."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.numbers import MONEY, row_shares
from flowlens.operators.aggregates import (
    group_sum,
    group_sum_present,
    group_sums,
    max_group_total,
    profile_counts,
    rollup_grains,
)
from flowlens.operators.cleaning import drop_invalid, filter_year_range, filter_positive
from flowlens.operators.reshape import (
    fold,
    period_change,
    pivot_global,
    pivot_sum,
    pivot_unique,
    year_columns,
)
from flowlens.operators.windows import attach_total, share_of_total
from flowlens.plans.facts import (
    FIRST_YEAR,
    LAST_YEAR,
    ROUTE_KEYS,
    normalize_arrivals,
    aggregate_by_entry_point,
    get_headline_gdp,
    aggregate_by_origin,
    aggregate_by_route,
    parse_arrivals,
    with_state,
)
from flowlens.plans.flows.detail import MEASURES
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.schemas import (
    ARRIVALS,
    COUNT_COLUMNS,
    ENTRY_POINTS,
    GDP,
    GENDER_COUNT_COLUMNS,
    REVISIONS,
)
from flowlens.sources.workspace import checkpoint


def national_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all arrivals per day."""
    return group_sum(
        parse_arrivals(read_table(spark, data_dir, ARRIVALS)),
        ["date"],
        "arrivals",
        "total_arrivals",
    )


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the available count columns per route."""
    return group_sum_present(
        normalize_arrivals(read_table(spark, data_dir, ARRIVALS)), ROUTE_KEYS, MEASURES
    )


def open_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in which each entry point had positive arrivals, net of negative corrections."""
    return filter_positive(
        aggregate_by_entry_point(read_table(spark, data_dir, ARRIVALS), "month"),
        "arrivals",
    )


def record_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum daily arrival total across all non-null entry points."""
    arrivals = parse_arrivals(
        drop_invalid(read_table(spark, data_dir, ARRIVALS), ["poe"])
    )
    return max_group_total(arrivals, ["poe", "date"], "arrivals")


def headline_gdp_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum headline GDP by year and state, with subtotals for each dimension and a grand total."""
    headline_gdp = get_headline_gdp(read_table(spark, data_dir, GDP))
    totals = rollup_grains(
        headline_gdp, [("year", "state"), ("year",), ("state",), ()], "value"
    )
    return totals.withColumn("value", F.col("value").cast(MONEY))


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, nulls and distinct values in each column of the revisions table."""
    return profile_counts(
        read_table(spark, data_dir, REVISIONS), list(REVISIONS.columns)
    )


def entry_points_in_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry point's yearly arrivals with its state's total for that year."""
    arrivals, entry_points = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    yearly_totals = with_state(aggregate_by_entry_point(arrivals, "year"), entry_points)
    return attach_total(yearly_totals, "arrivals", ["state", "year"], "state_total")


def route_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's share of total arrivals across all years."""
    return share_of_total(
        aggregate_by_route(read_table(spark, data_dir, ARRIVALS)), "arrivals"
    )


def entry_point_gender_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the male and female shares of arrivals at each entry point."""
    totals = group_sums(
        parse_arrivals(read_table(spark, data_dir, ARRIVALS)),
        ["poe"],
        GENDER_COUNT_COLUMNS,
    )
    return totals.select("*", *row_shares(GENDER_COUNT_COLUMNS))


def daily_counts_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three national daily counts to long format, with one chart series per measure."""
    totals = group_sums(
        parse_arrivals(read_table(spark, data_dir, ARRIVALS)), ["date"], COUNT_COLUMNS
    )
    return fold(totals, ["date"], COUNT_COLUMNS, "measure", "total")


def state_gdp_by_year(
    spark: SparkSession,
    data_dir: str,
    first_year: int = MINYEAR,
    last_year: int = MAXYEAR,
) -> DataFrame:
    """Pivot headline GDP to one row per state and one column per year present in the data."""
    headline_gdp = get_headline_gdp(
        filter_year_range(
            read_table(spark, data_dir, GDP), "date", first_year, last_year
        )
    )
    yearly_totals = checkpoint(
        group_sum(headline_gdp, ["state", "year"], "value").withColumn(
            "value", F.col("value").cast(MONEY)
        )
    )
    pivot_years = _collect_pivot_years(yearly_totals)
    return (
        pivot_unique(yearly_totals, ["state"], "year", "value", pivot_years)
        if pivot_years
        else yearly_totals.select("state")
    )


def entry_points_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each entry point's arrivals by quarter of the year, summed across all years."""
    arrivals = parse_arrivals(read_table(spark, data_dir, ARRIVALS)).withColumn(
        "season", F.quarter("date")
    )
    return pivot_sum(
        arrivals,
        ["poe"],
        "season",
        "arrivals",
        {quarter: f"q{quarter}" for quarter in (1, 2, 3, 4)},
    )


def national_arrivals_by_year(
    spark: SparkSession,
    data_dir: str,
    first_year: int = MINYEAR,
    last_year: int = MAXYEAR,
) -> DataFrame:
    """Pivot national arrivals to a single row of headline metrics, with one column per year present in the data."""
    arrivals = parse_arrivals(
        filter_year_range(
            read_table(spark, data_dir, ARRIVALS), "date", first_year, last_year
        )
    )
    yearly_totals = checkpoint(group_sum(arrivals, ["year"], "arrivals"))
    pivot_years = _collect_pivot_years(yearly_totals)
    pivoted = (
        pivot_global(yearly_totals, "year", "arrivals", pivot_years)
        if pivot_years
        else yearly_totals
    )
    return pivoted.select(F.lit("arrivals").alias("measure"), *pivot_years.values())


def origin_change(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compute the change in each origin's arrivals between two years."""
    yearly_totals = aggregate_by_origin(read_table(spark, data_dir, ARRIVALS), "year")
    pivoted = pivot_sum(
        yearly_totals,
        ["country"],
        "year",
        "arrivals",
        {first_year: "first_year", last_year: "last_year"},
    )
    return period_change(pivoted, "first_year", "last_year")


def _collect_pivot_years(yearly_totals: DataFrame) -> dict[int, str]:
    """Map each year present in the data to its pivot column name.

    The collect is bounded because valid dates span fewer than 10,000 years.
    """
    distinct_years = {
        year for (year,) in yearly_totals.select("year").distinct().collect()
    }
    return {
        year: name
        for year, name in year_columns(MINYEAR, MAXYEAR).items()
        if year in distinct_years
    }
