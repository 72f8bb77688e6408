"""Jobs that read the input tables and build the traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from flowlens.plans.facts import FIRST_YEAR, LAST_YEAR
from flowlens.plans.traffic import diversion, entry_points, markets, routes
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.schemas import ARRIVALS, ENTRY_POINTS


def route_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every route in use, with its date range and activity counts."""
    return routes.build_route_directory(read_table(spark, data_dir, ARRIVALS))


def route_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarterly growth of each route."""
    return routes.route_quarterly_growth(read_table(spark, data_dir, ARRIVALS))


def origin_shares_by_entry_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's yearly share of its entry point total, its origin total and the overall total."""
    return routes.origin_shares_by_entry_point(read_table(spark, data_dir, ARRIVALS))


def top_origins_per_entry_point(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return yearly arrivals for the top ``n`` origins of each entry point."""
    return routes.top_origins_per_entry_point(read_table(spark, data_dir, ARRIVALS), n)


def entry_point_recovery_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each entry point's quarterly arrivals, with its own first quarter as 100."""
    return entry_points.entry_point_recovery_index(
        read_table(spark, data_dir, ARRIVALS)
    )


def entry_point_year_pivot(
    spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Pivot each entry point's arrivals by year and add the change over the whole period."""
    return entry_points.entry_point_year_pivot(
        read_table(spark, data_dir, ARRIVALS), first, last
    )


def entry_point_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entry points' cumulative share of yearly traffic, as a measure of concentration."""
    return entry_points.entry_point_cumulative_share(
        read_table(spark, data_dir, ARRIVALS)
    )


def monthly_calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth per entry point, filling in missing months to keep comparisons aligned."""
    return entry_points.monthly_calendar_growth(read_table(spark, data_dir, ARRIVALS))


def rolling_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing and year-to-date totals of each entry point's daily arrivals."""
    return entry_points.compute_rolling_daily_arrivals(
        read_table(spark, data_dir, ARRIVALS)
    )


def entry_point_closures(
    spark: SparkSession, data_dir: str, min_days: int = 30
) -> DataFrame:
    """Infer closures of registered entry points from long gaps in arrivals."""
    return entry_points.entry_point_closures(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS), min_days
    )


def closure_diversion(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0, days: int = 28
) -> DataFrame:
    """Measure the change in traffic at entry points near a closure, adjusted for the national trend."""
    return diversion.closure_diversion(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS), radius_km, days
    )


def recovery_milestones(
    spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Find each state's trough and recovery quarters after the collapse in travel."""
    tables = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    return markets.find_recovery_milestones(*tables, first, last)


def origin_growth_contributions(
    spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Attribute each state's yearly growth in arrivals to the origin countries."""
    tables = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    return markets.origin_growth_contributions(*tables, first, last)


def origin_seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly seasonal indices for each origin country."""
    return markets.compute_origin_seasonal_indices(
        read_table(spark, data_dir, ARRIVALS)
    )
