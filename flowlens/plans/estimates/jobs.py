"""Job entry points for the estimation plans."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flowlens.plans.estimates import (
    balancing,
    closure_loss,
    forecast,
    gender_shares,
    nowcast,
    origin_mix,
    summaries,
    travel_mode,
)
from flowlens.plans.facts import LAST_YEAR
from flowlens.sources.inputs import read_table, read_tables
from flowlens.sources.parquet_files import parquet_sink
from flowlens.sources.schemas import ARRIVALS, ENTRY_POINTS, GDP, TOURISM_SECTORS
from flowlens.sources.workspace import resolve_output_folder


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write quarterly HyperLogLog sketches and use them to estimate the distinct routes per period."""
    sketches = summaries.route_sketches(read_table(spark, data_dir, ARRIVALS))
    stored_sketches = parquet_sink(
        sketches, f"{resolve_output_folder(spark, output_dir)}/route_sketches"
    )
    return summaries.estimate_distinct_routes(stored_sketches)


def approx_daily_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of daily entry point load for each travel mode."""
    return summaries.estimate_daily_load_quantiles(
        *read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    )


def approx_heavy_routes(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter routes by share of total arrivals, without aggregating every route."""
    return summaries.find_heavy_hitter_routes(
        read_table(spark, data_dir, ARRIVALS), share
    )


def balance_route_matrix(
    spark: SparkSession,
    data_dir: str,
    base_year: int = LAST_YEAR - 1,
    target_year: int = LAST_YEAR,
    passes: int = 10,
) -> DataFrame:
    """Estimate ``target_year`` route flows from ``base_year``, given only totals per entry point and origin."""
    return balancing.balance_route_matrix(
        read_table(spark, data_dir, ARRIVALS), base_year, target_year, passes
    )


def arrivals_forecast(
    spark: SparkSession, data_dir: str, start: str = "2024-01-01", months: int = 6
) -> DataFrame:
    """Forecast each state's arrivals, six months ahead by default, and include actuals for comparison."""
    tables = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    return forecast.forecast_arrivals(*tables, date.fromisoformat(start), months)


def entry_point_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, max_iterations: int = 50
) -> DataFrame:
    """Cluster entry points by origin mix."""
    tables = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    return origin_mix.cluster_entry_points(
        *tables, segments, max_iterations=max_iterations
    )


def entry_mode_classifier(
    spark: SparkSession, data_dir: str, max_iterations: int = 30
) -> DataFrame:
    """Predict each entry point's travel mode from its traffic, to fill in and validate the entry points table."""
    tables = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS)
    return travel_mode.predict_travel_modes(*tables, max_iterations=max_iterations)


def gender_share_imputation(
    spark: SparkSession, data_dir: str, first_year: int = LAST_YEAR
) -> DataFrame:
    """Estimate each route's male share for arrivals reported without gender counts."""
    return gender_shares.impute_gender_shares(
        read_table(spark, data_dir, ARRIVALS), first_year
    )


def closure_loss_estimate(
    spark: SparkSession,
    data_dir: str,
    timeline: Mapping[str, str] | None = None,
    history: str | None = None,
) -> DataFrame:
    """Estimate the arrivals and tourism GDP each state lost to the border closures.

    ``timeline`` overrides default ``ClosureTimeline`` dates, e.g. ``{"end": "2023-01-01"}``. ``history`` names a
    table of earlier arrival records, which makes the pre-closure baseline more reliable.
    """
    closure = closure_loss.ClosureTimeline(
        **{phase: date.fromisoformat(day) for phase, day in (timeline or {}).items()}
    )
    arrivals, *other_tables = read_tables(
        spark, data_dir, ARRIVALS, ENTRY_POINTS, GDP, TOURISM_SECTORS
    )
    if history:
        historical_arrivals = read_table(
            spark, data_dir, replace(ARRIVALS, name=history)
        )
        arrivals = arrivals.unionByName(historical_arrivals, allowMissingColumns=True)
    return closure_loss.estimate_closure_loss(arrivals, *other_tables, closure)


def tourism_gdp_nowcast(
    spark: SparkSession, data_dir: str, first_year: int = 2021
) -> DataFrame:
    """Nowcast each state's quarterly tourism GDP from arrivals, and include reported values for comparison."""
    tables = read_tables(spark, data_dir, ARRIVALS, ENTRY_POINTS, GDP, TOURISM_SECTORS)
    return nowcast.nowcast_tourism_gdp(*tables, first_year)
