"""Quarterly time series by origin, state or entry point."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.numbers import percent
from flowlens.operators.aggregates import resample_quarterly
from flowlens.operators.cleaning import drop_invalid, filter_equals
from flowlens.operators.joins import align_series
from flowlens.operators.windows import (
    growth_qoq,
    growth_yoy,
    rebase_index,
    stack_normalized,
    stack_offsets,
)
from flowlens.plans.facts import (
    CONSTANT_PRICES,
    aggregate_by_entry_point,
    get_headline_gdp,
    aggregate_by_origin,
    aggregate_by_route,
    parse_gdp,
)
from flowlens.sources.csv_files import scan_csv_typed, csv_sink
from flowlens.sources.inputs import read_table
from flowlens.sources.schemas import ARRIVALS, GDP
from flowlens.sources.workspace import resolve_output_folder

_CURRENT_PRICES = "nominal"


def national_sector_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum GDP by series, sector and quarter, regardless of each state's reporting date within the quarter."""
    return _aggregate_quarterly_gdp(
        parse_gdp(read_table(spark, data_dir, GDP)), ["series", "sector"], "value"
    )


def sector_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price index per state and sector for quarters with both nominal and real GDP.

    Invalid values are treated as missing, and multiple values for the same key are averaged.
    """
    valid_gdp = drop_invalid(parse_gdp(read_table(spark, data_dir, GDP)), ["value"])
    mean = F.sum("value").cast("double") / F.count("*")
    real, nominal = (
        filter_equals(valid_gdp, series=series)
        .groupBy("state", "sector", "quarter")
        .agg(mean.alias(output_column))
        for series, output_column in (
            (CONSTANT_PRICES, "real"),
            (_CURRENT_PRICES, "nominal"),
        )
    )
    aligned_gdp = align_series(real, nominal, ["state", "sector", "quarter"])
    return aligned_gdp.withColumn("price_index", percent("nominal", "real"))


def state_gdp_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year growth of each state's headline GDP."""
    return growth_yoy(
        _load_state_headline_gdp(spark, data_dir), "quarter", "gdp", ["state"]
    )


def state_gdp_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each state's headline GDP to an index with its first quarter as 100."""
    return rebase_index(
        _load_state_headline_gdp(spark, data_dir),
        "quarter",
        "gdp",
        ["state"],
        "gdp_idx",
    )


def origin_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quarter-on-quarter growth of each origin's arrivals."""
    quarterly_totals = aggregate_by_origin(
        read_table(spark, data_dir, ARRIVALS), "quarter"
    )
    return growth_qoq(quarterly_totals, "quarter", "arrivals", ["country"])


def entry_point_year_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stacked bar offsets for each entry point, with one segment per year."""
    yearly_totals = aggregate_by_entry_point(
        read_table(spark, data_dir, ARRIVALS), "year"
    )
    return stack_offsets(yearly_totals, "arrivals", ["poe"], ["year"])


def entry_point_origin_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 100% stacked bar offsets for each entry point, with one segment per origin, largest first."""
    routes = aggregate_by_route(read_table(spark, data_dir, ARRIVALS))
    return stack_normalized(
        routes, "arrivals", ["poe"], [F.desc("arrivals"), "country"]
    )


def export_entry_point_quarters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each entry point's quarterly arrivals as CSV for spreadsheet use and read the output back."""
    path = f"{resolve_output_folder(spark, output_dir)}/entry_point_quarters"
    csv_sink(
        aggregate_by_entry_point(read_table(spark, data_dir, ARRIVALS), "quarter"), path
    )
    return scan_csv_typed(spark, path, {"quarter": "date", "arrivals": "bigint"})


def _load_state_headline_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _aggregate_quarterly_gdp(
        get_headline_gdp(drop_invalid(read_table(spark, data_dir, GDP), ["state"])),
        ["state"],
        "gdp",
    )


def _aggregate_quarterly_gdp(
    parsed_gdp: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    totals = resample_quarterly(parsed_gdp, "date", "value", keys)
    return totals.select(
        *keys, "quarter", F.col("value").cast("double").alias(output_column)
    )
