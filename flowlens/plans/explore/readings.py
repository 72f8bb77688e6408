"""Data profiling: distinct raw values, their parsed or normalized forms, and their frequencies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.dates import (
    extract_year,
    parse_date,
    quarter_end,
    quarter_period,
    quarter_start,
)
from flowlens.functions.numbers import parse_number
from flowlens.functions.regions import (
    OTHER_REGION,
    OTHER_SUPER_REGION,
    map_region,
    super_region_by_country,
    super_region_by_region,
)
from flowlens.functions.text import clean_code, clean_state
from flowlens.operators.joins import enrich_country, left_enrich
from flowlens.sources.inputs import read_optional_table, read_table, read_tables
from flowlens.sources.schemas import (
    ARRIVALS,
    COUNTRIES,
    GDP,
    REGION_MAP,
    REVISIONS,
    SUPER_REGION_CODES,
)


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrival records per raw date string and add the parsed date, or null if invalid."""
    return _count_rows_by(read_table(spark, data_dir, ARRIVALS), "date").withColumn(
        "day", parse_date("date")
    )


def amount_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GDP records per raw value string and add the parsed amount, or null if invalid."""
    return _count_rows_by(read_table(spark, data_dir, GDP), "value").withColumn(
        "amount", parse_number("value")
    )


def origin_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw origin value to its normalized country code."""
    return _count_rows_by_origin(spark, data_dir).withColumn(
        "code", clean_code("country")
    )


def state_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw state value in the GDP table to its display name."""
    return _count_rows_by(read_table(spark, data_dir, GDP), "state").withColumn(
        "state_clean", clean_state("state")
    )


def origin_fallback_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw origin value to the fallback region used when country metadata is unavailable."""
    origins = _count_rows_by_origin(spark, data_dir).withColumn(
        "code", clean_code("country")
    )
    region_map = read_optional_table(spark, data_dir, REGION_MAP)
    if region_map is None:
        return origins.withColumn("region", map_region("code")).drop("code")
    enriched_origins = left_enrich(
        origins,
        region_map.select(F.col("country").alias("code"), "region"),
        "code",
        bounded=True,
    )
    return enriched_origins.fillna({"region": OTHER_REGION}).drop("code")


def origin_gender_chart_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw origin value to its super-region in the gender chart, which does not normalize codes."""
    origins = _count_rows_by_origin(spark, data_dir)
    super_region_map = read_optional_table(spark, data_dir, SUPER_REGION_CODES)
    if super_region_map is None:
        return origins.withColumn("super_region", super_region_by_country("country"))
    enriched_origins = left_enrich(
        origins,
        super_region_map.select("country", "super_region"),
        "country",
        bounded=True,
    )
    return enriched_origins.fillna({"super_region": OTHER_SUPER_REGION})


def origin_mode_chart_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw origin value to its continent and super-region in the travel mode chart."""
    arrivals, countries = read_tables(spark, data_dir, ARRIVALS, COUNTRIES)
    origins = _count_rows_by(arrivals, "country").withColumn(
        "spelling", F.col("country")
    )
    return enrich_country(origins, countries).select(
        "spelling",
        "row_count",
        "continent_name",
        super_region_by_region("continent_name").alias("super_region"),
    )


def tallies_by_year_of_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrival records by event year and year received."""
    year_keys = extract_year(parse_date("date")).alias("year"), extract_year(
        "received_at"
    ).alias("year_received")
    return _count_rows_by(read_table(spark, data_dir, ARRIVALS), *year_keys)


def revisions_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each entry point's revisions by the quarter they correct."""
    return _count_rows_by(
        read_table(spark, data_dir, REVISIONS),
        "poe",
        quarter_period(parse_date("date")).alias("qtr"),
    )


def gdp_figures_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GDP records per state and quarter to help detect incomplete or duplicate releases."""
    return _count_rows_by(
        read_table(spark, data_dir, GDP),
        "state",
        quarter_start(parse_date("date")).alias("quarter"),
    )


def gdp_dating_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count GDP records by state, quarter and whether they are dated on the quarter's last day."""
    parsed_date = parse_date("date")
    quarter_end_keys = quarter_end(parsed_date).alias("quarter_end"), (
        parsed_date == quarter_end(parsed_date)
    ).alias("dated_at_end")
    return _count_rows_by(read_table(spark, data_dir, GDP), "state", *quarter_end_keys)


def _count_rows_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def _count_rows_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return _count_rows_by(read_table(spark, data_dir, ARRIVALS), "country")
