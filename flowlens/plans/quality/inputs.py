"""Table-level data quality checks on the inputs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numbers import MONEY
from flowlens.operators.aggregates import profile_counts
from flowlens.operators.cleaning import filter_equals, rejected_rows
from flowlens.operators.joins import detect_hot_keys, semi_filter
from flowlens.operators.partitioning import repartition_by_size
from flowlens.plans.facts import (
    HEADLINE_SECTOR,
    PRODUCTION_METHOD,
    sum_reported_gdp,
    get_state_gdp,
)
from flowlens.sources.schemas import ARRIVALS, GDP


def rejected_date_rows(arrivals: DataFrame, gdp: DataFrame) -> DataFrame:
    """Union the raw rows without a valid date from both fact tables. Columns from the other table are null."""

    def select_rejected(df: DataFrame, table_name: str, *columns: str) -> DataFrame:
        available_columns = [name for name in columns if name in df.columns]
        return rejected_rows(df).select(
            F.lit(table_name).alias("source_table"),
            "reason",
            F.col("date").alias("date_text"),
            *available_columns
        )

    return select_rejected(
        arrivals, ARRIVALS.name, "poe", "country", "arrivals"
    ).unionByName(
        select_rejected(gdp, GDP.name, "series", "sector", "value", "state"),
        allowMissingColumns=True,
    )


def input_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts for the raw values of every string column in ``tables``."""
    profiles = (
        profile_counts(
            df, [column for column, dtype in df.dtypes if dtype == "string"]
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, profiles)


def sector_tree_check(gdp: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each production sector's reported GDP with the sum of its direct sub-sectors, per state and quarter.

    A code's parent is the prefix before its last dot; codes without a dot roll up to ``HEADLINE_SECTOR``.
    """
    sector_codes = filter_equals(catalog, method=PRODUCTION_METHOD).select(
        F.col("code").alias("sector")
    )
    production_gdp = semi_filter(gdp, sector_codes, "sector", bounded=True)
    keys = ["state", "quarter", "sector"]
    # Both aggregations reuse one shuffle by state and quarter. Only hot keys are pre-aggregated before it.
    is_hot_key = detect_hot_keys(gdp, ["state", "date"])
    preaggregated = sum_reported_gdp(
        get_state_gdp(production_gdp.filter(is_hot_key)), keys
    )
    state_gdp = (
        get_state_gdp(production_gdp.filter(~is_hot_key))
        .select(*keys, "value")
        .union(preaggregated)
    )
    totals = sum_reported_gdp(
        repartition_by_size(state_gdp, ["state", "quarter"], gdp), keys
    )
    code = F.col("sector")
    is_child = F.col("role") == 1
    parent = F.when(code.contains("."), F.regexp_replace(code, r"\.[^.]*\z", "")).when(
        code != HEADLINE_SECTOR, HEADLINE_SECTOR
    )
    # Emit each total under both its own code and its parent's to avoid a self-join.
    exploded = totals.select(
        "state",
        "quarter",
        "value",
        F.posexplode(F.array(code, parent)).alias("role", "sector"),
    )
    children_value = F.sum(F.when(is_child, F.col("value")))
    reported_value = F.sum(F.when(~is_child, F.col("value")))
    return (
        exploded.filter(code.isNotNull())
        .groupBy("state", "quarter", "sector")
        .agg(
            F.count_if(is_child).cast("int").alias("children"),
            children_value.cast(MONEY).alias("children_value"),
            reported_value.cast(MONEY).alias("reported_value"),
            (reported_value - children_value).cast(MONEY).alias("residual"),
        )
        .filter(F.col("children") > 0)
    )
