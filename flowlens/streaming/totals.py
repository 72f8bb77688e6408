"""Aggregate table definitions and per-batch aggregations for the streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import fill_missing
from flowlens.functions.dates import month_start
from flowlens.operators.aggregates import group_sum
from flowlens.operators.cleaning import derive, drop_invalid
from flowlens.operators.ranking import top_k_with_ties
from flowlens.plans.facts import (
    get_headline_gdp,
    aggregate_by_route,
    parse_arrivals,
    join_entry_points,
    with_state,
)
from flowlens.plans.flows.origins import build_origins_from_metadata, with_origins
from flowlens.sources.running_table import IncrementalTable
from flowlens.sources.schemas import COUNT_COLUMNS


@dataclass(frozen=True)
class AggregateSpec:
    """An aggregate table's partition expression and the Spark types of its key, sum and max columns."""

    period: str
    keys: Mapping[str, str]
    sums: Mapping[str, str]
    maxima: Mapping[str, str] | None = None

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate ``df`` to one row per key. A sum is null if all of its inputs are null."""
        return df.groupBy(*self.keys).agg(
            *(
                F.sum(name).cast(data_type).alias(name)
                for name, data_type in self.sums.items()
            ),
            *(F.max(name).alias(name) for name in self.maxima or {}),
        )

    def at(self, spark: SparkSession, path: str) -> IncrementalTable:
        """Return the ``IncrementalTable`` for this spec at ``path``."""
        columns = {**self.keys, **self.sums, **(self.maxima or {})}
        schema = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
        return IncrementalTable(
            spark, path, schema, self.combine, period=self.period, keys=tuple(self.keys)
        )


DAILY_ENTRIES = AggregateSpec(
    "trunc(date, 'month')",
    {"poe": "string", "date": "date"},
    dict.fromkeys(("tallies", *COUNT_COLUMNS), "bigint"),
    {"last_received": "timestamp_ntz"},
)
REGION_QUARTERS = AggregateSpec(
    "trunc(quarter, 'year')",
    {"quarter": "date", "region": "string", "type": "string"},
    {"total_arrivals": "bigint"},
)
ENTRY_QUARTERS = AggregateSpec(
    "quarter", {"quarter": "date", "poe": "string"}, {"total_arrivals": "bigint"}
)
STATE_QUARTERS = AggregateSpec(
    "quarter",
    {"state": "string", "quarter": "date"},
    {"gdp": "decimal(30,3)", "tourist_arrivals": "bigint"},
)
ENTRY_MONTHS = AggregateSpec(
    "month",
    {"month": "date", "poe": "string"},
    {"records": "bigint", "arrivals": "bigint"},
)
LEADERBOARD_SCHEMA = (
    "quarter date, poe string, total_arrivals bigint, rank int, type string"
)


def aggregate_daily_entries(arrivals: DataFrame) -> DataFrame:
    """Aggregate raw arrivals by entry point and date for ``DAILY_ENTRIES``."""
    return DAILY_ENTRIES.combine(
        derive(
            parse_arrivals(arrivals),
            tallies=F.lit(1),
            last_received=F.col("received_at"),
        )
    )


def aggregate_region_quarters(
    arrivals: DataFrame, entry_points: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate raw arrivals for ``REGION_QUARTERS``, using the same rules as the flow detail."""
    routes_df = with_state(
        aggregate_by_route(arrivals, "quarter"), entry_points, "type"
    )
    enriched_df = with_origins(
        routes_df, build_origins_from_metadata(countries), ["arrivals"]
    )
    return group_sum(
        enriched_df, list(REGION_QUARTERS.keys), "arrivals", "total_arrivals"
    )


def aggregate_entry_quarters(arrivals: DataFrame) -> DataFrame:
    """Aggregate raw arrivals by quarter and entry point for ``ENTRY_QUARTERS``."""
    return group_sum(
        parse_arrivals(arrivals),
        list(ENTRY_QUARTERS.keys),
        "arrivals",
        "total_arrivals",
    )


def build_leaderboard(totals: DataFrame, entry_points: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` entry points per quarter, including ties.

    Requires complete totals for each quarter: a negative count can move an unchanged entry point into the top ``k``.
    """
    return join_entry_points(
        top_k_with_ties(totals, "total_arrivals", k, ["quarter"]), entry_points, "type"
    )


def union_arrivals_and_gdp(arrivals: DataFrame, gdp: DataFrame) -> DataFrame:
    """Union arrivals and headline GDP into one stream, so that a single checkpoint tracks both sources."""
    parsed_arrivals = parse_arrivals(arrivals).select(
        "poe", "quarter", F.col("arrivals").alias("tourist_arrivals")
    )
    headline_gdp = get_headline_gdp(gdp).select(
        F.col("state").alias("gdp_state"),
        "quarter",
        fill_missing("value", 0).alias("gdp"),
    )
    return parsed_arrivals.unionByName(headline_gdp, allowMissingColumns=True)


def aggregate_state_quarters(df: DataFrame, entry_points: DataFrame) -> DataFrame:
    """Aggregate ``union_arrivals_and_gdp`` output for ``STATE_QUARTERS``. A source with no rows has a null total."""
    totals_df = df.groupBy("poe", "gdp_state", "quarter").agg(
        *(F.sum(name).alias(name) for name in STATE_QUARTERS.sums)
    )
    enriched_df = join_entry_points(totals_df, entry_points, "state").withColumn(
        "state", F.coalesce("state", "gdp_state")
    )
    return STATE_QUARTERS.combine(drop_invalid(enriched_df, ["state"]))


def filter_matched_quarters(df: DataFrame) -> DataFrame:
    """Return the ``STATE_QUARTERS`` rows that have both GDP and arrivals."""
    return drop_invalid(df, list(STATE_QUARTERS.sums)).withColumn(
        "gdp", F.col("gdp").cast("double")
    )


def aggregate_entry_months(records: DataFrame) -> DataFrame:
    """Aggregate accepted source file records by month and entry point for ``ENTRY_MONTHS``."""
    return ENTRY_MONTHS.combine(
        derive(records, month=month_start("date"), records=F.lit(1))
    )
