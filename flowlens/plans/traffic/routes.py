"""Route reports. A route is a pair of an entry point, registered or not, and an origin.

After aggregation, an entry point has at most one row per origin code and period, so a window partitioned by entry
point is bounded in size. A window partitioned by origin is not, as an origin has rows for every entry point.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.dates import quarter_end, quarter_period
from flowlens.functions.numbers import percent, row_total
from flowlens.operators.cleaning import project
from flowlens.operators.joins import join_skewed_groups, summarize_groups
from flowlens.operators.ranking import top_n_groups
from flowlens.operators.windows import attach_total, growth_qoq, growth_yoy
from flowlens.plans.facts import ROUTE_KEYS, get_route_arrivals, aggregate_by_route


def build_route_directory(arrivals: DataFrame) -> DataFrame:
    """Return each route's first and last date, exact counts of active days and quarters, and total arrivals."""
    # Map each day of a quarter to a bit in two 64-bit masks, to count distinct days without shuffling daily rows.
    bit_index = F.pmod(F.unix_date("date"), F.lit(128))
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    masks = (
        F.bit_or(F.when(in_mask, day_bit).otherwise(0))
        for in_mask in (bit_index < 64, bit_index >= 64)
    )
    quarterly = (
        get_route_arrivals(arrivals)
        .groupBy(*ROUTE_KEYS, "quarter")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            row_total([F.bit_count(mask) for mask in masks]).alias("days"),
            F.sum("arrivals").alias("arrivals"),
        )
    )
    return quarterly.groupBy(*ROUTE_KEYS).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days").alias("active_days"),
        F.count("*").alias("active_quarters"),
        F.sum("arrivals").alias("arrivals"),
    )


def route_quarterly_growth(arrivals: DataFrame) -> DataFrame:
    """Compute QoQ and YoY growth per route, using lags of one and four rows. Quarters without records are skipped."""
    with_qoq = growth_qoq(
        aggregate_by_route(arrivals, "quarter"), "quarter", "arrivals", ROUTE_KEYS
    )
    return growth_yoy(with_qoq, "quarter", "arrivals", ROUTE_KEYS).select(
        *ROUTE_KEYS,
        quarter_period("quarter").alias("qtr"),
        quarter_end("quarter").alias("quarter_end"),
        "arrivals",
        "qoq_pct",
        "yoy_pct",
    )


def origin_shares_by_entry_point(arrivals: DataFrame) -> DataFrame:
    """Compute each route's yearly share of its entry point total, its origin total and the overall total."""
    route_totals = aggregate_by_route(arrivals, "year")
    origin_totals = summarize_groups(
        route_totals, ["year", "country"], F.sum("arrivals").alias("country_total")
    )
    origin_totals = attach_total(
        origin_totals, "country_total", ["year"], "year_total", bounded=True
    )
    with_poe_total = attach_total(
        route_totals, "arrivals", ["year", "poe"], "poe_total", bounded=True
    )
    levels = ("poe", "country", "year")
    return join_skewed_groups(
        with_poe_total, origin_totals, ["year", "country"]
    ).select(
        "year",
        *ROUTE_KEYS,
        "arrivals",
        *(f"{level}_total" for level in levels),
        *(
            percent("arrivals", f"{level}_total").alias(f"{level}_share_pct")
            for level in levels
        ),
    )


def top_origins_per_entry_point(arrivals: DataFrame, n: int = 3) -> DataFrame:
    """Return yearly arrivals for the top ``n`` origins of each entry point, ranked by their total over all years."""
    # Repartition by entry point so that the route totals and their ranking share one shuffle.
    yearly = aggregate_by_route(arrivals, "year").repartition("poe")
    top_origins = top_n_groups(
        yearly, "country", "arrivals", n, by=["poe"], bounded=True
    )
    renames = {"group_total": "route_total", "group_rank": "origin_rank"}
    return project(top_origins, [*ROUTE_KEYS, "year", "arrivals", *renames], renames)
