"""Estimate the traffic diverted to neighbouring entry points during a closure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.geo import is_valid_coordinate
from flowlens.functions.numbers import ratio
from flowlens.operators.aggregates import group_sum
from flowlens.operators.joins import inner_enrich
from flowlens.operators.neighbours import neighbours_within
from flowlens.operators.partitioning import repartition_for_parallelism
from flowlens.plans.facts import aggregate_by_entry_point
from flowlens.plans.traffic.entry_points import entry_point_closures
from flowlens.sources.workspace import stage


def closure_diversion(
    arrivals: DataFrame,
    entry_points: DataFrame,
    radius_km: float = 50.0,
    days: int = 28,
    min_days: int = 30,
) -> DataFrame:
    """Compare arrivals before and during each closure for every neighbour with records around its start date.

    Both windows are ``days`` long. Expected arrivals assume the neighbour follows the national trend between them,
    and ``gain`` is actual minus expected arrivals. Both are null if the first window has no national arrivals.
    """
    daily = stage(aggregate_by_entry_point(arrivals, "date", with_unnamed=True))
    closures = stage(
        entry_point_closures(daily, entry_points, min_days, summed=True).select(
            "poe", "closed_from"
        )
    )
    closures = closures.withColumn("block", _date_bucket(F.col("closed_from"), days))
    start_dates = closures.select("closed_from", "block").distinct()
    national_buckets = _collect_daily_arrivals_by_bucket(
        group_sum(daily, ["date"], "arrivals"), [], days
    )
    national_totals = stage(
        start_dates.join(national_buckets, "block").select(
            "closed_from", *_sum_before_and_after_closure(days, "national")
        )
    )

    # Force a sort-merge join to prevent a broadcast: repeated names make these tables far smaller on disk than in memory.
    locations = (
        entry_points.filter(is_valid_coordinate("lat", "long"))
        .select("poe", "lat", "long")
        .hint("merge")
    )
    local_buckets = stage(
        _collect_daily_arrivals_by_bucket(
            repartition_for_parallelism(daily, ["poe"]), ["poe"], days
        ).join(locations, "poe")
    )
    # Daily arrivals are attached before the spatial join so that the pairs, the largest dataset, are never shuffled.
    candidates = neighbours_within(
        closures.join(locations, "poe"),
        local_buckets.withColumnRenamed("poe", "neighbour"),
        radius_km,
        on=["block"],
    )
    has_records = F.exists(
        F.map_keys("days"), lambda day: _is_in_offset_range(day, -days, days)
    )
    pairs = candidates.filter((F.col("poe") != F.col("neighbour")) & has_records)
    neighbour_totals = pairs.select(
        "poe",
        "closed_from",
        "neighbour",
        "distance_km",
        *_sum_before_and_after_closure(days, "arrivals"),
    )
    expected = F.col("arrivals_before") * ratio("national_during", "national_before")
    return inner_enrich(
        neighbour_totals, national_totals, "closed_from", bounded=True
    ).select(
        *neighbour_totals.columns,
        expected.alias("expected_arrivals"),
        (F.col("arrivals_during") - expected).alias("gain"),
    )


def _date_bucket(date: Column, days: int) -> Column:
    """Return the bucket index of ``date``. Buckets are ``2 * days`` wide, the length of both windows combined."""
    return F.floor(F.unix_date(date) / (2 * days))


def _collect_daily_arrivals_by_bucket(
    daily: DataFrame, by: Sequence[str], days: int
) -> DataFrame:
    """Collect a date-to-arrivals map per bucket, covering the recorded days in range of any closure starting in it."""
    buckets = F.sequence(
        _date_bucket(F.date_sub("date", days - 1), days),
        _date_bucket(F.date_add("date", days), days),
    )
    grouped = daily.withColumn("block", F.explode(buckets)).groupBy(*by, "block")
    # A map uses 12 bytes per day in the joins' sort buffers, versus 32 for an array of structs.
    return grouped.agg(
        F.map_from_entries(F.collect_list(F.struct("date", "arrivals"))).alias("days")
    )


def _is_in_offset_range(day: Column, start: int, end: int) -> Column:
    return F.datediff(day, "closed_from").between(start, end - 1)


def _sum_before_and_after_closure(days: int, name: str) -> list[Column]:
    """Sum the arrivals over the ``days`` before ``closed_from`` and over the ``days`` starting on it."""

    def sum_window(start: int, end: int) -> Column:
        window_values = F.map_values(
            F.map_filter("days", lambda day, _: _is_in_offset_range(day, start, end))
        )
        return F.aggregate(
            window_values, F.lit(0).cast("bigint"), lambda acc, arrivals: acc + arrivals
        )

    return [
        sum_window(-days, 0).alias(f"{name}_before"),
        sum_window(0, days).alias(f"{name}_during"),
    ]
