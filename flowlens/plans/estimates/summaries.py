"""Approximate aggregations using fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.dates import extract_year, quarter_period
from flowlens.operators.cleaning import drop_invalid, filter_positive
from flowlens.operators.sketches import estimate_heavy_hitters
from flowlens.operators.windows import attach_total
from flowlens.plans.facts import (
    ROUTE_KEYS,
    aggregate_by_entry_point,
    get_route_arrivals,
    join_entry_points,
)
from flowlens.sources.workspace import checkpoint

# 2**15 HyperLogLog registers: about 32 KB per sketch and a standard error of 0.6%.
_REGISTER_BITS = 15
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def route_sketches(arrivals: DataFrame) -> DataFrame:
    """Return one row per quarter with its exact ``row_count`` and a HyperLogLog ``sketch`` of its routes."""
    sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), _REGISTER_BITS)
    return (
        get_route_arrivals(arrivals)
        .groupBy("quarter")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per quarter, per year and overall (``all``) by merging ``route_sketches``."""
    periods = F.array(
        quarter_period("quarter"), extract_year("quarter").cast("string"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )


def estimate_daily_load_quantiles(
    arrivals: DataFrame, entry_points: DataFrame
) -> DataFrame:
    """Return the count, maximum and approximate percentiles of daily entry point totals by year and travel mode."""
    percentiles = F.percentile_approx(
        "arrivals", list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    return (
        join_entry_points(
            aggregate_by_entry_point(arrivals, "date"), entry_points, "type"
        )
        .groupBy(extract_year("date").alias("year"), "type")
        .agg(
            F.count("*").alias("loads"),
            F.max("arrivals").alias("max_load"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ),
        )
    )


def find_heavy_hitter_routes(
    arrivals: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find routes that account for at least ``min_share`` of all positive arrival counts.

    Route totals are underestimated by at most a quarter of that threshold. There are no false negatives, but
    routes down to three quarters of the threshold may also be included.
    """
    tolerance = min_share / 4
    positive_arrivals = filter_positive(get_route_arrivals(arrivals), "arrivals")
    lower_bounds = checkpoint(
        estimate_heavy_hitters(
            positive_arrivals, ROUTE_KEYS, "arrivals", counters=round(1 / tolerance)
        )
    )
    routes = drop_invalid(
        attach_total(lower_bounds, "arrivals", name="grand_total"), ROUTE_KEYS
    )
    heavy_hitters = routes.filter(
        F.col("arrivals") >= (min_share - tolerance) * F.col("grand_total")
    )
    return heavy_hitters.withColumnRenamed("arrivals", "estimated_arrivals")
