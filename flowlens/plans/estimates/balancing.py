"""Balance a matrix of route flows to new marginal totals using iterative proportional fitting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.aggregates import group_sum
from flowlens.operators.cleaning import filter_year_range
from flowlens.operators.joins import inner_enrich
from flowlens.operators.reshape import pivot_sum
from flowlens.operators.windows import attach_total
from flowlens.plans.facts import ROUTE_KEYS, get_route_arrivals
from flowlens.sources.workspace import stage


def balance_route_matrix(
    arrivals: DataFrame, base_year: int, target_year: int, passes: int
) -> DataFrame:
    """Scale the routes of ``base_year`` towards the entry point and origin totals of ``target_year``.

    Each pass scales routes to the entry point totals, then to the origin totals. Origin totals therefore match
    exactly and entry point totals approximately. Only routes with a positive base and positive targets are included.

    Scaling an entry point cancels its previous scale factor, so only one factor per origin carries over between
    passes. The routes stay partitioned by entry point and are not reshuffled.
    """
    if passes < 1:
        raise ValueError("Balancing needs at least one pass")
    routes = (
        _build_routes_with_targets(arrivals, base_year, target_year)
        .sortWithinPartitions("poe")
        .persist()
    )
    try:
        weighted = routes.withColumn("factor", F.lit(1.0))
        for _ in range(passes):
            fitted = _scale_to_entry_point_targets(weighted)
            factors = stage(_compute_origin_scale_factors(fitted))
            weighted = _join_origin_metric(routes, factors, "factor")
        balanced = _join_origin_metric(fitted, factors, "step")
        return stage(
            balanced.select(
                *ROUTE_KEYS,
                "base_arrivals",
                (F.col("estimate") * F.col("step")).alias("estimate")
            )
        )
    finally:
        routes.unpersist()


def _build_routes_with_targets(
    arrivals: DataFrame, base_year: int, target_year: int
) -> DataFrame:
    records = get_route_arrivals(
        filter_year_range(arrivals, "date", *sorted((base_year, target_year)))
    )
    totals = stage(
        pivot_sum(
            records,
            ROUTE_KEYS,
            "year",
            "arrivals",
            {base_year: "base_arrivals", target_year: "target"},
        )
    )
    routes = _join_origin_metric(
        totals,
        stage(group_sum(totals, ["country"], "target", "country_target")),
        "country_target",
    )
    # Spark does not coalesce small partitions of a cached table, so reuse the partition count it chose for the totals.
    routes = routes.repartition(len(totals.inputFiles()), "poe")
    routes = attach_total(routes, "target", ["poe"], "poe_target", bounded=True)
    return routes.filter(
        F.least("base_arrivals", "country_target", "poe_target") > 0
    ).drop("target")


def _join_origin_metric(
    routes: DataFrame, origin_metrics: DataFrame, metric_col: str
) -> DataFrame:
    return inner_enrich(
        routes, origin_metrics.select("country", metric_col), "country", bounded=True
    )


def _scale_to_entry_point_targets(routes: DataFrame) -> DataFrame:
    weight = F.col("base_arrivals") * F.col("factor")
    return routes.withColumn(
        "estimate",
        F.col("poe_target") * weight / F.sum(weight).over(Window.partitionBy("poe")),
    )


def _compute_origin_scale_factors(fitted: DataFrame) -> DataFrame:
    adjustment = F.max("country_target") / F.sum("estimate")
    return fitted.groupBy("country").agg(
        adjustment.alias("step"), (F.max("factor") * adjustment).alias("factor")
    )
