"""Profile and cluster entry points by their mix of origin countries."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numbers import ratio, row_total
from flowlens.operators.aggregates import group_sum
from flowlens.operators.cleaning import derive, drop_invalid, filter_positive
from flowlens.operators.ordering import first_rows, order_by_list
from flowlens.plans.facts import aggregate_by_route
from flowlens.plans.reporting import report_iterations
from flowlens.sources.workspace import checkpoint


def build_origin_profiles(
    routes: DataFrame, weight_col: str, num_origins: int, *extra_aggs: Column
) -> DataFrame:
    """Return one row per entry point with its origin ``profile`` and any ``extra_aggs``.

    The profile holds ``num_origins + 1`` shares of ``weight_col``: one for each of the top origins across all
    ``routes``, then one for the rest. ``routes`` is read twice.
    """
    totals = group_sum(drop_invalid(routes, ["country"]), ["country"], weight_col)
    top_origins = [
        row.country
        for row in first_rows(
            totals, [F.desc(weight_col), "country"], num_origins
        ).collect()
    ]
    shares = (
        ratio(
            F.sum(F.when(F.col("place") == rank, F.col(weight_col)).otherwise(0)),
            F.sum(weight_col),
        )
        for rank in range(1, num_origins + 2)
    )
    ranked = order_by_list(routes, "country", top_origins, "place")
    return ranked.groupBy("poe").agg(F.array(*shares).alias("profile"), *extra_aggs)


def cluster_entry_points(
    arrivals: DataFrame,
    entry_points: DataFrame,
    num_clusters: int = 5,
    num_origins: int = 10,
    seed: int = 0,
    max_iterations: int = 50,
) -> DataFrame:
    """Assign each registered entry point a k-means ``segment`` and its ``distance`` from the cluster centroid.

    Profiles are shares of arrivals, computed over routes with a positive total across all years.
    """
    routes = checkpoint(
        filter_positive(aggregate_by_route(arrivals), "arrivals").join(
            entry_points.select("poe"), "poe"
        )
    )
    profiles = build_origin_profiles(
        routes, "arrivals", num_origins, F.sum("arrivals").alias("arrivals")
    )
    # Initial centroids are sampled by row position, so sort the rows to keep reruns deterministic.
    profiles = checkpoint(profiles.sortWithinPartitions("poe")).withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return derive(
            profiles.select("poe", "arrivals"), segment=F.lit(0), distance=F.lit(0.0)
        )

    # The default solver fails if there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_clusters,
        maxIter=max_iterations,
        seed=seed,
        solver="row",
        predictionCol="segment",
    ).fit(profiles)
    report_iterations("k-means", model.summary.numIter, max_iterations)
    clustered = model.transform(profiles)
    shares = [F.col("profile")[index] for index in range(num_origins + 1)]
    centroids = clustered.groupBy("segment").agg(
        F.array(*map(F.avg, shares)).alias("mean")
    )
    squared_diffs = [
        F.pow(share - F.col("mean")[index], 2) for index, share in enumerate(shares)
    ]
    # Safe to broadcast: there is only one centroid per cluster.
    with_centroids = clustered.join(F.broadcast(centroids), "segment")
    return with_centroids.select(
        "poe", "arrivals", "segment", F.sqrt(row_total(squared_diffs)).alias("distance")
    )
