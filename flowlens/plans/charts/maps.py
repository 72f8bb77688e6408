"""Map aggregations of arrivals by entry point, grid cell and gateway."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.concurrency import run_concurrently
from flowlens.functions.columns import fill_missing
from flowlens.functions.geo import is_valid_coordinate
from flowlens.operators.cleaning import drop_invalid, filter_year_range
from flowlens.operators.joins import join_skewed_groups, summarize_groups
from flowlens.operators.proximity import proximity_clusters
from flowlens.plans.facts import FIRST_YEAR, LAST_YEAR, aggregate_by_entry_point
from flowlens.sources.workspace import checkpoint

GATEWAY_RADIUS_KM = 5.0


def entry_point_geo_totals(
    arrivals: DataFrame, entry_points: DataFrame, year: int = LAST_YEAR
) -> DataFrame:
    """Sum arrivals in ``year`` for each registered entry point that has coordinates."""
    return entry_point_geo_totals_all_years(arrivals, entry_points, year, year).drop(
        "year"
    )


def entry_point_geo_totals_all_years(
    arrivals: DataFrame,
    entry_points: DataFrame,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
) -> DataFrame:
    """Sum arrivals per year for each registered entry point that has coordinates."""
    totals = aggregate_by_entry_point(
        filter_year_range(arrivals, "date", first, last), "year"
    )
    geocoded_points = drop_invalid(entry_points, ["lat", "long"]).select(
        "poe", "lat", "long", "type", "state"
    )
    return totals.withColumnRenamed("arrivals", "arrivals_total").join(
        geocoded_points, "poe"
    )


def map_grid_totals(
    arrivals: DataFrame, entry_points: DataFrame, cell_sizes: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Count entry points and sum arrivals per year and grid cell. Cells are keyed by their south-west corner."""

    def snap_to_grid(coordinate_column: str) -> Column:
        whole_degrees = F.floor(coordinate_column).cast("int")
        return (whole_degrees - F.pmod(whole_degrees, "cell_size")).alias(
            f"cell_{coordinate_column}"
        )

    geocoded_points = entry_points.filter(is_valid_coordinate("lat", "long")).select(
        "poe", "lat", "long"
    )
    return (
        aggregate_by_entry_point(arrivals, "year")
        .join(geocoded_points, "poe")
        .withColumn("cell_size", F.explode(F.lit(list(cell_sizes))))
        .groupBy("year", "cell_size", snap_to_grid("lat"), snap_to_grid("long"))
        .agg(F.count("*").alias("points"), F.sum("arrivals").alias("arrivals"))
    )


def gateway_clusters(
    arrivals: DataFrame, entry_points: DataFrame, radius_km: float = GATEWAY_RADIUS_KM
) -> DataFrame:
    """Assign each geocoded entry point to a gateway: a connected component with edges of at most ``radius_km``.

    Each gateway is labelled with its lexicographically smallest member name, and includes its member count
    and total arrivals across all years.
    """
    geocoded_points = entry_points.filter(is_valid_coordinate("lat", "long")).select(
        "poe", "lat", "long"
    )
    members, totals = run_concurrently(
        arrivals.sparkSession,
        lambda: checkpoint(
            proximity_clusters(geocoded_points, radius_km).select("poe", "cluster")
        ),
        lambda: checkpoint(aggregate_by_entry_point(arrivals)),
    )
    gateways = summarize_groups(
        members.join(totals, "poe", "left"),
        ["cluster"],
        F.min("poe").alias("gateway"),
        F.count("*").alias("members"),
        fill_missing(F.sum("arrivals"), 0).alias("gateway_arrivals"),
    )
    return join_skewed_groups(members, gateways, ["cluster"]).drop("cluster")
