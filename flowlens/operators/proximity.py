"""Single-linkage spatial clustering that uses a grid index to avoid comparing all pairs.

Space is divided into cubic cells small enough that any two points in a cell are within the radius. Each cell
is therefore a single graph node regardless of its density, and neighbouring cells share an edge if they hold
at least one pair of points within the radius. Bounding boxes and one representative pair resolve most cell
pairs. The rest are compared point by point if sparse, or otherwise subdivided and checked again.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.geo import chord_km, to_cartesian
from flowlens.functions.numbers import row_total
from flowlens.operators.components import connected_components
from flowlens.operators.joins import join_dimension, left_enrich
from flowlens.sources.workspace import stage

_AXES = ("x", "y", "z")
# The radius in cell widths: the cell diagonal plus a rounding tolerance. It spans at most two cells.
_RADIUS_IN_CELL_UNITS = math.sqrt(3) * (1 + 1e-9)
_MAX_CELL_OFFSET = 2
_CELLS_PER_BLOCK = 2 * _MAX_CELL_OFFSET
_SPLITS_PER_AXIS = 4


def proximity_clusters(
    points: DataFrame, radius_km: float, max_comparisons: int = 1024
) -> DataFrame:
    """Add an opaque ``cluster`` key to ``points``, which must have valid ``lat`` and ``long`` columns.

    Two points share a cluster if a path connects them with great-circle hops of at most ``radius_km``.
    ``max_comparisons`` only controls when a pair of boxes is subdivided; the result is exact for any value.
    """
    cell_km = chord_km(radius_km) / _RADIUS_IN_CELL_UNITS
    site = F.struct(
        *(
            (km / cell_km).alias(axis)
            for axis, km in zip(_AXES, to_cartesian("lat", "long"))
        )
    )
    grid_points = stage(points.withColumn("site", site))
    edges = _find_connected_cells(
        grid_points.select("site").distinct(), max_comparisons
    )
    labelled = left_enrich(
        grid_points.withColumn("node", _box_id(0)),
        stage(connected_components(edges)),
        "node",
    )
    return labelled.select(
        *points.columns, F.coalesce("component", "node").alias("cluster")
    )


def _find_connected_cells(sites: DataFrame, max_comparisons: int) -> DataFrame:
    """Return the cell pairs (``a``, ``b``) that have at least one pair of sites within the radius."""
    representatives_match = _sites_within_radius("left.site", "right.site")
    is_sparse = (
        F.col("left.sites").cast("double") * F.col("right.sites") <= max_comparisons
    )
    edges = []
    pairs = _pair_neighbouring_cells(_summarize_boxes(sites, 0))
    while True:
        level = len(edges)
        pairs = stage(pairs.filter(_boxes_within_radius("left", "right")))
        sparse_edges = _compare_sites(
            pairs.filter(~representatives_match & is_sparse), sites, level
        )
        edges.append(
            pairs.filter(representatives_match).select("a", "b").union(sparse_edges)
        )
        dense_pairs = pairs.filter(~representatives_match & ~is_sparse)
        if dense_pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        pairs = _expand_box_pairs(
            dense_pairs.join(edges[-1], ["a", "b"], "left_anti"),
            _summarize_boxes(sites, level + 1),
        )


def _box_id(level: int) -> Column:
    """Return the ID of the box containing a site after its cell has been subdivided ``level`` times."""
    scale = float(_SPLITS_PER_AXIS**level)
    return F.struct(
        *(F.floor(F.col(f"site.{axis}") * scale).alias(axis) for axis in _AXES)
    )


def _summarize_boxes(sites: DataFrame, level: int) -> DataFrame:
    """Return each non-empty ``box`` (ID, site count, representative site and bounds) with its ``parent``."""
    box = F.struct(
        "id",
        F.count("*").alias("sites"),
        F.min("site").alias("site"),
        F.struct(*(F.min(f"site.{axis}").alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(f"site.{axis}").alias(axis) for axis in _AXES)).alias("high"),
    )
    keyed = sites.withColumns({"parent": _box_id(level - 1), "id": _box_id(level)})
    return keyed.groupBy("parent", "id").agg(box.alias("box")).drop("id")


def _pair_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Build candidate pairs covering cells at most two apart on every axis, by joining on blocks of up to 64 cells."""

    def get_block_index(axis: str, offset: int = 0) -> Column:
        return F.floor((F.col(f"box.id.{axis}") + offset) / _CELLS_PER_BLOCK)

    left_cells = cells.select(
        F.col("box").alias("left"),
        *(get_block_index(axis).alias(axis) for axis in _AXES),
    )
    right_cells = cells.select("box")
    for axis in _AXES:
        block_indices = F.array(
            get_block_index(axis, -_MAX_CELL_OFFSET),
            get_block_index(axis, _MAX_CELL_OFFSET),
        )
        right_cells = right_cells.withColumn(axis, F.explode(block_indices))
    # Prevent a broadcast join: Spark's size estimate does not account for exploding each cell into eight rows.
    joined = left_cells.join(
        right_cells.withColumnRenamed("box", "right").hint("merge"), list(_AXES)
    )
    pairs = joined.select(
        F.col("left.id").alias("a"), F.col("right.id").alias("b"), "left", "right"
    )
    return pairs.filter(F.col("a") < F.col("b"))


def _expand_box_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Expand each box pair into all pairs of its ``contents``, given as (box ID, child box or site) rows."""
    ids = pairs.select(
        "a", "b", F.col("left.id").alias("left_id"), F.col("right.id").alias("right_id")
    )
    return (
        ids.join(contents.toDF("left_id", "left"), "left_id")
        .join(contents.toDF("right_id", "right"), "right_id")
        .select("a", "b", "left", "right")
    )


def _compare_sites(pairs: DataFrame, sites: DataFrame, level: int) -> DataFrame:
    """Return edges for sparse box ``pairs`` with sites within the radius. Dense boxes are excluded from the shuffle."""
    box_ids = pairs.select(F.explode(F.array("left.id", "right.id")).alias("id"))
    contents = join_dimension(
        sites.select(_box_id(level).alias("id"), "site"), box_ids, "id", "left_semi"
    )
    return (
        _expand_box_pairs(pairs, contents)
        .filter(_sites_within_radius("left", "right"))
        .select("a", "b")
    )


def _sites_within_radius(left: str, right: str) -> Column:
    return _within_radius(
        [F.col(f"{left}.{axis}") - F.col(f"{right}.{axis}") for axis in _AXES]
    )


def _boxes_within_radius(left: str, right: str) -> Column:
    def compute_axis_gap(axis: str) -> Column:
        gap_above = F.col(f"{left}.low.{axis}") - F.col(f"{right}.high.{axis}")
        gap_below = F.col(f"{right}.low.{axis}") - F.col(f"{left}.high.{axis}")
        return F.greatest(gap_above, gap_below, F.lit(0.0))

    return _within_radius([compute_axis_gap(axis) for axis in _AXES])


def _within_radius(deltas: list[Column]) -> Column:
    return row_total([delta * delta for delta in deltas]) <= _RADIUS_IN_CELL_UNITS**2
