"""Spatial distance joins that use a grid index to avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.geo import EARTH_RADIUS_KM, chord_km, to_cartesian
from flowlens.functions.numbers import row_total
from flowlens.operators.joins import salted_join

_AXES = ("x", "y", "z")
_CELL = [f"_cell_{axis}" for axis in _AXES]


def neighbours_within(
    centres: DataFrame, points: DataFrame, radius_km: float, on: Sequence[str] = ()
) -> DataFrame:
    """Join ``centres`` to all ``points`` within ``radius_km`` and add the great-circle ``distance_km``.

    Both inputs need valid ``lat`` and ``long`` columns, which are dropped from the result. Grid cells are cubes
    twice as wide as the search radius, so each centre probes eight cells. Dense cells are salted.

    ``on`` lists additional equi-join keys present in both inputs.
    """
    cell_width = 2 * chord_km(radius_km) * (1 + 1e-9)

    def convert_to_cartesian(df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(name, F.struct(*to_cartesian("lat", "long"))).drop(
            "lat", "long"
        )

    centre_cells = convert_to_cartesian(centres, "_centre")
    point_cells = convert_to_cartesian(points, "_other")
    columns = [*centre_cells.columns[:-1], *point_cells.drop(*on).columns[:-1]]
    for axis, cell_column in zip(_AXES, _CELL):
        min_cell = F.floor(F.col("_centre")[axis] / cell_width - 0.5)
        centre_cells = centre_cells.withColumn(
            cell_column, F.explode(F.array(min_cell, min_cell + 1))
        )
        point_cells = point_cells.withColumn(
            cell_column, F.floor(F.col("_other")[axis] / cell_width)
        )
    chord = F.sqrt(
        row_total(
            [(F.col("_centre")[axis] - F.col("_other")[axis]) ** 2 for axis in _AXES]
        )
    )
    distance = (
        2 * EARTH_RADIUS_KM * F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
    # Prevent a broadcast join: Spark's size estimate does not account for the exploded centre rows.
    candidates = salted_join(
        point_cells, centre_cells.hint("merge"), [*_CELL, *on], "inner"
    )
    return candidates.select(*columns, distance.alias("distance_km")).filter(
        F.col("distance_km") <= radius_km
    )
