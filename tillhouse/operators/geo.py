"""Grid-based spatial join for finding nearby locations without a cross join."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_AXES = ("x", "y", "z")


def find_pairs_within_radius(locations_df: DataFrame, radius_km: float) -> DataFrame:
    """Return all ordered (``place``, ``neighbour``) pairs within ``radius_km``, with their ``distance_km``.

    ``locations_df`` requires a ``place`` ID, ``latitude`` and ``longitude``. Points are bucketed into grid cells as
    wide as the radius and compared only within the same or adjacent cells. Using 3D Cartesian coordinates avoids
    special cases at the poles and the antimeridian.
    """
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    unit_vector = (
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    )
    points_df = locations_df.dropna(subset=["latitude", "longitude"]).select(
        "place",
        F.struct(
            *[
                (component * EARTH_RADIUS_KM).alias(axis)
                for axis, component in zip(_AXES, unit_vector)
            ]
        ).alias("at"),
    )
    grid_cell = [F.floor(F.col("at")[axis] / radius_km) for axis in _AXES]
    cell_offsets = F.explode(
        F.lit([list(offset) for offset in product((-1, 0, 1), repeat=len(_AXES))])
    )
    adjacent_cell = F.array(
        *[index + F.col("step")[axis] for axis, index in enumerate(grid_cell)]
    )
    query_points_df = points_df.withColumn("step", cell_offsets).select(
        "place", "at", adjacent_cell.alias("cube")
    )
    indexed_points_df = points_df.select("place", "at", F.array(*grid_cell)).toDF(
        "neighbour", "neighbour_at", "cube"
    )
    chord_km = F.sqrt(
        sum((F.col("at")[axis] - F.col("neighbour_at")[axis]) ** 2 for axis in _AXES)
    )
    great_circle_km = (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )
    distances_df = query_points_df.join(indexed_points_df, "cube").select(
        "place", "neighbour", F.round(great_circle_km, 3).alias("distance_km")
    )
    return distances_df.filter(
        (F.col("place") != F.col("neighbour")) & (F.col("distance_km") <= radius_km)
    )
