"""Segment stores by department sales mix using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import checkpoint

NUM_SEGMENTS = 4
_NUM_RESTARTS = 20


def build_department_profiles(sale_lines: DataFrame, product: DataFrame) -> DataFrame:
    """Return each store's total ``units`` and its ``profile`` of unit shares, ordered by department code."""
    department_sales = (
        sale_lines.dropna(subset="store_code")
        .groupBy("store_code", "sku_id")
        .agg(F.sum("units").alias("units"))
        .join(product.dropna(subset="department_code"), "sku_id")
        .groupBy("store_code", "department_code")
        .agg(F.sum("units").alias("units"))
    )
    sales_mix = F.map_from_entries(F.collect_list(F.struct("department_code", "units")))
    stores = (
        department_sales.groupBy("store_code")
        .agg(F.sum("units").alias("units"), sales_mix.alias("mix"))
        .filter(F.col("units") > 0)
    )
    departments = product.agg(F.sort_array(F.collect_set("department_code"))).scalar()
    profile = F.transform(
        "departments",
        lambda code: F.coalesce(F.col("mix")[code], F.lit(0)) / F.col("units"),
    )
    return stores.withColumn("departments", departments).select(
        "store_code", "units", profile.alias("profile")
    )


def segment_stores(
    sale_lines: DataFrame, product: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each store the ``segment`` of the centroid nearest its profile, with the ``distance`` to that centroid.

    No segment is empty. There are fewer than ``num_segments`` only if there are fewer distinct profiles.
    """
    profiles = checkpoint(build_department_profiles(sale_lines, product))
    centroids = F.lit(_fit_centroids(profiles, num_segments)).cast(
        "array<array<double>>"
    )
    with_distances = profiles.withColumn(
        "distances",
        F.transform(
            centroids, lambda centroid: _euclidean_distance("profile", centroid)
        ),
    )
    min_distance = F.array_min("distances")
    return with_distances.select(
        "store_code",
        "units",
        (F.array_position("distances", min_distance) - 1).alias("segment"),
        min_distance.alias("distance"),
    )


def _fit_centroids(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the cluster centroids, sorted so that segment ids do not depend on the order k-means finds them in."""
    distinct_profiles = [
        row.profile
        for row in profiles.select("profile").distinct().head(num_segments + 1)
    ]
    if len(distinct_profiles) <= num_segments:
        return sorted(distinct_profiles)
    features = profiles.select(array_to_vector("profile").alias("features"))
    for seed in range(_NUM_RESTARTS):
        model = KMeans(
            k=num_segments, seed=seed, initSteps=2 + seed, maxIter=500, tol=1e-12
        ).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"k-means left a segment empty in each of {_NUM_RESTARTS} starts"
    )


def _euclidean_distance(profile_column: str, centroid: Column) -> Column:
    squared_diffs = F.zip_with(
        profile_column, centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
