"""Cluster request locations into compact service zones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.analytics.maps import get_geolocated_requests
from civiclake.operators.nearest import with_nearest_site
from civiclake.sources.scratch import materialize
from civiclake.sources.warehouse import Warehouse

CENTRES_TABLE = "service_zone_centres"

# Length of a degree of longitude relative to a degree of latitude, at about 41 degrees north.
LONGITUDE_SCALE = 0.75

_TOLERANCE_DEGREES = 1e-4
_MAX_ITERATIONS = 100

Point = tuple[float, float]


def assign_zones(
    requests: DataFrame, warehouse: Warehouse, num_zones: int, seed: int
) -> DataFrame:
    """Fit and publish ``num_zones`` cluster centres, and assign each request to the nearest."""
    points = materialize(
        get_geolocated_requests(requests).select(
            "request_id",
            (F.col("longitude") * LONGITUDE_SCALE).alias("x"),
            F.col("latitude").alias("y"),
        )
    )
    sites = _centres_to_sites(warehouse.spark, fit_centres(points, num_zones, seed))
    centres = warehouse.publish(
        CENTRES_TABLE,
        sites.select(
            F.col("site_id").alias("zone"),
            F.col("y").alias("centre_latitude"),
            (F.col("x") / LONGITUDE_SCALE).alias("centre_longitude"),
        ),
    )
    assignments = with_nearest_site(points, sites).select(
        "request_id", F.col("site_id").alias("zone")
    )
    return assignments.join(centres, "zone", "left").select(
        "request_id", *centres.columns
    )


def fit_centres(points: DataFrame, k: int, seed: int) -> list[Point]:
    """Return ``k`` k-means centres over ``x`` and ``y``, or all distinct points if fewer exist."""
    weighted_points = materialize(
        points.groupBy("x", "y").agg(F.count("*").alias("weight"))
    )
    sample_points = weighted_points.select("x", "y").take(k + 1)
    if len(sample_points) <= k:
        return sorted(map(tuple, sample_points))

    features = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        weighted_points
    )
    k_means = KMeans(
        k=k,
        weightCol="weight",
        tol=_TOLERANCE_DEGREES,
        maxIter=_MAX_ITERATIONS,
        seed=seed,
    )
    centres = k_means.fit(features).clusterCenters()
    if len(centres) < k:
        # The default initialisation can yield too few centres with just over k distinct points.
        centres = k_means.setInitMode("random").fit(features).clusterCenters()
    return sorted((float(x), float(y)) for x, y in centres)


def _centres_to_sites(spark: SparkSession, centres: list[Point]) -> DataFrame:
    centres_array = F.lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    indexed = spark.range(1).select(
        F.posexplode(centres_array).alias("site_id", "centre")
    )
    return indexed.select(
        "site_id", F.col("centre")[0].alias("x"), F.col("centre")[1].alias("y")
    )
