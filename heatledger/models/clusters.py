"""Cluster equipment by load and overheating frequency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
)

from heatledger.functions.grading import (
    CRITICAL,
    EMERGENCY,
    HIGH_LOAD_THRESHOLD,
    has_grade,
)
from heatledger.operators.findings import findings
from heatledger.sources.scratch import materialize
from heatledger.sources.tables import Tables

SHARE_COLUMNS = ("critical_share", "emergency_share", "loaded_share")

Point = tuple[float, ...]


def equipment_heat_clusters(
    spark: SparkSession, source: str, *, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster equipment that has findings using k-means, so that each cluster can get its own inspection routine.

    The features are the shares of each piece of equipment's findings that are critical, are emergencies and were
    taken under high load. Fewer clusters than requested are returned only if there are too few distinct points.
    """
    conditions = (
        has_grade(CRITICAL),
        has_grade(EMERGENCY),
        col("load_factor") >= HIGH_LOAD_THRESHOLD,
    )
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(SHARE_COLUMNS, conditions)
    ]
    points = materialize(
        findings(Tables(spark, source)).groupBy("equipment_id").agg(*shares)
    )
    if points.isEmpty():
        return points.withColumn("cluster_no", lit(1))
    vectors = points.select(array_to_vector(array(*SHARE_COLUMNS)).alias("features"))
    model = KMeans(k=clusters, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
    centroids = _reseed_empty_clusters(
        points,
        [tuple(map(float, centroid)) for centroid in model.clusterCenters()],
        clusters,
    )
    return points.withColumn(
        "cluster_no", _nearest_centroid(centroids)["centre_no"] + 1
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its index, ``centre_no``."""
    candidates = []
    for index, centroid in enumerate(centroids):
        distance = sum(
            F.pow(col(name) - value, 2) for name, value in zip(SHARE_COLUMNS, centroid)
        )
        candidates.append(
            struct(distance.alias("distance"), lit(index).alias("centre_no"))
        )
    return array_min(array(*candidates))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], n_clusters: int
) -> list[Point]:
    """Drop any clusters that k-means left empty and reseed them at the points farthest from their nearest centroid."""
    while True:
        centroids = sorted(centroids)
        assignments = points.withColumn("nearest", _nearest_centroid(centroids))
        farthest_expr = F.max(struct("nearest.distance", *SHARE_COLUMNS))
        used_indices, farthest = assignments.agg(
            collect_set("nearest.centre_no"), farthest_expr
        ).first()
        centroids = [centroids[index] for index in sorted(used_indices)]
        if len(centroids) == n_clusters or farthest.distance < 1e-24:
            return centroids
        centroids.append(tuple(farthest[1:]))
