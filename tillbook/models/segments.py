"""Clustering stores by their mix of expense types."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    lit,
    struct,
    transform,
    zip_with,
)

from tillbook.functions.money import to_money
from tillbook.operators.outcome import filter_counted_items
from tillbook.schemas import BILLS_ITEMS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_table

Centroid = list[float]

# Round shares to this many decimals so identical profiles match despite floating-point error.
_SHARE_DECIMALS = 12


def build_store_profiles(items: DataFrame, max_types: int = 10_000) -> DataFrame:
    """Return each store's positive ``spend`` and its ``profile`` of spend shares by expense type.

    Scans the items once and collects only the type names to the driver. Raises ``ValueError`` if
    there are more than ``max_types`` types.
    """
    grouped = (
        filter_counted_items(items).filter("total > 0").groupBy("store_id", "type")
    )
    totals = materialize(grouped.agg(F.sum("total").alias("total")))
    types = [
        row.type
        for row in totals.select("type").distinct().sort("type").take(max_types + 1)
    ]
    if len(types) > max_types:
        raise ValueError(f"the items have more than {max_types} expense types")
    pivoted = totals.groupBy("store_id").pivot("type", types).sum("total")
    type_cols = [f"type_{index}" for index in range(len(pivoted.columns) - 1)]
    spend = sum((col(name) for name in type_cols), start=lit(0.0))
    profile = array(
        *[F.round(col(name) / spend, _SHARE_DECIMALS) for name in type_cols]
    )
    return (
        pivoted.toDF("store_id", *type_cols)
        .fillna(0.0)
        .select(
            "store_id", to_money(spend).alias("spend"), profile.cast("array<double>")
        )
        .toDF("store_id", "spend", "profile")
    )


def segment_stores(
    items: DataFrame, num_segments: int = 5, num_restarts: int = 8
) -> DataFrame:
    """Assign each store to a segment, using the lowest-cost of ``num_restarts`` k-means runs."""
    stores = materialize(build_store_profiles(items))
    if stores.isEmpty():
        return stores.select("store_id", "spend", lit(0).alias("segment"))

    def fit(seed: int) -> KMeansModel:
        features = stores.select(array_to_vector(col("profile")).alias("features"))
        return KMeans(k=num_segments, seed=seed).fit(features)

    with ThreadPoolExecutor(num_restarts) as pool:
        models = pool.map(
            inheritable_thread_target(items.sparkSession)(fit), range(num_restarts)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = _reseed_empty_clusters(
        stores,
        [centroid.tolist() for centroid in best_model.clusterCenters()],
        num_segments,
    )
    return stores.select(
        "store_id",
        "spend",
        _find_nearest_centroid(centroids)["segment"].alias("segment"),
    )


def _find_nearest_centroid(centroids: list[Centroid]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) ** 2)
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return array_min(
        transform(
            lit(centroids),
            lambda centroid, segment: struct(
                squared_distance(centroid).alias("distance"), segment.alias("segment")
            ),
        )
    )


def _reseed_empty_clusters(
    stores: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Reseed each cluster that k-means left empty with the store farthest from its centroid."""
    while True:
        clusters = (
            stores.select("profile", _find_nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.segment")
            .agg(F.max(struct("nearest.distance", "profile")).alias("worst"))
            .collect()
        )
        centroids = [centroids[cluster.segment] for cluster in sorted(clusters)]
        farthest = max(cluster.worst for cluster in clusters)
        if len(centroids) == num_segments or farthest.distance == 0:
            return centroids
        centroids.append(farthest.profile)


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into five peer groups with a similar mix of expense types."""
    return segment_stores(read_table(spark, data_dir, BILLS_ITEMS))
