"""Cluster hashtags by the shape of their volume around its peak: spikes, waves and steady use."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, desc, first, lit, sqrt

from tagtide.functions.aggregates import sum_if
from tagtide.functions.clock import MINUTE, slot_start
from tagtide.operators.occurrences import count_tags_per_minute
from tagtide.sources.scratch import materialize

SHAPE_MINUTES = range(-5, 11)


def extract_peak_shapes(statuses: DataFrame, min_volume: int) -> DataFrame:
    """Return the ``shape`` of each tag with at least ``min_volume``: peak-normalized minute volumes around its peak."""
    peak = first("minute").over(
        Window.partitionBy("tag").orderBy(desc("volume"), "minute")
    )
    offset = col("minute") - col("peak")
    shape = array(
        *[
            sum_if(offset == minutes, "volume") / F.max("volume")
            for minutes in SHAPE_MINUTES
        ]
    )
    return (
        count_tags_per_minute(statuses, "received_at")
        .withColumn("peak", peak)
        .groupBy("tag", "peak")
        .agg(F.sum("volume").alias("volume"), shape.alias("shape"))
        .filter(col("volume") >= min_volume)
        .select(
            "tag", "volume", slot_start("peak", MINUTE).alias("peak_minute"), "shape"
        )
    )


def cluster_peak_shapes(
    statuses: DataFrame, n_clusters: int = 4, min_volume: int = 20, n_init: int = 3
) -> DataFrame:
    """Return each tag's k-means ``cluster`` and the ``distance`` from its shape to the cluster centroid.

    K-means can waste a cluster on a single outlier, so it runs with ``n_init`` seeds and the lowest-cost fit is used.
    """
    shapes = materialize(extract_peak_shapes(statuses, min_volume), "shapes")
    if shapes.isEmpty():
        assigned = shapes.withColumn("cluster", lit(0))
    else:
        points = shapes.withColumn("features", array_to_vector(col("shape")))
        # The default solver fails if there are fewer distinct shapes than clusters.
        k_means = KMeans(
            k=n_clusters, solver="row", maxIter=50, tol=2e-3, predictionCol="cluster"
        )
        models = [k_means.setSeed(seed).fit(points) for seed in range(n_init)]
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )
    positions = range(len(SHAPE_MINUTES))
    shape, centroid = col("shape"), col("mean")
    centroids = assigned.groupBy("cluster").agg(
        array(*[avg(shape[i]) for i in positions]).alias("mean")
    )
    distance = sqrt(sum((shape[i] - centroid[i]) ** 2 for i in positions))
    return assigned.join(broadcast(centroids), "cluster").select(
        "tag", "volume", "peak_minute", "cluster", distance.alias("distance")
    )
