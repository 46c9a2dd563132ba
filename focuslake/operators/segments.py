"""Segment users by how they distribute their focus time across quadrants."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from focuslake.contract import QUADRANTS
from focuslake.functions.columns import sum_columns, sum_if
from focuslake.sources.scratch import materialize

SHARE_COLUMNS = tuple(f"{quadrant}_share" for quadrant in QUADRANTS)
_SEEDS = range(5)


def build_focus_features(sessions: DataFrame) -> DataFrame:
    """Compute each user's share of focus time per quadrant, omitting users with no such time."""
    total_secs = F.sum("focused_secs")
    shares = [
        F.try_divide(
            sum_if(F.col("quadrant") == quadrant, "focused_secs"), total_secs
        ).alias(name)
        for quadrant, name in zip(QUADRANTS, SHARE_COLUMNS)
    ]
    by_user = sessions.filter("quadrant is not null").groupBy("user_id")
    return (
        by_user.agg(*shares, total_secs.alias("total"))
        .filter("total > 0")
        .drop("total")
    )


def segment_users(
    features: DataFrame, num_segments: int = 4, num_partitions: int = 16
) -> tuple[DataFrame, DataFrame]:
    """Cluster users with k-means and return their assignments and each segment's centroid and size.

    Initial centroids are sampled per partition, so results are reproducible for the same
    ``num_partitions``.
    """
    features = materialize(
        features.repartition(num_partitions, "user_id").sortWithinPartitions("user_id")
    )
    assignments = _assign_clusters(features, num_segments)
    centroids = materialize(
        assignments.groupBy("segment").agg(
            F.count("*").alias("users"),
            *(F.avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS),
        )
    )
    distance = F.sqrt(
        sum_columns(F.expr(f"pow({name} - mean_{name}, 2)") for name in SHARE_COLUMNS)
    )
    # Safe to broadcast: there is only one centroid per segment.
    users = assignments.join(F.broadcast(centroids), "segment")
    return (
        users.select(*features.columns, "segment", distance.alias("distance")),
        centroids,
    )


def _assign_clusters(features: DataFrame, num_segments: int) -> DataFrame:
    k = len(features.select(*SHARE_COLUMNS).distinct().take(num_segments))
    if k < 2:
        return features.withColumn("segment", F.lit(0))
    vectors = features.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    # A poor initialization can leave a cluster empty; if so, retry with the next seed.
    for seed in _SEEDS:
        kmeans = KMeans(
            k=k, seed=seed, initSteps=3, maxIter=100, predictionCol="segment"
        )
        model = kmeans.fit(vectors)
        if all(model.summary.clusterSizes):
            return model.transform(vectors).drop("features")
    raise RuntimeError(f"k-means left one of {k} segments empty from every start")
