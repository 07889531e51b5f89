"""Segment students by usage pattern with k-means clustering."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tutormart.analytics.measures import message_count
from tutormart.functions.predicates import known_user
from tutormart.marts.star import Star
from tutormart.session import run_concurrently
from tutormart.storage.scratch import materialize

NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so it is run once with each of these seeds.
SEEDS = (1, 2, 3, 4)

_FEATURES = ("ln(messages)", "ln(mean_tokens)", "upload_share")
_USERS_PER_TASK = 250_000
_MIN_TASKS = 4


def build_usage_profiles(fact: DataFrame) -> DataFrame:
    """Compute the message count, mean tokens per message and upload rate for each known user."""
    return (
        fact.filter(known_user())
        .groupBy("user_sk")
        .agg(
            message_count(),
            F.expr("sum(total_tokens) / count(*) AS mean_tokens"),
            F.expr("count_if(is_user_uploaded_file) / count(*) AS upload_share"),
        )
    )


def segment_profiles(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each user a ``segment``, with segments numbered by ascending message volume."""
    profiles = materialize(profiles)
    num_users, *feature_stats = profiles.selectExpr(
        "count(*)",
        *[
            f"struct(avg({f}), if(min({f}) = max({f}), 0, stddev_pop({f})))"
            for f in _FEATURES
        ],
    ).first()
    if num_users == 0:
        return profiles.withColumn("segment", F.lit(0))

    # Round to 12 digits to mask floating-point differences caused by summation order.
    scaled = [
        f"({feature} - {mean:.12e}) / {stddev:.12e}" if stddev else "0D"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
    ]
    points = profiles.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled)})"))
    )
    # Random initialization depends on row order, so partition and sort deterministically.
    num_partitions = max(_MIN_TASKS, math.ceil(num_users / _USERS_PER_TASK))
    train = (
        points.repartition(num_partitions, "user_sk")
        .sortWithinPartitions("user_sk")
        .persist()
    )
    try:
        runs = [
            KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005) for seed in SEEDS
        ]
        models = run_concurrently(
            profiles.sparkSession, *[partial(run.fit, train) for run in runs]
        )
    finally:
        train.unpersist()

    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = F.get(segment_ids, F.col("prediction")).alias("segment")
    return best_model.transform(points).select(*profiles.columns, segment)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into four usage segments to inform plans and quotas."""
    fact = Star.open(spark, data_dir).fact(
        "user_sk", "total_tokens", "is_user_uploaded_file"
    )
    return segment_profiles(build_usage_profiles(fact))
