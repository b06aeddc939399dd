"""User segmentation by taste preference."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.delivery.tables import TASTES, taste_counts, with_taste_flags
from tillworks.plans.staging import stage

_SHARE_COLUMNS = [f"{taste}_share" for taste in TASTES]
# Training stops once no centroid moves by more than this (0.1 percentage points).
_CONVERGENCE_TOLERANCE = 0.001


def segment_users_by_taste(
    order_lines: DataFrame, dishes: DataFrame, n_segments: int = 4
) -> DataFrame:
    """Return each user's share of spicy, fish and meat order lines, and their k-means cluster as ``segment``.

    The shares are simple fractions that many users have in common, so the model is fitted on the distinct
    feature vectors, each weighted by its user count.
    """
    shares = [
        (F.col(taste) / F.col("lines")).alias(name)
        for taste, name in zip(TASTES, _SHARE_COLUMNS)
    ]
    user_shares = stage(
        with_taste_flags(
            order_lines.where("user_id IS NOT NULL").select("user_id", "item"), dishes
        )
        .groupBy("user_id")
        .agg(*taste_counts())
        .select("user_id", *shares)
    )
    if user_shares.isEmpty():
        return user_shares.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*_SHARE_COLUMNS))
    # Sort so that the seeded centroid initialization does not depend on input order.
    train_df = (
        user_shares.groupBy(*_SHARE_COLUMNS)
        .count()
        .sortWithinPartitions(*_SHARE_COLUMNS)
        .withColumn("features", features)
    )
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=n_segments,
        weightCol="count",
        predictionCol="segment",
        solver="row",
        maxIter=100,
        tol=_CONVERGENCE_TOLERANCE,
        seed=0,
    )
    return (
        kmeans.fit(train_df)
        .transform(user_shares.withColumn("features", features))
        .drop("features")
    )
