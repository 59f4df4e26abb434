"""User segmentation with k-means on log-scaled views, cart adds, purchases and spend."""

import sys

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, least, lit, log1p

from tillstream.functions.numbers import is_finite, sum_if
from tillstream.schema import ADD_TO_CART, PURCHASE, VIEW
from tillstream.sources.datasets import STORED_EVENTS, load
from tillstream.sources.scratch import materialize

COUNTED_TYPES = {"views": VIEW, "cart_adds": ADD_TO_CART, "purchases": PURCHASE}
PROFILE_FEATURES = (*COUNTED_TYPES, "spend")
MAX_FIT_ATTEMPTS = 5


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Return each user's event counts by type and the sum of their finite, positive purchase prices."""
    event_type = col("event_type")
    price = col("price")
    return (
        events.where(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *(
                count_if(event_type == counted_type).alias(name)
                for name, counted_type in COUNTED_TYPES.items()
            ),
            sum_if(
                (event_type == PURCHASE) & is_finite(price) & (price > 0), price
            ).alias("spend"),
        )
    )


def _fit_kmeans(features_df: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if any cluster ends up empty.

    Unlike the default solver, the row solver handles fewer distinct points than segments.
    """
    kmeans = KMeans(
        k=segments, maxIter=100, tol=0.005, solver="row", predictionCol="segment"
    )
    for attempt in range(MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model


def segment_users(events: DataFrame, segments: int, seed: int) -> DataFrame:
    """Return each user's profile with a zero-based `segment`. Identical profiles get the same segment."""
    profiles = materialize(build_user_profiles(events))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    # Cap the features: extreme prices can sum to infinity, which k-means rejects.
    log_features = (
        log1p(least(name, lit(sys.float_info.max))) for name in PROFILE_FEATURES
    )
    features_df = profiles.withColumn("features", array_to_vector(array(*log_features)))
    return (
        _fit_kmeans(features_df, segments, seed).transform(features_df).drop("features")
    )


def user_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's activity, spend and k-means segment."""
    return segment_users(load(spark, data_dir, STORED_EVENTS), segments, seed)


USER_PROFILES_SQL = """
SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (event_type = 'purchase' AND isfinite(price) AND price > 0), 0) AS spend
FROM stored_events WHERE user_id IS NOT NULL GROUP BY user_id
"""
