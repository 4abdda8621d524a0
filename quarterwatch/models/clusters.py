"""Cluster series by movement profile so that alert thresholds can be tuned per cluster."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, lit

from quarterwatch.operators import scoring
from quarterwatch.plans import gold, statistical
from quarterwatch.session import materialize

SHARES = ("increase_share", "stable_share", "large_share", "event_share")


def movement_shares(observations: DataFrame, min_quarters: int = 8) -> DataFrame:
    """Compute each series' share of quarters with an increase, a stable value, a large move or an event.

    Series with fewer than ``min_quarters`` scored quarters are excluded.
    """
    scored = statistical.score_quarters(observations).filter("baseline_ready")
    magnitude = gold.movement_magnitude()
    conditions = (
        col("movement_direction") == "INCREASE",
        magnitude == "STABLE",
        magnitude == "LARGE",
        scoring.is_event(),
    )
    shares = (
        avg(condition.cast("int")).alias(name)
        for name, condition in zip(SHARES, conditions)
    )
    per_series = scored.groupBy("series_id").agg(count("*").alias("quarters"), *shares)
    return per_series.filter(col("quarters") >= min_quarters).drop("quarters")


def cluster_series(
    shares: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Add each series' k-means ``cluster`` and its Euclidean ``distance`` from the cluster centroid."""
    features_df = VectorAssembler(
        inputCols=list(SHARES), outputCol="features"
    ).transform(materialize(shares))
    # k-means cannot be fitted to a single distinct point.
    if features_df.select(*SHARES).distinct().limit(2).count() < 2:
        assigned = features_df.withColumn("cluster", lit(0))
    else:
        assigned = (
            KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="cluster")
            .fit(features_df)
            .transform(features_df)
        )
    # One row per cluster, so this is small enough to broadcast.
    centroids = assigned.groupBy("cluster").agg(
        *(avg(name).alias(f"mean_{name}") for name in SHARES)
    )
    squared_distance_sql = " + ".join(
        f"power({name} - mean_{name}, 2)" for name in SHARES
    )
    return assigned.join(broadcast(centroids), "cluster").selectExpr(
        *shares.columns, "cluster", f"sqrt({squared_distance_sql}) AS distance"
    )
