"""Player roles derived by clustering player profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, lit

from pitchframe.analytics.players import PROFILE_FEATURES
from pitchframe.runtime import materialize


def assign_roles(profiles: DataFrame, num_roles: int = 4, seed: int = 0) -> DataFrame:
    """Add each player's k-means cluster as `role`, numbered from 1 in defence-to-attack order."""
    profiles = materialize(profiles)
    num_clusters = min(num_roles, profiles.select(*PROFILE_FEATURES).distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("role", lit(1))
    assembled = VectorAssembler(
        inputCols=list(PROFILE_FEATURES), outputCol="features"
    ).transform(profiles)
    clustered = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=5e-4)
        .fit(assembled)
        .transform(assembled)
    )
    cluster_depths = (
        clustered.groupBy("prediction").agg(avg("meanX").alias("depth")).collect()
    )
    ordered_clusters = [
        cluster for cluster, _ in sorted(cluster_depths, key=lambda row: row.depth)
    ]
    role = array_position(lit(ordered_clusters), col("prediction")).cast("int")
    return clustered.select(*profiles.columns, role.alias("role"))
