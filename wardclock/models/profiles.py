"""Cluster hospitals by their reported measures, as an alternative to the declared peer groups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, stddev_pop

from wardclock.schema import HOURS_MEASURES
from wardclock.sources.scratch import materialize_with_metrics

FEATURES = (*HOURS_MEASURES, "volume_physician_assess")

# A standard deviation this small relative to the mean is floating-point noise from averaging equal values.
_EPSILON = 1e-12


def cluster_hospitals(
    mart: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Return each hospital's k-means `cluster` by mean hours and volume, and its squared distance to the centroid.

    Features are standardised first, and constant features are ignored. Hospitals with a missing feature are dropped.
    """
    feature_means = (
        mart.groupBy("hospital_key")
        .agg(*(avg(name).alias(name) for name in FEATURES))
        .dropna()
    )
    moments = {name: array(avg(name), stddev_pop(name)) for name in FEATURES}
    profiles, metrics = materialize_with_metrics(feature_means, **moments)
    scaling_stats = {
        name: (mean, std)
        for name, (mean, std) in metrics.items()
        if std and std > _EPSILON * abs(mean)
    }
    if not scaling_stats:
        return profiles.selectExpr("hospital_key", "0 AS cluster", "0D AS sq_distance")

    scaled = profiles.withColumns(
        {name: (col(name) - mean) / std for name, (mean, std) in scaling_stats.items()}
    )
    feature_cols = sorted(scaling_stats)
    scaled = scaled.withColumn("features", array_to_vector(array(*feature_cols)))
    clustered = (
        KMeans(k=num_clusters, seed=seed, maxIter=40, tol=0.01, predictionCol="cluster")
        .fit(scaled)
        .transform(scaled)
    )

    centroids = clustered.groupBy("cluster").agg(
        *(avg(name).alias(f"centre_{name}") for name in feature_cols)
    )
    sq_distance = sum(
        (col(name) - col(f"centre_{name}")) ** 2 for name in feature_cols
    ).alias("sq_distance")
    return clustered.join(broadcast(centroids), "cluster").select(
        "hospital_key", "cluster", sq_distance
    )
