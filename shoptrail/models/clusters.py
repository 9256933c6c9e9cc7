"""Customer segmentation using k-means clustering instead of fixed thresholds."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from shoptrail.session import run_together
from shoptrail.sources.storage import materialize


def cluster_customers(profiles: DataFrame, k: int = 4, num_runs: int = 4) -> DataFrame:
    """Add a ``cluster_id`` to buyer profiles using k-means on standardized recency, frequency and spend.

    Frequency and spend are log-transformed so that outliers do not dominate the clusters. k-means can converge to
    a poor local optimum, so it is fitted with ``num_runs`` seeds and the model with the lowest training cost is used.
    """
    profiles = materialize(profiles)
    features = [
        col("recency_days").cast("double"),
        log1p("total_purchases"),
        log1p(greatest("total_spent", lit(0))),
    ]
    scaled_features = _standardize_features(profiles, features)
    if not scaled_features:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_id")
        for seed in range(num_runs)
    ]
    models = run_together(
        profiles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    stats = df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(features, stats, strict=True)
        if has_variance
    ]
