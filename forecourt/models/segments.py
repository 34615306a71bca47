"""Cluster stations by repricing frequency, mean change size and mean price."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    try_divide,
    zeroifnull,
)

from forecourt.models.fitting import NO_ITERATION_LIMIT
from forecourt.operators.series import with_previous
from forecourt.scratch import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("change_rate", "mean_step", "mean_price")
MIN_STDDEV = 1e-12


def build_pricing_features(
    prices: DataFrame, fuel: str = "diesel", min_prices: int = 10
) -> DataFrame:
    """Compute features for each product of a fuel with at least ``min_prices`` positive prices."""
    abs_change = F.abs(col("price_eur") - col("previous_price"))
    n_prices = count("*")
    n_changes = count_if(abs_change > 0)
    return (
        with_previous(prices.filter((col("category") == fuel) & (col("price_eur") > 0)))
        .groupBy("product_id")
        .agg(
            n_prices.alias("n_prices"),
            try_divide(n_changes, n_prices - 1).alias("change_rate"),
            zeroifnull(try_divide(F.sum(abs_change).cast("double"), n_changes)).alias(
                "mean_step"
            ),
            (F.sum("price_eur").cast("double") / n_prices).alias("mean_price"),
        )
        .filter(col("n_prices") >= min_prices)
        .drop("n_prices")
    )


def assign_segments(
    features: DataFrame, n_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardized features."""
    features = materialize(features)
    stats = features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    scaled = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        if stddev and stddev > MIN_STDDEV
    ]
    if not scaled:
        return features.withColumn("segment", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(*scaled)))
    k_means = KMeans(k=n_segments, seed=seed, maxIter=NO_ITERATION_LIMIT, tol=0.005)
    model = k_means.setPredictionCol("segment").fit(vectors)
    log.info("k-means converged after %d iterations", model.summary.numIter)
    return model.transform(vectors).drop("features")


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and feature means, in the original units."""
    means = (avg(name).alias(name) for name in FEATURE_COLUMNS)
    return segmented.groupBy("segment").agg(count("*").alias("n_products"), *means)
