"""Cluster series into segments by spread and repricing frequency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    stddev_pop,
    struct,
)

from ratehouse.analytics.quotes import placed, filter_two_sided_quotes, updates
from ratehouse.functions.prices import spread
from ratehouse.operators.ordered import OrderedGroups, lag_value
from ratehouse.operators.quantiles import median, order_statistics
from ratehouse.schemas import PRICES, SERIES_KEYS, UPDATED_AT
from ratehouse.sources.scratch import materialize

_FEATURES = ("median_spread", "change_share")


def compute_series_features(quotes: DataFrame, min_updates: int = 10) -> DataFrame:
    """Compute each series' exact median spread and fraction of updates that changed the price."""
    updates_df = updates(filter_two_sided_quotes(placed(quotes)), *PRICES).withColumn(
        "spread", spread()
    )
    updates_df = materialize(updates_df.drop("compra"), "updates")
    repricing_stats = (
        OrderedGroups.of(updates_df, SERIES_KEYS, [UPDATED_AT])
        .add(venta_before=lag_value("venta"))
        .rows.groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("updates"),
            expr("avg(int(venta != venta_before)) change_share"),
        )
        .where(col("updates") >= max(min_updates, 2))
    )
    spreads = order_statistics(updates_df, SERIES_KEYS, "spread", median_spread=median)
    return spreads.join(repricing_stats, list(SERIES_KEYS)).select(
        *SERIES_KEYS, *_FEATURES
    )


def segment(
    features_df: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Assign each series a ``segment`` using k-means on standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    Segments are numbered by ascending spread to keep the labels stable across reruns.
    """
    features_df = materialize(features_df, "styles")
    moments = features_df.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    if not any(stddev for _, stddev in moments):
        return features_df.withColumn("segment", lit(0))

    standardized = [
        (col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_FEATURES, moments)
    ]
    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    kmeans = KMeans(k=num_segments, predictionCol="segment", maxIter=100, tol=1e-3)
    models = [kmeans.setSeed(seed).fit(vectors_df) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        best_model.transform(vectors_df)
        .drop("features")
        .withColumn("segment", get(ranks, "segment"))
    )
