"""Jobs that fit models to bronze quotes. Predictive jobs return results on held-out data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratehouse.models import (
    anomalies,
    forecast,
    imputation,
    pricing,
    repricing,
    segments,
)
from ratehouse.sources.lake import read_table

TRAIN_BEFORE = date(2024, 2, 15)


def house_markups(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate each exchange house's markup relative to the market."""
    return pricing.estimate_house_markups(
        read_table(spark, data_dir, "bronze_quotes"), iterations
    )


def official_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' elasticity with respect to its currency's official rate."""
    return pricing.estimate_official_pass_through(
        read_table(spark, data_dir, "bronze_quotes")
    )


def forecast_next_close(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return each series' next-close forecasts, 80% prediction intervals and actual closes."""
    return forecast.backtest(read_table(spark, data_dir, "bronze_quotes"), train_before)


def predict_price_change(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict whether an update changes the sell price, to prioritize polling."""
    return repricing.backtest(
        read_table(spark, data_dir, "bronze_quotes"), train_before
    )


def impute_buy_price(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Impute missing buy prices with model estimates instead of filling them with 0."""
    return imputation.backtest(
        read_table(spark, data_dir, "bronze_quotes"), train_before
    )


def series_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the series into four segments by spread and repricing frequency."""
    return segments.segment(
        segments.compute_series_features(read_table(spark, data_dir, "bronze_quotes"))
    )


def quote_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Score every quote for mistyped, swapped or stale prices and for clock skew."""
    return anomalies.score_quotes(
        read_table(spark, data_dir, "bronze_quotes"), threshold
    )
