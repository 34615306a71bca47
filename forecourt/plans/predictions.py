"""Plans that fit models on the stored price history and log their evaluation metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import adjusted_prices, fair_price, next_day, next_week, segments
from forecourt.models.fitting import Backtest
from forecourt.operators.prices import (
    get_bulletin_prices,
    get_latest_station_day,
    get_latest_station_prices,
    get_station_histories,
    get_station_prices,
)
from forecourt.sources.tables import Tables

log = logging.getLogger(__name__)


def _report_backtest(name: str, backtest: Backtest) -> DataFrame:
    log.info("%s: %s", name, backtest.scores().first().asDict())
    return backtest.predictions


def next_day_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest one-day-ahead station price forecasts over the last two weeks."""
    tables = Tables(spark, folder)
    backtest = next_day.forecast_prices(
        get_station_histories(tables), get_latest_station_day(tables)
    )
    return _report_backtest("next-day price forecast", backtest)


def repricing_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each station's probability of a price change on each of the last 14 days."""
    tables = Tables(spark, folder)
    backtest = next_day.predict_repricing(
        get_station_histories(tables), get_latest_station_day(tables)
    )
    return _report_backtest("repricing probability", backtest)


def country_price_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest one-week-ahead bulletin price forecasts per country over the last year."""
    backtest = next_week.forecast_country_prices(
        get_bulletin_prices(Tables(spark, folder))
    )
    return _report_backtest("country price forecast", backtest)


def fair_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each latest price with a prediction from other stations of its brand and location."""
    backtest = fair_price.predict_fair_prices(
        get_latest_station_prices(Tables(spark, folder))
    )
    return _report_backtest("fair price", backtest)


def pricing_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster diesel stations into four segments by repricing frequency, size and price level."""
    features_df = segments.build_pricing_features(
        get_station_prices(Tables(spark, folder))
    )
    segmented_df = segments.assign_segments(features_df)
    for centroid in sorted(segments.compute_segment_centroids(segmented_df).collect()):
        log.info("pricing segment: %s", centroid.asDict())
    return segmented_df


def brand_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate brand price levels controlling for province, and vice versa."""
    return adjusted_prices.compute_adjusted_prices(
        get_latest_station_prices(Tables(spark, folder))
    )
