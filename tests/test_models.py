"""Tests for model accuracy on held-out data and for target leakage."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, when

from forecourt.models import adjusted_prices, fair_price, next_day, next_week, segments
from forecourt.operators import prices
from forecourt.plans import predictions
from forecourt.schemas import PRICE_TYPE
from forecourt.sources.tables import Tables
from tests.support.compare import assert_same_rows, rows, query_rows
from tests.support.rows import (
    DAY,
    WEEK,
    make_country_product,
    day,
    make_snapshot,
    make_station_product,
)

LAST_TWO_WEEKS_SQL = """
    SELECT now.product_id, now.collected_at, earlier.price_eur, now.price_eur
    FROM station_prices now JOIN station_prices earlier USING (product_id)
    WHERE earlier.collected_at + 1 = now.collected_at
      AND now.collected_at > (SELECT max(collected_at) - 14 FROM station_prices)
"""


@pytest.fixture(scope="module")
def tables(spark, sample):
    return Tables(spark, sample)


def raise_prices_where(prices_df, condition):
    """Increase prices by a product-dependent amount in rows matching the condition."""
    price = col("price_eur")
    raised_price = (price + (pmod("product_id", lit(7)) + 1) / 100).cast(PRICE_TYPE)
    return prices_df.withColumn(
        "price_eur", when(condition, raised_price).otherwise(price)
    )


def compute_error_ratio(backtest) -> float:
    ((model_error, baseline_error),) = rows(
        backtest.scores(), "model_error", "baseline_error"
    )
    return model_error / baseline_error


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (next_day.forecast_prices, "forecast"),
        (next_day.predict_repricing, "probability"),
    ],
)
def test_next_day_models_beat_baseline_without_leakage(
    tables, sample, model, prediction
):
    history = prices.get_station_prices(tables)
    latest_day = prices.get_latest_station_day(tables)
    backtest = model(history, latest_day)
    key_cols = ["product_id", "price_date"]
    expected_keys = [row[:2] for row in query_rows(sample, LAST_TWO_WEEKS_SQL)]
    assert_same_rows(rows(backtest.predictions, *key_cols), expected_keys)
    assert compute_error_ratio(backtest) < 0.95

    (first_day,) = min(rows(backtest.predictions, "price_date"))
    perturbed_backtest = model(
        raise_prices_where(history, col("collected_at") >= first_day), latest_day
    )
    assert_same_rows(
        *(
            rows(
                result.predictions.filter(col("price_date") == first_day),
                *key_cols,
                prediction
            )
            for result in (backtest, perturbed_backtest)
        )
    )


def test_reported_forecast_error_is_capped_mean_squared_error(spark, awkward):
    tables = Tables(spark, awkward)
    latest_day = prices.get_latest_station_day(tables)
    backtest = next_day.forecast_prices(prices.get_station_prices(tables), latest_day)
    forecasts = rows(backtest.predictions)
    assert_same_rows(
        [row[:4] for row in forecasts], query_rows(awkward, LAST_TWO_WEEKS_SQL)
    )
    errors = [
        min(abs(float(actual) - forecast), 0.05) ** 2
        for *_, actual, forecast in forecasts
    ]
    assert rows(backtest.scores(), "model_error") == [(pytest.approx(np.mean(errors)),)]


def test_country_forecast_beats_naive_baseline_without_leakage(tables, sample):
    history = prices.get_bulletin_prices(tables)
    backtest = next_week.forecast_country_prices(history)
    last_year_sql = """
        SELECT country, category, week,
               lag(price_eur) OVER (PARTITION BY product_id ORDER BY week) AS previous, price_eur
        FROM bulletin_prices WHERE price_eur > 0
        QUALIFY previous IS NOT NULL AND week > max(week) OVER () - 364
    """
    assert_same_rows(
        rows(backtest.predictions.drop("forecast")), query_rows(sample, last_year_sql)
    )
    assert compute_error_ratio(backtest) < 0.9

    (first_week,) = min(rows(backtest.predictions, "week"))
    perturbed_backtest = next_week.forecast_country_prices(
        raise_prices_where(history, col("week") >= first_week)
    )
    assert_same_rows(
        *(
            rows(
                result.predictions.filter(col("week") == first_week).drop(
                    "actual_price"
                )
            )
            for result in (backtest, perturbed_backtest)
        )
    )


def test_fair_price_model_beats_mean_baseline_without_leakage(tables):
    latest_prices = prices.get_latest_station_prices(tables)
    backtest = fair_price.predict_fair_prices(latest_prices)
    assert compute_error_ratio(backtest) < 0.85

    (station_id,) = min(rows(latest_prices, "station_id"))
    is_target_station = col("station_id") == station_id
    target_products = latest_prices.filter(is_target_station).select("product_id")
    perturbed_backtest = fair_price.predict_fair_prices(
        raise_prices_where(latest_prices, is_target_station)
    )
    assert_same_rows(
        *(
            rows(
                result.predictions.join(target_products, "product_id"),
                "product_id",
                "fair_price",
            )
            for result in (backtest, perturbed_backtest)
        )
    )


def test_segments_are_compact_clusters_in_feature_space(spark, sample):
    result = rows(predictions.pricing_segments(spark, sample))
    features_sql = """
        SELECT product_id, avg((step > 0)::INT), coalesce(avg(nullif(step, 0)), 0), avg(price_eur)
        FROM (
            SELECT *, abs(price_eur - lag(price_eur) OVER history) AS step
            FROM station_prices WHERE category = 'diesel' AND price_eur > 0
            WINDOW history AS (PARTITION BY product_id ORDER BY collected_at)
        )
        GROUP BY product_id HAVING count(*) >= 10
    """
    assert_same_rows([row[:4] for row in result], query_rows(sample, features_sql))

    features, labels = np.array([row[1:4] for row in result]), np.array(
        [row[4] for row in result]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.65 * (features**2).sum()


def reference_adjusted_prices(data_dir) -> list[tuple]:
    """Compute expected prices by solving the ridge regression as one dense system per fuel."""
    valid_prices_sql = """
        SELECT category, list(brand), list(province), list(price_eur::DOUBLE) FROM newest_prices
        WHERE price_eur > 0 AND brand IS NOT NULL AND province IS NOT NULL GROUP BY category
    """
    expected = []
    for category, brands, provinces, values in query_rows(data_dir, valid_prices_sql):
        group_masks = {("brand", name): np.array(brands) == name for name in brands}
        group_masks |= {
            ("province", name): np.array(provinces) == name for name in provinces
        }
        design, mean = np.array(list(group_masks.values()), dtype=float), np.mean(
            values
        )
        effects = np.linalg.solve(
            design @ design.T + np.eye(len(group_masks)), design @ (values - mean)
        )
        expected += [
            (category, *group, int(mask.sum()), float(mean + effect))
            for (group, mask), effect in zip(group_masks.items(), effects)
        ]
    return expected


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_adjusted_prices_minimise_ridge_loss(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    latest_prices = prices.get_latest_station_prices(Tables(spark, data_dir))
    result = adjusted_prices.compute_adjusted_prices(latest_prices)
    assert_same_rows(rows(result), reference_adjusted_prices(data_dir))


@pytest.mark.parametrize(
    "plan",
    [
        predictions.next_day_price_forecast,
        predictions.repricing_probability,
        predictions.country_price_forecast,
        predictions.fair_price_model,
    ],
)
def test_predictions_are_finite_without_training_data(spark, tables_of, plan):
    dates = {1: (day(-1), DAY), 2: (WEEK - timedelta(days=7), WEEK)}
    tables = tables_of(
        products=[
            make_station_product(1, "1", brand=None, province=None),
            make_country_product(2, "ES"),
        ],
        price_snapshots=[
            make_snapshot(product_id, price_date, "1.5")
            for product_id in dates
            for price_date in dates[product_id]
        ],
    )
    ((*_, prediction),) = rows(plan(spark, str(tables.folder)))
    assert math.isfinite(prediction)


def test_identical_features_produce_single_segment(spark):
    features = spark.range(5).withColumns(
        dict.fromkeys(segments.FEATURE_COLUMNS, lit(0.1))
    )
    assert set(rows(segments.assign_segments(features), "segment")) == {(0,)}
