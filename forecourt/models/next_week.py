"""Forecast each country's next bulletin price with one model pooled across all countries.

Weekly changes are autocorrelated and move together across Europe, so the next change is regressed
on the series' own lagged changes and on the cross-country mean change for the same weeks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_sub, datediff, lit, when

from forecourt.models.fitting import Backtest, clip, fit_linear
from forecourt.scratch import materialize

TEST_DAYS = 364
LAGS = (1, 2)
MAX_WEEKLY_CHANGE = 0.06
# Changes across longer gaps are ignored because they say little about momentum.
MAX_WEEK_GAP_DAYS = 14


def forecast_country_prices(bulletin_prices: DataFrame) -> Backtest:
    """Backtest one-week-ahead forecasts over the last 52 weeks against a no-change baseline."""
    product_window = Window.partitionBy("product_id").orderBy("week")
    is_within_max_gap = (
        datediff("week", F.lag("week").over(product_window)) <= MAX_WEEK_GAP_DAYS
    )
    price_change = clip(
        (col("actual_price") - col("previous_price")).cast("double"), MAX_WEEKLY_CHANGE
    )
    lag_features = {
        f"{name}_{lag}": F.lag(name, lag).over(product_window)
        for name in ("step", "common_step")
        for lag in LAGS
    }
    examples = materialize(
        bulletin_prices.filter(col("price_eur") > 0)
        .withColumnRenamed("price_eur", "actual_price")
        .select("product_id", "country", "category", "week", "actual_price")
        .withColumn("previous_price", F.lag("actual_price").over(product_window))
        .withColumn("step", when(is_within_max_gap, price_change))
        .withColumn(
            "common_step", avg("step").over(Window.partitionBy("category", "week"))
        )
        .withColumns(lag_features)
    )
    last_training_day = examples.agg(date_sub(F.max("week"), TEST_DAYS)).first()[0]
    is_test = col("week") > lit(last_training_day)
    train = examples.filter(~is_test & col("step").isNotNull())
    predicted_change = fit_linear(
        train, [col(name) for name in lag_features], col("step")
    )
    forecast = col("previous_price").cast("double") + clip(
        predicted_change, MAX_WEEKLY_CHANGE
    )

    def loss(prediction_col: str) -> Column:
        return F.abs(col(prediction_col) - col("actual_price"))

    predictions = examples.filter(is_test & col("previous_price").isNotNull()).select(
        "country",
        "category",
        "week",
        "previous_price",
        "actual_price",
        forecast.alias("forecast"),
    )
    return Backtest(
        predictions, "absolute error", loss("forecast"), loss("previous_price")
    )
