"""Next-day station models: the probability of a price change, and a price forecast.

Both models assume that stations reprice on a regular schedule (some daily, some on a fixed weekday)
and that each repricing catches up with the market movement since the last one. To avoid leakage,
features use only earlier days and the models are trained on data from before the test period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    last,
    lit,
    log,
    log1p,
    sort_array,
    struct,
    weekday,
    when,
)

from forecourt.models.fitting import Backtest, clip, fit_linear, fit_logistic
from forecourt.operators.series import by_date, with_previous
from forecourt.scratch import materialize

TEST_DAYS = 14
ERROR_CAP = 0.05
# Larger changes are treated as data entry errors or their corrections.
MAX_PLAUSIBLE_CHANGE = 0.2
PRIOR_CHANGE_RATE = 0.3
BASELINE_WINDOW_DAYS = 21


def _compute_price_changes(prices: DataFrame) -> DataFrame:
    price_change = (col("price_eur") - col("previous_price")).cast("double")
    return with_previous(
        prices.select("product_id", "category", "collected_at", "price_eur")
    ).withColumns(
        {
            "step": price_change,
            "sound_step": when(
                F.abs(price_change) <= MAX_PLAUSIBLE_CHANGE, price_change
            ).otherwise(0.0),
            "changed": when(
                datediff("collected_at", "previous_date") == 1, price_change != 0
            ),
        }
    )


def _build_market_features(price_changes: DataFrame) -> DataFrame:
    """Compute the market level (cumulative mean change) and recent changes per fuel and day."""
    fuel_window = by_date("category")
    return (
        price_changes.groupBy("category", "collected_at")
        .agg(
            avg("sound_step").alias("market_step"),
            avg(when(col("sound_step") != 0, col("sound_step"))).alias("movers_step"),
        )
        .withColumn("market_level", F.sum("market_step").over(fuel_window))
        .withColumn("market_step_before", F.lag("market_step").over(fuel_window))
    )


def _rate(window: WindowSpec, prior: Column) -> Column:
    """Return the fraction of earlier days with a price change, smoothed towards ``prior``."""
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return (count_if("changed").over(preceding) + prior) / (
        count("changed").over(preceding) + 1
    )


def _build_examples(prices: DataFrame) -> DataFrame:
    """Build one example per price with a previous-day price, using features as of that day."""
    price_changes = _compute_price_changes(prices)
    product_window = by_date()
    cumulative_window = product_window.rowsBetween(Window.unboundedPreceding, 0)
    is_repriced = col("step").isNull() | (col("step") != 0)

    def value_at_last_repricing(name: str) -> Column:
        return last(when(is_repriced, col(name)), ignorenulls=True).over(
            cumulative_window
        )

    recent_prices = [
        coalesce(F.lag("price_eur", lag).over(product_window), "price_eur")
        for lag in range(3)
    ]
    baseline_margin = avg("margin").over(
        product_window.rowsBetween(-BASELINE_WINDOW_DAYS, 0)
    )
    end_of_day_features = struct(
        (baseline_margin - col("margin")).alias("shortfall"),
        (col("market_level") - value_at_last_repricing("market_level")).alias(
            "market_drift"
        ),
        datediff("collected_at", value_at_last_repricing("collected_at")).alias(
            "days_held"
        ),
        sort_array(array(*recent_prices))[1].alias("median_price"),
        col("sound_step").alias("last_step"),
        "market_step",
        "market_step_before",
        "movers_step",
    )
    weekday_window = Window.partitionBy("product_id", weekday("collected_at")).orderBy(
        "collected_at"
    )
    return (
        price_changes.join(
            broadcast(_build_market_features(price_changes)),
            ["category", "collected_at"],
        )
        .withColumn(
            "margin", F.sum("sound_step").over(cumulative_window) - col("market_level")
        )
        .withColumn("evening", end_of_day_features)
        .withColumns(
            {
                "known": F.lag("evening").over(product_window),
                "rate": _rate(product_window, lit(PRIOR_CHANGE_RATE)),
            }
        )
        .filter(col("changed").isNotNull())
        .select(
            "product_id",
            col("collected_at").alias("price_date"),
            "previous_price",
            col("price_eur").alias("actual_price"),
            "changed",
            "sound_step",
            "rate",
            _rate(weekday_window, col("rate")).alias("weekday_rate"),
            "known.*",
        )
    )


def _train_test_split(
    prices: DataFrame, newest_day: date | None
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(_build_examples(prices))
    is_test = col("price_date") > date_sub(lit(newest_day), TEST_DAYS)
    return examples.filter(~is_test), examples.filter(is_test)


def _is_price_outlier() -> Column:
    return F.abs(col("previous_price") - col("median_price")) > MAX_PLAUSIBLE_CHANGE


def forecast_prices(prices: DataFrame, newest_day: date | None) -> Backtest:
    """Backtest one-day-ahead forecasts over the last two weeks against a no-change baseline."""
    train, test = _train_test_split(prices, newest_day)
    market_features = [
        "shortfall",
        "market_drift",
        "market_step",
        "market_step_before",
        "movers_step",
    ]
    rate_factors = [lit(1.0), col("rate"), col("weekday_rate")]
    features = [
        col(name) * factor
        for name in [*market_features, "last_step"]
        for factor in rate_factors
    ]
    predicted_change = fit_linear(train, features, clip(col("sound_step"), ERROR_CAP))
    base_price = when(_is_price_outlier(), col("median_price")).otherwise(
        col("previous_price")
    )
    forecast = base_price.cast("double") + clip(predicted_change, ERROR_CAP)

    def loss(prediction_col: str) -> Column:
        return (
            clip((col(prediction_col) - col("actual_price")).cast("double"), ERROR_CAP)
            ** 2
        )

    predictions = test.select(
        "product_id",
        "price_date",
        "previous_price",
        "actual_price",
        forecast.alias("forecast"),
    )
    return Backtest(
        predictions, "capped squared error", loss("forecast"), loss("previous_price")
    )


def predict_repricing(prices: DataFrame, newest_day: date | None) -> Backtest:
    """Backtest daily price change probabilities over the last 14 days against the base rate."""
    train, test = _train_test_split(prices, newest_day)
    features = [
        *(log(col(name) / (1 - col(name))) for name in ("rate", "weekday_rate")),
        *(F.abs(clip(col(name), ERROR_CAP)) for name in ("shortfall", "market_drift")),
        F.abs("market_step"),
        log1p("days_held"),
        col("days_held") == 0,
        _is_price_outlier(),
    ]
    probability = fit_logistic(train, features, col("changed"))
    outcome = col("changed").cast("double")
    return Backtest(
        test.select(
            "product_id", "price_date", "changed", probability.alias("probability")
        ),
        "Brier score",
        (col("probability") - outcome) ** 2,
        (train.agg(avg(outcome)).scalar() - outcome) ** 2,
    )
