"""Estimate a station's expected price from its brand and location.

The fair price is the fuel's median price plus additive province, brand and town effects.
Stations are hashed into folds and predictions are made out-of-fold, so a station's own prices never
leak into its fair price. All folds are fitted together, with the fold as an extra grouping key.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    map_from_entries,
    nvl,
    pmod,
    struct,
    xxhash64,
)

from forecourt.functions.text import spelling_key
from forecourt.models.fitting import Backtest, clip
from forecourt.operators.groups import join_group_summary
from forecourt.scratch import materialize

NUM_FOLDS = 8
# Backfitting order: each effect is fitted on the residuals of the others.
FITTING_ORDER = ("province", "brand", "province", "town")
# Pseudo-counts: each effect shrinks towards 0 as if its group had this many extra zero residuals.
SHRINKAGE = {"province": 0.5, "brand": 3.0, "town": 6.0}
MAX_RESIDUAL = 0.35
# Replaces the median only when there are no other stations to train on.
FALLBACK_PRICE = 1.5


def _with_fair_price(
    df: DataFrame, medians: DataFrame, effects: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``fair_price`` column, predicted by the model for each row's ``fold``."""
    broadcast_medians = broadcast(medians)
    df = df.join(broadcast_medians, ["fold", "category"], "left")
    fair_price = coalesce("median", lit(FALLBACK_PRICE))
    for factor, effect in effects.items():
        df = df.join(effect, ["fold", factor], "left")
        fair_price += coalesce(f"{factor}_effect", lit(0.0))
    return df.withColumn("fair_price", fair_price)


def predict_fair_prices(latest_prices: DataFrame) -> Backtest:
    """Predict fair prices for one day's positive prices, with each fuel's mean as the baseline."""
    positive_prices = materialize(latest_prices.filter(col("price_eur") > 0))
    spellings = (
        positive_prices.select("brand")
        .distinct()
        .withColumn("spelling", spelling_key("brand"))
    )
    examples = materialize(
        join_group_summary(positive_prices, spellings, ["brand"]).select(
            "product_id",
            "category",
            "price_eur",
            pmod(xxhash64("station_id"), lit(NUM_FOLDS)).cast("int").alias("fold"),
            nvl("province", lit("")).alias("province"),
            nvl("spelling", lit("")).alias("brand"),
            concat_ws("/", "province", "municipality").alias("town"),
        )
    )
    other_folds = array_remove(lit(list(range(NUM_FOLDS))), col("fold"))
    train = examples.withColumn("fold", explode(other_folds))
    # Spark's exact median stores a count per distinct price rather than every value.
    median = F.median("price_eur").alias("median")
    medians = materialize(train.groupBy("fold", "category").agg(median))
    residual = col("price_eur") - col("fair_price")
    effects = {}
    for factor in FITTING_ORDER:
        effects.pop(factor, None)
        effect = F.sum(clip(residual, MAX_RESIDUAL)) / (count("*") + SHRINKAGE[factor])
        groups = _with_fair_price(train, medians, effects).groupBy("fold", factor)
        effects[factor] = materialize(groups.agg(effect.alias(f"{factor}_effect")))

    means = examples.groupBy("category").agg(avg("price_eur").alias("mean"))
    mean_by_fuel = means.agg(
        map_from_entries(collect_list(struct(*means.columns)))
    ).scalar()
    predictions = _with_fair_price(examples, medians, effects)
    return Backtest(
        predictions.select("product_id", "category", "price_eur", "fair_price"),
        "absolute error",
        F.abs(residual),
        F.abs(col("price_eur") - mean_by_fuel[col("category")]),
    )
