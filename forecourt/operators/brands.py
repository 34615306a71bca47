"""Brand pricing and market share metrics.

The data is skewed: one brand can account for a large share of all rows. Prices are therefore always
pre-aggregated per brand before joining.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from forecourt.functions.dates import month_start
from forecourt.functions.money import rounded_mean
from forecourt.functions.text import spelling_key
from forecourt.operators.groups import join_group_summary
from forecourt.operators.regions import PROVINCE_DAY_KEY, MUNICIPALITY_FUEL_KEY
from forecourt.operators.stations import get_daily_prices
from forecourt.schemas import PRICE_DIFFERENCE_TYPE
from forecourt.scratch import materialize

BASE_FUEL = "g95"
OTHER_FUELS = ("g98", "diesel")


def _count_and_total() -> tuple[Column, Column]:
    return count("*").alias("n"), F.sum("price_eur").alias("total")


def fuel_differentials(prices: DataFrame) -> DataFrame:
    """Compute each other fuel's mean premium over g95 at the same station, per brand and day."""
    station_day_key = ["station_id", "collected_at"]
    sums, counts, means = [], [], []
    for fuel in OTHER_FUELS:
        price = when(col("category") == fuel, col("price_eur"))
        sums += [count(price).alias(f"{fuel}_n"), F.sum(price).alias(f"{fuel}_total")]
        n_pairs = F.sum(f"{fuel}_n")
        total_premium = F.sum(
            col(f"{fuel}_total") - col(f"{fuel}_n") * col("price_eur")
        )
        counts.append(n_pairs.alias(f"n_{fuel}"))
        means.append(
            rounded_mean(total_premium, n_pairs, PRICE_DIFFERENCE_TYPE).alias(
                f"{fuel}_minus_{BASE_FUEL}"
            )
        )
    other_fuel_totals = (
        prices.filter(col("category").isin(*OTHER_FUELS))
        .groupBy(*station_day_key)
        .agg(*sums)
    )
    return (
        join_group_summary(
            prices.filter(col("category") == BASE_FUEL),
            other_fuel_totals,
            station_day_key,
        )
        .groupBy("brand", col("collected_at").alias("price_date"))
        .agg(*counts, *means)
    )


def brand_premium(prices: DataFrame) -> DataFrame:
    """Compare each brand's mean price with other brands in the same province on the same day.

    The competitor mean is derived from the market total minus the brand's own, which avoids a
    pairwise self-join.
    """
    brand_totals = materialize(
        prices.dropna(subset=["brand", "province"])
        .groupBy(*PROVINCE_DAY_KEY, "brand")
        .agg(*_count_and_total())
    )
    market_totals = brand_totals.groupBy(*PROVINCE_DAY_KEY).agg(
        F.sum("n").alias("market_n"), F.sum("total").alias("market_total")
    )
    n_rivals = col("market_n") - col("n")
    rival_mean = (col("market_total") - col("total")).cast("double") / n_rivals
    return (
        join_group_summary(brand_totals, market_totals, PROVINCE_DAY_KEY)
        .filter(n_rivals > 0)
        .groupBy("brand", "category")
        .agg(
            F.sum("n").alias("n_prices"),
            (F.sum("total").cast("double") / F.sum("n")).alias("own_mean"),
            (F.sum(col("n") * rival_mean) / F.sum("n")).alias("rival_mean"),
        )
        .withColumn("price_ratio", try_divide("own_mean", "rival_mean"))
    )


def brand_concentration(latest_prices: DataFrame) -> DataFrame:
    """Compute the top brand and Herfindahl index per municipality and fuel for one day."""
    n, n_stations = col("n"), F.sum("n")
    return (
        latest_prices.groupBy(*MUNICIPALITY_FUEL_KEY, "brand")
        .agg(*_count_and_total())
        .groupBy(*MUNICIPALITY_FUEL_KEY)
        .agg(
            n_stations.alias("n_stations"),
            count("*").alias("n_brands"),
            min_by("brand", struct(-n, isnull("brand"), "brand")).alias("top_brand"),
            (F.sum(F.pow(n, 2)) / F.pow(n_stations, 2)).alias("concentration"),
            rounded_mean(F.sum("total"), n_stations).alias("avg_price_eur"),
        )
    )


def count_stations_per_brand(records: DataFrame) -> DataFrame:
    """Count the distinct stations ever listed under each raw brand name in the feed."""
    brand_stations = records.select("brand", "station_id").dropna().distinct()
    return brand_stations.groupBy("brand").agg(count("*").alias("n_stations"))


def group_brand_spellings(records: DataFrame) -> DataFrame:
    """Map each raw brand name to the most common spelling with the same letters and digits."""
    spellings = materialize(
        count_stations_per_brand(records).withColumn("brand_key", spelling_key("brand"))
    )
    canonical_brands = (
        spellings.filter(col("brand_key") != "")
        .groupBy("brand_key")
        .agg(min_by("brand", struct(-col("n_stations"), "brand")).alias("usual_brand"))
    )
    mapped = join_group_summary(spellings, canonical_brands, ["brand_key"], "left")
    return mapped.withColumn("usual_brand", coalesce("usual_brand", "brand"))


def rebrand_restatement(records: DataFrame) -> DataFrame:
    """Compute monthly mean prices per brand, as reported and as restated under current brands."""
    product_key = ["station_id", "category"]
    monthly_totals = (
        get_daily_prices(records, carry=["brand"])
        .groupBy(
            *product_key,
            month_start("raw_day").alias("month"),
            col("brand").alias("reported"),
        )
        .agg(*_count_and_total(), F.max("raw_day").alias("last_day"))
        .withColumn(
            "current",
            max_by("reported", "last_day").over(Window.partitionBy(*product_key)),
        )
    )
    views = ["reported", "current"]
    aggregations = []
    for view in views:
        n = F.sum(when(col("view") == view, col("n")).otherwise(0))
        total = F.sum(when(col("view") == view, col("total")))
        aggregations += [
            n.alias(f"n_{view}"),
            rounded_mean(total, n).alias(f"avg_{view}"),
        ]
    return (
        monthly_totals.unpivot(
            ["category", "month", "n", "total"], views, "view", "brand"
        )
        .groupBy("brand", "category", "month")
        .agg(*aggregations)
    )
