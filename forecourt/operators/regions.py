"""Station price distributions by province and municipality.

Exact percentiles are computed from a histogram of distinct prices. Prices are quoted in tenths of
a cent, so the histogram stays small even for a province with a third of all stations.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, grouping, lit, when

from forecourt.functions.dates import month_start
from forecourt.functions.money import rounded_mean
from forecourt.operators.groups import (
    join_group_summary,
    top_n_per_group,
    with_cumulative_count,
)
from forecourt.scratch import materialize

PROVINCE_DAY_KEY = ["province", "category", "collected_at"]
MUNICIPALITY_FUEL_KEY = ["province", "municipality", "category"]


def _price_histogram(prices_df: DataFrame) -> DataFrame:
    counts_df = prices_df.groupBy(*PROVINCE_DAY_KEY, "price_eur").agg(
        count("*").alias("n")
    )
    return with_cumulative_count(counts_df, PROVINCE_DAY_KEY, "price_eur")


def _percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least ``percent`` percent of its group at or below it."""
    return F.min(
        when(100 * col("n_through") >= percent * col("n_total"), col(value_col))
    )


def price_dispersion(prices_df: DataFrame) -> DataFrame:
    """Compute exact 10th, 50th and 90th percentiles per province, fuel and day."""
    return (
        _price_histogram(prices_df)
        .groupBy(*PROVINCE_DAY_KEY)
        .agg(
            F.sum("n").alias("n_prices"),
            *(
                _percentile("price_eur", percent).alias(f"p{percent}")
                for percent in (10, 50, 90)
            ),
        )
        .withColumn("spread_eur", col("p90") - col("p10"))
        .withColumnRenamed("collected_at", "price_date")
    )


def price_outliers(
    prices_df: DataFrame,
    mad_multiplier: int = 6,
    min_deviation: Decimal = Decimal("0.200"),
    min_group_size: int = 3,
) -> DataFrame:
    """Find outliers per province, fuel and day using the median absolute deviation (MAD).

    Outlier values are computed from the histogram and materialized. The result is usually small
    enough to broadcast, which avoids shuffling the prices by province.
    """
    group_window = Window.partitionBy(*PROVINCE_DAY_KEY)
    deviations_df = (
        _price_histogram(prices_df)
        .filter(col("n_total") >= min_group_size)
        .withColumn("median_eur", _percentile("price_eur", 50).over(group_window))
        .withColumn("distance", F.abs(col("price_eur") - col("median_eur")))
    )
    outliers_df = (
        with_cumulative_count(deviations_df, PROVINCE_DAY_KEY, "distance")
        .withColumn("mad_eur", _percentile("distance", 50).over(group_window))
        .filter(
            col("distance")
            > greatest(mad_multiplier * col("mad_eur"), lit(min_deviation))
        )
        .select(*PROVINCE_DAY_KEY, "price_eur", "median_eur", "mad_eur")
    )
    candidates_df = prices_df.select(
        "product_id", "collected_at", "province", "category", "price_eur"
    )
    return join_group_summary(
        candidates_df, materialize(outliers_df), [*PROVINCE_DAY_KEY, "price_eur"]
    )


def monthly_price_rollup(prices_df: DataFrame) -> DataFrame:
    """Compute monthly statistics per fuel at the market, province and municipality levels.

    Each product belongs to one location, so pre-aggregating by product and month turns the distinct
    product count into a plain count at every level.
    """
    product_months_df = prices_df.groupBy(
        "product_id", month_start("collected_at").alias("month"), *MUNICIPALITY_FUEL_KEY
    ).agg(
        count("*").alias("n"),
        F.sum("price_eur").alias("total"),
        F.min("price_eur").alias("low"),
        F.max("price_eur").alias("high"),
    )
    group_cols = ["month", "category", "province", "municipality"]
    level = (
        when(grouping("municipality") == 0, "municipality")
        .when(grouping("province") == 0, "province")
        .otherwise("all")
    )
    metrics = {
        "n_prices": F.sum("n"),
        "n_products": count("*"),
        "avg_price_eur": rounded_mean(F.sum("total"), F.sum("n")),
        "min_price_eur": F.min("low"),
        "max_price_eur": F.max("high"),
    }
    return (
        product_months_df.groupingSets(
            [group_cols[:2], group_cols[:3], group_cols], *group_cols
        )
        .agg(
            level.alias("level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("month", "category", "level", "province", "municipality", *metrics)
    )


def cheapest_stations(latest_prices_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Find the cheapest stations per municipality and fuel among one day's positive prices."""
    positive_prices_df = latest_prices_df.filter(col("price_eur") > 0)
    return top_n_per_group(
        positive_prices_df, MUNICIPALITY_FUEL_KEY, ["price_eur", "product_id"], top_n
    ).select(
        *MUNICIPALITY_FUEL_KEY, "place", "product_id", "brand", "address", "price_eur"
    )
