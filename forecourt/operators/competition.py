"""Group stations into local markets and compare their prices with nearby competitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, when

from forecourt.functions import geo
from forecourt.functions.money import rounded_mean
from forecourt.operators.components import connected_components
from forecourt.operators.groups import join_group_summary
from forecourt.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    build_neighbourhoods,
    with_site,
)
from forecourt.scratch import materialize


def local_markets(
    stations: DataFrame, radius_m: float = 2_000, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Assign each station to a market: its connected component in the proximity graph.

    The market id is the market's smallest station id. A station without valid coordinates forms
    its own market.
    """
    stations = materialize(stations.select("station_id", "lat", "lon"))
    located_stations = with_site(stations)
    neighbourhoods = build_neighbourhoods(located_stations, radius_m, crowd)
    components = connected_components(
        neighbourhoods.reach.union(neighbourhoods.members).toDF("src", "dst")
    )
    assigned = join_group_summary(
        located_stations, components.withColumnRenamed("node", "site"), ["site"]
    )
    markets = assigned.groupBy("component").agg(
        F.min("station_id").alias("market_id"), count("*").alias("n_stations")
    )
    singletons = stations.filter(~geo.has_valid_coordinates()).select(
        "station_id", col("station_id").alias("market_id"), lit(1).alias("n_stations")
    )
    return (
        join_group_summary(assigned, markets, ["component"])
        .select(singletons.columns)
        .union(singletons)
    )


def local_price_gap(
    latest_prices: DataFrame, radius_m: float = 5_000, crowd: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Compare each of one day's prices with nearby prices for the same fuel.

    Statistics are computed once per site, fuel and price from per-block price counts. The
    neighbourhood includes the price itself, so one occurrence of it is subtracted.
    """
    site_price_key = ["site", "category", "price_eur"]
    located_prices = with_site(latest_prices.filter(col("price_eur") > 0))
    located_prices = materialize(
        located_prices.select("product_id", *site_price_key, "point")
    )
    neighbourhoods = build_neighbourhoods(located_prices, radius_m, crowd)
    site_price_counts = located_prices.groupBy(*site_price_key).count()
    block_price_counts = (
        site_price_counts.join(neighbourhoods.members, "site")
        .groupBy("block", "category", col("price_eur").alias("rival_price"))
        .agg(F.sum("count").alias("n"))
    )
    own_price = col("price_eur")
    rival_price = col("rival_price")
    n = col("n")
    is_tied = F.sum(when(rival_price == own_price, n)) > 1
    rival_stats = (
        site_price_counts.join(neighbourhoods.reach, "site")
        .join(block_price_counts, ["block", "category"])
        .groupBy(*site_price_key)
        .agg(
            (F.sum(n) - 1).alias("n_rivals"),
            F.sum(when(rival_price < own_price, n).otherwise(0)).alias("n_cheaper"),
            least(
                F.min(when(rival_price != own_price, rival_price)),
                when(is_tied, own_price),
            ).alias("rival_min"),
            rounded_mean(F.sum(rival_price * n) - own_price, F.sum(n) - 1).alias(
                "rival_mean"
            ),
        )
        .withColumn("gap_eur", own_price - col("rival_mean"))
    )
    return join_group_summary(located_prices, rival_stats, site_price_key).drop(
        "site", "point"
    )
