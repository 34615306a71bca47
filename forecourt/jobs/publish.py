"""Publish the user-facing outputs: the three marts as SQL views, and the status metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from forecourt.functions.money import mean_price
from forecourt.jobs.catalog import BENCHMARK, HISTORY, SPREAD, register_marts
from forecourt.operators import health, marts
from forecourt.operators.prices import (
    get_bulletin_prices,
    list_station_days,
    get_station_prices,
    get_station_prices_for_day,
)
from forecourt.operators.stations import FUELS
from forecourt.schemas import PRICE_TOTAL_TYPE
from forecourt.sources.store import PriceStore
from forecourt.sources.tables import Tables

DATE_AND_PRICE_COLUMNS = {
    HISTORY: ("price_date", "price_eur"),
    SPREAD: ("price_date", "avg_price_eur"),
    BENCHMARK: ("week", "price_eur"),
}


def publish_marts(tables: Tables) -> None:
    """Create or replace the marts as temporary views in this session.

    Works with any directory of tables. The views capture the current file listing, so they do not
    reflect later loads. Use ``catalog.register_marts`` to publish a store's marts permanently.
    """
    daily_prices = get_station_prices(tables)
    weekly_prices = get_bulletin_prices(tables)
    marts.price_history(daily_prices, weekly_prices).createOrReplaceTempView(HISTORY)
    marts.regional_spread(daily_prices).createOrReplaceTempView(SPREAD)
    marts.country_benchmark(weekly_prices).createOrReplaceTempView(BENCHMARK)


def summarize_marts(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Query each published mart by name for its row count, date range and price sum per fuel."""
    prefix = f"{database}." if database else ""
    queries = (f"""
        SELECT '{mart}' AS mart, category, count(*) AS n_rows,
               min({date_col}) AS first_date, max({date_col}) AS last_date,
               CAST(sum({price_col}) AS {PRICE_TOTAL_TYPE}) AS price_sum
        FROM {prefix}{mart}
        GROUP BY category
        """ for mart, (date_col, price_col) in DATE_AND_PRICE_COLUMNS.items())
    return spark.sql("UNION ALL".join(queries))


def compute_status_metrics(tables: Tables, day: date, as_of: datetime) -> DataFrame:
    """Return one row of status metrics for ``day``. Only the latest day's prices are averaged."""
    days = list_station_days(tables)
    price_date = max(days, default=None)
    latest_prices = get_station_prices_for_day(tables, price_date)
    mean_prices = (
        mean_price(when(col("category") == fuel, col("price_eur"))).alias(fuel)
        for fuel in FUELS
    )
    metrics = {
        "raw_day": lit(day),
        "published_at": lit(as_of),
        "healthy": health.is_healthy(tables, as_of),
        "n_stations": health.station_count(tables),
        "n_points": health.price_point_count(tables),
        "n_days": lit(len(days)),
        "price_date": lit(price_date),
    }
    return latest_prices.agg(*mean_prices).withColumns(metrics)


def publish(store: PriceStore, day: date, as_of: datetime) -> None:
    """Register the store's marts in the catalog and write the status metrics for ``day``."""
    register_marts(store.spark, str(store.root))
    store.status.replace_partitions(compute_status_metrics(store.tables(), day, as_of))
