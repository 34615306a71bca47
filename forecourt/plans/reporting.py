"""Query plans for marts, report series and status metrics over the stored tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import publish
from forecourt.operators import constraints, health, marts, reports
from forecourt.operators.prices import (
    get_bulletin_prices,
    get_latest_station_prices,
    get_station_prices,
)
from forecourt.sources.tables import Tables

# A fixed timestamp keeps these plans deterministic. Pass the current time to check a live store.
AS_OF = datetime(2026, 1, 2, tzinfo=UTC)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart combining Spain's daily mean station price and each country's weekly price."""
    tables = Tables(spark, folder)
    return marts.price_history(get_station_prices(tables), get_bulletin_prices(tables))


def regional_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of daily mean, min and max station prices by province and by brand."""
    return marts.regional_spread(get_station_prices(Tables(spark, folder)))


def country_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart of weekly prices and tax share for Spain, four neighbours and the EU."""
    return marts.country_benchmark(get_bulletin_prices(Tables(spark, folder)))


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three marts as SQL views and return a summary of each."""
    publish.publish_marts(Tables(spark, folder))
    return publish.summarize_marts(spark)


def daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean station price per fuel and day."""
    return marts.daily_average(get_station_prices(Tables(spark, folder)))


def country_history(
    spark: SparkSession, folder: str, country: str = marts.HOME_COUNTRY
) -> DataFrame:
    """Return a country's full weekly price history, with one column per fuel."""
    return reports.country_history(get_bulletin_prices(Tables(spark, folder)), country)


def peer_comparison(
    spark: SparkSession,
    folder: str,
    fuel: str = "g95",
    countries: Sequence[str] = reports.REPORT_PEERS,
    years: int = 3,
) -> DataFrame:
    """Compare recent prices, by default three years of petrol in Spain, France, Germany and the EU."""
    return reports.peer_comparison(
        country_benchmark(spark, folder), fuel, countries, years
    )


def spain_against_eu(spark: SparkSession, folder: str) -> DataFrame:
    """Return three years of petrol prices in Spain and the EU for the status page."""
    return peer_comparison(spark, folder, countries=reports.STATUS_PEERS)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean station price per fuel on the latest collection date."""
    return reports.compute_latest_mean_prices(
        get_latest_station_prices(Tables(spark, folder))
    )


def province_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five cheapest and five most expensive provinces for petrol on the latest day."""
    return reports.province_extremes(get_latest_station_prices(Tables(spark, folder)))


def tax_share_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the benchmark countries by petrol tax share in the latest week."""
    return reports.tax_share_ranking(country_benchmark(spark, folder))


def last_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last known price of each series, with and without tax."""
    tables = Tables(spark, folder)
    return reports.last_observation(tables.snapshots, tables.products, tables.sources)


def load_status(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return counts of stations, price points and collected days, plus the load health flag."""
    return health.compute_load_status(Tables(spark, folder), as_of)


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the eight most recent run log entries with their source names."""
    tables = Tables(spark, folder)
    return health.recent_runs(tables.runs, tables.sources)


def latest_run_per_source(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each source's latest recent run and its state. These determine the health flag."""
    return health.get_latest_run_per_source(recent_runs(spark, folder), as_of)


def run_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return load failures, streaks, item counts and durations per feed and week."""
    tables = Tables(spark, folder)
    return health.run_reliability(tables.runs, tables.sources)


def source_health_history(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each source as healthy, failing or stale at the end of each past day."""
    tables = Tables(spark, folder)
    return health.source_health_history(tables.runs, tables.sources)


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report unique, foreign-key, not-null and length constraint violations in the stored tables."""
    return constraints.audit_constraints(Tables(spark, folder))
