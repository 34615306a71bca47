"""Time series, regional, brand and cross-country analyses of the stored price history."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import (
    brands,
    cascades,
    competition,
    countries,
    entries,
    leadership,
    proximity,
    regions,
    series,
    sketches,
)
from forecourt.operators.prices import (
    get_bulletin_prices,
    get_latest_station_day,
    get_latest_station_prices,
    get_station_prices,
    get_station_products,
    get_stations,
)
from forecourt.sources.tables import Tables


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every station price change."""
    return series.price_changes(get_station_prices(Tables(spark, folder)))


def price_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse the snapshot history into intervals of constant price."""
    return series.price_spells(Tables(spark, folder).snapshots)


def coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods in which a station did not report a fuel although the feed was delivered."""
    return series.coverage_gaps(get_station_prices(Tables(spark, folder)))


def filled_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily prices per station product, forward-filling gaps of up to two days."""
    tables = Tables(spark, folder)
    return series.filled_daily_prices(
        get_station_prices(tables), get_latest_station_day(tables)
    )


def rolling_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station price with its rolling weekly mean and a flag for new 30-day lows."""
    return series.rolling_price_stats(get_station_prices(Tables(spark, folder)))


def matched_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chained daily price index per fuel, unaffected by station openings and closures."""
    return series.matched_price_index(get_station_prices(Tables(spark, folder)))


def market_pass_through(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each station's pass-through of weekly market price increases and decreases."""
    return series.market_pass_through(get_station_prices(Tables(spark, folder)))


def monthly_price_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly price statistics at market, province and municipality level."""
    return regions.monthly_price_rollup(get_station_prices(Tables(spark, folder)))


def price_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily price percentiles per province."""
    return regions.price_dispersion(get_station_prices(Tables(spark, folder)))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find station prices that are outliers in their province and likely data entry errors."""
    return regions.price_outliers(get_station_prices(Tables(spark, folder)))


def cheapest_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three cheapest stations per fuel and municipality on the latest day."""
    return regions.cheapest_stations(get_latest_station_prices(Tables(spark, folder)))


def fuel_differentials(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each brand's price differential of premium petrol and diesel over standard petrol."""
    return brands.fuel_differentials(get_station_prices(Tables(spark, folder)))


def brand_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each brand's prices with other brands' in the same province on the same day."""
    return brands.brand_premium(get_station_prices(Tables(spark, folder)))


def brand_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute brand concentration and price level per municipality."""
    return brands.brand_concentration(get_latest_station_prices(Tables(spark, folder)))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly price quantiles per brand and fuel."""
    return sketches.estimate_price_quantiles(get_station_prices(Tables(spark, folder)))


def stations_vs_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """Compare Spain's weekly bulletin price with the mean station price for the same week."""
    tables = Tables(spark, folder)
    return countries.stations_vs_bulletin(
        get_station_prices(tables), get_bulletin_prices(tables)
    )


def station_net_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute station prices net of tax, using the latest tax per litre published for Spain."""
    tables = Tables(spark, folder)
    return countries.station_net_prices(
        get_station_prices(tables), get_bulletin_prices(tables)
    )


def country_gap_to_eu(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each country's weekly rank and gap to the EU price, split into fuel cost and tax."""
    return countries.country_gap_to_eu(get_bulletin_prices(Tables(spark, folder)))


def yearly_change_split(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each country's year-over-year price change into fuel cost and tax."""
    return countries.yearly_change_split(get_bulletin_prices(Tables(spark, folder)))


def nearest_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Find each station's five nearest stations of another brand within 10 km."""
    return proximity.nearest_competitors(get_stations(Tables(spark, folder)))


def local_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each station's latest price with those of all stations within 5 km."""
    return competition.local_price_gap(get_latest_station_prices(Tables(spark, folder)))


def local_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Group stations into markets, defined as connected components of neighbours within 2 km."""
    return competition.local_markets(get_stations(Tables(spark, folder)))


def price_cut_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Trace how diesel price cuts propagate between neighbouring stations on successive days."""
    return cascades.price_cut_cascades(get_station_prices(Tables(spark, folder)))


def price_leadership(spark: SparkSession, folder: str) -> DataFrame:
    """Identify diesel price leaders based on how neighbours follow their price changes."""
    tables = Tables(spark, folder)
    return leadership.compute_price_leadership(
        get_station_products(tables), get_station_prices(tables)
    )


def entry_exit_price_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure market-relative price changes within 5 km when a station adds or drops a fuel."""
    return entries.compute_entry_exit_effects(get_station_prices(Tables(spark, folder)))
