"""Time series and rankings for the price report and the status page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_first,
    isnull,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from forecourt.functions.dates import subtract_years
from forecourt.functions.labels import BULLETIN_FUEL_NAMES
from forecourt.functions.money import mean_price
from forecourt.operators.marts import HOME_COUNTRY, daily_average
from forecourt.operators.prices import with_source_name

REPORT_PEERS = ("ES", "FR", "DE", "EU")
STATUS_PEERS = ("ES", "EU")


def _latest_week(benchmark_df: DataFrame) -> Column:
    return benchmark_df.agg(F.max("week")).scalar()


def _pivot_weekly_prices(
    prices_df: DataFrame, pivot_col: str, pivot_values: Sequence[str]
) -> DataFrame:
    """Pivot to one row per week, oldest first, with a price column per value. Gaps stay null."""
    price_cols = (
        F.max(when(col(pivot_col) == value, col("price_eur"))).alias(value.lower())
        for value in pivot_values
    )
    return prices_df.groupBy("week").agg(*price_cols).orderBy("week")


def country_history(
    bulletin_prices_df: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Return one country's full weekly price history with a column per fuel."""
    prices_df = bulletin_prices_df.filter(col("country") == country)
    pivoted_df = _pivot_weekly_prices(prices_df, "category", list(BULLETIN_FUEL_NAMES))
    return pivoted_df.withColumnRenamed("week", "price_date")


def peer_comparison(
    benchmark_df: DataFrame,
    fuel: str = "g95",
    countries: Sequence[str] = REPORT_PEERS,
    years: int = 3,
) -> DataFrame:
    """Return one fuel's weekly prices over the last ``years`` years, with a column per country.

    The period ends at the benchmark's latest week across all fuels, not at the current date.
    """
    recent_df = benchmark_df.filter(
        (col("category") == fuel)
        & col("country").isin(*countries)
        & (col("week") >= subtract_years(_latest_week(benchmark_df), years))
    )
    return _pivot_weekly_prices(recent_df, "country", countries)


def tax_share_ranking(benchmark_df: DataFrame, fuel: str = "g95") -> DataFrame:
    """Rank countries by tax share in the benchmark's latest week, descending with nulls first."""
    rank_window = Window.partitionBy("week").orderBy(
        desc_nulls_first("tax_share"), "country"
    )
    return (
        benchmark_df.filter(
            (col("category") == fuel) & (col("week") == _latest_week(benchmark_df))
        )
        .select(row_number().over(rank_window).alias("place"), "country", "tax_share")
        .orderBy("place")
    )


def compute_latest_mean_prices(latest_prices_df: DataFrame) -> DataFrame:
    """Compute the headline mean price per fuel from one day's station prices."""
    means_df = daily_average(latest_prices_df)
    return means_df.select("category", "price_eur", "price_date").orderBy("category")


def province_extremes(
    latest_prices_df: DataFrame, fuel: str = "g95", top_n: int = 5
) -> DataFrame:
    """Find one day's cheapest and most expensive provinces, with their overall rank.

    Each side is a top-N query, which avoids a global sort. The two sides overlap when there are
    few provinces.
    """
    provinces_df = (
        latest_prices_df.filter(col("category") == fuel)
        .groupBy(col("province").alias("name"))
        .agg(mean_price().alias("avg_price_eur"), count("*").alias("n_stations"))
        .select(
            struct("avg_price_eur", isnull("name"), "name", "n_stations").alias("entry")
        )
    )

    def select_top_provinces(side: str, ascending: bool, rank: Column) -> DataFrame:
        top_df = provinces_df.orderBy("entry", ascending=ascending).limit(top_n)
        entries_df = top_df.agg(
            sort_array(collect_list("entry"), ascending).alias("entries")
        )
        return entries_df.select(posexplode("entries").alias("offset", "entry")).select(
            lit(side).alias("side"),
            rank.cast("int").alias("place"),
            "entry.name",
            "entry.avg_price_eur",
            "entry.n_stations",
        )

    n_provinces = provinces_df.agg(count("*")).scalar()
    cheapest_df = select_top_provinces("cheapest", True, col("offset") + 1)
    most_expensive_df = select_top_provinces(
        "dearest", False, n_provinces - col("offset")
    )
    return cheapest_df.unionByName(most_expensive_df).orderBy("side", "place")


def last_observation(
    snapshots_df: DataFrame, products_df: DataFrame, sources_df: DataFrame
) -> DataFrame:
    """Return each series' latest price and latest non-null pre-tax price, with their dates."""
    pre_tax_date = when(col("price_pre_tax_eur").isNotNull(), col("collected_at"))
    latest_df = snapshots_df.groupBy("product_id").agg(
        F.max("collected_at").alias("last_date"),
        max_by("price_eur", "collected_at").alias("price_eur"),
        F.max(pre_tax_date).alias("pre_tax_date"),
        max_by("price_pre_tax_eur", pre_tax_date).alias("price_pre_tax_eur"),
    )
    series_df = with_source_name(products_df, sources_df).select(
        col("id").alias("product_id"), "source", "external_id"
    )
    return series_df.join(latest_df, "product_id")
