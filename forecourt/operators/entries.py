"""Measure how nearby prices change when a competitor starts or stops selling a fuel.

Prices are normalised to *levels*, their ratio to the fuel's daily mean, to remove market-wide trends.
A product never counts as its own competitor, as it has no prices before its entry or after its exit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    date_from_unix_date,
    unix_date,
    zeroifnull,
)

from forecourt.operators.groups import join_group_summary
from forecourt.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    build_neighbourhoods,
    with_site,
)
from forecourt.scratch import materialize

FUEL_DAY_KEY = ["category", "day"]
PERIOD_COLUMNS = ("level_before", "level_after")


def _find_entry_exit_events(products: DataFrame, period_days: int) -> DataFrame:
    """Return the entry and exit events that have a full period of data before and after them."""
    min_day, max_day = (
        products.agg(bound).scalar() for bound in (F.min("entry"), F.max("exit"))
    )
    events = products.unpivot(
        ["product_id", "category", "site"], ["entry", "exit"], "event", "day"
    )
    return events.filter(
        col("day").between(min_day + period_days, max_day - period_days)
    )


def _compute_period_levels(
    prices: DataFrame, product_days: DataFrame, period_days: int
) -> DataFrame:
    """Return the mean levels before and from each requested ``day``, for products priced in both periods."""
    mean_price = (F.sum("price_eur").cast("double") / count("*")).alias("mean")
    daily_fuel_means = broadcast(prices.groupBy(*FUEL_DAY_KEY).agg(mean_price))
    levels = (
        prices.join(product_days, "product_id", "left_semi")
        .join(daily_fuel_means, FUEL_DAY_KEY)
        .select("product_id", "day", (col("price_eur") / col("mean")).alias("level"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    frames = (
        product_window.rangeBetween(-period_days, -1),
        product_window.rangeBetween(0, period_days - 1),
    )
    return (
        levels.unionByName(product_days, allowMissingColumns=True)
        .withColumns(
            {
                name: avg("level").over(frame)
                for name, frame in zip(PERIOD_COLUMNS, frames)
            }
        )
        .filter(col("level").isNull())
        .dropna(subset=list(PERIOD_COLUMNS))
    )


def compute_entry_exit_effects(
    station_prices: DataFrame,
    period_days: int = 14,
    radius_m: float = 5_000,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Compute competitors' mean price level in the periods before and from each entry or exit date.

    Only positive prices of products with valid coordinates are used. Competitors are pre-aggregated
    per block of sites, so a dense block is summed once per event date rather than once per event.
    """
    prices = with_site(station_prices.filter(col("price_eur") > 0))
    prices = prices.withColumn("day", unix_date("collected_at"))
    products = materialize(
        prices.groupBy("product_id", "category", "lat", "lon")
        .agg(F.min("day").alias("entry"), (F.max("day") + 1).alias("exit"))
        .transform(with_site)
    )
    events = materialize(_find_entry_exit_events(products, period_days))
    neighbourhoods = build_neighbourhoods(products, radius_m, dense_threshold)
    event_blocks = materialize(
        events.select("site", *FUEL_DAY_KEY)
        .distinct()
        .join(neighbourhoods.reach, "site")
    )
    block_products = products.join(neighbourhoods.members, "site").select(
        "block", "category", "product_id"
    )
    competitors = materialize(
        event_blocks.drop("site").distinct().join(block_products, ["block", "category"])
    )
    levels = _compute_period_levels(
        prices, competitors.select("product_id", "day").distinct(), period_days
    )
    block_totals = (
        competitors.join(levels, ["product_id", "day"])
        .groupBy("block", *FUEL_DAY_KEY)
        .agg(
            count("*").alias("n"), *(F.sum(name).alias(name) for name in PERIOD_COLUMNS)
        )
    )
    competitor_levels = (
        join_group_summary(event_blocks, block_totals, ["block", *FUEL_DAY_KEY])
        .groupBy("site", *FUEL_DAY_KEY)
        .agg(
            F.sum("n").alias("n_rivals"),
            *((F.sum(p) / F.sum("n")).alias(p) for p in PERIOD_COLUMNS),
        )
    )
    return join_group_summary(
        events, competitor_levels, ["site", *FUEL_DAY_KEY], "left"
    ).select(
        "product_id",
        "event",
        date_from_unix_date("day").alias("event_date"),
        "category",
        zeroifnull("n_rivals").alias("n_rivals"),
        *PERIOD_COLUMNS,
        (col("level_after") / col("level_before")).alias("effect_ratio"),
    )
