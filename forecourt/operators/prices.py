"""Joins of snapshots, products and sources that underlie every mart and analysis.

Prices carry their product's current attributes, so a rebrand moves a station's whole history to
the new brand. Snapshots without a product and products without a source are dropped.
"""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    from_json,
    isnotnull,
    when,
)

from forecourt import schemas
from forecourt.concurrency import repartition_by_key
from forecourt.feeds import BULLETIN_FEED, STATIONS_FEED, Feed
from forecourt.functions.labels import extract_station_id
from forecourt.functions.money import sum_prices
from forecourt.operators.groups import latest_per_key
from forecourt.sources.tables import Tables

RECENT_DAYS = 7


def with_source_name(df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Add ``source`` for each row's ``source_id``, dropping rows whose source does not exist."""
    source_lookup_df = sources_df.select(
        col("id").alias("source_id"), col("name").alias("source")
    )
    return df.join(broadcast(source_lookup_df), "source_id")


def lookup_source_id(tables: Tables, feed: Feed) -> Column:
    return tables.sources.filter(col("name") == feed.name).select("id").scalar()


def _filter_by_feed(df: DataFrame, tables: Tables, feed: Feed) -> DataFrame:
    return df.filter(col("source_id") == lookup_source_id(tables, feed))


def _get_feed_products(
    tables: Tables, feed: Feed, attrs_schema: schemas.Columns
) -> DataFrame:
    return (
        _filter_by_feed(tables.products, tables, feed)
        .withColumn("attrs", from_json("attrs", schemas.to_ddl(attrs_schema)))
        .withColumnRenamed("id", "product_id")
        .select(
            "product_id",
            "external_id",
            "title",
            "category",
            "url",
            "attrs.*",
            "first_seen_at",
        )
    )


def _is_partitioned_store(tables: Tables) -> bool:
    """Return whether the snapshots use the store layout, partitioned by source, month and period."""
    return "period" in tables.snapshots.columns


def _read_snapshots(tables: Tables, feed: Feed, day: date | None = None) -> DataFrame:
    """Read the snapshots, optionally for one day, with partition pruning on a partitioned store."""
    snapshots_df = tables.snapshots
    if day:
        snapshots_df = snapshots_df.filter(col("collected_at") == day)
    if _is_partitioned_store(tables):
        snapshots_df = _filter_by_feed(snapshots_df, tables, feed)
        if day:
            month = day.replace(day=1)
            period = day if feed == STATIONS_FEED else month
            snapshots_df = snapshots_df.filter(
                (col("month") == month) & (col("period") == period)
            )
    return snapshots_df.select(*schemas.SNAPSHOTS).drop("id")


def get_station_products(tables: Tables) -> DataFrame:
    """Return one row per station and fuel, with ``station_id`` and the attributes as columns."""
    return _get_feed_products(tables, STATIONS_FEED, schemas.STATION_ATTRS).withColumn(
        "station_id", extract_station_id()
    )


def get_bulletin_products(tables: Tables) -> DataFrame:
    """Return one row per country and fuel, with ``country`` as a column."""
    return _get_feed_products(tables, BULLETIN_FEED, schemas.BULLETIN_ATTRS)


def get_stations(tables: Tables) -> DataFrame:
    """Return one row per station, using the attributes of its product with the highest id."""
    products_df = get_station_products(tables).select(
        "station_id", "product_id", *schemas.STATION_ATTRS
    )
    return latest_per_key(products_df, ["station_id"], ["product_id"])


def get_station_prices(tables: Tables) -> DataFrame:
    """Return daily station prices joined with their product columns.

    The products table grows with the data, so the planner decides from its size whether to
    broadcast it. If it shuffles instead, downstream per-product windows reuse that shuffle.
    """
    return _read_snapshots(tables, STATIONS_FEED).join(
        get_station_products(tables), "product_id"
    )


def get_station_histories(tables: Tables) -> DataFrame:
    """Return the ``get_station_prices`` rows, partitioned by product with bounded partition sizes.

    The join and any window or aggregation by product share a single shuffle.
    """
    return _partition_price_histories(tables, get_station_products(tables))


def _max_station_price_count(tables: Tables) -> int:
    """Return an upper bound on a store's station price count: products times daily partitions."""
    max_rows = 0
    for (source_id,) in (
        tables.sources.filter(col("name") == STATIONS_FEED.name).select("id").collect()
    ):
        source_path = tables.path("price_snapshots") / f"source_id={source_id}"
        n_days = sum(
            len((source_path / month_dir).folder_names())
            for month_dir in source_path.folder_names()
        )
        max_rows += (
            n_days * tables.products.filter(col("source_id") == source_id).count()
        )
    return max_rows


def _partition_price_histories(tables: Tables, products_df: DataFrame) -> DataFrame:
    """Repartition station snapshots by product and join them to ``products_df``.

    For a partitioned store, partitions are sized without scanning the snapshots. A plain export
    requires a row count.
    """
    n_rows = _max_station_price_count(tables) if _is_partitioned_store(tables) else None
    snapshots_df = repartition_by_key(
        _read_snapshots(tables, STATIONS_FEED), "product_id", n_rows=n_rows
    )
    return snapshots_df.join(products_df.hint("shuffle_hash"), "product_id")


def compute_station_day_totals(tables: Tables) -> DataFrame:
    """Compute the snapshot count, distinct product key count and price sum per day and fuel.

    Keys unique to one product are counted within that product's partition. Only rows with
    duplicate keys are shuffled again for the distinct count.
    """
    is_duplicate = count("*").over(Window.partitionBy("external_id")) > 1
    prices_df = _partition_price_histories(
        tables, get_station_products(tables).withColumn("is_doubled", is_duplicate)
    )
    group_cols = ["collected_at", "category"]
    duplicate_key = when(col("is_doubled"), col("external_id")).alias("doubled_key")
    has_unique_key = (~col("is_doubled") & isnotnull("external_id")).alias(
        "has_own_key"
    )
    return (
        prices_df.groupBy(*group_cols, "product_id", duplicate_key, has_unique_key)
        .agg(count("*").alias("n_snapshots"), F.sum("price_eur").alias("price_eur"))
        .groupBy(*group_cols)
        .agg(
            F.sum("n_snapshots").alias("n_snapshots"),
            (count_if("has_own_key") + count_distinct("doubled_key")).alias(
                "n_products"
            ),
            sum_prices().alias("price_sum"),
        )
    )


def get_bulletin_prices(tables: Tables) -> DataFrame:
    """Return weekly country prices joined with their product columns, with the date as ``week``.

    There are at most 26 x 26 country codes and three fuels, so these products are always
    broadcast and the snapshots are never shuffled.
    """
    prices_df = _read_snapshots(tables, BULLETIN_FEED).join(
        broadcast(get_bulletin_products(tables)), "product_id"
    )
    return prices_df.withColumnRenamed("collected_at", "week")


def get_prices_by_natural_key(tables: Tables) -> DataFrame:
    """Return the prices of all sources by natural key, without store-specific surrogate keys."""
    products_df = tables.products.withColumnRenamed("id", "product_id")
    return tables.snapshots.join(
        with_source_name(products_df, tables.sources), "product_id"
    ).select(
        "source",
        "external_id",
        "collected_at",
        "title",
        "price_eur",
        "price_pre_tax_eur",
    )


def get_station_price_dates(tables: Tables) -> DataFrame:
    """Return ``collected_at`` for every station price, skipping the join on a partitioned store."""
    if _is_partitioned_store(tables):
        return _read_snapshots(tables, STATIONS_FEED).select("collected_at")
    return get_station_prices(tables).select("collected_at")


def _iter_station_partition_days(tables: Tables) -> Iterator[date]:
    """Yield a store's station price dates, newest first, using only partition directory names."""
    for (source_id,) in (
        tables.sources.filter(col("name") == STATIONS_FEED.name).select("id").collect()
    ):
        source_path = tables.path("price_snapshots") / f"source_id={source_id}"
        for month_dir in reversed(source_path.folder_names()):
            for period_dir in reversed((source_path / month_dir).folder_names()):
                yield date.fromisoformat(period_dir.removeprefix("period="))


def list_station_days(tables: Tables) -> list[date]:
    """List the dates with a station price. A partitioned store needs no snapshot scan."""
    if _is_partitioned_store(tables):
        return list(_iter_station_partition_days(tables))
    return [day for (day,) in get_station_price_dates(tables).distinct().collect()]


def get_latest_station_day(tables: Tables) -> date | None:
    """Return the latest date with a station price, or None if there is none.

    For a partitioned store, the date comes from the latest month's directory listing. For a plain
    export, recent dates are checked first, so the full history is joined only if the station feed
    is stale.
    """
    if _is_partitioned_store(tables):
        return next(_iter_station_partition_days(tables), None)
    dates_df = get_station_price_dates(tables)
    cutoff_date = tables.snapshots.agg(
        date_sub(F.max("collected_at"), RECENT_DAYS)
    ).scalar()
    for candidates_df in (
        dates_df.filter(col("collected_at") >= cutoff_date),
        dates_df,
    ):
        if latest_day := candidates_df.agg(F.max("collected_at")).first()[0]:
            return latest_day
    return None


def get_station_prices_for_day(tables: Tables, day: date | None) -> DataFrame:
    """Return the station prices for ``day``, or an empty DataFrame if ``day`` is None."""
    prices_df = _read_snapshots(tables, STATIONS_FEED, day).join(
        get_station_products(tables), "product_id"
    )
    return prices_df if day else prices_df.limit(0)


def get_latest_station_prices(tables: Tables) -> DataFrame:
    """Return the station prices for the latest collection date across all fuels."""
    return get_station_prices_for_day(tables, get_latest_station_day(tables))
