"""Catalog views that expose the three marts over a store's Parquet files.

The catalog stores views as SQL text, so the marts in ``operators.marts`` are reimplemented here
in SQL. Tables are referenced by path, so each query rediscovers partitions and sees every load.
"""

from pyspark.sql import SparkSession

from forecourt import schemas
from forecourt.feeds import BULLETIN_FEED, STATIONS_FEED, Feed
from forecourt.operators.marts import BENCHMARK_COUNTRIES, HOME_COUNTRY
from forecourt.schemas import PRICE_TYPE, SHARE_TYPE
from forecourt.sources.parquet_table import (
    NULL_PARTITION,
    ParquetTable,
    empty_dataframe,
)
from forecourt.sources.store import PriceStore

HISTORY = "mart_price_history"
SPREAD = "mart_regional_spread"
BENCHMARK = "mart_spain_vs_eu"

MEAN_PRICE_SQL = (
    f"CAST(round(CAST(sum(price_eur) AS decimal(23,3)) / count(*), 3) AS {PRICE_TYPE})"
)
MART_QUERIES = {
    HISTORY: f"""
        SELECT 'es_stations' AS series, '{HOME_COUNTRY}' AS country, category,
               collected_at AS price_date, {MEAN_PRICE_SQL} AS price_eur,
               CAST(NULL AS {PRICE_TYPE}) AS price_pre_tax_eur, count(*) AS n_products
        FROM station_prices
        GROUP BY category, collected_at
        UNION ALL
        SELECT 'eu_bulletin', country, category, collected_at, price_eur, price_pre_tax_eur, 1
        FROM bulletin_prices
    """,
    SPREAD: f"""
        SELECT IF(grouping(province) = 0, 'province', 'brand') AS dimension,
               coalesce(province, brand) AS name, category, collected_at AS price_date,
               {MEAN_PRICE_SQL} AS avg_price_eur, min(price_eur) AS min_price_eur,
               max(price_eur) AS max_price_eur, count(*) AS n_stations
        FROM station_prices
        GROUP BY category, collected_at, GROUPING SETS (province, brand)
    """,
    BENCHMARK: f"""
        SELECT collected_at AS week, country, category, price_eur, price_pre_tax_eur,
               CAST(round(try_divide(price_eur - price_pre_tax_eur, price_eur), 3) AS {SHARE_TYPE})
                   AS tax_share
        FROM bulletin_prices
        WHERE country IN {BENCHMARK_COUNTRIES}
    """,
}


def _prepare_table_reference(table: ParquetTable) -> str:
    """Return a table's path-based SQL identifier.

    If the table is empty, first write an empty Parquet file so that Spark can infer its schema.
    """
    spark = table.path.spark
    if not table.read().take(1):
        partition_dir = "/".join(
            f"{name}={NULL_PARTITION}" for name in table.partition_by
        )
        empty_df = empty_dataframe(spark, table.columns).drop(*table.partition_by)
        empty_df.write.mode("append").parquet(str(table.path / partition_dir))
    return f"parquet.`{table.path.qualified().replace('`', '``')}`"


def _build_prices_sql(feed: Feed, attrs_schema: schemas.Columns) -> str:
    """Build the SQL that joins a feed's price snapshots to its products.

    Hints a shuffle hash join, because a sort-merge join would sort the full history on every query.
    """
    return f"""
        SELECT /*+ SHUFFLE_HASH(p) */ category, parsed.*, collected_at, price_eur, price_pre_tax_eur
        FROM snapshots s
        JOIN (SELECT *, from_json(attrs, '{schemas.to_ddl(attrs_schema)}') AS parsed FROM products) p
          ON p.id = s.product_id
        WHERE s.source_id = (SELECT id FROM sources WHERE name = '{feed.name}')
          AND p.source_id = (SELECT id FROM sources WHERE name = '{feed.name}')
    """


def register_marts(
    spark: SparkSession, store_root: str, database: str | None = None
) -> None:
    """Create or replace a store's mart views in ``database`` (default: the current database).

    Any session that shares the catalog can then query them by name.
    """
    store = PriceStore(spark, store_root)
    with_clause = f"""
        WITH sources AS (SELECT * FROM {_prepare_table_reference(store.sources)}),
        products AS (SELECT * FROM {_prepare_table_reference(store.products)}),
        snapshots AS (SELECT * FROM {_prepare_table_reference(store.snapshots)}),
        station_prices AS ({_build_prices_sql(STATIONS_FEED, schemas.STATION_ATTRS)}),
        bulletin_prices AS ({_build_prices_sql(BULLETIN_FEED, schemas.BULLETIN_ATTRS)})
    """
    database = database or spark.catalog.currentDatabase()
    for view_name, query in MART_QUERIES.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{view_name} AS {with_clause} {query}"
        )
