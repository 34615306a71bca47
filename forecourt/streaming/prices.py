"""Streaming jobs that track station and country prices."""

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, lit, when

from forecourt.concurrency import repartition_by_key
from forecourt.functions.dates import DAY
from forecourt.functions.labels import build_product_key
from forecourt.functions.money import mean_price, tax_share
from forecourt.operators import bulletin, stations
from forecourt.operators.merge import changes, merge
from forecourt.operators.prices import get_station_products
from forecourt.schemas import BULLETIN_CELLS, FILE_KEY, PRICE_TYPE, SHARE_TYPE, Columns
from forecourt.scratch import job_scratch, materialize
from forecourt.sources.parquet_table import ParquetTable, key_bucket
from forecourt.sources.tables import Tables
from forecourt.streaming.base import DayLogStream, TableStream

STATION_FUEL_KEY = {"station_id": "string", "category": "string"}
DAY_PRICE_KEY = [*STATION_FUEL_KEY, "raw_day"]
DAY_PRICE_COLUMNS = (
    STATION_FUEL_KEY | FILE_KEY | {"pos": "int", "price_eur": PRICE_TYPE}
)
OFFER_RANK_COLUMNS = {"day_rank": "int", "file_name": "string", "pos": "int"}


class _UpsertStream(TableStream):
    """A stream that upserts each micro-batch into a table with one row per ``key``.

    The table is partitioned by key bucket, and only buckets with changed rows are rewritten.
    Each row is stored with its ``version`` and is never overwritten by a lower version.
    """

    result_columns: Columns
    key: list[str] = list(STATION_FUEL_KEY)
    version: Columns = {}

    @property
    def table(self) -> ParquetTable:
        columns = {**self.result_columns, **self.version, "bucket": "int"}
        return ParquetTable(self.folder / "result", columns, partition_by=["bucket"])

    def upsert(self, updates_df: DataFrame) -> None:
        table = self.table
        table.recover()
        with job_scratch(self.spark):
            updates_df = materialize(
                updates_df.withColumn("bucket", key_bucket(*self.key))
            )
            existing_df = table.read_partitions(table.partitions_of(updates_df))
            changed_df = materialize(
                changes(existing_df, updates_df, self.key, list(self.version))
            )
            table.upsert(changed_df, self.key, table.partitions_of(changed_df))

    def result(self) -> DataFrame:
        return self.table.read().select(*self.result_columns)


class PriceBoard(_UpsertStream):
    """Maintain the latest price for each station and fuel. The result table is the only state."""

    version = OFFER_RANK_COLUMNS
    result_columns = STATION_FUEL_KEY | {
        "raw_day": "date",
        "price_eur": PRICE_TYPE,
        "brand": "string",
        "province": "string",
    }

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.upsert(stations.get_latest_offers(batch_df, carry=["brand", "province"]))


class NewProducts(_UpsertStream):
    """Detect stations, and fuels at known stations, missing from the products in ``store_root``.

    Records are reduced to first offers before the join with products, so the join input has one
    row per station and fuel regardless of how many records arrive.
    """

    version = OFFER_RANK_COLUMNS
    result_columns = STATION_FUEL_KEY | {
        "first_day": "date",
        "first_price": PRICE_TYPE,
        "brand": "string",
        "kind": "string",
    }

    def __init__(
        self, spark: SparkSession, input_dir: str, state_dir: str, store_root: str
    ):
        super().__init__(spark, input_dir, state_dir)
        self.store_root = store_root

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        products_df = get_station_products(Tables(self.spark, self.store_root))
        known_stations_df = products_df.select(
            "station_id", lit("new_fuel").alias("kind")
        ).distinct()
        self.upsert(
            stations.get_first_offers(batch_df, carry=["brand"])
            .withColumn("external_id", build_product_key("station_id"))
            .join(products_df, "external_id", "left_anti")
            .join(known_stations_df, "station_id", "left")
            .fillna({"kind": "new_station"})
            .withColumnsRenamed({"raw_day": "first_day", "price_eur": "first_price"})
        )


class TaxShares(_UpsertStream):
    """Maintain weekly prices and tax share per country. A workbook must arrive in one delivery.

    Rows are versioned by source workbook, so any week can be revised, but only by a newer workbook.
    """

    input_columns = BULLETIN_CELLS
    key = list(bulletin.SERIES_WEEK_KEY)
    version = FILE_KEY
    result_columns = {
        "country": "string",
        "category": "string",
        "week": "date",
        **FILE_KEY,
        "price_eur": PRICE_TYPE,
        "price_pre_tax_eur": PRICE_TYPE,
        "tax_share": SHARE_TYPE,
    }

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        prices_df = bulletin.get_current_prices(bulletin.statements(batch_df))
        tax_share_col = tax_share(col("price_eur"), col("price_pre_tax_eur"))
        self.upsert(prices_df.withColumn("tax_share", tax_share_col))

    def result(self) -> DataFrame:
        return super().result().drop("file_name")


class _DayPriceStream(DayLogStream):
    """A stream that logs the latest version of each daily price, with its ``carry`` columns."""

    carry: tuple[str, ...] = ()

    def log_batch(self, batch_df: DataFrame, batch_id: int) -> set[date]:
        batch_counts = self._day_sizes(batch_df)
        if batch_counts:
            existing_df = self.logged_on(batch_counts)
            rows_per_day = list((batch_counts + self._day_sizes(existing_df)).values())
            prices_df = stations.merge_daily_prices(
                existing_df, batch_df, rows_per_day, self.carry
            )
            self.log.rewrite_partitions(prices_df, is_clustered=True)
        return set(batch_counts)

    @staticmethod
    def _day_sizes(df: DataFrame) -> Counter[date]:
        return Counter(dict(df.groupBy("raw_day").count().collect()))


class DailyAverages(_DayPriceStream):
    """Maintain daily mean prices per province. Corrections may also change a station's province."""

    carry = ("province",)
    log_columns = DAY_PRICE_COLUMNS | {"province": "string"}
    result_columns = {
        "province": "string",
        "category": "string",
        "raw_day": "date",
        "n_stations": "bigint",
        "avg_price_eur": PRICE_TYPE,
    }

    def refresh(self, days: set[date]) -> None:
        averages_df = (
            self.logged_on(days)
            .groupBy("province", "category", "raw_day")
            .agg(count("*").alias("n_stations"), mean_price().alias("avg_price_eur"))
        )
        self.replace_days(days, averages_df)

    def result(self) -> DataFrame:
        return self.table.read().drop("month")


class PriceAlerts(_DayPriceStream):
    """Flag day-over-day price changes of at least ``threshold``, relative to the previous price.

    An alert invalidated by a correction is soft-deleted with ``is_withdrawn``, so consumers that
    already acted on it can see the retraction.
    """

    threshold = Decimal("0.03")
    log_columns = DAY_PRICE_COLUMNS
    result_columns = STATION_FUEL_KEY | {
        "raw_day": "date",
        "old_price": PRICE_TYPE,
        "new_price": PRICE_TYPE,
        "direction": "string",
        "is_withdrawn": "boolean",
    }

    def refresh(self, days: set[date]) -> None:
        affected_days = days | {day + DAY for day in days}
        prices_df = self.logged_on(affected_days | {day - DAY for day in days})
        alerts_df = self._alerts(prices_df).filter(self.is_on(affected_days))
        existing_df = self.results_around(affected_days).withColumn(
            "is_withdrawn", col("is_withdrawn") | self.is_on(affected_days)
        )
        self.rewrite_months(merge(existing_df, alerts_df, DAY_PRICE_KEY))

    def result(self) -> DataFrame:
        return (
            self.table.read().filter(~col("is_withdrawn")).drop("is_withdrawn", "month")
        )

    def _alerts(self, prices_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*STATION_FUEL_KEY).orderBy("raw_day")
        is_next_day = datediff("raw_day", lag("raw_day").over(window)) == 1
        old_price = col("old_price")
        new_price = col("new_price")
        return (
            repartition_by_key(prices_df, "station_id")
            .withColumnRenamed("price_eur", "new_price")
            .withColumn("old_price", when(is_next_day, lag(new_price).over(window)))
            .filter(
                (old_price > 0)
                & (F.abs(new_price - old_price) >= old_price * self.threshold)
            )
            .withColumn(
                "direction", when(new_price > old_price, "up").otherwise("down")
            )
            .withColumn("is_withdrawn", lit(False))
        )
