"""The price store: a folder of Parquet tables maintained by the load jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt import schemas
from forecourt.functions.dates import month_start
from forecourt.paths import ClusterPath
from forecourt.schemas import FETCH_KEY, FILE_KEY, PRICE_TYPE
from forecourt.sources.parquet_table import ParquetTable, key_bucket
from forecourt.sources.tables import Tables

STATUS = {
    "raw_day": "date",
    "published_at": "timestamp",
    "healthy": "boolean",
    "n_stations": "bigint",
    "n_points": "bigint",
    "n_days": "bigint",
    "price_date": "date",
    "g95": PRICE_TYPE,
    "g98": PRICE_TYPE,
    "diesel": PRICE_TYPE,
}
REJECTED_FILES = FETCH_KEY | {
    "source": "string",
    "verdict": "string",
    "problem": "string",
    "content": "binary",
}
REFETCHES = FILE_KEY | {"n_fetches": "bigint", "last_fetch_id": "bigint"}
WORKBOOK_COUNTERS = FILE_KEY | {"items_ok": "bigint", "items_failed": "bigint"}


def with_product_partition(products_df: DataFrame) -> DataFrame:
    """Add the ``bucket`` column that partitions products within each source."""
    return products_df.withColumn("bucket", key_bucket("external_id"))


def with_snapshot_partitions(
    snapshots_df: DataFrame, station_source_id: Column
) -> DataFrame:
    """Add partition columns ``month`` and ``period`` (the day for stations, otherwise the month)."""
    month = month_start("collected_at")
    is_daily = col("source_id") == station_source_id
    period = when(is_daily, col("collected_at")).otherwise(month)
    return snapshots_df.withColumns({"month": month, "period": period})


class PriceStore:
    """The store's tables under one root folder, which must be accessible to all executors.

    Products and snapshots record the fetch that last updated them, so that a late-arriving older
    file cannot overwrite newer data. Imported rows have no fetch key, so any load overwrites them.
    """

    def __init__(self, spark: SparkSession, root: str | ClusterPath):
        self.spark = spark
        self.root = ClusterPath(spark, str(root))
        self.sources = self._table("sources", schemas.SOURCES)
        self.products = self._table(
            "products",
            schemas.PRODUCTS | FETCH_KEY | {"bucket": "int"},
            partition_by=["source_id", "bucket"],
        )
        self.snapshots = self._table(
            "price_snapshots",
            schemas.SNAPSHOTS
            | FETCH_KEY
            | {"source_id": "bigint", "month": "date", "period": "date"},
            partition_by=["source_id", "month", "period"],
            sort_by=["collected_at"],
        )
        self.runs = self._table(
            "runs",
            schemas.RUNS | FETCH_KEY | {"batch_id": "bigint"},
            partition_by=["raw_day"],
        )
        self.archive = self._table(
            "archive",
            schemas.RAW_FILES | {"source": "string"},
            partition_by=["raw_day", "source"],
        )
        self.status = self._table("status", STATUS, partition_by=["raw_day"])
        self.rejected_records = self._table("rejected_records", schemas.STATION_RECORDS)
        self.rejected_files = self._table(
            "rejected_files", REJECTED_FILES, partition_by=["raw_day"]
        )
        self.refetched_files = self._table(
            "refetched_files", REFETCHES, partition_by=["raw_day"]
        )
        self.workbook_counters = self._table("workbook_counters", WORKBOOK_COUNTERS)
        self.orphan_snapshots = self._table("orphan_snapshots", schemas.SNAPSHOTS)

    def tables(self) -> Tables:
        """Return a fresh reader for the four main tables. Unwritten tables read as empty."""
        for table in (self.sources, self.products, self.snapshots, self.runs):
            table.path.make_folder()
        return Tables(self.spark, self.root)

    def _table(self, name: str, columns: schemas.Columns, **layout) -> ParquetTable:
        return ParquetTable(self.root / f"{name}.parquet", columns, **layout)
