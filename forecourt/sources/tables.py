"""Read input tables from a folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.paths import ClusterPath
from forecourt.schemas import Columns


class Tables:
    """Reader for a folder of tables, each a Parquet file or directory named ``<name>.parquet``.

    Tables are opened lazily, so the folder only needs to contain those that a query reads.
    """

    def __init__(self, spark: SparkSession, folder: str | ClusterPath):
        self.spark = spark
        self.folder = ClusterPath(spark, str(folder))

    @cached_property
    def sources(self) -> DataFrame:
        return self._read("sources", schemas.SOURCES)

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products", schemas.PRODUCTS)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._read("price_snapshots", schemas.SNAPSHOTS)

    @cached_property
    def runs(self) -> DataFrame:
        return self._read("runs", schemas.RUNS)

    @cached_property
    def station_records(self) -> DataFrame:
        return self._read("station_records", schemas.STATION_RECORDS)

    @cached_property
    def bulletin_cells(self) -> DataFrame:
        return self._read("bulletin_cells", schemas.BULLETIN_CELLS)

    @cached_property
    def raw_files(self) -> DataFrame:
        return self._read("raw_files", schemas.RAW_FILES)

    @cached_property
    def bulletin_pages(self) -> DataFrame:
        return self._read("bulletin_pages", schemas.BULLETIN_PAGES)

    def path(self, name: str) -> ClusterPath:
        return self.folder / f"{name}.parquet"

    def _read(self, name: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(columns)).parquet(
            str(self.path(name))
        )
