"""Base classes for streaming jobs with checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.concurrency import get_min_task_count
from forecourt.functions.dates import is_on, month_start
from forecourt.paths import ClusterPath
from forecourt.schemas import STATION_RECORDS, Columns, to_ddl
from forecourt.sources.landing import NO_AGE_LIMIT
from forecourt.sources.parquet_table import ParquetTable

PARALLELISM_CONFIG_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)


@contextmanager
def _use_cluster_parallelism(spark: SparkSession) -> Iterator[None]:
    """Use one task per core for state partitions and file listing, unless already configured.

    Adaptive query execution tunes neither. A streaming query copies the session config when it
    starts, so the settings are restored immediately afterwards.
    """
    unset_keys = [
        key for key in PARALLELISM_CONFIG_KEYS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, get_min_task_count(spark))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class FileStream(ABC):
    """A job that reads each new file under ``inbox`` once and stores its state under ``folder``.

    Spark replays the last micro-batch after a crash, so ``write_batch`` must be idempotent.
    """

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, input_dir: str, state_dir: str):
        self.spark = spark
        self.inbox = ClusterPath(spark, input_dir)
        self.folder = ClusterPath(spark, state_dir)

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    def start(self, **trigger) -> StreamingQuery:
        """Start from the checkpoint, with a trigger such as ``processingTime="5 minutes"``."""
        writer = (
            self.rows()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(self.folder / "progress"))
            .foreachBatch(self.write_batch)
        )
        with _use_cluster_parallelism(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


class TableStream(FileStream):
    """A stream over table deliveries: complete Parquet directories moved into ``inbox``."""

    input_columns: ClassVar[Columns] = STATION_RECORDS

    def arrivals(self) -> DataFrame:
        reader = self.spark.readStream.schema(to_ddl(self.input_columns))
        return reader.option("maxFileAge", NO_AGE_LIMIT).parquet(str(self.inbox / "*"))

    def rows(self) -> DataFrame:
        return self.arrivals()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""


class DayLogStream(TableStream):
    """A stream that logs each compacted micro-batch and recomputes the affected days.

    The log is partitioned by day, so the cost of a micro-batch depends on the size of the affected
    partitions rather than the length of the history.
    """

    day_column: ClassVar[str] = "raw_day"
    log_columns: ClassVar[Columns]
    result_columns: ClassVar[Columns]

    def __init__(self, spark: SparkSession, input_dir: str, state_dir: str):
        super().__init__(spark, input_dir, state_dir)
        self.log = ParquetTable(
            self.folder / "log", self.log_columns, [self.day_column]
        )
        self.table = ParquetTable(
            self.folder / "result",
            {**self.result_columns, "month": "date"},
            partition_by=["month"],
        )

    @abstractmethod
    def log_batch(self, batch_df: DataFrame, batch_id: int) -> set[date]:
        """Idempotently merge a micro-batch into the log and return the affected days."""

    @abstractmethod
    def refresh(self, days: set[date]) -> None:
        """Update the result table after rows have been logged for the given days."""

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.recover()
        self.table.recover()
        if days := self.log_batch(batch_df, batch_id):
            self.refresh(days)

    def is_on(self, days: Collection[date]) -> Column:
        return is_on(self.day_column, days)

    def logged_on(self, days: Collection[date]) -> DataFrame:
        return self.log.read_partitions(f"{self.day_column}={day}" for day in days)

    def results_around(self, days: Collection[date]) -> DataFrame:
        """Read the monthly result partitions that contain the given days."""
        return self.table.read_partitions(self._months(days)).drop("month")

    def rewrite_months(self, results_df: DataFrame) -> None:
        self.table.rewrite_partitions(self._with_month(results_df))

    def replace_days(self, days: Collection[date], results_df: DataFrame) -> None:
        self.rewrite_months(
            self.results_around(days).filter(~self.is_on(days)).unionByName(results_df)
        )

    def _with_month(self, df: DataFrame) -> DataFrame:
        return df.withColumn("month", month_start(self.day_column))

    @staticmethod
    def _months(days: Collection[date]) -> set[str]:
        return {f"month={day.replace(day=1)}" for day in days}
