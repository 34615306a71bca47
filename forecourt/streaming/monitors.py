"""Streaming jobs that monitor data arrivals and load runs."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    lead,
    lit,
    nvl,
    shiftright,
    struct,
    unix_seconds,
    when,
)

from forecourt.functions.dates import (
    MICROSECOND,
    elapsed_microseconds,
    month_start,
    time_bucket_start,
    utc_date,
)
from forecourt.operators import stations
from forecourt.operators.merge import changes
from forecourt.operators.prices import with_source_name
from forecourt.schemas import FILE_KEY, RUNS, to_ddl
from forecourt.scratch import job_scratch, materialize
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.tables import Tables
from forecourt.streaming.base import DayLogStream, TableStream

HOUR_KEY = {"landed_on": "date", "window_start": "timestamp"}
BLOCK_KEY = HOUR_KEY | FILE_KEY | {"block": "int"}
ARRIVAL_COUNT_COLUMNS = ("n_rows", "n_records", "n_files", "n_late", "n_bad")
# Maps each run metric to its data type and the aggregate function that combines partial results.
RUN_METRICS = {
    "first_start": ("timestamp", F.min),
    "last_start": ("timestamp", F.max),
    "last_finish": ("timestamp", F.max),
    "n_runs": ("bigint", F.sum),
    "n_not_ok": ("bigint", F.sum),
    "items_ok": ("bigint", F.sum),
}
RUN_METRICS_TYPE = f"struct<{to_ddl({name: data_type for name, (data_type, _) in RUN_METRICS.items()})}>"
SLOT_KEY = {"source_id": "bigint", "slot": "timestamp"}
SLOT_COLUMNS = SLOT_KEY | {
    "own": RUN_METRICS_TYPE,
    "session": RUN_METRICS_TYPE,
    "is_last": "boolean",
    "month": "date",
}


class ArrivalMonitor(DayLogStream):
    """Maintain exact counts of rows, records, files, late records and bad records per UTC hour.

    The log has one row per hour, file and block of 64 record positions. The ``seen`` and ``bad``
    bitmaps mark which positions were received and which failed validation.
    """

    day_column = "landed_on"
    log_columns = BLOCK_KEY | dict.fromkeys(
        ["seen", "bad", "n_rows", "batch_id"], "bigint"
    )
    result_columns = HOUR_KEY | dict.fromkeys(ARRIVAL_COUNT_COLUMNS, "bigint")

    def log_batch(self, batch_df: DataFrame, batch_id: int) -> set[date]:
        """Log a batch separately from the compacted history, so a replay overwrites its rows."""
        with job_scratch(self.spark):
            entries_df = materialize(
                self.condense(batch_df).withColumn("batch_id", lit(batch_id))
            )
            if days := {
                day
                for (day,) in entries_df.select(self.day_column).distinct().collect()
            }:
                history_df = self.logged_on(days).filter(
                    ~col("batch_id").eqNullSafe(batch_id)
                )
                self.log.rewrite_partitions(
                    self.compact(history_df).unionByName(entries_df, True)
                )
        return days

    def condense(self, batch_df: DataFrame) -> DataFrame:
        position_mask = expr("shiftleft(1L, zeroifnull(pos) & 63)")
        records_df = stations.validate_records(batch_df).select(
            utc_date("landed_at").alias("landed_on"),
            time_bucket_start("landed_at", timedelta(hours=1)).alias("window_start"),
            *FILE_KEY,
            shiftright("pos", 6).alias("block"),
            position_mask.alias("seen"),
            when(col("is_bad"), position_mask).otherwise(0).alias("bad"),
            lit(1).alias("n_rows"),
        )
        return self.compact(records_df)

    def compact(self, log_df: DataFrame) -> DataFrame:
        bitmap_aggs = (bit_or(name).alias(name) for name in ("seen", "bad"))
        return log_df.groupBy(*BLOCK_KEY).agg(
            *bitmap_aggs, F.sum("n_rows").alias("n_rows")
        )

    def refresh(self, days: set[date]) -> None:
        n_seen = bit_count("seen")
        is_late = col("landed_on") > col("raw_day")
        hourly_counts_df = (
            self.compact(self.logged_on(days))
            .groupBy(*HOUR_KEY, *FILE_KEY)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.sum(n_seen).alias("n_records"),
                lit(1).alias("n_files"),
                F.sum(when(is_late, n_seen).otherwise(0)).alias("n_late"),
                F.sum(bit_count("bad")).alias("n_bad"),
            )
            .groupBy(*HOUR_KEY)
            .agg(*(F.sum(name).alias(name) for name in ARRIVAL_COUNT_COLUMNS))
        )
        self.replace_days(days, hourly_counts_df)

    def result(self) -> DataFrame:
        return self.table.read().select("window_start", *ARRIVAL_COUNT_COLUMNS)


class LoadSessions(TableStream):
    """Sessionize each source's runs, ending a session at a gap longer than ``max_pause``.

    Runs that start in the same slot (a tumbling window of that length) always share a session.
    The table has one row per source and slot, with the slot's metrics in ``own`` and cumulative
    metrics in ``session``. A micro-batch recomputes the latter from one slot before its earliest,
    so a late run can still merge two sessions without reading older slots. Spark's session windows
    would require a watermark.
    """

    input_columns = RUNS
    output_mode = "update"
    max_pause = timedelta(minutes=30)

    def __init__(
        self, spark: SparkSession, input_dir: str, state_dir: str, store_root: str
    ):
        super().__init__(spark, input_dir, state_dir)
        self.store_root = store_root
        self.table = ParquetTable(
            self.folder / "result", SLOT_COLUMNS, partition_by=["month"]
        )

    def rows(self) -> DataFrame:
        slot_metrics = struct(
            F.min("started_at"),
            F.max("started_at"),
            F.max("finished_at"),
            count("*"),
            count_if(col("status") != "ok"),
            F.sum("items_ok"),
        )
        slot = time_bucket_start("started_at", self.max_pause).alias("slot")
        return (
            self.arrivals()
            .groupBy("source_id", slot)
            .agg(slot_metrics.cast(RUN_METRICS_TYPE).alias("own"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.recover()
        with job_scratch(self.spark):
            batch_df = materialize(batch_df)
            min_slot_seconds = batch_df.agg(F.min(unix_seconds("slot"))).first()[0]
            if min_slot_seconds is None:
                return
            start_slot = datetime.fromtimestamp(min_slot_seconds, UTC) - self.max_pause
            first_partition = f"month={start_slot.date().replace(day=1)}"
            partitions = [
                name
                for name in self.table.path.folder_names()
                if name >= first_partition
            ]
            existing_df = self.table.read_partitions(partitions).filter(
                col("slot") >= start_slot
            )
            slots_df = existing_df.join(
                batch_df, list(SLOT_KEY), "left_anti"
            ).unionByName(batch_df, True)
            changed_df = materialize(
                changes(
                    existing_df, self._carried(slots_df, start_slot), list(SLOT_KEY)
                )
            )
            self.table.upsert(
                changed_df, list(SLOT_KEY), self.table.partitions_of(changed_df)
            )

    def _carried(self, slots_df: DataFrame, start_slot: datetime) -> DataFrame:
        """Compute cumulative session metrics, seeded with those stored at ``start_slot``."""
        source_window = Window.partitionBy("source_id").orderBy("slot")
        session_window = Window.partitionBy("source_id", "session_no").orderBy("slot")
        gap = elapsed_microseconds(
            "own.last_start", lead("own.first_start").over(source_window)
        )
        metrics = when(col("slot") == start_slot, col("session")).otherwise(col("own"))
        running_metrics = (
            agg_fn(metrics[name]).over(session_window)
            for name, (_, agg_fn) in RUN_METRICS.items()
        )
        session_no = count_if("is_last").over(
            source_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            slots_df.withColumn(
                "is_last", nvl(gap > self.max_pause // MICROSECOND, lit(True))
            )
            .withColumn("session_no", session_no)
            .withColumn("session", struct(*running_metrics).cast(RUN_METRICS_TYPE))
            .withColumn("month", month_start(utc_date("slot")))
        )

    def result(self) -> DataFrame:
        sources_df = Tables(self.spark, self.store_root).sources
        session_ends_df = with_source_name(
            self.table.read().filter("is_last"), sources_df
        )
        return session_ends_df.select("source", "session.*")
