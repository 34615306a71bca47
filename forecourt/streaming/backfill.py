"""Backfill a stream by replaying stored rows in arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from forecourt.concurrency import get_rows_per_task
from forecourt.operators.groups import join_group_summary
from forecourt.scratch import materialize
from forecourt.sources.landing import write_landing
from forecourt.streaming.base import TableStream
from forecourt.streaming.ingest import Ingest

DEFAULT_NUM_DELIVERIES = 3


def _assign_deliveries(
    df: DataFrame, arrived_at: str, num_deliveries: int
) -> DataFrame:
    """Add a zero-based ``delivery`` column that splits rows roughly evenly by arrival time.

    The quantile boundaries are approximate, so they are materialized to keep them consistent
    across deliveries.
    """
    if num_deliveries < 2:
        raise ValueError("a backfill needs at least two deliveries")
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = materialize(
        df.agg(percentile_approx(arrived_at, quantiles, 100).alias("at"))
    ).scalar()
    exceeds_boundary = (
        col(arrived_at) > col("cuts")[i] for i in range(num_deliveries - 1)
    )
    delivery_id = sum(flag.cast("int") for flag in exceeds_boundary)
    return (
        df.withColumn("cuts", boundaries)
        .withColumn("delivery", delivery_id)
        .drop("cuts")
    )


def backfill(
    stream: TableStream,
    df: DataFrame,
    arrived_at: str = "landed_at",
    keep_together: Sequence[str] = (),
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Replay ``df`` through a stream in several deliveries and return the stream's result.

    The stream stops after each delivery and resumes from its checkpoint, so a micro-batch is never
    larger than a delivery. Rows with the same ``keep_together`` key go in the same delivery.
    """
    if keep_together:
        groups_df = df.groupBy(*keep_together).agg(F.max(arrived_at).alias(arrived_at))
        group_deliveries_df = _assign_deliveries(
            groups_df, arrived_at, deliveries
        ).drop(arrived_at)
        assigned_df = materialize(
            join_group_summary(df, group_deliveries_df, keep_together)
        )
    else:
        assigned_df = _assign_deliveries(df, arrived_at, deliveries)
    stream.inbox.make_folder()
    # One pass per delivery: a write partitioned by delivery would sort and spill all the rows.
    for (delivery_id,) in sorted(
        assigned_df.select("delivery").dropna().distinct().collect()
    ):
        staging_dir = stream.folder.new_subfolder("delivery")
        writer = (
            assigned_df.filter(col("delivery") == delivery_id)
            .drop("delivery")
            .write.mode("append")
        )
        writer.option("maxRecordsPerFile", get_rows_per_task(stream.spark))
        writer.parquet(str(staging_dir), compression="zstd")
        staging_dir.rename(stream.inbox / staging_dir.name)
        stream.catch_up()
    return stream.result()


def backfill_files(
    ingest: Ingest, files_df: DataFrame, deliveries: int = DEFAULT_NUM_DELIVERIES
) -> None:
    """Land ``files_df`` in deliveries ordered by ``landed_at``, running the ingest after each."""
    assigned_df = _assign_deliveries(files_df, "landed_at", deliveries)
    for delivery_id in range(deliveries):
        write_landing(assigned_df.filter(col("delivery") == delivery_id), ingest.inbox)
        ingest.catch_up()
