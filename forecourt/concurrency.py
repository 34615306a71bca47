"""Parallelism helpers for sizing partitions and running independent Spark actions concurrently."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

MIN_CLUSTER_TASKS = 200
ROWS_PER_TASK_SETTING = "spark.forecourt.rowsPerTask"
ROWS_PER_TASK = 500_000


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_min_task_count(spark: SparkSession) -> int:
    """Return one task per core, with a floor on clusters, where executors may not be allocated yet."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores if is_local(spark) else max(n_cores, MIN_CLUSTER_TASKS)


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed to sort each partition in memory, at least one per core."""
    return max(
        ceil(n_rows / get_rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )


def repartition_by_key(
    df: DataFrame, *key_cols: str, n_rows: int | None = None
) -> DataFrame:
    """Hash-partition by ``key_cols``, scaling the number of partitions with the row count.

    By default Spark uses a fixed partition count or coalesces partitions by compressed size, so
    the data sorted per task grows with the table. Triggers a count unless ``n_rows`` is given.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df.repartition(estimate_task_count(df.sparkSession, n_rows), *key_cols)


def repartition_by_day(
    df: DataFrame, day_col: str, key_col: str, daily_counts: Collection[int]
) -> DataFrame:
    """Repartition for a date-partitioned write, by ``day_col`` and a key hash bucket (``slice``)."""
    n_buckets = max(daily_counts, default=0) // get_rows_per_task(df.sparkSession) + 1
    bucketed_df = df.withColumn("slice", pmod(xxhash64(key_col), lit(n_buckets)))
    return repartition_by_key(bucketed_df, day_col, "slice", n_rows=sum(daily_counts))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently so that straggler tasks do not leave cores idle.

    Results are returned in input order. Waits for all actions before raising the first failure.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
