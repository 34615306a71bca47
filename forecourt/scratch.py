"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from forecourt.concurrency import is_local
from forecourt.paths import ClusterPath, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_job_folder: ContextVar[OwnFolder | None] = ContextVar("job_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> ClusterPath:
    """Return the configured checkpoint folder.

    If none is configured, only a local session falls back to a temporary folder. On a cluster,
    executors would not be able to read each other's files there.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return ClusterPath(spark, checkpoint_dir)
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return ClusterPath(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = get_checkpoint_folder(spark).new_subfolder(f"forecourt-{label}")
    folder.remove_at_exit()
    return folder


@contextmanager
def job_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running apps do not accumulate them."""
    folder = get_checkpoint_folder(spark).new_subfolder("forecourt-job")
    token = _job_folder.set(folder)
    try:
        yield
    finally:
        _job_folder.reset(token)
        folder.remove()


def _create_table_folder(spark: SparkSession) -> OwnFolder:
    job_folder = _job_folder.get()
    return (
        job_folder.new_subfolder("rows")
        if job_folder
        else create_scratch_folder(spark, "rows")
    )


def _write_and_read_back(
    df: DataFrame, folder: OwnFolder, compression: str | None = None
) -> DataFrame:
    df.write.mode("append").parquet(str(folder), compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, avoids recomputation across consumers, and gives the planner actual
    size statistics, so that it broadcasts the result only if it really is small.
    """
    return _write_and_read_back(df, _create_table_folder(df.sparkSession), compression)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    folder = _create_table_folder(spark)
    with job_scratch(spark):
        return _write_and_read_back(build_df(), folder)


class IterationCheckpoint:
    """Checkpoints an iterative computation on shared storage, keeping only the latest version."""

    def __init__(self) -> None:
        self._folder: OwnFolder | None = None

    def advance(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint ``df`` and compute ``metrics`` on it. It may depend on the previous version."""
        previous_folder, self._folder = self._folder, _create_table_folder(
            df.sparkSession
        )
        df = _write_and_read_back(df, self._folder)
        if previous_folder:
            previous_folder.remove()
        agg_exprs = (metric.alias(name) for name, metric in metrics.items())
        return df, df.agg(*agg_exprs).first().asDict()
