"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from forecourt.llm.arrays import iter_slices
from forecourt.scratch import materialize_result

# Delete shuffle files as soon as each intermediate table is written, and compress it with zstd.
LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid4().hex[:12].translate(str.maketrans('0123456789', 'ghijklmnop'))}"


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-limited slices. The first column must be the text."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*(array[row_slice] for array in arrays))
            for row_slice in iter_slices(arrays[0])
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF for a filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(*columns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    struct_col = temp_column_name("fields")
    df = df.withColumn(struct_col, struct)
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_lookup(
    df: DataFrame, table: DataFrame, **join_keys: Column
) -> tuple[DataFrame, str]:
    """Left-join ``table`` on ``join_keys``, which maps its column names to expressions on ``df``.

    Returns the joined DataFrame and the name of a new struct column containing the matched row.
    """
    match_col = temp_column_name("found")
    conditions = [col(match_col)[field] == value for field, value in join_keys.items()]
    return (
        df.join(table.select(F.struct("*").alias(match_col)), conditions, "left"),
        match_col,
    )


@contextmanager
def _low_disk_usage(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in LOW_DISK_USAGE_CONF}
    overrides = {
        key: value
        for key, value in LOW_DISK_USAGE_CONF.items()
        if value != original_conf[key]
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.set(key, original_conf[key])


def run_staged_job(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Run a job that materializes intermediate tables, keeping only its result on shared storage."""
    with _low_disk_usage(spark):
        return materialize_result(spark, build)
