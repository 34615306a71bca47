"""Skew-tolerant per-group operations, for data where one group holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    get,
    max_by,
    posexplode,
    sort_array,
    struct,
)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each ``key``.

    The aggregation combines on the map side, so a hot key shuffles only one row per task.
    """
    non_key_struct = struct(*(name for name in df.columns if name not in key))
    latest_df = df.groupBy(*key).agg(
        max_by(non_key_struct, struct(*order_by)).alias("winner")
    )
    return latest_df.select(*key, "winner.*")


def top_n_per_group(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the row number limit before the shuffle, so a hot key shuffles only ``n``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def join_group_summary(
    df: DataFrame, summary: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary using null-safe equality on ``key``.

    Use this instead of a window over a group of unbounded size. The null-safe join keys give each
    side its own exchange, which adaptive query execution needs to split skewed partitions.
    """
    key_aliases = {name: f"summary_{name}" for name in key}
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_cumulative_count(
    histogram: DataFrame, key: Sequence[str], value_col: Column | str
) -> DataFrame:
    """Add ``n_through`` (rows at or below the value) and ``n_total`` to a histogram of counts ``n``.

    The window runs over a group's distinct values rather than its underlying rows.
    """
    group_window = Window.partitionBy(*key)
    return histogram.withColumns(
        {
            "n_through": F.sum("n").over(group_window.orderBy(value_col)),
            "n_total": F.sum("n").over(group_window),
        }
    )


def exact_median(
    df: DataFrame, key: Sequence[str], value_col: str, bucket_width: int
) -> DataFrame:
    """Compute the exact ``median`` of a high-cardinality integer column without sorting whole groups.

    Bucket counts locate the one or two buckets that contain the middle ranks. Only the distinct
    values in those buckets, at most ``bucket_width`` each, are then sorted.
    """
    bucketed = df.filter(col(value_col).isNotNull()).select(
        *key, value_col, floor(col(value_col) / bucket_width).alias("bucket")
    )
    middle_ranks = [floor((col("n_total") + offset) / 2) for offset in (1, 2)]
    contains_lower_median, contains_upper_median = (
        rank.between(col("n_through") - col("n") + 1, col("n_through"))
        for rank in middle_ranks
    )
    bucket_counts = bucketed.groupBy(*key, "bucket").agg(count("*").alias("n"))
    median_buckets = (
        with_cumulative_count(bucket_counts, key, "bucket")
        .filter(contains_lower_median | contains_upper_median)
        .select(
            *key, "bucket", "n_total", (col("n_through") - col("n")).alias("n_before")
        )
    )
    bucket_window = Window.partitionBy(*key, "bucket").orderBy(value_col)
    return (
        bucketed.join(median_buckets, [*key, "bucket"])
        .groupBy(*median_buckets.columns, value_col)
        .agg(count("*").alias("n"))
        .withColumn("n_through", col("n_before") + F.sum("n").over(bucket_window))
        .filter(contains_lower_median | contains_upper_median)
        .groupBy(*key)
        .agg(avg(value_col).alias("median"))
    )


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return a column's distinct dates as ``day``, with ``day_no``, ``previous_day`` and ``next_day``.

    The result has one row per date regardless of data volume, so it is safe to broadcast.
    """
    days = (
        df.select(date_col)
        .distinct()
        .agg(sort_array(collect_list(date_col)).alias("days"))
    )
    return days.select("days", posexplode("days").alias("day_no", "day")).select(
        "day",
        "day_no",
        get("days", col("day_no") - 1).alias("previous_day"),
        get("days", col("day_no") + 1).alias("next_day"),
    )
