"""Track day-to-day changes in the stations listed in the feed.

Records are first deduplicated to one row per station and day. This limits every window partition to
one row per day, even for a skewed station id that accounts for a third of the feed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, struct, when

from forecourt.operators.groups import latest_per_key
from forecourt.operators.stations import RECORD_KEY, get_valid_records
from forecourt.schemas import STATION_ATTRS


def build_attribute_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station attributes, which the product table overwrites."""
    station_window = Window.partitionBy("station_id").orderBy("raw_day")
    station_attrs = get_valid_records(records).select(
        "station_id", *RECORD_KEY, struct(*STATION_ATTRS).alias("attrs")
    )
    return (
        latest_per_key(station_attrs, ["station_id", "raw_day"], ["file_name", "pos"])
        .withColumn("previous_attrs", lag("attrs").over(station_window))
        .filter(~col("attrs").eqNullSafe(col("previous_attrs")))
        .select(
            "station_id",
            row_number().over(station_window).alias("version"),
            col("raw_day").alias("valid_from"),
            lead("raw_day").over(station_window).alias("valid_to"),
            "attrs.*",
        )
    )


def station_churn(records: DataFrame) -> DataFrame:
    """Count listed, new, returned and dropped stations per collection day, relative to the previous one."""
    last_listed = lag("raw_day").over(
        Window.partitionBy("station_id").orderBy("raw_day")
    )
    daily_counts = (
        records.select("station_id", "raw_day")
        .dropna()
        .distinct()
        .withColumn("last_listed", last_listed)
        .groupBy("raw_day", "last_listed")
        .agg(count("*").alias("n"))
        .groupBy("raw_day")
        .agg(
            F.sum("n").alias("n_listed"),
            F.sum(when(col("last_listed").isNull(), col("n")).otherwise(0)).alias(
                "n_new"
            ),
            F.max(struct("last_listed", "n")).alias("freshest"),
        )
    )
    daily_window = Window.orderBy("raw_day")
    is_consecutive = col("freshest.last_listed") == lag("raw_day").over(daily_window)
    n_retained = when(is_consecutive, col("freshest.n")).otherwise(0)
    return daily_counts.select(
        "raw_day",
        "n_listed",
        "n_new",
        (col("n_listed") - col("n_new") - n_retained).alias("n_returned"),
        (lag("n_listed", default=0).over(daily_window) - n_retained).alias("n_dropped"),
    )
