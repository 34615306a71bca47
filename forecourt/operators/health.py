"""Load health and reliability metrics derived from the run log.

There are only a few sources, so every source is a hot key. To avoid sorting all of a source's runs
in one task, runs are first aggregated by day, id range or duration bucket.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    shiftright,
    struct,
    when,
)

from forecourt.functions.dates import (
    MICROSECOND,
    elapsed_microseconds,
    week_start,
    utc_date,
    utc_midnight,
)
from forecourt.operators.groups import exact_median, latest_per_key
from forecourt.operators.prices import (
    get_station_price_dates,
    get_station_products,
    with_source_name,
)
from forecourt.sources.tables import Tables

STALE_AFTER = timedelta(days=3)
RECENT_RUN_LIMIT = 8

MICROS_PER_SECOND = 1_000_000
ID_RANGE_BITS = 16
SOURCE_WEEK_KEY = ["source", "week"]


def run_state(as_of: Column, stale_after: timedelta = STALE_AFTER) -> Column:
    """Classify a source's health from its latest run. Age is measured from the start of the run."""
    return (
        when(col("run_id").isNull(), "no_runs")
        .when(
            elapsed_microseconds("started_at", as_of) >= stale_after // MICROSECOND,
            "stale",
        )
        .when(col("status") == "ok", "healthy")
        .otherwise("not_ok")
    )


def recent_runs(
    runs: DataFrame, sources: DataFrame, limit: int = RECENT_RUN_LIMIT
) -> DataFrame:
    """Return the most recent runs, ordered by run id rather than by timestamp."""
    runs_with_source = with_source_name(runs, sources).select(
        col("id").alias("run_id"),
        "source",
        "started_at",
        "status",
        "items_ok",
        "items_failed",
    )
    return runs_with_source.orderBy(desc("run_id")).limit(limit)


def get_latest_run_per_source(
    recent_runs: DataFrame, as_of: datetime, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return each source's latest run from the output of ``recent_runs``, with its state at ``as_of``."""
    latest_runs = latest_per_key(recent_runs, ["source"], ["run_id"])
    return latest_runs.withColumn("state", run_state(lit(as_of), stale_after))


def is_healthy(
    tables: Tables, as_of: datetime, stale_after: timedelta = STALE_AFTER
) -> Column:
    """Return whether there are recent runs and every source among them is healthy."""
    states = get_latest_run_per_source(
        recent_runs(tables.runs, tables.sources), as_of, stale_after
    )
    return coalesce(
        states.agg(bool_and(col("state") == "healthy")).scalar(), lit(False)
    )


def station_count(tables: Tables) -> Column:
    """Count the distinct stations that have ever had a product."""
    return get_station_products(tables).agg(count_distinct("station_id")).scalar()


def price_point_count(tables: Tables) -> Column:
    """Count all snapshots, including those with no matching source."""
    return tables.snapshots.agg(count("*")).scalar()


def compute_load_status(
    tables: Tables, as_of: datetime, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return one row with counts of stations, price points and days with station prices, plus the health flag."""
    day_count_df = get_station_price_dates(tables).agg(
        count_distinct("collected_at").alias("n_days")
    )
    return day_count_df.select(
        station_count(tables).alias("n_stations"),
        price_point_count(tables).alias("n_points"),
        "n_days",
        is_healthy(tables, as_of, stale_after).alias("healthy"),
    )


def source_health_history(
    runs: DataFrame, sources: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return each source's state at the end of every UTC day in the run log's date range."""
    dated_runs = runs.withColumn("check_date", utc_date("started_at"))
    daily_latest_runs = dated_runs.groupBy("source_id", "check_date").agg(
        F.max(struct(col("id").alias("run_id"), "status", "started_at")).alias("run")
    )
    date_range = dated_runs.agg(
        sequence(F.min("check_date"), F.max("check_date"))
    ).scalar()
    date_spine = sources.withColumn("days", date_range).select(
        col("id").alias("source_id"),
        col("name").alias("source"),
        explode("days").alias("check_date"),
    )
    cumulative_window = Window.partitionBy("source_id").orderBy("check_date")
    return (
        date_spine.join(daily_latest_runs, ["source_id", "check_date"], "left")
        .withColumn("run", F.max("run").over(cumulative_window))
        .select("source", "check_date", "run.*")
        .withColumn(
            "state", run_state(utc_midnight(date_add("check_date", 1)), stale_after)
        )
        .drop("started_at")
    )


def _longest_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return the maximum number of consecutive failed runs per source and week.

    Streaks are first computed within id ranges. Each range's trailing streak is then merged with
    the leading streaks of the ranges that follow.
    """
    is_failed = col("status") == "failed"
    id_range_window = Window.partitionBy(*SOURCE_WEEK_KEY, "id_range").orderBy("id")
    range_streaks = (
        runs.withColumn("id_range", shiftright("id", ID_RANGE_BITS))
        .withColumn("breaks", count_if(~is_failed).over(id_range_window))
        .groupBy(*SOURCE_WEEK_KEY, "id_range", "breaks")
        .agg(count_if(is_failed).alias("length"))
        .groupBy(*SOURCE_WEEK_KEY, "id_range")
        .agg(
            F.max("length").alias("longest"),
            F.max(when(col("breaks") == 0, col("length"))).alias("opening"),
            max_by("length", "breaks").alias("closing"),
            (F.max("breaks") > 0).alias("is_broken"),
        )
    )
    source_week_window = Window.partitionBy(*SOURCE_WEEK_KEY).orderBy("id_range")
    streak_window = Window.partitionBy(*SOURCE_WEEK_KEY, "stretch").orderBy("id_range")
    return (
        range_streaks.withColumn(
            "stretch", count_if("is_broken").over(source_week_window)
        )
        .withColumn("running", F.sum("closing").over(streak_window))
        .withColumn(
            "continued", lag("running").over(source_week_window) + col("opening")
        )
        .groupBy(*SOURCE_WEEK_KEY)
        .agg(F.max(greatest("longest", "continued")).alias("longest_failure_streak"))
    )


def run_reliability(runs: DataFrame, sources: DataFrame) -> DataFrame:
    """Aggregate run outcomes, item counts, longest failure streak and durations per source and UTC week."""
    weekly_runs = with_source_name(runs, sources).withColumns(
        {
            "week": week_start(utc_date("started_at")),
            "micros": elapsed_microseconds("started_at", "finished_at"),
        }
    )
    totals = weekly_runs.groupBy(*SOURCE_WEEK_KEY).agg(
        count("*").alias("n_runs"),
        count_if(col("status") == "ok").alias("n_ok"),
        count_if(col("status") == "failed").alias("n_failed"),
        count_if(col("finished_at").isNull()).alias("n_unfinished"),
        F.sum("items_ok").alias("items_ok"),
        F.sum("items_failed").alias("items_failed"),
        F.max("micros").alias("max_micros"),
    )
    medians = exact_median(
        weekly_runs, SOURCE_WEEK_KEY, "micros", bucket_width=MICROS_PER_SECOND
    )
    return (
        totals.join(_longest_failure_streaks(weekly_runs), SOURCE_WEEK_KEY)
        .join(medians, SOURCE_WEEK_KEY, "left")
        .withColumn("median_seconds", col("median") / MICROS_PER_SECOND)
        .withColumn("max_seconds", col("max_micros") / MICROS_PER_SECOND)
        .drop("median", "max_micros")
    )
