"""Approximate aggregations using fixed-size mergeable sketches, for dashboards that tolerate error."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from forecourt.functions.dates import month_start

# 2^14 registers: about 16 kB at most, and a standard error of 0.8 percent.
HLL_REGISTER_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def build_station_sketches(records_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of station ids per province and month.

    Ids are hashed first because the sketch ignores empty strings.
    """
    return (
        records_df.dropna(subset=["station_id", "province"])
        .groupBy("province", month_start("raw_day").alias("month"))
        .agg(hll_sketch_agg(xxhash64("station_id"), HLL_REGISTER_BITS).alias("sketch"))
    )


def estimate_station_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct station counts by province, by month, by both and overall.

    A null province or month marks a total over that dimension.
    """
    estimate = hll_sketch_estimate(hll_union_agg("sketch")).alias("n_stations")
    grouped = sketches_df.groupingSets(
        [["province", "month"], ["province"], ["month"]], "province", "month"
    )
    return grouped.agg(estimate).unionByName(
        sketches_df.agg(estimate), allowMissingColumns=True
    )


def estimate_price_quantiles(
    prices_df: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate monthly price quantiles per brand and fuel, within ``rank_error`` of the true rank."""
    accuracy = math.ceil(1 / rank_error)
    estimates = percentile_approx("price_eur", list(QUANTILES.values()), accuracy)
    return (
        prices_df.groupBy(
            "brand", "category", month_start("collected_at").alias("month")
        )
        .agg(count("*").alias("n_prices"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_frequent_brands(records_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all brands with at least ``min_share`` of a month's rows, and none below half that share.

    A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the rows. It is
    sized to keep the error under a quarter of ``min_share``, and the threshold is set at three
    quarters of ``min_share``.
    """
    share_threshold = 0.75 * min_share
    max_items_tracked = lit(math.ceil(16 / min_share))
    return (
        records_df.filter(col("brand").isNotNull())
        .groupBy(month_start("raw_day").alias("month"))
        .agg(
            count("*").alias("n_total"),
            call_function(
                "approx_top_k", "brand", max_items_tracked, max_items_tracked
            ).alias("brands"),
        )
        .select("month", "n_total", inline("brands").alias("brand", "n_rows"))
        .filter(col("n_rows") >= share_threshold * col("n_total"))
        .drop("n_total")
    )
