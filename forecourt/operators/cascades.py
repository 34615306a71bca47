"""Trace price cuts as they propagate between neighbouring stations on consecutive days.

Uses minimum-label propagation: each cut starts as its own origin and adopts the smallest origin,
ordered by date and then product, of the cuts it follows. Each hop takes one day, so the earliest
origin is also the root of the longest path, and depth is the number of days since that origin.

A cut cannot follow a cut of the same product, so only the top two candidates per block and day are
needed, regardless of block size. In each iteration, updated cuts propagate their origins one hop,
and pointer jumping (adopting the origin's origin) halves the remaining length of long paths.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_from_unix_date,
    lit,
    struct,
    unix_date,
)

from forecourt.operators.groups import join_group_summary, top_n_per_group
from forecourt.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    Neighbourhoods,
    build_neighbourhoods,
    with_site,
)
from forecourt.operators.series import overnight_changes
from forecourt.scratch import IterationCheckpoint, materialize, materialize_result

BLOCK_DAY_KEY = ["block", "day"]


def _find_cascade_origins(cuts: DataFrame, neighbourhoods: Neighbourhoods) -> DataFrame:
    """Find the ``origin`` of each ``cut``. Both columns are ``(day, product_id)`` structs."""
    next_day = (col("cut.day") + 1).alias("day")
    leaders = materialize(
        cuts.join(neighbourhoods.members, "site").select("cut", "block", next_day)
    )
    followers = cuts.join(neighbourhoods.reach, "site").select(
        "cut", "block", "cut.day"
    )
    followers = materialize(
        followers.join(leaders.select(*BLOCK_DAY_KEY).distinct(), BLOCK_DAY_KEY)
    )

    state = cuts.select(
        "cut", col("cut").alias("origin"), lit(True).alias("has_changed")
    )
    checkpoint = IterationCheckpoint()
    metrics = {"changes": True}
    while metrics["changes"]:
        changed = state.filter("has_changed").select(
            "cut", col("origin").alias("offered")
        )
        candidates = changed.join(leaders, "cut").withColumnRenamed("cut", "leader")
        top_candidates = top_n_per_group(
            candidates, BLOCK_DAY_KEY, ["offered", "leader"], 2
        )
        hops = join_group_summary(followers, top_candidates, BLOCK_DAY_KEY).filter(
            "cut.product_id != leader.product_id"
        )
        pointer_jumps = state.join(changed.withColumnRenamed("cut", "origin"), "origin")
        updates = hops.select("cut", "offered").union(
            pointer_jumps.select("cut", "offered")
        )
        # Ties keep the current origin because false sorts before true.
        min_origin = F.min(struct("origin", "has_changed")).alias("least")
        state, metrics = checkpoint.advance(
            state.withColumn("has_changed", lit(False))
            .union(updates.withColumn("has_changed", lit(True)))
            .groupBy("cut")
            .agg(min_origin)
            .select("cut", "least.*"),
            changes=bool_or("has_changed"),
        )
    return state


def price_cut_cascades(
    prices: DataFrame,
    fuel: str = "diesel",
    min_cut: Decimal = Decimal("0.020"),
    radius_m: float = 5_000,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return overnight price cuts of geolocated products, with their cascade depth and origin."""
    changes = overnight_changes(prices.filter(col("category") == fuel))
    cut_key = struct(unix_date("collected_at").alias("day"), "product_id").alias("cut")

    def build_cascades() -> DataFrame:
        located_cuts = with_site(changes.filter(col("change_eur") <= -min_cut))
        cuts = materialize(located_cuts.select(cut_key, "change_eur", "site", "point"))
        return cuts.join(
            _find_cascade_origins(cuts, build_neighbourhoods(cuts, radius_m, crowd)),
            "cut",
        ).select(
            "cut.product_id",
            date_from_unix_date("cut.day").alias("cut_date"),
            (-col("change_eur")).alias("cut_eur"),
            (col("cut.day") - col("origin.day")).alias("depth"),
            date_from_unix_date("origin.day").alias("origin_date"),
            col("origin.product_id").alias("origin_product_id"),
        )

    return materialize_result(prices.sparkSession, build_cascades)
