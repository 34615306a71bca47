"""Rank price leaders with PageRank, linking each station to those whose changes it copies a day later.

A *move* is a price change's date and direction encoded as one integer. ``echoes`` holds a station's
moves shifted one day earlier, so the edge weight from A to B is the overlap of A's ``echoes`` and
B's ``moves``.

Stations in a sparse block are linked directly. In a dense block, score flows through one intermediate
*relay* node per move, which needs two edges per station and move instead of one per station pair.
"""

from collections import defaultdict
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    avg,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
    unix_date,
    xxhash64,
)

from forecourt.operators.graphs import compute_steady_state_inflow
from forecourt.operators.groups import join_group_summary
from forecourt.operators.proximity import (
    DENSE_CELL_THRESHOLD,
    build_neighbourhoods,
    with_site,
)
from forecourt.operators.series import overnight_changes
from forecourt.scratch import materialize
from forecourt.workers import register_pickle_by_value

register_pickle_by_value(__name__)

DAMPING = 0.85
# Roughly the number of moves per station. Above this block size, relays need fewer edges than direct links.
MAX_DIRECT_LINKS = 32
HISTORIES_PER_SLICE = 16_384


def _build_nodes(products: DataFrame, prices: DataFrame, fuel: str) -> DataFrame:
    """Return a fuel's products that have valid coordinates, with their ``moves`` (at most one per day)."""
    is_fuel = col("category") == fuel
    encoded_move = 2 * unix_date("collected_at") + (col("change_eur") > 0).cast("int")
    histories = (
        overnight_changes(prices.where(is_fuel))
        .where(col("change_eur") != 0)
        .groupBy("product_id")
        .agg(sort_array(collect_list(encoded_move)).alias("moves"))
    )
    nodes = with_site(products.where(is_fuel)).join(histories, "product_id", "left")
    return nodes.select(
        col("product_id").cast("string").alias("node"), "site", "point", "moves"
    )


def _build_direct_links(followers: DataFrame, leaders: DataFrame) -> DataFrame:
    weight = size(array_intersect("echoes", "moves"))
    return (
        followers.join(leaders, "block")
        .where((col("src") != col("dst")) & arrays_overlap("echoes", "moves"))
        .select("src", "dst", weight.alias("weight"), lit(0).alias("own_weight"))
    )


def _explode_relay_ids(moves_col: str) -> Column:
    return explode(transform(moves_col, lambda move: concat_ws("@", "block", move)))


def _build_relayed_links(
    followers: DataFrame, leaders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the weighted follower-to-relay links and the relay-to-leader edges.

    A follower may also be one of the relay's leaders; ``own_weight`` is that self-loop's part of the weight.
    """
    relay_leaders = leaders.select(_explode_relay_ids("moves").alias("src"), "dst")
    out_degrees = relay_leaders.groupBy("src").agg(count("*").alias("weight"))
    relay_edges = join_group_summary(relay_leaders, out_degrees, ["src"]).select(
        "src", "dst", (1 / col("weight")).alias("share"), lit(0.0).alias("base")
    )
    self_links = relay_leaders.select(
        col("dst").alias("src"), col("src").alias("dst"), lit(1).alias("own_weight")
    )
    links = followers.select("src", _explode_relay_ids("echoes").alias("dst"))
    links = join_group_summary(
        links, out_degrees.withColumnRenamed("src", "dst"), ["dst"]
    )
    return (
        links.join(self_links, ["src", "dst"], "left").fillna({"own_weight": 0}),
        relay_edges,
    )


def _to_bitset(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags > 0, bitorder="little"), "little")


def _count_followers(leaders: pd.DataFrame, followers: pd.DataFrame) -> pd.DataFrame:
    """Count each leader's followers from the union of its moves' bitsets, with one bit per follower history.

    The station counts of the matching histories are summed one bit plane at a time.
    """
    bitsets_by_move = defaultdict(int)
    for position, shifted_moves in enumerate(followers["echoes"]):
        for move in shifted_moves.tolist():
            bitsets_by_move[move] |= 1 << position
    station_counts = followers["count"].to_numpy(np.int64)
    bit_planes = [
        _to_bitset(station_counts >> n & 1)
        for n in range(int(station_counts.max(initial=0)).bit_length())
    ]
    follower_bitsets = (
        reduce(or_, (bitsets_by_move[move] for move in moves.tolist()))
        for moves in leaders["moves"]
    )
    follower_counts = [
        sum((bitset & plane).bit_count() << n for n, plane in enumerate(bit_planes))
        for bitset in follower_bitsets
    ]
    return leaders[["block", "moves"]].assign(n_followers=follower_counts)


def _count_followers_in_dense_blocks(
    followers: DataFrame, leaders: DataFrame, links: DataFrame
) -> DataFrame:
    """Return partial follower counts for leaders in dense blocks, with -1 rows to cancel self-matches.

    A follower counts once however many moves it shares, so counts cannot be summed over relays.
    Stations with identical histories are grouped. Each block's distinct histories are hash-partitioned
    into slices on both sides, and a task compares one leader slice with one follower slice.
    """
    leader_histories = leaders.groupBy("block", "moves").count()
    slice_counts = leader_histories.groupBy("block").agg(
        ceil(count("*") / HISTORIES_PER_SLICE).alias("slices")
    )

    def group_by_slice_pair(
        histories: DataFrame, history_col: str, hashed_col: str, replicated_col: str
    ) -> GroupedData:
        hashed_slice = pmod(xxhash64(history_col), "slices").alias(hashed_col)
        replicated_slice = explode(sequence(lit(0), col("slices") - 1)).alias(
            replicated_col
        )
        block = col("block").alias("block")
        df = join_group_summary(histories, slice_counts, ["block"])
        df = df.select(block, history_col, "count", hashed_slice, replicated_slice)
        return df.groupBy("block", "leader_slice", "follower_slice")

    follower_histories = followers.groupBy("block", "echoes").count()
    partial_counts = (
        group_by_slice_pair(leader_histories, "moves", "leader_slice", "follower_slice")
        .cogroup(
            group_by_slice_pair(
                follower_histories, "echoes", "follower_slice", "leader_slice"
            )
        )
        .applyInPandas(
            _count_followers, "block string, moves array<int>, n_followers bigint"
        )
    )
    self_match_corrections = (
        links.where(col("own_weight") > 0).select("src", lit(-1)).distinct()
    )
    return (
        leaders.join(partial_counts, ["block", "moves"])
        .select("dst", "n_followers")
        .union(self_match_corrections)
    )


def _scores(
    nodes: DataFrame, links: DataFrame, relay_edges: DataFrame | None
) -> DataFrame:
    """Compute PageRank scores, normalised to a mean of 1.

    The score that flows back to a node through its own relays is linear in its score, so the divisor
    below cancels it exactly. Redistributing the score of dangling nodes evenly would only rescale
    all scores, so the final normalisation covers it.
    """
    out_weights = (
        links.groupBy("src")
        .agg(
            F.sum(col("weight") - col("own_weight")).alias("total"),
            F.sum("own_weight").alias("own"),
        )
        .where(col("total") > 0)
        .withColumn("divisor", col("total") + DAMPING * col("own"))
    )
    share = DAMPING * col("weight") / col("divisor")
    edges = links.join(out_weights, "src").select(
        "src", "dst", share.alias("share"), lit(1.0).alias("base")
    )
    inflow = compute_steady_state_inflow(
        edges if relay_edges is None else edges.unionByName(relay_edges)
    )
    correction_factors = out_weights.selectExpr(
        "src AS node", "total / divisor AS kept"
    )
    scores = materialize(
        nodes.join(inflow, "node", "left")
        .join(correction_factors, "node", "left")
        .fillna({"inflow": 0.0, "kept": 1.0})
        .select("node", ((1 + col("inflow")) * col("kept")).alias("score"))
    )
    return scores.withColumn("score", col("score") / scores.agg(avg("score")).scalar())


def compute_price_leadership(
    products: DataFrame,
    prices: DataFrame,
    fuel: str = "diesel",
    radius_m: float = 5_000,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return the nearby follower count and PageRank score of each ``fuel`` product with valid coordinates."""
    nodes = materialize(_build_nodes(products, prices, fuel))
    nodes_with_moves = nodes.where(col("moves").isNotNull())
    neighbourhoods = build_neighbourhoods(nodes_with_moves, radius_m, crowd)
    leaders = nodes_with_moves.join(neighbourhoods.members, "site").withColumnRenamed(
        "node", "dst"
    )
    block_sizes = materialize(
        leaders.groupBy("block").agg(count("*").alias("block_size"))
    )
    shifted_moves = transform("moves", lambda move: move - 2).alias("echoes")
    followers = nodes_with_moves.select(col("node").alias("src"), "site", shifted_moves)
    followers = followers.join(neighbourhoods.reach, "site")

    is_dense = col("block_size") > MAX_DIRECT_LINKS
    sparse_leaders = leaders.join(block_sizes.where(~is_dense), "block")
    links = materialize(_build_direct_links(followers, sparse_leaders))
    partial_counts = links.select("dst", lit(1).alias("n_followers"))
    relay_edges = None
    dense_blocks = block_sizes.where(is_dense)
    if not dense_blocks.isEmpty():
        dense_dfs = [
            materialize(df.join(dense_blocks, "block")) for df in (followers, leaders)
        ]
        relayed_links, relay_edges = _build_relayed_links(*dense_dfs)
        relayed_links = materialize(relayed_links)
        links = links.unionByName(relayed_links)
        partial_counts = partial_counts.union(
            _count_followers_in_dense_blocks(*dense_dfs, relayed_links)
        )

    follower_counts = (
        partial_counts.groupBy("dst").sum("n_followers").toDF("node", "n_followers")
    )
    return (
        _scores(nodes, links, relay_edges)
        .join(follower_counts, "node", "left")
        .fillna({"n_followers": 0})
        .select(col("node").cast("bigint").alias("product_id"), "n_followers", "score")
    )
