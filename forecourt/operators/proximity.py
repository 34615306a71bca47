"""Exact radius and nearest-neighbour searches that avoid quadratic cost in dense areas.

Rows with the same coordinates are deduplicated into one *site*. Sites are indexed in a grid, and
each query *probes* its neighbouring cells. Only sparse cells are compared point by point. A dense
cell is pruned, included in full, or subdivided and probed again, based on its bounding box.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    least,
    lit,
    struct,
    when,
)

from forecourt.concurrency import get_min_task_count
from forecourt.functions import geo
from forecourt.operators.groups import join_group_summary, top_n_per_group
from forecourt.scratch import materialize

DENSE_CELL_THRESHOLD = 128
CELL_SPLIT_FACTOR = 4
MIN_CELL_SIZE_M = 0.001
# Keeps points exactly on the radius in range despite floating-point error.
DISTANCE_TOLERANCE_M = 1e-6


def with_site(rows: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates, adding a ``site`` coordinate key and a Cartesian ``point``."""
    return rows.filter(geo.has_valid_coordinates()).withColumns(
        {"site": concat_ws(",", "lat", "lon"), "point": geo.to_cartesian()}
    )


class _Grid:
    """Spatial index that bins points by ``target`` position into cells, each within a ``parent`` cell.

    ``size`` is the cell size, and ``crowd`` is the point count above which a cell is dense.
    """

    def __init__(self, points_df: DataFrame, size: float, crowd: int):
        self.size, self.crowd = size, crowd
        self.is_refined = "parent" in points_df.columns
        self.points = points_df.withColumn("cell", geo.get_cell_id(col("target"), size))
        if self.is_refined:
            # A probe joins to many more cells in a refined grid, so lower the density threshold.
            crowd //= CELL_SPLIT_FACTOR
        else:
            self.points = self.points.withColumn("parent", col("cell"))
        bbox_min, bbox_max = (
            struct(*(agg_func(f"target.{axis}").alias(axis) for axis in geo.AXES))
            for agg_func in (F.min, F.max)
        )
        self.cells = materialize(
            self.points.groupBy("parent", "cell")
            .agg(
                count("*").alias("n_points"),
                bbox_min.alias("low"),
                bbox_max.alias("high"),
            )
            .withColumn(
                "is_crowded", (col("n_points") > crowd) & lit(size > MIN_CELL_SIZE_M)
            )
        )
        self.has_crowds = not self.cells.filter("is_crowded").isEmpty()

    def first_probes(self, queries_df: DataFrame) -> DataFrame:
        return queries_df.withColumn(
            "parent", explode(geo.get_neighbor_cell_ids(col("point"), self.size))
        )

    def sightings(self, probes_df: DataFrame) -> DataFrame:
        """Join each probe to the candidate cells in its parent and add min and max distance bounds.

        Probes are repartitioned across all cores because their size is a poor predictor of the
        downstream cost.
        """
        probes_df = probes_df.repartition(get_min_task_count(probes_df.sparkSession))
        distance_args = (col("point"), col("low"), col("high"))
        return probes_df.join(self.cells, "parent").withColumns(
            {
                "nearest": geo.min_distance_to_box(*distance_args),
                "farthest": geo.max_distance_to_box(*distance_args),
            }
        )

    def compare_uncrowded(self, candidate_cells_df: DataFrame) -> DataFrame:
        """Join sparse candidate cells to their points and add the ``chord`` distance to each."""
        pairs_df = candidate_cells_df.filter(~col("is_crowded")).join(
            self.points.drop("parent"), "cell"
        )
        return pairs_df.withColumn(
            "chord", geo.chord_distance(col("point"), col("target"))
        )

    def split(self, probes_df: DataFrame) -> "_Grid":
        """Build a finer grid over the cells that are still being probed."""
        probed_cells_df = probes_df.select("parent").distinct()
        points_df = self.points.withColumn("parent", col("cell")).join(
            probed_cells_df, "parent", "left_semi"
        )
        return _Grid(
            materialize(points_df.drop("cell")),
            self.size / CELL_SPLIT_FACTOR,
            self.crowd,
        )


def _refine_probes(candidate_cells_df: DataFrame, *columns: str) -> DataFrame:
    dense_cells_df = candidate_cells_df.filter("is_crowded")
    return materialize(dense_cells_df.select(*columns, col("cell").alias("parent")))


@dataclass(frozen=True)
class Neighbourhoods:
    """Radius search results grouped into *blocks*: single sites or whole cells in dense areas.

    ``reach`` maps each ``site`` to its blocks, which are disjoint and together contain exactly the
    sites in range, including the site itself. ``members`` maps each ``block`` to its sites.
    Neighbourhood metrics can therefore be pre-aggregated once per block and then combined.
    """

    reach: DataFrame
    members: DataFrame


def build_neighbourhoods(
    located_df: DataFrame, radius_m: float, crowd: int = DENSE_CELL_THRESHOLD
) -> Neighbourhoods:
    """Build the neighbourhood of each site in the output of ``with_site``. The radius is inclusive."""
    max_chord = geo.arc_to_chord(radius_m + DISTANCE_TOLERANCE_M)
    sites_df = located_df.select("site", "point").distinct()
    grid = _Grid(sites_df.toDF("member", "target"), 2 * max_chord, crowd)
    probes_df = grid.first_probes(sites_df)
    reach_dfs = []
    member_dfs = [sites_df.select("site", col("site").alias("block"))]
    is_within_radius = col("farthest") <= max_chord
    # Sparse areas are simplest to handle site by site. In a refined grid, any cell can be a block.
    is_block = is_within_radius & col("is_crowded")
    while True:
        candidate_cells_df = grid.sightings(probes_df).filter(
            col("nearest") <= max_chord
        )
        pairs_df = grid.compare_uncrowded(candidate_cells_df.filter(~is_block)).filter(
            col("chord") <= max_chord
        )
        reach_dfs.append(pairs_df.select("site", col("member").alias("block")))
        if grid.has_crowds or grid.is_refined:
            blocks_df = candidate_cells_df.filter(is_block).select("site", "cell")
            reach_dfs.append(blocks_df)
            block_points_df = grid.points.join(
                blocks_df.select("cell").distinct(), "cell", "left_semi"
            )
            member_dfs.append(block_points_df.select("member", "cell"))
        if not grid.has_crowds:
            break
        probes_df = _refine_probes(
            candidate_cells_df.filter(~is_within_radius), "site", "point"
        )
        if probes_df.isEmpty():
            break
        grid = grid.split(probes_df)
        is_block = is_within_radius
    return Neighbourhoods(
        reduce(DataFrame.union, reach_dfs), reduce(DataFrame.union, member_dfs)
    )


def _select_candidate_competitors(located_df: DataFrame, k: int) -> DataFrame:
    """Select the stations that can rank in a site's top ``k`` after excluding any one brand.

    Stations at the same site tie on distance and are ranked by id. After keeping ``k`` per brand,
    the top ``2 * k`` always include the top ``k`` of all other brands, so the result stays exact.
    """
    stations_df = located_df.select("site", "brand", "station_id", "point")
    top_per_brand_df = top_n_per_group(
        stations_df, ["site", "brand"], ["station_id"], k
    )
    return top_n_per_group(top_per_brand_df, ["site"], ["station_id"], 2 * k).select(
        col("station_id").alias("competitor_id"),
        col("brand").alias("competitor_brand"),
        col("point").alias("target"),
    )


def _prune_candidate_cells(grid: _Grid, probes_df: DataFrame, k: int) -> DataFrame:
    """Return the cells that may contain one of a query's ``k`` nearest stations of another brand.

    A cell with at least ``k`` competitors caps the search radius at the farthest corner of its
    bounding box, plus one metre to allow for ties.
    """
    cell_brands_df = grid.points.select(
        "cell", col("competitor_brand").alias("brand")
    ).dropna()
    in_range_df = grid.sightings(probes_df).filter(col("nearest") <= col("limit"))
    n_competitors = col("n_points") - coalesce("count", lit(0))
    query_window = Window.partitionBy("site", "brand")
    distance_bound = F.min(when(n_competitors >= k, col("farthest") + 1)).over(
        query_window
    )
    return (
        join_group_summary(
            in_range_df,
            cell_brands_df.groupBy("cell", "brand").count(),
            ["cell", "brand"],
            "left",
        )
        .filter(n_competitors > 0)
        .withColumn("limit", least("limit", distance_bound))
        .filter(col("nearest") <= col("limit"))
    )


def _is_other_brand() -> Column:
    return coalesce(col("brand") != col("competitor_brand"), lit(True))


def nearest_competitors(
    stations_df: DataFrame,
    k: int = 5,
    radius_m: int = 10_000,
    crowd: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Find each station's ``k`` nearest stations of another brand, ranked by whole metres, then id.

    A null brand is treated as different from every brand. Stations with the same site and brand
    share one query, which fetches ``k + 1`` results because an unbranded station matches itself.
    """
    located_df = materialize(
        with_site(stations_df).select("station_id", "brand", "site", "point")
    )
    max_chord = geo.arc_to_chord(radius_m + 0.5)
    grid = _Grid(
        materialize(_select_candidate_competitors(located_df, k + 1)),
        2 * max_chord,
        crowd,
    )
    queries_df = located_df.drop("station_id").distinct()
    probes_df = grid.first_probes(queries_df).withColumn("limit", lit(max_chord))
    order_cols = ["distance_m", "competitor_id"]
    match_dfs = []
    while True:
        candidate_cells_df = _prune_candidate_cells(grid, probes_df, k + 1)
        match_dfs.append(
            grid.compare_uncrowded(candidate_cells_df)
            .filter((col("chord") <= col("limit")) & _is_other_brand())
            .withColumn("distance_m", floor(geo.chord_to_arc(col("chord")) + 0.5))
            .select("site", "brand", *order_cols)
        )
        if not grid.has_crowds:
            break
        probes_df = _refine_probes(
            candidate_cells_df, "site", "brand", "point", "limit"
        )
        if probes_df.isEmpty():
            break
        grid = grid.split(probes_df)
    nearest_df = top_n_per_group(
        reduce(DataFrame.union, match_dfs), ["site", "brand"], order_cols, k + 1
    )
    competitors_df = join_group_summary(
        located_df, nearest_df, ["site", "brand"]
    ).filter("station_id != competitor_id")
    return top_n_per_group(competitors_df, ["station_id"], order_cols, k).select(
        "station_id", "place", "competitor_id", "distance_m"
    )
