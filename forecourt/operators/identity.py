"""Entity resolution for physical sites that are re-registered under a new station id.

A re-registered site often has a new brand, a differently spelled address and coordinates a few
metres off, while a competitor across the road can be just as close. The two are distinguished by
address, and by requiring that a successor first appears after its predecessor was last listed.

Stations that open, or close, on the same day at the same location form a *cohort*. Cohorts are
matched first and stations are paired afterwards, which avoids pairwise comparison of co-located stations.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    datediff,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    md5,
    min_by,
    nvl,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)

from forecourt.functions import geo
from forecourt.functions.dates import utc_date
from forecourt.functions.numbers import extract_number_string
from forecourt.functions.text import spelling_key
from forecourt.operators.components import connected_components
from forecourt.operators.groups import join_group_summary
from forecourt.operators.stations import COORDINATES
from forecourt.scratch import IterationCheckpoint, materialize

LOCATION_COLUMNS = ("province", "municipality", "address", "lat", "lon")
SIDES = ("old", "new")
SAME_ADDRESS_RADIUS_M = 250.0
SAME_LOCATION_RADIUS_M = 30.0
MAX_ADDRESS_EDIT_RATIO = 0.25


def _get_location_date_ranges(records: DataFrame) -> DataFrame:
    """Return the first and last ``day`` per station and location, including records with invalid fields."""
    by_location = records.dropna(subset=["station_id"]).groupBy(
        "station_id", *LOCATION_COLUMNS
    )
    return (
        by_location.agg(array(F.min("raw_day"), F.max("raw_day")).alias("days"))
        .withColumns(
            {name: extract_number_string(name).cast("double") for name in COORDINATES}
        )
        .select("station_id", explode("days").alias("day"), *LOCATION_COLUMNS)
    )


def _compute_station_lifetimes(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return two rows per station id, with the date and location of its ``first`` and ``last`` observation.

    Null location fields are filled from the observation closest in time that has a value.
    """
    product_observations = products.select(
        "station_id", utc_date("first_seen_at").alias("day"), *LOCATION_COLUMNS
    )
    observations = _get_location_date_ranges(records).unionByName(product_observations)
    observations = observations.withColumn(
        "point", when(geo.has_valid_coordinates(), geo.to_cartesian())
    )

    def aggregate_observations(agg_fn: Callable[[Column], Column]) -> Column:
        location_fields = (
            agg_fn(when(col(name).isNotNull(), struct("day", name)))[name].alias(name)
            for name in ("province", "municipality", "address", "point")
        )
        return struct(agg_fn(col("day")).alias("day"), *location_fields)

    town = concat_ws("/", spelling_key("province"), spelling_key("municipality"))
    street = nvl(spelling_key("address"), lit(""))
    cohort = struct("day", town.alias("town"), street.alias("street"), "point")
    return (
        observations.groupBy("station_id")
        .agg(
            aggregate_observations(F.min).alias("first"),
            aggregate_observations(F.max).alias("last"),
        )
        .unpivot("station_id", ["first", "last"], "end", "sighting")
        .select("station_id", "end", "sighting.*")
        .select("station_id", "end", "day", cohort.alias("cohort"))
        .withColumn("cohort_id", md5(to_json(struct("end", "cohort"))))
    )


def _with_location_keys(lifetimes: DataFrame, cell_ids: Column, side: str) -> DataFrame:
    """Return one row per cohort and blocking key: its normalised address and each of ``cell_ids``."""
    cohort = col("cohort")
    address_key = when(cohort.street != "", concat_ws("/", cohort.town, cohort.street))
    cell_keys = when(cohort.point.isNotNull(), cell_ids).otherwise(array())
    blocking_key = explode(array_compact(array_append(cell_keys, address_key))).alias(
        "place_key"
    )
    cohorts = lifetimes.groupBy("cohort_id", "cohort").count()
    cohort_struct = cohort.withField("id", col("cohort_id")).withField(
        "size", col("count")
    )
    return cohorts.select(blocking_key, cohort_struct.alias(side))


def _find_candidate_matches(lifetimes: DataFrame) -> DataFrame:
    """Pair each ``old`` cohort with every later ``new`` cohort that satisfies a match rule (``evidence``)."""
    point = col("cohort.point")
    cell_size = 2 * SAME_LOCATION_RADIUS_M
    opened = _with_location_keys(
        lifetimes.filter("end = 'first'"),
        geo.get_neighbor_cell_ids(point, cell_size),
        "new",
    )
    closed = _with_location_keys(
        lifetimes.filter("end = 'last'"),
        array(geo.get_cell_id(point, cell_size)),
        "old",
    )
    # Prune stations still listed at their location's last opening (most are): they cannot be predecessors.
    last_opening = opened.groupBy("place_key").agg(
        F.max("new.day").alias("last_opening")
    )
    closed = join_group_summary(closed, last_opening, ["place_key"]).filter(
        "old.day < last_opening"
    )

    old = col("old")
    new = col("new")
    distance = col("distance_m")
    same_address = (
        (old.town == new.town) & (old.street == new.street) & (new.street != "")
    )
    max_street_length = greatest(length(old.street), length(new.street))
    edit_distance = levenshtein(old.street, new.street)
    similar_address = edit_distance <= MAX_ADDRESS_EDIT_RATIO * max_street_length
    match_rule = when(
        same_address & (distance.isNull() | (distance <= SAME_ADDRESS_RADIUS_M)),
        "same_address",
    ).when((distance <= SAME_LOCATION_RADIUS_M) & similar_address, "same_spot")
    match_cost = struct(
        nvl(distance > SAME_LOCATION_RADIUS_M, lit(False)),
        datediff(new.day, old.day),
        edit_distance,
        nvl(distance, lit(SAME_LOCATION_RADIUS_M)),
        concat(old.id, new.id),
    )
    return (
        opened.join(closed, "place_key")
        .filter(old.day < new.day)
        .withColumn("distance_m", F.round(geo.chord_distance(old.point, new.point), 1))
        .select(
            *(col(f"{side}.id").alias(f"{side}_id") for side in SIDES),
            *(col(f"{side}.size").alias(f"{side}_left") for side in SIDES),
            match_rule.alias("evidence"),
            "distance_m",
            match_cost.alias("doubt"),
        )
        .filter(col("evidence").isNotNull())
        .distinct()
    )


def _match_cohorts_greedily(candidates: DataFrame) -> DataFrame:
    """Match cohorts greedily, lowest cost (``doubt``) first, pairing ``n`` unmatched stations per match.

    Each iteration accepts the candidates that are the best match for both of their cohorts. A cohort
    that loses its best candidate is retried with its next best in the following iteration.
    """
    match_batches = []
    checkpoint = IterationCheckpoint()
    while True:
        candidates, metrics = checkpoint.advance(candidates, open=count("*"))
        mutual_best = candidates
        for side in SIDES:
            min_costs = candidates.groupBy(f"{side}_id").agg(
                F.min("doubt").alias("doubt")
            )
            mutual_best = mutual_best.join(min_costs, "doubt", "left_semi")
        match_batches.append(
            materialize(mutual_best.withColumn("n", least("old_left", "new_left")))
        )
        if metrics["open"] == match_batches[-1].count():
            return reduce(DataFrame.unionByName, match_batches)
        for side in SIDES:
            candidates = (
                candidates.join(
                    match_batches[-1].select(f"{side}_id", "n"), f"{side}_id", "left"
                )
                .withColumn(f"{side}_left", col(f"{side}_left") - zeroifnull("n"))
                .filter(col(f"{side}_left") > 0)
                .drop("n")
            )


def _link_successors(lifetimes: DataFrame) -> DataFrame:
    """Link stations to their predecessors, with at most one successor and one predecessor each."""
    links = _match_cohorts_greedily(_find_candidate_matches(lifetimes))
    matched_cohorts = links.select(
        explode(array("old_id", "new_id")).alias("cohort_id")
    )
    row_number = F.row_number().over(
        Window.partitionBy("cohort_id").orderBy("station_id")
    )
    stations = lifetimes.join(matched_cohorts, "cohort_id", "semi").select(
        "cohort_id", row_number, "station_id"
    )
    links = links.withColumn("pair", explode(sequence(lit(0), col("n") - 1)))
    for side, station_id_col in zip(SIDES, ("previous_station_id", "station_id")):
        links = links.withColumn(f"{side}_turn", col(f"{side}_left") - col("pair"))
        join_key = [f"{side}_id", f"{side}_turn"]
        links = links.join(stations.toDF(*join_key, station_id_col), join_key)
    return links.select("station_id", "previous_station_id", "evidence", "distance_m")


def resolve_sites(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per station id in the feed or the station products, with its ``site_id``.

    ``site_id`` is the site's earliest station id, so grouping by it gives a continuous price history.
    Successors also have a ``previous_station_id`` and the ``evidence`` for the match.
    """
    lifetimes = materialize(_compute_station_lifetimes(records, products))
    links = materialize(_link_successors(lifetimes))
    edges = links.select("station_id", "previous_station_id").toDF("src", "dst")
    components = connected_components(edges)
    stations = lifetimes.groupBy("station_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    # A site's station ids all start on different days, so each partition has at most one row per day.
    site_window = Window.partitionBy(coalesce("component", "station_id"))
    return (
        stations.join(links, "station_id", "left")
        .join(components.withColumnRenamed("node", "station_id"), "station_id", "left")
        .select(
            "station_id",
            min_by("station_id", "first_day").over(site_window).alias("site_id"),
            count("*").over(site_window).alias("n_station_ids"),
            "first_day",
            "last_day",
            "previous_station_id",
            "evidence",
            "distance_m",
        )
    )
