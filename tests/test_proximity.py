"""Compare spatial searches and iterative graph algorithms with brute force on dense data.

A low density threshold (`crowd`) lets a few hundred stations exercise every grid level.
"""

from collections import Counter
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from forecourt.operators import cascades, competition, leadership, prices, proximity
from forecourt.operators.components import connected_components
from forecourt.plans import analysis
from forecourt.sources.tables import Tables
from tests.support.compare import assert_matches_sql, assert_same_rows, rows, query_rows
from tests.support.rows import day, make_snapshot, make_station_product, write_tables

DENSE_CLUSTER_SIZE = 24
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def city(spark, tmp_path_factory):
    """Build stations: a third co-located, a single-brand cluster 5 km away, the rest scattered."""
    rng = Random(3)
    products, snapshots = [], []
    for product_id in range(1, 241):
        brand = rng.choice(["ALFA", "ALFA", "BETA", None])
        if product_id % 3 == 0:
            lat, lon = 40.0, -3.0
        elif product_id % 4 == 0:
            lat = rng.gauss(40.045, 0.0005)
            lon = rng.gauss(-3.0, 0.0005)
            brand = "ALFA"
        else:
            lat = rng.gauss(40.0, 0.08)
            lon = rng.gauss(-3.0, 0.08)
        products.append(
            make_station_product(
                product_id, str(product_id), brand=brand, lat=lat, lon=lon
            )
        )
        cents = (rng.choice([150, 150, 150, 148, 147, 145]) for _ in range(6))
        snapshots += [
            make_snapshot(product_id, day(i), Decimal(c) / 100)
            for i, c in enumerate(cents)
        ]
    data_dir = tmp_path_factory.mktemp("city")
    return Tables(
        spark, write_tables(data_dir, products=products, price_snapshots=snapshots)
    )


def test_nearest_competitors(city):
    result = proximity.nearest_competitors(
        prices.get_stations(city), crowd=DENSE_CLUSTER_SIZE
    )
    assert_matches_sql(result, "nearest_competitors", city.folder)


def test_local_price_gap(city):
    result = competition.local_price_gap(
        prices.get_latest_station_prices(city), crowd=DENSE_CLUSTER_SIZE
    )
    assert_matches_sql(result, "local_price_gap", city.folder)


def test_local_markets(city):
    result = competition.local_markets(
        prices.get_stations(city), crowd=DENSE_CLUSTER_SIZE
    )
    assert_matches_sql(result, "local_markets", city.folder)


def test_price_cut_cascades(city):
    result = cascades.price_cut_cascades(
        prices.get_station_prices(city), crowd=DENSE_CLUSTER_SIZE
    )
    assert_matches_sql(result, "price_cut_cascades", city.folder)


def test_traces_year_long_cascade_across_partitions(spark, set_conf, tables_of):
    set_conf(NO_COALESCE_CONF)
    steps = range(365)
    tables = tables_of(
        products=[
            make_station_product(i, str(i), lat=30 + 0.04 * i, lon=1.0) for i in steps
        ],
        price_snapshots=[
            make_snapshot(i, day(i + offset), price)
            for i in steps
            for offset, price in enumerate("21")
        ],
    )
    result = analysis.price_cut_cascades(spark, str(tables.folder))
    cascade_rows = rows(result, "product_id", "depth", "origin_product_id")
    assert sorted(cascade_rows) == [(i, i, 0) for i in steps]


def test_dense_cluster_avoids_quadratic_pair_count(spark):
    points = spark.range(20_000).selectExpr(
        "40 + id % 200 / 1e5 AS lat", "id DIV 200 / 1e5 AS lon"
    )
    neighbourhoods = proximity.build_neighbourhoods(proximity.with_site(points), 5_000)
    assert neighbourhoods.reach.count() <= 8 * 20_000


def reference_leadership(data_dir) -> list[tuple]:
    """Compute follower counts by brute force and PageRank scores with a dense linear solve."""
    located_products_sql = (
        "SELECT product_id FROM station_products WHERE located AND category = 'diesel'"
    )
    index = {
        product_id: i
        for i, (product_id,) in enumerate(query_rows(data_dir, located_products_sql))
    }
    follower_edges_sql = """
        WITH moves AS (
            SELECT now.product_id, now.collected_at AS day, sign(now.mills - earlier.mills) AS way
            FROM station_prices now JOIN station_prices earlier USING (product_id)
            WHERE earlier.collected_at + 1 = now.collected_at AND now.category = 'diesel'
        )
        SELECT a.product_id, b.product_id
        FROM moves a JOIN nearby_products USING (product_id) JOIN moves b ON b.product_id = other_id
        WHERE a.day = b.day + 1 AND a.way = b.way AND a.way <> 0
    """
    weights = np.zeros((len(index), len(index)))
    for follower, leader in query_rows(data_dir, follower_edges_sql):
        weights[index[follower], index[leader]] += 1
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix.T, np.full(len(index), 0.15)
    )
    return list(zip(index, (weights > 0).sum(axis=0).tolist(), scores.tolist()))


def test_price_leadership_with_relay_nodes(city):
    products = prices.get_station_products(city)
    history = prices.get_station_prices(city)
    result = leadership.compute_price_leadership(
        products, history, crowd=DENSE_CLUSTER_SIZE
    )
    assert_same_rows(rows(result), reference_leadership(city.folder))


@pytest.mark.parametrize("dataset", ["awkward", "sample"])
def test_price_leadership_across_partitions(spark, set_conf, request, dataset):
    set_conf(NO_COALESCE_CONF)
    data_dir = request.getfixturevalue(dataset)
    assert_same_rows(
        rows(analysis.price_leadership(spark, data_dir)), reference_leadership(data_dir)
    )


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, set_conf
):
    set_conf(NO_COALESCE_CONF)
    path_edges = spark.range(6000).selectExpr(
        "string(id) AS src", "string(id + 3) AS dst"
    )
    star_edges = spark.range(3000).selectExpr("'hub'", "concat('spoke', id)")
    components = dict(rows(connected_components(path_edges.union(star_edges))))
    assert sorted(Counter(components.values()).values()) == [2001, 2001, 2001, 3001]
    assert all(
        components[str(node)] == components[str(node % 3)] for node in range(6003)
    )
