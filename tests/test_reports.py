"""Tests for marts, reports and health checks, using inputs small enough to verify by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from forecourt.cli import get_named_queries
from forecourt.jobs import load
from forecourt.jobs.publish import publish_marts
from forecourt.operators import health
from forecourt.operators.constraints import audit_constraints
from forecourt.operators.prices import get_latest_station_day
from forecourt.plans import reporting, sql
from forecourt.sources.store import PriceStore
from forecourt.sources.tables import Tables
from tests.support import rows as build
from tests.support.compare import rows, query_rows
from tests.support.rows import (
    DAY,
    NOON,
    TAXED,
    UNTAXED,
    WEEK,
    day,
    run,
    make_price_sheet,
    make_snapshot,
)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return the root path of a store loaded with six stations and one bulletin week."""
    sheets = {
        TAXED: make_price_sheet(
            ["ES_price_with_tax_euro95", "PL_price_with_tax_euro95"], [WEEK, 1542, 1400]
        ),
        UNTAXED: make_price_sheet(["ES_price_wo_tax_euro95"], [WEEK, 951]),
    }
    feeds = {
        "station_records": build.make_six_station_records(),
        "bulletin_cells": build.cells(sheets),
    }
    tables = Tables(
        spark, build.write_tables(tmp_path_factory.mktemp("feeds"), **feeds)
    )
    store = PriceStore(spark, str(tmp_path_factory.mktemp("store")))
    load.load_station_records(store, tables.station_records, NOON)
    load.load_bulletin_cells(store, tables.bulletin_cells, NOON)
    return str(store.tables().folder)


def test_published_marts_are_queryable_with_sql(spark, loaded):
    publish_marts(Tables(spark, loaded))

    def query_g95_rows(columns, mart):
        return set(
            rows(spark.sql(f"SELECT {columns} FROM {mart} WHERE category = 'g95'"))
        )

    assert query_g95_rows(
        "series, country, price_eur, n_products", "mart_price_history"
    ) == {
        ("es_stations", "ES", Decimal("1.605"), 5),
        ("eu_bulletin", "ES", Decimal("1.542"), 1),
        ("eu_bulletin", "PL", Decimal("1.400"), 1),
    }
    assert query_g95_rows(
        "dimension, name, avg_price_eur, n_stations", "mart_regional_spread"
    ) >= {
        ("province", "ALBACETE", Decimal("1.586"), 3),
        ("brand", "REPSOL", Decimal("1.709"), 1),
    }
    assert query_g95_rows("country, tax_share", "mart_spain_vs_eu") == {
        ("ES", Decimal("0.383"))
    }


def test_latest_prices_and_load_status(spark, loaded):
    assert rows(reporting.latest_prices(spark, loaded)) == [
        ("diesel", Decimal("1.662"), DAY),
        ("g95", Decimal("1.605"), DAY),
        ("g98", Decimal("1.806"), DAY),
    ]
    assert rows(reporting.load_status(spark, loaded)) == [(6, 15, 1, False)]


def test_province_extremes_overlap_when_there_are_few_provinces(spark, loaded):
    provinces = ["ARABA/ÁLAVA", "ALBACETE", "MADRID"]
    assert rows(
        reporting.province_extremes(spark, loaded), "side", "place", "name"
    ) == [
        (side, rank, province)
        for side in ("cheapest", "dearest")
        for rank, province in enumerate(provinces, 1)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "country_history",
        "peer_comparison",
        "province_extremes",
        "tax_share_ranking",
        "recent_runs",
    ],
)
def test_report_row_order_matches_sql(spark, sample, name):
    assert rows(get_named_queries()[name](spark, sample)) == query_rows(
        sample, sql.statement(name)
    )


def test_latest_week_is_selected_before_filtering_by_fuel(spark, tables_of):
    three_years_before = WEEK.replace(year=WEEK.year - 3)
    tables = tables_of(
        products=[
            build.make_country_product(1, "ES", "g95"),
            build.make_country_product(2, "PT", "diesel"),
        ],
        price_snapshots=[
            make_snapshot(1, three_years_before - timedelta(days=1), "1.1"),
            make_snapshot(1, three_years_before, "1.2"),
            make_snapshot(2, WEEK, "1.3"),
        ],
    )
    assert rows(reporting.tax_share_ranking(spark, str(tables.folder))) == []
    assert rows(reporting.spain_against_eu(spark, str(tables.folder))) == [
        (three_years_before, Decimal("1.2"), None)
    ]


def test_latest_station_day_is_found_when_feed_is_stale(tables_of):
    products = [build.make_station_product(1, "1"), build.make_country_product(2, "ES")]
    snapshots = [make_snapshot(1, day(-400), "1.1"), make_snapshot(2, DAY, "1.2")]
    assert get_latest_station_day(
        tables_of(products=products, price_snapshots=snapshots)
    ) == day(-400)
    assert (
        get_latest_station_day(
            tables_of(products=products, price_snapshots=snapshots[1:])
        )
        is None
    )


@pytest.mark.parametrize(
    ("runs", "healthy"),
    [
        pytest.param([], False, id="no runs"),
        pytest.param(
            [run(1, 1, NOON - timedelta(days=3))], False, id="exactly three days old"
        ),
        pytest.param(
            [run(1, 1, NOON - timedelta(days=3, seconds=-1))], True, id="just fresh"
        ),
        pytest.param(
            [run(1, 1, NOON), run(2, 2, NOON, "running")], False, id="one not ok"
        ),
        pytest.param(
            [run(1, 1, NOON), run(2, 99, NOON, "failed")], True, id="unknown source"
        ),
        pytest.param(
            [run(1, 2, NOON, "failed"), *(run(i, 1, NOON) for i in range(2, 10))],
            True,
            id="failure beyond the eight newest",
        ),
    ],
)
def test_load_status_health_flag(tables_of, runs, healthy):
    assert rows(health.compute_load_status(tables_of(runs=runs), as_of=NOON)) == [
        (0, 0, 0, healthy)
    ]


def test_audit_detects_constraint_violations(tables_of):
    products = [build.make_station_product(1, "1")] * 3 + [
        build.make_station_product(2, "x" * 94)
    ]
    audit_df = audit_constraints(
        tables_of(
            products=products,
            price_snapshots=[make_snapshot(9, DAY, "1") | {"price_eur": None}],
            runs=[run(None, None, NOON), run(None, 1, NOON)],
        )
    )
    assert set(rows(audit_df.filter("n_violations > 0"))) == {
        ("products", "unique", "id", 2),
        ("products", "unique", "source_id,external_id", 2),
        ("products", "max_length", "external_id", 1),
        ("price_snapshots", "not_null", "price_eur", 1),
        ("price_snapshots", "foreign_key", "product_id", 1),
        ("runs", "not_null", "id", 2),
        ("runs", "not_null", "source_id", 1),
    }
