"""Tests for write failures, refetched files and catalog marts. Corrupt files are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal
from unittest import mock

import pytest

from forecourt.jobs import catalog, daily, migrate, replay
from forecourt.operators.health import compute_load_status
from forecourt.paths import ClusterPath
from forecourt.plans import loading, reporting
from forecourt.sources.landing import read_landing, write_landing
from forecourt.sources.tables import Tables
from forecourt.streaming.backfill import backfill
from forecourt.streaming.ingest import FetchIngest, Ingest
from tests.support.compare import assert_same_rows, rows
from tests.support.payloads import (
    STATION_FILE,
    fetch,
    write_landing_file,
    make_station_file,
)
from tests.support.rows import (
    DAY,
    NOON,
    day,
    make_station_record,
    run,
    make_snapshot,
    make_station_product,
)

FILE_NAME_WITH_COLON = "fuel_es_05:30.json.gz"


def test_load_exception_marks_run_as_failed(spark, store, tmp_path):
    def fail_upsert(*_):
        assert rows(store.runs.read(), "status", "finished_at") == [("running", None)]
        raise ConnectionError

    write_landing_file(
        tmp_path / "landing", DAY, make_station_file([make_station_record("1")])
    )
    with mock.patch("forecourt.jobs.load.upsert_products", fail_upsert), pytest.raises(
        ConnectionError
    ):
        replay.replay_landing(spark, str(tmp_path / "landing"), str(store.root))
    finished_runs = store.runs.read().filter("finished_at IS NOT NULL")
    assert rows(finished_runs, "status", "items_ok") == [("failed", 0)]
    assert rows(compute_load_status(store.tables(), datetime.now(UTC)), "healthy") == [
        (False,)
    ]


def test_injected_failure_reports_unhealthy_until_retry_succeeds(spark, tables_of):
    files = [
        fetch(n, make_station_file([make_station_record("1")]), raw_day=day(n))
        for n in range(2)
    ]
    tables = tables_of(
        raw_files=[*files, fetch(2, b"", raw_day=day(2))], runs=[run(7, 1, NOON)]
    )
    runs = loading.journal_load_errors(spark, str(tables.folder)).filter("run_id > 7")
    assert rows(
        runs.orderBy("run_id"), "attempt", "raw_day", "status", "items_ok", "healthy"
    ) == [
        (1, DAY, "ok", 1, False),
        (1, day(1), "failed", 0, False),
        (2, day(1), "ok", 1, True),
    ]


def test_catalog_marts_match_queries_and_reflect_later_writes(spark, store, awkward):
    catalog.register_marts(spark.newSession(), str(store.root))
    reader_session = spark.newSession()
    assert reader_session.table(catalog.HISTORY).count() == 0
    migrate.import_tables(store, Tables(spark, awkward))
    for mart, plan in (
        (catalog.HISTORY, reporting.price_history),
        (catalog.SPREAD, reporting.regional_spread),
        (catalog.BENCHMARK, reporting.country_benchmark),
    ):
        assert reader_session.table(mart).dtypes == plan(spark, awkward).dtypes
        assert_same_rows(rows(reader_session.table(mart)), rows(plan(spark, awkward)))


def test_served_marts_before_and_after_load(spark, tables_of):
    tables = tables_of(
        products=[make_station_product(1, "1", "g95")],
        price_snapshots=[make_snapshot(1, day(-1), "1.1")],
        station_records=[make_station_record("1")],
    )
    summary = loading.serve_catalog_marts(spark, str(tables.folder))
    assert sorted(rows(summary, "stage", "mart", "n_rows", "price_sum")) == [
        ("loaded", catalog.HISTORY, 2, Decimal("2.6")),
        ("loaded", catalog.SPREAD, 4, Decimal("5.2")),
        ("published", catalog.HISTORY, 1, Decimal("1.1")),
        ("published", catalog.SPREAD, 2, Decimal("2.2")),
    ]


def test_refetch_updates_prices_regardless_of_arrival_order(
    spark, store, tables_of, tmp_path
):
    initial_fetch = fetch(
        -5, make_station_file([make_station_record("1"), make_station_record("2")])
    )
    initial_fetch["landed_at"] = NOON.replace(year=2030)
    refetches = [
        fetch(n, make_station_file([make_station_record("1", price_g95=f"1,{n}")]))
        for n in (9, 10)
    ]
    tables = tables_of(
        raw_files=[
            initial_fetch,
            *refetches,
            fetch(11, b"cut"),
            fetch(12, b"", "stray.txt"),
        ]
    )
    stream = FetchIngest(spark, str(tmp_path / "inbox"), str(store.root))
    prices = backfill(stream, tables.raw_files, deliveries=2)
    assert sorted(rows(prices, "external_id", "price_eur", "fetch_id")) == [
        ("1:g95", Decimal("1.1"), 10),
        ("2:g95", Decimal("1.5"), -5),
    ]
    runs = sorted(rows(store.runs.read(), "fetch_id", "status"))
    assert runs == [(-5, "ok"), (9, "ok"), (10, "ok"), (11, "failed")]
    assert rows(store.refetched_files.read()) == [(DAY, STATION_FILE, 4, 11)]


def test_ingest_handles_colon_names_and_overwritten_files_without_blocking_refresh(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    ingest = Ingest(spark, str(landing_dir), str(store.root))
    write_landing_file(landing_dir, DAY, b"", "fuel_es_empty.json.gz")
    write_landing_file(
        landing_dir,
        DAY,
        make_station_file([make_station_record("1")]),
        FILE_NAME_WITH_COLON,
    )
    write_landing_file(landing_dir, DAY, make_station_file([make_station_record("2")]))
    ingest.catch_up()
    write_landing_file(
        landing_dir, DAY, make_station_file([make_station_record("2", price_g95="2")])
    )
    ingest.catch_up()
    prices = sorted(rows(store.snapshots.read(), "price_eur", "file_name"))
    assert prices == [
        (Decimal("1.5"), FILE_NAME_WITH_COLON),
        (Decimal("2"), STATION_FILE),
    ]

    write_landing_file(
        landing_dir,
        day(1),
        make_station_file([make_station_record("1")]),
        FILE_NAME_WITH_COLON,
    )
    assert (
        daily.refresh(
            store, read_landing(ClusterPath(spark, str(landing_dir)), [day(1)])
        )
        is None
    )
    assert rows(store.status.read(), "n_points") == [(3,)]


def test_landing_round_trip_preserves_special_characters_in_file_names(
    spark, tables_of, tmp_path
):
    file_names = [FILE_NAME_WITH_COLON, "fuel_es_%3A 100%.json.gz"]
    root = ClusterPath(spark, str(tmp_path))
    write_landing(
        tables_of(raw_files=[fetch(1, b"x", name) for name in file_names]).raw_files,
        root,
    )
    assert sorted(rows(read_landing(root), "file_name")) == sorted(
        (name,) for name in file_names
    )
