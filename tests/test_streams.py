"""Tests for streams across micro-batches: late data, corrections, restarts and duplicates."""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from forecourt.streaming.monitors import ArrivalMonitor, LoadSessions
from forecourt.streaming.prices import DailyAverages, PriceAlerts, PriceBoard
from tests.support.compare import rows
from tests.support.rows import DAY, NOON, day, make_station_record, run, write_tables

CORRECTION_FIELDS = {"file_name": "fuel_es_r1.json.gz"}


@pytest.fixture
def feed(spark, tmp_path, tmp_path_factory):
    """Return a helper that writes a batch, restarts the stream and collects its sorted result."""
    batch_ids = count()

    def process_batch(stream_class, records, table="station_records", **options):
        staging_folder = tmp_path_factory.mktemp("delivery")
        write_tables(staging_folder, **{table: records})
        batch_folder = tmp_path / "inbox" / str(next(batch_ids))
        batch_folder.mkdir(parents=True)
        (staging_folder / f"{table}.parquet").rename(batch_folder / "rows.parquet")
        stream = stream_class(
            spark, str(tmp_path / "inbox"), str(tmp_path / "state"), **options
        )
        stream.catch_up()
        return sorted(rows(stream.result()))

    return process_batch


def test_late_record_triggers_next_day_alert_and_correction_retracts_it(feed):
    month_end = date(2026, 7, 31)
    next_day = date(2026, 8, 1)
    assert (
        feed(PriceAlerts, [make_station_record("1", 0, next_day, price_g95="1,545")])
        == []
    )
    assert feed(
        PriceAlerts, [make_station_record("1", 0, month_end, price_g95="1,500")]
    ) == [("1", "g95", next_day, Decimal("1.500"), Decimal("1.545"), "up")]
    assert (
        feed(
            PriceAlerts,
            [
                make_station_record(
                    "1", 0, month_end, price_g95="1,501", **CORRECTION_FIELDS
                )
            ],
        )
        == []
    )


def test_correction_moves_price_to_another_province(feed):
    assert feed(DailyAverages, [make_station_record("1", lat=None)]) == []
    assert feed(DailyAverages, [make_station_record("1", 1)]) == [
        ("NORTE", "g95", DAY, 1, Decimal("1.5"))
    ]
    corrected_rows = feed(
        DailyAverages,
        [
            make_station_record(
                "1", province="SUR", price_g95="1,6", **CORRECTION_FIELDS
            )
        ],
    )
    assert corrected_rows == [("SUR", "g95", DAY, 1, Decimal("1.6"))]


def test_price_board_ignores_older_and_blank_prices(feed):
    initial_rows = feed(PriceBoard, [make_station_record("1")])
    ignored_records = [
        make_station_record("1", 0, day(-1), price_g95="1,1"),
        make_station_record("1", 0, day(1), price_g95=" "),
    ]
    assert (
        feed(PriceBoard, ignored_records)
        == initial_rows
        == [("1", "g95", DAY, Decimal("1.5"), "ALFA", "NORTE")]
    )


def test_arrival_monitor_counts_duplicate_rows_but_not_replayed_batches(feed, tmp_path):
    records = [
        make_station_record("1"),
        make_station_record(None, 1),
        make_station_record("1", 0, day(-1)),
    ]
    assert feed(ArrivalMonitor, records) == [(NOON, 3, 3, 2, 1, 1)]
    # Delete the commit log entry so Spark replays the last batch, as it would after a crash.
    for commit_file in (tmp_path / "state/progress/commits").glob("*0*"):
        commit_file.unlink()
    assert feed(ArrivalMonitor, records[:1]) == [(NOON, 4, 3, 2, 1, 1)]


def test_late_run_merges_two_sessions(feed, tables_of):
    def ingest_and_get_session_sizes(*minutes):
        runs = [run(minute, 1, NOON + timedelta(minutes=minute)) for minute in minutes]
        result = feed(LoadSessions, runs, "runs", store_root=str(tables_of().folder))
        return [n_runs for _, _, _, _, n_runs, _, _ in result]

    assert ingest_and_get_session_sizes(0, 60, 91) == [1, 1, 1]
    assert ingest_and_get_session_sizes(30) == [3, 1]
    assert ingest_and_get_session_sizes(121, 150) == [3, 3]
    assert ingest_and_get_session_sizes(180) == [3, 4]
    assert ingest_and_get_session_sizes(70) == [8]


def get_replaced_partitions(state_folder: Path, process_batch) -> set[str]:
    """Call ``process_batch`` and return the stream's table partitions whose files it replaced."""
    files_before = set(state_folder.glob("*/*=*/part-*"))
    process_batch()
    return {
        str(file.parent.relative_to(state_folder))
        for file in files_before
        if not file.exists()
    }


def test_single_record_rewrites_one_price_board_bucket(feed, tmp_path):
    feed(PriceBoard, [make_station_record(str(n), n) for n in range(100)])
    process_next_batch = partial(
        feed, PriceBoard, [make_station_record("1", 0, day(1))]
    )
    assert len(get_replaced_partitions(tmp_path / "state", process_next_batch)) == 1


def test_single_record_rewrites_only_its_log_and_result_partitions(feed, tmp_path):
    feed(
        DailyAverages,
        [make_station_record("1", 0, day(-offset)) for offset in range(0, 100, 9)],
    )
    process_next_batch = partial(feed, DailyAverages, [make_station_record("2", 1)])
    replaced_partitions = get_replaced_partitions(
        tmp_path / "state", process_next_batch
    )
    assert replaced_partitions == {f"log/raw_day={DAY}", "result/month=2026-07-01"}


def test_single_run_does_not_rewrite_earlier_session_partitions(
    feed, tables_of, tmp_path
):
    process_runs = partial(
        feed, LoadSessions, table="runs", store_root=str(tables_of().folder)
    )
    process_runs([run(n, 1, NOON - timedelta(days=n)) for n in range(100)])
    process_next_batch = partial(
        process_runs, [run(100, 1, NOON + timedelta(minutes=30))]
    )
    assert get_replaced_partitions(tmp_path / "state", process_next_batch) == {
        "result/month=2026-07-01"
    }
