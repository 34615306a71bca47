"""End-to-end tests that run the jobs through the CLI. The corrupt files are synthetic."""

from decimal import Decimal

import pytest

from forecourt.cli import main
from forecourt.jobs import daily
from forecourt.jobs.journal import get_file_runs
from forecourt.operators.prices import get_prices_by_natural_key
from forecourt.sources.store import PriceStore
from tests.support.compare import assert_same_rows, rows
from tests.support.payloads import (
    WORKBOOK_FILE,
    write_landing_file,
    make_station_file,
    make_workbook_file,
)
from tests.support.rows import (
    DAY,
    TAXED,
    UNTAXED,
    WEEK,
    day,
    make_station_record,
    make_price_sheet,
    make_six_station_records,
)


def make_bulletin_file(price: float) -> bytes:
    taxed_sheet = make_price_sheet(["ES_price_with_tax_euro95"], [WEEK, price])
    return make_workbook_file(
        {
            TAXED: taxed_sheet,
            UNTAXED: make_price_sheet(["LU_price_wo_tax_euro95"], [WEEK, 900]),
        }
    )


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def run_command(*args) -> int:
    return main([str(arg) for arg in args])


def read_journal(store: PriceStore) -> list[tuple]:
    runs_df = get_file_runs(store).orderBy("run_id")
    return rows(runs_df, "raw_day", "source", "status", "items_ok", "items_failed")


def test_corrupt_file_blocks_daily_job_until_refetched(spark, store, landing, tmp_path):
    def run_daily_job(*offsets):
        return run_command("daily", landing, store.root, "--days", *map(day, offsets))

    write_landing_file(landing, DAY, make_station_file(make_six_station_records()))
    write_landing_file(landing, day(1), make_station_file(make_six_station_records()))
    write_landing_file(landing, day(1), b"", WORKBOOK_FILE)
    write_landing_file(landing, day(2), make_station_file([make_station_record("9")]))
    assert [run_daily_job(offset) for offset in range(3)] == [0, 1, 1]
    assert sorted(
        rows(daily.get_daily_outcomes(store), "raw_day", "outcome", "n_points", "g95")
    ) == [
        (DAY, "published", 13, Decimal("1.605")),
        (day(1), "stopped", None, None),
        (day(2), "stopped", None, None),
    ]
    assert store.snapshots.read().count() == 13

    write_landing_file(landing, day(1), make_bulletin_file(1542), WORKBOOK_FILE)
    assert run_daily_job(1, 2) == 0
    published = sorted(rows(store.status.read(), "n_points", "healthy"))
    assert published == [(13, True), (27, True), (28, True)]
    assert read_journal(store) == [
        (DAY, "fuel_es", "ok", 13, 0),
        (day(1), "eu_bulletin", "failed", 0, 0),
        (day(1), "fuel_es", "ok", 13, 0),
        (day(1), "eu_bulletin", "ok", 1, 1),
        (day(2), "fuel_es", "ok", 1, 0),
    ]

    rebuilt_store = PriceStore(spark, str(tmp_path / "rebuilt"))
    assert run_command("restore", store.root, tmp_path / "restored") == 0
    assert run_command("load", tmp_path / "restored", rebuilt_store.root) == 0
    assert_same_rows(
        *(rows(get_prices_by_natural_key(s.tables())) for s in (rebuilt_store, store))
    )


def test_ingest_handles_late_files_invalid_files_and_batch_replay(
    store, landing, tmp_path
):
    write_landing_file(landing, day(7), make_bulletin_file(1600), WORKBOOK_FILE)
    write_landing_file(
        landing, day(7), make_station_file([make_station_record("1", brand="NEW")])
    )
    run_command("ingest", landing, store.root)

    write_landing_file(landing, DAY, make_bulletin_file(1500), WORKBOOK_FILE)
    write_landing_file(
        landing,
        DAY,
        make_station_file([make_station_record("1", brand="OLD", price_g95="1,4")]),
    )
    write_landing_file(
        landing,
        DAY,
        make_station_file(
            [make_station_record("2"), make_station_record("3", lat="x")]
        ),
        "fuel_es_bad.json.gz",
    )
    write_landing_file(landing, DAY, b"", "fuel_es_empty.json.gz")
    run_command("ingest", landing, store.root)
    # Delete the checkpoint commit file so Spark replays the last batch, as it would after a crash.
    for commit_file in (tmp_path / "store/ingest/progress/commits").glob("*1*"):
        commit_file.unlink()
    run_command("ingest", landing, store.root)

    assert sorted(
        rows(
            get_prices_by_natural_key(store.tables()),
            "collected_at",
            "title",
            "price_eur",
        )
    ) == [
        (WEEK, "ES — Euro-super 95", Decimal("1.6")),
        (DAY, "NEW — Villa (g95)", Decimal("1.4")),
        (day(7), "NEW — Villa (g95)", Decimal("1.5")),
    ]
    assert [run[2] for run in read_journal(store)] == [
        "ok",
        "ok",
        "ok",
        "failed",
        "failed",
        "ok",
    ]
    quarantined = sorted(rows(store.rejected_files.read(), "verdict"))
    assert quarantined == [("bad_records",), ("unreadable",)]


def test_imported_store_returns_same_query_results_as_export(
    spark, store, awkward, tmp_path, capsys
):
    assert run_command("import", awkward, store.root) == 0
    results = []
    for name, data_dir in (("from_store", store.root), ("from_export", awkward)):
        assert (
            run_command("query", "price_history", data_dir, "--output", tmp_path / name)
            == 0
        )
        results.append(rows(spark.read.parquet(str(tmp_path / name))))
    assert_same_rows(*results)

    run_command("sql", store.root, "SELECT count(*) AS n FROM mart_price_history")
    assert f"|{len(results[0])}|" in capsys.readouterr().out
