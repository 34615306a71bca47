"""Scalability tests for memory usage, shuffles and spills as tables grow."""

import re
import time
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from forecourt.cli import get_named_queries
from forecourt.jobs import load, migrate
from forecourt.operators.prices import compute_station_day_totals, get_station_histories
from forecourt.streaming.backfill import backfill
from forecourt.streaming.ingest import Ingest
from forecourt.streaming.monitors import ArrivalMonitor
from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.payloads import write_landing_file, make_station_file
from tests.support.rows import (
    DAY,
    NOON,
    TAXED,
    cells,
    day,
    make_station_record,
    make_price_sheet,
    make_snapshot,
    make_station_product,
)


@pytest.fixture
def run_plan(spark, set_conf, monkeypatch, tmp_path):
    """Run a named query at 20 rows per task and return its result and each write's physical plan."""
    set_conf(
        {
            "spark.forecourt.rowsPerTask": "20",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        write_plans.append(
            (path, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_parquet(writer, path, **options)

    def run(query_name, tables):
        get_named_queries()[query_name](spark, str(tables.folder)).write.parquet(
            str(tmp_path / "result")
        )
        return spark.read.parquet(str(tmp_path / "result")), write_plans

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run


@pytest.fixture
def history(tables_of):
    """Build tables with 400 price snapshots: 10 products over 40 days."""
    snapshots = [
        make_snapshot(n, day(-days_ago), f"1.{500 + days_ago // n}")
        for n in range(1, 11)
        for days_ago in range(40)
    ]
    products = [make_station_product(n, str(n)) for n in range(1, 11)]
    return tables_of(products=products, price_snapshots=snapshots)


@pytest.fixture
def deliveries(tables_of):
    """Build tables for 20 stations over 9 days, with duplicates, a late file and a late correction."""
    records = [
        make_station_record(
            str(n),
            n * 7,
            day(offset),
            price_g95=f"1,{n + offset * offset:02}",
            price_diesel="1,3",
        )
        | {"landed_at": NOON + timedelta(days=offset + 5 * (offset == 0))}
        for offset in range(9)
        for n in range(20)
    ]
    correction_metadata = {
        "file_name": "fuel_es_r1.json.gz",
        "landed_at": NOON + timedelta(days=9),
    }
    return tables_of(
        products=[make_station_product(1, "1", "g95")],
        price_snapshots=[
            make_snapshot(1, day(-1), "1.1"),
            make_snapshot(1, DAY, "1.2"),
        ],
        station_records=[
            *records,
            *records[:5],
            make_station_record("2", 0, province="SUR", **correction_metadata),
        ],
    )


def measure_rows_read(spark, action) -> list[int]:
    """Run an action and return the number of rows each of its stages read from files."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    tracker = sc.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]


def get_shuffle_partition_counts(write_plans, key: str) -> set[int]:
    """Return the partition counts of shuffles that hash-partition on `key` alone."""
    pattern = rf"Exchange hashpartitioning\({key}#\d+L?, (\d+)\)"
    return {
        int(count) for _, plan in write_plans for count in re.findall(pattern, plan)
    }


def hash_aggregates_before_sort(write_plans) -> bool:
    """Return whether records are hash-aggregated before each station's offers are sorted."""
    station_agg_plans = [
        plan for _, plan in write_plans if re.search(r"key=\[station_id#\d+\]", plan)
    ]
    hash_agg_pattern = (
        r"HashAggregate\(keys=\[station_id#\d+, file_name.*partial_max_by"
    )
    return bool(station_agg_plans) and all(
        re.search(hash_agg_pattern, plan) for plan in station_agg_plans
    )


def test_ingest_checkpoint_tracks_notifications_instead_of_each_landed_file(
    spark, store, tmp_path
):
    for n in range(30):
        write_landing_file(
            tmp_path / "landing",
            DAY,
            make_station_file([make_station_record(str(n))]),
            f"fuel_es_{n}.json.gz",
        )
    ingest = Ingest(spark, str(tmp_path / "landing"), str(store.root))
    ingest.catch_up()
    checkpoint_dir = Path(str(ingest.folder / "progress"))
    assert (checkpoint_dir / "sources/0/0").read_text().count('"path"') == 1

    # Delete the checkpoint commit file so Spark replays the last batch, as it would after a crash.
    for commit_file in (checkpoint_dir / "commits").glob("*0*"):
        commit_file.unlink()
    ingest.catch_up()
    assert rows(store.runs.read(), "status") == [("ok",)] * 30
    assert store.snapshots.read().count() == 30


def test_running_ingest_discovers_new_files(spark, store, tmp_path):
    (tmp_path / "landing").mkdir()
    ingest = Ingest(spark, str(tmp_path / "landing"), str(store.root))
    query = ingest.start(processingTime="1 second")
    deadline = time.monotonic() + 300

    def wait_for(condition):
        while not condition():
            assert not query.awaitTermination(1) and time.monotonic() < deadline

    try:
        write_landing_file(
            tmp_path / "landing", DAY, make_station_file([make_station_record("1")])
        )
        wait_for(store.snapshots.path.exists)
        progress_count = len(query.recentProgress)
        wait_for(lambda: len(query.recentProgress) > progress_count)
    finally:
        query.stop()
    assert rows(store.runs.read(), "status", "items_ok") == [("ok", 1)]


def test_forecast_window_partitions_scale_with_price_count(spark, run_plan, history):
    forecasts_df, write_plans = run_plan("next_day_price_forecast", history)
    assert get_shuffle_partition_counts(write_plans, "product_id") == {
        max(20, spark.sparkContext.defaultParallelism)
    }
    assert forecasts_df.count() == 140


def test_repricing_window_partitions_scale_with_price_count(spark, run_plan, history):
    probabilities_df, write_plans = run_plan("repricing_probability", history)
    assert get_shuffle_partition_counts(write_plans, "product_id") == {
        max(20, spark.sparkContext.defaultParallelism)
    }
    assert probabilities_df.filter("probability BETWEEN 0 AND 1").count() == 140


def test_prices_for_new_days_are_written_without_extra_shuffles(run_plan, deliveries):
    totals_df, write_plans = run_plan("resume_stopped_load", deliveries)
    assert_matches_sql(totals_df, "resume_stopped_load", deliveries.folder)
    *_, plan = (
        plan for path, plan in write_plans if path.endswith("price_snapshots.parquet")
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert shuffle_keys == ["period", "station_id", "owner"]


def test_load_stopped_after_corrections_scans_records_twice(spark, store, deliveries):
    migrate.import_tables(store, deliveries)
    records_df = load.parse_records(
        deliveries.station_records.repartitionByRange(9, "raw_day")
    )
    stop_after = load.LoadStep.CORRECTED_PRICES
    rows_read = measure_rows_read(
        spark, lambda: load.load_station_records(store, records_df, NOON, stop_after)
    )
    assert rows_read.count(records_df.count()) == 2


def test_snapshot_ids_for_new_days_are_unique_across_partitions(
    store, tables_of, set_conf
):
    set_conf({"spark.forecourt.rowsPerTask": "20"})
    records = [
        make_station_record(f"a:{n}", n, day(offset))
        for n in range(50)
        for offset in range(2)
    ]
    load.load_station_records(
        store, tables_of(station_records=records).station_records, NOON
    )
    ids = rows(store.snapshots.read(), "id")
    assert len(ids) == len(set(ids)) == 100


def test_day_totals_expose_duplicate_products_and_snapshots(tables_of):
    products = [
        make_station_product(1, "1"),
        make_station_product(2, "1"),
        make_station_product(3, "3"),
    ]
    snapshots = [make_snapshot(n, DAY, "1") for n in (1, 2, 3, 3)]
    totals_df = compute_station_day_totals(
        tables_of(products=products, price_snapshots=snapshots)
    )
    assert rows(totals_df) == [(DAY, "diesel", 4, 2, 4)]


def test_daily_average_shuffles_each_batch_once(run_plan, deliveries):
    averages_df, write_plans = run_plan("stream_daily_average", deliveries)
    assert_matches_sql(averages_df, "stream_daily_average", deliveries.folder)
    assert sum("/delivery-" in path for path, _ in write_plans) == 3
    assert [
        plan.count("Exchange") for path, plan in write_plans if "/log/" in path
    ] == [1, 1, 1]
    assert not any("hashpartitioning(station_id" in plan for _, plan in write_plans)


def test_alert_window_partitions_scale_with_price_count(run_plan, deliveries, set_conf):
    set_conf({"spark.forecourt.rowsPerTask": "4"})
    alerts_df, write_plans = run_plan("stream_price_alerts", deliveries)
    assert_matches_sql(alerts_df, "stream_price_alerts", deliveries.folder)
    assert max(get_shuffle_partition_counts(write_plans, "station_id"), default=0) >= 30


def test_catalog_marts_avoid_sort_merge_join_on_history(run_plan, deliveries):
    summary_df, write_plans = run_plan("serve_catalog_marts", deliveries)
    g95_df = summary_df.filter("mart = 'mart_price_history' AND category = 'g95'")
    assert dict(rows(g95_df, "stage", "n_rows")) == {"published": 2, "loaded": 10}
    mart_plans = [plan for _, plan in write_plans if "Expand" in plan]
    assert mart_plans and not any(
        re.search(r"SortMergeJoin \[product_id", plan) for plan in mart_plans
    )


def test_bulletin_load_scans_cells_twice(spark, store, tables_of):
    taxed_sheet = make_price_sheet(
        ["ES_price_with_tax_euro95"], *([day(-7 * n), 1500.0] for n in range(5))
    )
    cells_df = tables_of(
        bulletin_cells=cells({TAXED: taxed_sheet}, DAY) * 3
    ).bulletin_cells
    rows_read = measure_rows_read(
        spark, lambda: load.load_bulletin_cells(store, cells_df, NOON)
    )
    assert rows_read.count(cells_df.count()) == 2
    assert store.snapshots.read().count() == 5


def test_load_derives_products_without_sorting_all_records(run_plan, deliveries):
    prices_df, write_plans = run_plan("load_station_feed", deliveries)
    assert_matches_sql(prices_df, "load_station_feed", deliveries.folder)
    assert hash_aggregates_before_sort(write_plans)


def test_store_history_is_scanned_once_and_partitions_scale_with_row_count(
    spark, store, history, set_conf
):
    set_conf({"spark.forecourt.rowsPerTask": "20"})
    migrate.import_tables(store, history)
    assert (
        measure_rows_read(
            spark, lambda: get_station_histories(store.tables()).collect()
        ).count(400)
        == 1
    )
    num_partitions = get_station_histories(store.tables()).rdd.getNumPartitions()
    assert num_partitions == max(20, spark.sparkContext.defaultParallelism)


def test_store_history_keeps_null_dates_and_duplicate_prices(store, tables_of):
    assert rows(get_station_histories(store.tables())) == []
    # Synthetic bad data: a duplicate snapshot, one with a null date, and two with no matching product.
    snapshot = make_snapshot(1, DAY, "1")
    overrides = [
        {},
        {},
        {"collected_at": None},
        {"product_id": None},
        {"product_id": 9},
    ]
    products = [make_station_product(1, "1"), make_station_product(2, "2")]
    tables = tables_of(
        products=products, price_snapshots=[snapshot | fields for fields in overrides]
    )
    migrate.import_tables(store, tables)
    actual = rows(get_station_histories(store.tables()), "product_id", "collected_at")
    assert_same_rows(actual, [(1, DAY), (1, DAY), (1, None)])


def test_new_products_are_found_without_sorting_all_records(run_plan, deliveries):
    products_df, write_plans = run_plan("stream_new_products", deliveries)
    assert_matches_sql(products_df, "stream_new_products", deliveries.folder)
    assert hash_aggregates_before_sort(write_plans)


def test_price_board_is_updated_without_sorting_all_records(run_plan, deliveries):
    board_df, write_plans = run_plan("stream_price_board", deliveries)
    assert_matches_sql(board_df, "stream_price_board", deliveries.folder)
    assert hash_aggregates_before_sort(write_plans)


def test_arrival_log_stores_one_row_per_64_records(spark, tables_of, tmp_path):
    records = [
        make_station_record(None if pos % 64 == 63 else "1", pos, day(-1))
        for pos in range(640)
    ]
    monitor = ArrivalMonitor(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))
    hourly_df = backfill(
        monitor, tables_of(station_records=records + records[:70]).station_records
    )
    assert rows(hourly_df) == [(NOON, 710, 640, 1, 640, 10)]
    assert monitor.log.read().count() == 10


def test_price_spell_window_partitions_scale_with_price_count(spark, run_plan, history):
    spells_df, write_plans = run_plan("price_spells", history)
    assert_matches_sql(spells_df, "price_spells", history.folder)
    assert get_shuffle_partition_counts(write_plans, "product_id") == {
        max(20, spark.sparkContext.defaultParallelism)
    }
