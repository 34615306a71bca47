"""Tests for physical plan properties that affect scalability."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from forecourt.cli import get_named_queries
from forecourt.jobs import migrate
from forecourt.operators import groups
from forecourt.operators.prices import get_latest_station_day
from forecourt.plans import reporting
from forecourt.sources.tables import Tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def explain(capsys, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def get_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, plan in get_named_queries().items()
        if plan.__module__ == reporting.__name__
    ]
    + ["load_preview", "bulletin_revisions", "coverage_gaps", "stations_vs_bulletin"],
)
def test_plan_has_no_python_udfs_or_cross_joins(
    spark, small_sample, explain, set_conf, name
):
    set_conf(NO_BROADCAST_CONF)
    plan = explain(get_named_queries()[name](spark, small_sample))
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["price_changes", "rolling_price_stats", "filled_daily_prices"]
)
def test_windows_reuse_join_partitioning(spark, small_sample, explain, set_conf, name):
    set_conf(NO_BROADCAST_CONF)
    assert (
        get_shuffle_keys(explain(get_named_queries()[name](spark, small_sample)))
        == ["product_id"] * 2
    )


def test_benchmark_mart_has_no_shuffle(spark, small_sample, explain, set_conf):
    set_conf(NO_BROADCAST_CONF)
    assert (
        get_shuffle_keys(explain(reporting.country_benchmark(spark, small_sample)))
        == []
    )


def test_spread_mart_scans_snapshots_once_with_column_pruning(
    spark, small_sample, explain
):
    plan = explain(reporting.regional_spread(spark, small_sample))
    assert re.findall(r"price_snapshots.*ReadSchema: struct<(.*)>", plan) == [
        "product_id:bigint,collected_at:date,price_eur:decimal(10,3)"
    ]


def test_audit_rescans_only_snapshot_key_columns(spark, small_sample, explain):
    plan = explain(reporting.constraint_audit(spark, small_sample))
    scans = re.findall(r"price_snapshots.*ReadSchema: struct<(.*)>", plan)
    assert scans[1:] == ["id:bigint", "product_id:bigint,collected_at:date"]


def test_latest_day_filter_is_pushed_down_to_store_scan(
    spark, store, small_sample, explain
):
    migrate.import_tables(store, Tables(spark, small_sample))
    plan = explain(reporting.latest_prices(spark, str(store.root)))
    (scan,) = (line for line in plan.splitlines() if "price_snapshots" in line)
    assert re.search(r"PartitionFilters: \[[^\]]*source_id", scan)
    assert re.search(
        r"PartitionFilters: .*\(month#\d+ = .*\(period#\d+ = .*PushedFilters", scan
    )
    assert "EqualTo(collected_at," in scan

    # Truncate the data files so the latest day can only come from partition directory names.
    tables = store.tables()
    for file in Path(str(store.snapshots.path)).rglob("part-*"):
        file.write_bytes(b"")
    assert get_latest_station_day(tables) == get_latest_station_day(
        Tables(spark, small_sample)
    )


def test_group_summary_join_splits_skewed_partitions(
    spark, explain, set_conf, tmp_path
):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    set_conf(NO_BROADCAST_CONF | skew_join_conf)
    ids = spark.range(0, 50_000, numPartitions=8)
    ids.selectExpr("id", "IF(id % 9 = 0, id, 0) AS key").write.parquet(
        str(tmp_path / "rows")
    )
    skewed_df = spark.read.parquet(str(tmp_path / "rows"))
    joined_df = groups.join_group_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert joined_df.toArrow().num_rows == 50_000
    assert "skew=true" in explain(joined_df)


def test_skewed_groups_are_reduced_before_shuffle(spark, explain):
    skewed_df = spark.range(1000).withColumn("key", col("id") % 2)
    assert "partial_max_by" in explain(
        groups.latest_per_key(skewed_df, ["key"], ["id"])
    )
    top_n_plan = explain(groups.top_n_per_group(skewed_df, ["key"], ["id"], 3))
    assert re.search("WindowGroupLimit.*Partial", top_n_plan)
