"""Tests for Parquet tables and for scratch space on shared storage."""

from itertools import count
from pathlib import Path
from unittest import mock

import pytest

from forecourt.concurrency import run_concurrently
from forecourt.paths import ClusterPath
from forecourt.scratch import job_scratch, materialize, get_checkpoint_folder
from forecourt.sources.parquet_table import ParquetTable
from tests.support.compare import rows


@pytest.fixture
def table(spark, tmp_path):
    columns = {"value": "bigint", "part": "bigint"}
    path = ClusterPath(spark, str(tmp_path / "table"))
    table = ParquetTable(path, columns, partition_by=["part"])
    table.append(
        spark.createDataFrame([(1, 1), (2, 2), (3, None)], "value long, part long")
    )
    return table


def test_rewriting_one_partition_preserves_other_partitions(table):
    partitions = table.partitions_of(table.read().filter("value = 3"))
    table.rewrite_partitions(
        table.read_partitions(partitions).selectExpr("30 AS value", "part")
    )
    assert sorted(rows(table.read())) == [(1, 1), (2, 2), (30, None)]


def test_recovery_from_crash_after_partition_drop_is_idempotent(table, tmp_path):
    def drop_partition_and_crash(*_):
        Path(str(table.path / "part=2")).rename(tmp_path / "dropped")
        raise ConnectionError

    updated_df = table.read_partitions(["part=2"]).selectExpr(
        "value * 10 AS value", "part"
    )
    with mock.patch.object(ParquetTable, "_publish", drop_partition_and_crash):
        with pytest.raises(ConnectionError):
            table.rewrite_partitions(updated_df)

    table.recover()
    table.append(table.path.spark.sql("SELECT 21 AS value, 2 AS part"))
    table.recover()
    assert sorted(rows(table.read())) == [(1, 1), (3, None), (20, 2), (21, 2)]


def test_recovery_completes_rewrite_interrupted_between_renames(table):
    original_rename = ClusterPath.rename
    call_counter = count()

    def crash_on_fourth_rename(path, target):
        if next(call_counter) == 3:
            raise ConnectionError
        original_rename(path, target)

    with mock.patch.object(ClusterPath, "rename", crash_on_fourth_rename):
        with pytest.raises(ConnectionError):
            table.rewrite_partitions(
                table.read().selectExpr("value * 10 AS value", "part")
            )
    table.recover()
    assert sorted(rows(table.read())) == [(10, 1), (20, 2), (30, None)]


def test_replace_partitions_preserves_old_files_and_other_partitions(spark, tmp_path):
    columns = dict.fromkeys(["value", "month", "day"], "bigint")
    table = ParquetTable(ClusterPath(spark, str(tmp_path)), columns, ["month", "day"])
    table.replace_partitions(
        spark.createDataFrame([(1, 1, 1), (2, 1, 2)], list(columns))
    )
    contents_before = {file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    new_rows = [(20, 1, 2), (30, 1, 3), (40, 2, 1)]
    table.replace_partitions(spark.createDataFrame(new_rows, list(columns)))
    assert sorted(rows(table.read())) == [(1, 1, 1), *new_rows]
    assert contents_before < {file.read_bytes() for file in tmp_path.rglob("*.parquet")}


def test_replace_partitions_rejects_unpartitioned_table(spark, tmp_path):
    table = ParquetTable(ClusterPath(spark, str(tmp_path)), {"id": "bigint"})
    with pytest.raises(ValueError, match="no partitions"):
        table.replace_partitions(spark.range(1))


def test_materialize_writes_to_configured_checkpoint_folder(spark):
    checkpoint_folder = Path(spark.conf.get("spark.checkpoint.dir"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_folder.as_uri()) for file in files)


def test_job_scratch_removes_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    folders_before = get_checkpoint_folder(spark).folder_names()
    with job_scratch(spark):
        run_concurrently(spark, lambda: materialize(existing_df))
    assert get_checkpoint_folder(spark).folder_names() == folders_before
    assert existing_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_folder(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
