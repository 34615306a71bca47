"""Recoverable writes to partitioned Parquet tables, so that failed jobs can safely be rerun."""

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, nvl, pmod, xxhash64

from forecourt.paths import ClusterPath
from forecourt.schemas import Columns, to_ddl

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STAGING = "_staging"
REPLACED = "_replaced"
LAST_ID = "_last_id"
PENDING, PUBLISHED = "_PENDING", "_PUBLISHED"
NUM_KEY_BUCKETS = 16


def key_bucket(*key_cols: str) -> Column:
    """Hash the key into a partition bucket, so that upserts rewrite only the affected buckets."""
    return pmod(xxhash64(*key_cols), lit(NUM_KEY_BUCKETS)).cast("int")


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    null_exprs = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items())
    return spark.range(1).selectExpr(*null_exprs).filter("false")


@dataclass(frozen=True)
class ParquetTable:
    """A single-writer Parquet table that reads as empty until its first write.

    Partitions are identified by relative path, such as ``source_id=1/month=2026-01-01``. Partition
    columns are low-cardinality (dates, sources or buckets), so partition lists stay small
    regardless of row count.
    """

    path: ClusterPath
    columns: Columns
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self._read_folders([self.path])

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        return self._read_folders(self.path / partition for partition in partitions)

    def partition(self) -> Column:
        """Return an expression for each row's relative partition path."""
        path_segments = (
            concat(lit(f"{name}="), nvl(col(name).cast("string"), lit(NULL_PARTITION)))
            for name in self.partition_by
        )
        return concat_ws("/", *path_segments)

    def partitions_of(self, df: DataFrame) -> list[str]:
        partitions_df = df.select(*self.partition_by).distinct()
        return [name for (name,) in partitions_df.select(self.partition()).collect()]

    def has_any(self, partitions: Iterable[str]) -> bool:
        return any((self.path / partition).exists() for partition in partitions)

    def append(self, df: DataFrame, is_clustered: bool = False) -> None:
        """Append rows. Set ``is_clustered`` to skip the shuffle if each task has few partitions."""
        df = self._typed(df) if is_clustered else self._clustered(self._typed(df))
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        df.write.mode("append").partitionBy(*self.partition_by).parquet(str(self.path))

    def append_missing(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not already in the table."""
        self.append(df.join(self.read(), list(key_cols), "left_anti"))

    def replace_partitions(self, df: DataFrame) -> None:
        """Recover, then overwrite the partitions in ``df``, which must not read from this table."""
        self.recover()
        self.rewrite_partitions(df)

    def rewrite_partitions(self, df: DataFrame, is_clustered: bool = False) -> None:
        """Overwrite the partitions in ``df``, which may be derived from those same partitions.

        New files are written once to a staging folder, where ``recover`` can find them, and then
        moved into place. The replaced partitions are retained under ``_replaced``.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        staging_path = (self.path / STAGING).new_subfolder("rows")
        replace(self, path=staging_path).append(df, is_clustered)
        (staging_path / PENDING).touch()
        self._publish(staging_path)
        staging_path.remove()

    def upsert(
        self, df: DataFrame, key_cols: Sequence[str], partitions: Collection[str]
    ) -> None:
        """Upsert ``df`` by ``key_cols``. All of its rows must belong to ``partitions``.

        The merge hint prevents a broadcast join: keys compress so well that the planner can
        mistake millions of them for a small table.
        """
        if partitions:
            unchanged_df = self.read_partitions(partitions).join(
                df.hint("merge"), list(key_cols), "left_anti"
            )
            self.rewrite_partitions(unchanged_df.unionByName(df.select(*self.columns)))

    def recover(self) -> None:
        """Complete any interrupted rewrite. Writers call this before reading the table."""
        staging_root = self.path / STAGING
        for name in staging_root.folder_names():
            if (staging_root / name / PENDING).exists():
                self._publish(staging_root / name)

    def reserve_ids(self, count: int) -> int:
        """Reserve ``count`` consecutive unused ids and return the first. Ids are never reissued.

        The high-water mark is stored as a folder name, so only the first call scans the table.
        """
        last_id_folder = self.path / LAST_ID
        if not last_id_folder.folder_names():
            (
                last_id_folder
                / str(max(self.read().agg(F.max("id")).first()[0] or 0, 0))
            ).make_folder()
        last_id = max(map(int, last_id_folder.folder_names()))
        if count:
            (last_id_folder / str(last_id)).rename(
                last_id_folder / str(last_id + count)
            )
        return last_id + 1

    def _publish(self, staging_path: ClusterPath) -> None:
        self._move_in(staging_path, "", len(self.partition_by))
        (staging_path / PENDING).rename(staging_path / PUBLISHED)

    def _move_in(
        self, staging_path: ClusterPath, prefix: str, remaining_levels: int
    ) -> None:
        """Move staged partitions into the table. A new folder is moved with its whole subtree."""
        for name in (staging_path / prefix).folder_names():
            folder = f"{prefix}{name}/"
            target = self.path / folder
            if not target.exists():
                (staging_path / folder).rename(target)
            elif remaining_levels > 1:
                self._move_in(staging_path, folder, remaining_levels - 1)
            else:
                target.rename(self.path / REPLACED / staging_path.name / folder)
                (staging_path / folder).rename(target)

    def _read_folders(self, folders: Iterable[ClusterPath]) -> DataFrame:
        existing_paths = [str(folder) for folder in folders if folder.exists()]
        if not existing_paths:
            return empty_dataframe(self.path.spark, self.columns)
        reader = self.path.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", str(self.path)
        )
        return reader.parquet(*existing_paths).select(*self.columns)

    def _typed(self, df: DataFrame) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return df.selectExpr(*cast_exprs)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows by partition. Rebalancing splits large partitions across multiple tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df
