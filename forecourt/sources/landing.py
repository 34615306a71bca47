"""Read landed files from a table of fetches or a landing folder laid out as ``YYYY-MM-DD/<file>``.

Both return the ``raw_files`` columns plus ``source``. In a landing folder, a file's modification
time is used as both its arrival time and its fetch id.

Spark's file sources skip empty files, but an empty download is a failed delivery that must be
detected. Files are therefore listed on the executors with PyArrow, which supports mounted folders,
HDFS, S3 and GCS. Full folders are read by Spark, except for file names containing a colon, which
Hadoop cannot open. For that reason, ``:`` is escaped as ``%3A`` and ``%`` as ``%25`` on write.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial, reduce
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    explode,
    expr,
    lit,
    sequence,
    split,
    timestamp_millis,
    to_date,
    unix_millis,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.feeds import FEEDS, get_source_name
from forecourt.paths import ClusterPath
from forecourt.schemas import FILE_KEY, RAW_FILES, to_ddl
from forecourt.scratch import materialize
from forecourt.workers import register_pickle_by_value

register_pickle_by_value(__name__)

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_SCHEMA = pa.schema(
    {
        "raw_day": pa.date32(),
        "on_disk": pa.string(),
        "n_bytes": pa.int64(),
        "millis": pa.int64(),
    }
)
LANDED_COLUMNS = (*RAW_FILES, "source")
NO_AGE_LIMIT = "36500d"


def get_latest_fetches(raw_files_df: DataFrame) -> DataFrame:
    """Return the latest fetch per day and file name, even if its content is corrupt.

    Superseded fetches are identified from the key columns alone and materialized. They are usually
    few enough to broadcast, which avoids shuffling the file contents.
    """
    fetches_df = raw_files_df.select(*FILE_KEY, "fetch_id")
    latest_df = fetches_df.groupBy(*FILE_KEY).agg(F.max("fetch_id").alias("fetch_id"))
    superseded_df = fetches_df.join(latest_df, "fetch_id", "left_anti").select(
        "fetch_id"
    )
    return raw_files_df.join(materialize(superseded_df), "fetch_id", "left_anti")


def filter_feed_files(files_df: DataFrame) -> DataFrame:
    """Add a ``source`` column and drop files that do not match any feed."""
    return files_df.withColumn("source", get_source_name(col("file_name"))).dropna(
        subset=["source"]
    )


def get_landed_files(raw_files_df: DataFrame) -> DataFrame:
    """Return the files to load: the latest fetch of each file that matches a feed."""
    return filter_feed_files(get_latest_fetches(raw_files_df))


def list_landing_days(root: ClusterPath) -> list[date]:
    """Return the day folder dates, oldest first. Raise ``ValueError`` on any other folder."""
    return [_parse_folder_date(root, name) for name in root.folder_names()]


def _parse_folder_date(root: ClusterPath, name: str) -> date:
    try:
        day = date.fromisoformat(name)
    except ValueError:
        day = None
    if day is None or day.isoformat() != name:
        raise ValueError(f"{root / name} is not a day folder named YYYY-MM-DD")
    return day


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _file_system(uri)
    for batch in batches:
        for day, name, content in zip(*batch.columns):
            if not re.fullmatch(r"(?!\.\.?\Z)[^/]+", name.as_py()):
                raise ValueError(f"{name.as_py()!r} is not a plain file name")
            folder = f"{root}/{day.as_py()}"
            filesystem.create_dir(folder)
            temp_path = f"{folder}/.{uuid4().hex}.part"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            escaped_name = name.as_py().replace("%", "%25").replace(":", "%3A")
            filesystem.move(temp_path, f"{folder}/{escaped_name}")
        yield batch.select([0, 1])


def write_landing(files_df: DataFrame, root: ClusterPath) -> None:
    """Write files into day folders, for example to restore a landing folder from the archive.

    Each task writes to a hidden temporary file and then renames it, so readers never see partial
    files and task retries are idempotent.
    """
    root.make_folder()
    write_batches = partial(_write_files, root.uri())
    written_df = files_df.select(*FILE_KEY, "content").mapInArrow(
        write_batches, to_ddl(FILE_KEY)
    )
    written_df.write.format("noop").mode("append").save()


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _file_system(uri)
    for batch in batches:
        for day in batch.column(0).to_pylist():
            entries = filesystem.get_file_info(fs.FileSelector(f"{root}/{day}"))
            listing = [
                dict(
                    zip(
                        LISTING_SCHEMA.names,
                        (day, file.base_name, file.size, file.mtime_ns // 10**6),
                    )
                )
                for file in entries
                if file.is_file
            ]
            yield pa.RecordBatch.from_pylist(listing, LISTING_SCHEMA)


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Derive ``file_name`` from ``on_disk``, and ``fetch_id`` and ``landed_at`` from ``millis``."""
    file_name = expr("replace(replace(on_disk, '%3A', ':'), '%25', '%')")
    arrival_cols = {"fetch_id": col("millis"), "landed_at": timestamp_millis("millis")}
    return files_df.withColumns({"file_name": file_name, **arrival_cols})


def list_landing(root: ClusterPath, days: Sequence[date]) -> DataFrame:
    """List the feed files and their ``n_bytes`` for the given days, without reading content."""
    days_df = root.spark.createDataFrame(
        pa.table({"raw_day": pa.array(days, pa.date32())})
    )
    listing_df = days_df.mapInArrow(
        partial(_list_folders, root.uri()), from_arrow_schema(LISTING_SCHEMA)
    )
    return filter_feed_files(_with_file_metadata(listing_df))


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _file_system(uri)
    for batch in batches:
        for index, file in enumerate(batch.to_pylist()):
            with filesystem.open_input_file(
                f"{root}/{file['raw_day']}/{file['on_disk']}"
            ) as stream:
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([stream.read()])
                )


def read_listed_files(root: ClusterPath, listing_df: DataFrame) -> DataFrame:
    """Read the landed files for the given ``list_landing`` rows."""
    files_df = listing_df.select("raw_day", "on_disk", "millis", "source")
    schema = f"{files_df.schema.toDDL()}, content binary"
    return _with_file_metadata(
        files_df.mapInArrow(partial(_read_files, root.uri()), schema)
    ).select(*LANDED_COLUMNS)


def is_unreadable_by_spark() -> Column:
    """Return a predicate matching listed files that Spark's file sources do not return."""
    return (col("n_bytes") == 0) | col("on_disk").contains(":")


def _parse_file_paths(binary_files_df: DataFrame) -> DataFrame:
    path_parts = split("path", "/")
    files_df = binary_files_df.where(~col("_metadata.file_name").contains(":")).select(
        to_date(element_at(path_parts, -2), "yyyy-MM-dd").alias("raw_day"),
        element_at(path_parts, -1).alias("on_disk"),
        unix_millis("modificationTime").alias("millis"),
        "content",
    )
    return _with_file_metadata(files_df).select(*RAW_FILES)


def read_landing(root: ClusterPath, days: Sequence[date] | None = None) -> DataFrame:
    """Read the landed files for the given days, or for all days by default.

    Each feed is scanned separately, so filtering on ``source`` opens only that feed's files.
    """
    available_days = list_landing_days(root)
    if missing_days := set(days or ()) - set(available_days):
        raise FileNotFoundError(f"{root} has no folder for {min(missing_days)}")
    days = available_days if days is None else sorted(set(days))
    folders = [str(root / day.isoformat()) for day in days]
    dfs = [
        read_listed_files(
            root, list_landing(root, days).where(is_unreadable_by_spark())
        )
    ]
    for feed in FEEDS if folders else ():
        reader = root.spark.read.format("binaryFile").option(
            "pathGlobFilter", feed.file_glob
        )
        dfs.append(
            _parse_file_paths(reader.load(folders)).withColumn("source", lit(feed.name))
        )
    return reduce(DataFrame.unionByName, dfs)


def build_landing_inventory(root: ClusterPath) -> DataFrame:
    """Count files and bytes per feed and day over the landing date range, zero-filling gaps."""
    days = list_landing_days(root)
    first_day, last_day = (
        lit(agg_fn(days, default=None)).cast("date") for agg_fn in (min, max)
    )
    expected_df = (
        root.spark.range(1)
        .select(explode(sequence(first_day, last_day)).alias("raw_day"))
        .withColumn("source", explode(lit([feed.name for feed in FEEDS])))
    )
    actual_df = (
        list_landing(root, days)
        .groupBy("raw_day", "source")
        .agg(
            count("*").alias("n_files"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("file_name").alias("last_file"),
        )
    )
    return expected_df.join(actual_df, ["raw_day", "source"], "left").fillna(
        0, ["n_files", "n_bytes"]
    )
