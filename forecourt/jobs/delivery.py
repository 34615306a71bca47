"""Parsing and validation of landed files before they are loaded."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from forecourt.concurrency import run_concurrently
from forecourt.feeds import BULLETIN_FEED, FEEDS, STATIONS_FEED, Feed
from forecourt.functions.dates import is_on
from forecourt.jobs.load import Updates
from forecourt.operators import bulletin, stations
from forecourt.schemas import FILE_KEY
from forecourt.scratch import materialize
from forecourt.sources.fetches import with_unique_file_names, with_fetch_ids
from forecourt.sources.station_files import extract_station_records, scan_station_files
from forecourt.sources.workbooks import get_non_empty_cells, scan_workbooks

OK = "ok"
BAD_RECORDS = "bad_records"
UNREADABLE = "unreadable"


def is_bad_file() -> Column:
    return col("verdict") != OK


def get_unreadable_files(scan_df: DataFrame) -> DataFrame:
    """Return the unreadable files in a station or workbook scan, each with its error."""
    return scan_df.filter(col("problem").isNotNull()).select(*FILE_KEY, "problem")


def _count_station_files(scan_df: DataFrame) -> DataFrame:
    is_record = col("pos").isNotNull()
    grouped_by_file = stations.validate_records(scan_df).groupBy(*FILE_KEY, "problem")
    return grouped_by_file.agg(
        lit(STATIONS_FEED.name).alias("source"),
        count_if(is_record).alias("n_items"),
        count_if(is_record & col("is_bad")).alias("n_bad"),
        F.sum("n_prices").alias("items_ok"),
    )


def _read_workbooks(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the workbooks and return their bulletin price records and per-file counts."""
    scan_df = materialize(scan_workbooks(files_df))
    bulletin_df = materialize(bulletin.statements(get_non_empty_cells(scan_df)))
    workbooks_df = scan_df.filter(col("sheet").isNull()).select(
        *FILE_KEY, "problem", lit(BULLETIN_FEED.name).alias("source")
    )
    return bulletin_df, workbooks_df.join(
        bulletin.workbook_counters(bulletin_df), list(FILE_KEY), "left"
    )


def _assign_verdicts(
    station_counts_df: DataFrame, workbook_counts_df: DataFrame
) -> DataFrame:
    is_readable = col("problem").isNull()
    validation_status = (
        when(~is_readable, UNREADABLE).when(col("n_bad") > 0, BAD_RECORDS).otherwise(OK)
    )
    return (
        station_counts_df.unionByName(workbook_counts_df, allowMissingColumns=True)
        .fillna(0)
        .select(
            *FILE_KEY,
            "source",
            validation_status.alias("verdict"),
            *(
                when(is_readable, col(name)).alias(name)
                for name in ("n_items", "n_bad")
            ),
            "items_ok",
            "items_failed",
            "problem",
        )
        .transform(with_fetch_ids)
    )


def audit_files(files_df: DataFrame) -> DataFrame:
    """Return each landed file's validation status, record counts and expected load counters."""
    files_df = with_unique_file_names(files_df)
    _, workbook_counts_df = _read_workbooks(files_df)
    return _assign_verdicts(
        _count_station_files(scan_station_files(files_df)), workbook_counts_df
    )


def get_attempted_files(audit_df: DataFrame) -> DataFrame:
    """Return the files a date-ordered load would ingest, plus the bad files that would stop it."""
    first_bad_day = audit_df.filter(is_bad_file()).agg(F.min("raw_day")).scalar()
    is_blocking = is_bad_file() & (col("raw_day") == first_bad_day)
    return audit_df.filter(
        coalesce((col("raw_day") < first_bad_day) | is_blocking, lit(True))
    )


class FeedDay(NamedTuple):
    day: date
    source: str
    has_bad_file: bool


@dataclass(frozen=True)
class Delivery:
    """A batch of landed files, parsed once into station records, bulletin records and an audit.

    ``audit`` matches the output of ``audit_files``. Each fetch is treated as a separate file, so
    ``records`` and ``statements`` use the file names from ``with_unique_file_names``.
    """

    records: DataFrame
    statements: DataFrame
    audit: DataFrame
    contents: Sequence[FeedDay]

    @classmethod
    def decode(cls, files_df: DataFrame) -> "Delivery":
        files_df = with_unique_file_names(files_df)
        scan_df, (bulletin_df, workbook_counts_df) = run_concurrently(
            files_df.sparkSession,
            lambda: materialize(
                stations.validate_records(scan_station_files(files_df))
            ),
            lambda: _read_workbooks(files_df),
        )
        audit_df = materialize(
            _assign_verdicts(_count_station_files(scan_df), workbook_counts_df)
        )
        feed_day_rows = (
            audit_df.groupBy("raw_day", "source").agg(bool_or(is_bad_file())).collect()
        )
        return cls(
            extract_station_records(scan_df),
            bulletin_df,
            audit_df,
            [FeedDay(*row) for row in feed_day_rows],
        )

    @property
    def days(self) -> list[date]:
        return sorted({feed_day.day for feed_day in self.contents})

    @property
    def feeds(self) -> list[Feed]:
        return [
            feed
            for feed in FEEDS
            if any(feed_day.source == feed.name for feed_day in self.contents)
        ]

    @property
    def first_bad_day(self) -> date | None:
        return min(
            (feed_day.day for feed_day in self.contents if feed_day.has_bad_file),
            default=None,
        )

    def on(self, *days: date) -> "Delivery":
        """Return this delivery filtered to the given days."""
        day_filter = is_on("raw_day", days)
        filtered_dfs = (
            df.filter(day_filter) for df in (self.records, self.statements, self.audit)
        )
        return Delivery(
            *filtered_dfs,
            [feed_day for feed_day in self.contents if feed_day.day in days],
        )

    def before_first_bad_day(self) -> "Delivery":
        cutoff_day = self.first_bad_day
        return (
            self.on(*(day for day in self.days if day < cutoff_day))
            if cutoff_day
            else self
        )

    def without_bad_files(self) -> "Delivery":
        if self.first_bad_day is None:
            return self
        bad_files_df = with_unique_file_names(self.bad_files())
        valid_dfs = (
            df.join(bad_files_df, list(FILE_KEY), "anti")
            for df in (self.records, self.statements)
        )
        feed_days = [
            feed_day._replace(has_bad_file=False) for feed_day in self.contents
        ]
        return Delivery(*valid_dfs, self.audit.filter(~is_bad_file()), feed_days)

    def bad_files(self) -> DataFrame:
        return self.audit.filter(is_bad_file())

    def updates(self) -> list[Updates]:
        """Return the updates to load for each feed in this delivery."""
        return [
            (
                Updates.from_records(self.records)
                if feed == STATIONS_FEED
                else Updates.from_statements(self.statements)
            )
            for feed in self.feeds
        ]
