"""Plans that replay a full table through each streaming job in batches, restarting in between."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.prices import get_prices_by_natural_key
from forecourt.schemas import FILE_KEY
from forecourt.scratch import create_scratch_folder
from forecourt.sources.landing import get_landed_files
from forecourt.sources.tables import Tables
from forecourt.streaming.backfill import backfill, backfill_files
from forecourt.streaming.ingest import FetchIngest, Ingest
from forecourt.streaming.monitors import ArrivalMonitor, LoadSessions
from forecourt.streaming.prices import (
    DailyAverages,
    NewProducts,
    PriceAlerts,
    PriceBoard,
    TaxShares,
)


def _create_inbox_and_state_paths(spark: SparkSession) -> tuple[str, str]:
    root = create_scratch_folder(spark, "stream")
    return str(root / "inbox"), str(root / "state")


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed files incrementally, quarantining bad files, and return all stored prices."""
    ingest = Ingest(spark, *_create_inbox_and_state_paths(spark))
    backfill_files(ingest, get_landed_files(Tables(spark, folder).raw_files))
    return get_prices_by_natural_key(ingest.store.tables())


def stream_refetched_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every fetch, including refetches, and return each price with the fetch that set it."""
    stream = FetchIngest(spark, *_create_inbox_and_state_paths(spark))
    return backfill(stream, Tables(spark, folder).raw_files)


def stream_daily_average(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily mean prices per province, applying corrections and late-arriving files."""
    stream = DailyAverages(spark, *_create_inbox_and_state_paths(spark))
    return backfill(stream, Tables(spark, folder).station_records)


def stream_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the current price per station and fuel. Late, older records never overwrite it."""
    stream = PriceBoard(spark, *_create_inbox_and_state_paths(spark))
    return backfill(stream, Tables(spark, folder).station_records)


def stream_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect day-over-day price changes of at least 3%, excluding those undone by a correction."""
    stream = PriceAlerts(spark, *_create_inbox_and_state_paths(spark))
    return backfill(stream, Tables(spark, folder).station_records)


def stream_new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Detect new stations, and new fuels at known stations, in the incoming records."""
    stream = NewProducts(
        spark, *_create_inbox_and_state_paths(spark), store_root=folder
    )
    return backfill(stream, Tables(spark, folder).station_records)


def stream_tax_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain weekly prices and tax share per country, applying revisions from new workbooks."""
    stream = TaxShares(spark, *_create_inbox_and_state_paths(spark))
    return backfill(
        stream, Tables(spark, folder).bulletin_cells, keep_together=list(FILE_KEY)
    )


def stream_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count the station feed's total, duplicate, late and invalid records per hour."""
    stream = ArrivalMonitor(spark, *_create_inbox_and_state_paths(spark))
    return backfill(stream, Tables(spark, folder).station_records)


def stream_load_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group runs into load sessions, replaying the run log in id order."""
    stream = LoadSessions(
        spark, *_create_inbox_and_state_paths(spark), store_root=folder
    )
    return backfill(stream, Tables(spark, folder).runs, arrived_at="id")
