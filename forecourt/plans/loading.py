"""Dry runs of the load jobs. Each runs against a scratch store and returns what it wrote there."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when, zeroifnull

from forecourt.concurrency import run_concurrently
from forecourt.feeds import FEEDS
from forecourt.functions.money import sum_prices
from forecourt.jobs import (
    archive,
    catalog,
    daily,
    journal,
    load,
    migrate,
    publish,
    replay,
)
from forecourt.jobs.delivery import Delivery, get_attempted_files, audit_files
from forecourt.operators import bulletin, health, prices
from forecourt.schemas import STATION_ATTRS
from forecourt.scratch import materialize, create_scratch_folder
from forecourt.sources.landing import get_landed_files, write_landing
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.store import PriceStore
from forecourt.sources.tables import Tables

log = logging.getLogger(__name__)

# Use a fixed load timestamp for new products to keep these plans deterministic.
LOADED_AT = datetime(2026, 9, 1, tzinfo=UTC)


def _create_scratch_store(
    tables: Tables, import_steps: Sequence[migrate.ImportStep] = ()
) -> PriceStore:
    store = PriceStore(tables.spark, create_scratch_folder(tables.spark, "store"))
    migrate.import_tables(store, tables, import_steps)
    return store


def _prepare_store_and_records(tables: Tables) -> tuple[PriceStore, DataFrame]:
    """Seed a scratch store with the existing prices while parsing station records concurrently."""
    store, records = run_concurrently(
        tables.spark,
        lambda: _create_scratch_store(tables, migrate.PRICE_IMPORT_STEPS),
        lambda: load.parse_records(tables.station_records),
    )
    return store, records


def _upsert_into_scratch_store(
    tables: Tables, updates: load.Updates, loaded_at: datetime
) -> Tables:
    store = _create_scratch_store(tables, migrate.PRODUCT_IMPORT_STEPS)
    load.upsert_products(
        store, [updates], load.register_sources(store, [updates.feed]), loaded_at
    )
    return store.tables()


def raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every fetched payload byte for byte and return the manifest with checksums."""
    tables = Tables(spark, folder)
    store = _create_scratch_store(tables)
    archive.archive_files(store, get_landed_files(tables.raw_files))
    return archive.build_archive_manifest(store)


def register_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Register the feeds that have landed files and return every source with its file count."""
    tables = Tables(spark, folder)
    store = _create_scratch_store(tables, [migrate.import_sources])
    files_df = get_landed_files(tables.raw_files)
    counts_df = files_df.groupBy(col("source").alias("name")).agg(
        count("*").alias("n_files")
    )
    landed_feed_names = {row.name for row in counts_df.collect()}
    load.register_sources(
        store, [feed for feed in FEEDS if feed.name in landed_feed_names]
    )
    sources_df = store.sources.read().join(counts_df, "name", "left")
    return sources_df.select(
        *store.sources.columns, zeroifnull("n_files").alias("n_files")
    )


def partition_price_store(spark: SparkSession, folder: str) -> DataFrame:
    """Partition the price history by source and month and return per-partition statistics."""
    import_steps = [migrate.import_sources, migrate.import_matched_snapshots]
    store = _create_scratch_store(Tables(spark, folder), import_steps)
    return (
        prices.with_source_name(store.snapshots.read(), store.sources.read())
        .groupBy("source", "month")
        .agg(
            count("*").alias("n_snapshots"),
            count_distinct("product_id").alias("n_products"),
            count("price_pre_tax_eur").alias("n_pre_tax"),
            sum_prices().alias("price_sum"),
        )
    )


def upsert_station_products(
    spark: SparkSession, folder: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Upsert station products, updating titles and attributes, and return the result."""
    tables = Tables(spark, folder)
    updates = load.Updates.from_records(tables.station_records)
    products_df = prices.get_station_products(
        _upsert_into_scratch_store(tables, updates, loaded_at)
    )
    return products_df.withColumnRenamed("product_id", "id").select(
        "external_id", "id", "title", "category", "url", *STATION_ATTRS, "first_seen_at"
    )


def upsert_bulletin_products(
    spark: SparkSession, folder: str, loaded_at: datetime = LOADED_AT
) -> DataFrame:
    """Upsert a product per country and fuel priced in a workbook; return all bulletin products."""
    tables = Tables(spark, folder)
    updates = load.Updates.from_statements(bulletin.statements(tables.bulletin_cells))
    products_df = prices.get_bulletin_products(
        _upsert_into_scratch_store(tables, updates, loaded_at)
    )
    return products_df.withColumnRenamed("product_id", "id").select(
        "external_id", "id", "title", "category", "country", "first_seen_at"
    )


def load_station_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the station records into a copy of the stored tables and return all station prices."""
    store, records = _prepare_store_and_records(Tables(spark, folder))
    load.load_station_records(store, records, LOADED_AT)
    return prices.get_station_histories(store.tables()).select(
        "external_id", "collected_at", "price_eur", "price_pre_tax_eur", "is_available"
    )


def load_bulletin(spark: SparkSession, folder: str) -> DataFrame:
    """Load the workbook cells into a copy of the stored tables and return all weekly prices."""
    tables = Tables(spark, folder)
    store = _create_scratch_store(tables, migrate.PRICE_IMPORT_STEPS)
    load.load_bulletin_cells(store, tables.bulletin_cells, LOADED_AT)
    log.info(
        "accepted and skipped keys per workbook are in %s", store.workbook_counters.path
    )
    return prices.get_bulletin_prices(store.tables()).select(
        "external_id",
        col("week").alias("collected_at"),
        "price_eur",
        "price_pre_tax_eur",
    )


def resume_stopped_load(
    spark: SparkSession,
    folder: str,
    stop_after: load.LoadStep = load.LoadStep.CORRECTED_PRICES,
) -> DataFrame:
    """Interrupt a load after ``stop_after``, rerun it, and return daily station price totals."""
    interrupted_store, records = _prepare_store_and_records(Tables(spark, folder))
    load.load_station_records(interrupted_store, records, LOADED_AT, stop_after)
    reopened_store = PriceStore(spark, interrupted_store.root)
    load.load_station_records(
        reopened_store, Tables(spark, folder).station_records, LOADED_AT
    )
    return prices.compute_station_day_totals(reopened_store.tables())


def replay_landing_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Replay daily landing folders up to the first day with an invalid file; return all prices."""
    tables = Tables(spark, folder)
    store = _create_scratch_store(tables)
    landing_folder = create_scratch_folder(spark, "landing")
    write_landing(get_landed_files(tables.raw_files), landing_folder)
    replay.replay_landing(spark, str(landing_folder), str(store.root))
    return prices.get_prices_by_natural_key(store.tables())


def run_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs that loading the landed files adds to the journal, including failed runs."""
    tables = Tables(spark, folder)
    store = _create_scratch_store(tables, [migrate.import_sources, migrate.import_runs])
    audit_df = materialize(audit_files(get_landed_files(tables.raw_files)))
    source_ids = load.register_sources(store, FEEDS)
    with journal.journalled(
        store, journal.create_runs(store, get_attempted_files(audit_df), source_ids)
    ):
        log.info("this rehearsal journals the files without storing their prices")
    return journal.get_file_runs(store)


class _UnwritableTable(ParquetTable):
    def append(self, rows: DataFrame, is_clustered: bool = False) -> None:
        raise _InjectedStorageError(f"the write to {self.path} was made to fail")


class _InjectedStorageError(OSError):
    """A simulated storage failure used for fault injection."""


def journal_load_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs and health flag after an injected load failure and after a retry.

    Only the days before the first invalid file are loaded. In attempt 1, the snapshot write for the
    last day fails; attempt 2 retries that day.
    """
    tables = Tables(spark, folder)
    store = _create_scratch_store(tables, migrate.ALL_IMPORT_STEPS)
    delivery = Delivery.decode(
        get_landed_files(tables.raw_files)
    ).before_first_bad_day()
    earlier_delivery = delivery.on(*delivery.days[:-1])
    last_delivery = delivery.on(*delivery.days[-1:])

    def get_status() -> Row:
        health_flag = health.is_healthy(store.tables(), datetime.now(UTC)).alias(
            "healthy"
        )
        return (
            store.runs.read()
            .agg(F.max("id").alias("last_id"))
            .select("last_id", health_flag)
            .first()
        )

    failing_store = PriceStore(spark, store.root)
    failing_store.snapshots = _UnwritableTable(**vars(store.snapshots))
    replay.load_delivery(store, earlier_delivery)
    with suppress(_InjectedStorageError):
        replay.load_delivery(failing_store, last_delivery)
    status_after_failure = get_status()
    replay.load_delivery(store, last_delivery)
    is_first_attempt = col("run_id") <= lit(status_after_failure.last_id)
    return journal.get_file_runs(store).select(
        when(is_first_attempt, 1).otherwise(2).alias("attempt"),
        "*",
        when(is_first_attempt, status_after_failure.healthy)
        .otherwise(get_status().healthy)
        .alias("healthy"),
    )


def serve_catalog_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the catalog marts from new sessions, before and after loading both feeds.

    The marts are published once, in a dedicated database.
    """
    tables = Tables(spark, folder)
    store = _create_scratch_store(tables, migrate.PRICE_IMPORT_STEPS)
    database = store.root.name.replace("-", "_")
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {(store.root / 'marts').qualified()!r}"
    )
    catalog.register_marts(spark.newSession(), str(store.root), database)

    def summarize_in_new_session(stage: str) -> DataFrame:
        summary_df = publish.summarize_marts(spark.newSession(), database)
        materialized_df = materialize(summary_df.select(lit(stage).alias("stage"), "*"))
        return spark.read.parquet(*materialized_df.inputFiles())

    published_df = summarize_in_new_session("published")
    load.load_station_records(store, tables.station_records, LOADED_AT)
    load.load_bulletin_cells(store, tables.bulletin_cells, LOADED_AT)
    return published_df.union(summarize_in_new_session("loaded"))


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job for each day with landed files; return outcomes and published metrics."""
    tables = Tables(spark, folder)
    store = _create_scratch_store(tables, migrate.ALL_IMPORT_STEPS)
    daily.refresh(store, get_landed_files(tables.raw_files))
    return daily.get_daily_outcomes(store)
