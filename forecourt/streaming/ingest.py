"""Stream landed files into the price store. Bad files are quarantined without blocking others."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from forecourt.jobs.delivery import Delivery, is_bad_file
from forecourt.jobs.journal import get_day_partitions, journalled, create_runs
from forecourt.jobs.load import SourceIds, register_sources, run_steps, upsert_steps
from forecourt.operators.prices import with_source_name
from forecourt.schemas import FETCH_KEY, FILE_KEY, RAW_FILES, to_ddl
from forecourt.scratch import job_scratch, materialize
from forecourt.sources import landing
from forecourt.sources.store import PriceStore
from forecourt.streaming.base import FileStream, TableStream

BYTES_PER_TASK = 8 * 1024**2


def _read_stream_runs(store: PriceStore, days: Sequence[date]) -> DataFrame:
    store.runs.recover()
    return store.runs.read_partitions(get_day_partitions(days)).filter(
        "batch_id IS NOT NULL"
    )


def _read_quarantined_fetches(store: PriceStore, days: Sequence[date]) -> DataFrame:
    return store.rejected_files.read_partitions(get_day_partitions(days)).select(
        *FETCH_KEY
    )


def _open_runs(
    store: PriceStore, delivery: Delivery, source_ids: SourceIds, batch_id: int
) -> DataFrame:
    """Create one run per fetch. A replayed micro-batch reuses the IDs of its unfinished runs."""
    previous_run = struct("id", "status").alias("old")
    previous_runs_df = _read_stream_runs(store, delivery.days).select(
        *FETCH_KEY, previous_run
    )
    expected_status = when(is_bad_file(), "failed").otherwise("ok")
    fetches_df = delivery.audit.distinct().join(
        previous_runs_df, list(FETCH_KEY), "left"
    )
    pending_df = fetches_df.filter(~col("old.status").eqNullSafe(expected_status))
    runs_df = create_runs(store, pending_df, source_ids, batch_id)
    return runs_df.withColumn("id", coalesce("old.id", "id"))


def _update_refetched_files(store: PriceStore, days: Sequence[date]) -> None:
    store.refetched_files.replace_partitions(
        _read_stream_runs(store, days)
        .groupBy(*FILE_KEY)
        .agg(count("*").alias("n_fetches"), F.max("fetch_id").alias("last_fetch_id"))
        .filter("n_fetches > 1")
    )


def ingest_fetches(store: PriceStore, files_df: DataFrame, batch_id: int) -> None:
    """Quarantine bad fetches, load the rest, and record each once in the run journal.

    Idempotent. Reads only the journal partitions for the days of these fetches.
    """
    with job_scratch(store.spark):
        delivery = Delivery.decode(files_df)
        if not delivery.feeds:
            return
        if delivery.first_bad_day:
            rejected_df = files_df.drop("source").join(
                delivery.bad_files(), list(FETCH_KEY)
            )
            quarantined_df = _read_quarantined_fetches(store, delivery.days)
            store.rejected_files.append(
                rejected_df.join(quarantined_df, list(FETCH_KEY), "left_anti")
            )
        source_ids = register_sources(store, delivery.feeds)
        with journalled(store, _open_runs(store, delivery, source_ids, batch_id)):
            updates = delivery.without_bad_files().updates()
            run_steps(upsert_steps(store, updates, source_ids, datetime.now(UTC)))
        _update_refetched_files(store, delivery.days)


class Ingest(FileStream):
    """Ingest each file in a landing directory once, and again whenever it is refetched.

    A file stream on the directory itself would track every path on the driver, and would miss
    overwritten files, empty files and names containing a colon. Instead, tasks list the directory
    and write a manifest of new fetches under ``notices``. The stream reads those manifests.
    """

    def __init__(self, spark: SparkSession, landing_root: str, store_root: str):
        self.store = PriceStore(spark, store_root)
        super().__init__(spark, landing_root, str(self.store.root / "landing_ingest"))
        self.notices = self.folder / "notices"
        self._keeps_watching = False

    def start(self, **trigger) -> StreamingQuery:
        self._keeps_watching = not trigger.keys() & {"availableNow", "once"}
        self.announce()
        return super().start(**trigger)

    def rows(self) -> DataFrame:
        """Stream manifest entries. The rate source adds no rows but forces a batch per trigger."""
        reader = self.spark.readStream.schema(to_ddl(FETCH_KEY)).option(
            "maxFileAge", landing.NO_AGE_LIMIT
        )
        heartbeat_df = (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        fetches_df = reader.parquet(str(self.notices / "*"))
        return fetches_df.unionByName(
            heartbeat_df.filter("false").select(), allowMissingColumns=True
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if days := [day for (day,) in batch_df.select("raw_day").distinct().collect()]:
            with job_scratch(self.spark):
                ingest_fetches(self.store, self._contents(batch_df, days), batch_id)
        if self._keeps_watching:
            self.announce()

    def announce(self) -> None:
        """Write a manifest of the fetches not already in a manifest, loaded or quarantined."""
        days = landing.list_landing_days(self.inbox)
        self.notices.make_folder()
        reader = self.spark.read.schema(to_ddl(FETCH_KEY)).option(
            "recursiveFileLookup", True
        )
        known_fetches_df = (
            reader.parquet(str(self.notices))
            .union(
                _read_stream_runs(self.store, days)
                .filter("status = 'ok'")
                .select(*FETCH_KEY)
            )
            .union(_read_quarantined_fetches(self.store, days))
        )
        listing_df = landing.list_landing(self.inbox, days).select(*FETCH_KEY)
        new_fetches_df = listing_df.join(
            known_fetches_df.hint("merge"), list(FETCH_KEY), "left_anti"
        )
        staging_dir = self.folder.new_subfolder("notice")
        new_fetches_df.write.mode("append").parquet(str(staging_dir))
        if reader.parquet(str(staging_dir)).isEmpty():
            staging_dir.remove()
        else:
            staging_dir.rename(self.notices / staging_dir.name)

    def _contents(self, fetches_df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Read the files for these manifest entries, skipping any since deleted or refetched."""
        listing_df = landing.list_landing(self.inbox, days)
        listing_df = materialize(
            listing_df.join(fetches_df.hint("merge"), list(FETCH_KEY), "left_semi")
        )
        n_files, n_bytes = listing_df.agg(
            count("*"), zeroifnull(F.sum("n_bytes"))
        ).first()
        n_cores = self.spark.sparkContext.defaultParallelism
        n_tasks = max(min(n_files, n_cores), n_bytes // BYTES_PER_TASK + 1)
        return materialize(
            landing.read_listed_files(
                self.inbox, listing_df.repartition(n_tasks, *FILE_KEY)
            )
        )


class FetchIngest(TableStream):
    """Ingest a stream of ``raw_files`` rows, treating each fetch as a separate file.

    A refetch upserts the prices it contains and leaves any it omits unchanged.
    """

    input_columns = RAW_FILES

    def __init__(self, spark: SparkSession, input_dir: str, store_root: str):
        self.store = PriceStore(spark, store_root)
        super().__init__(spark, input_dir, str(self.store.root / "fetch_ingest"))

    def rows(self) -> DataFrame:
        return landing.filter_feed_files(self.arrivals())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest_fetches(self.store, batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return every stored price with the ID of the fetch that set it."""
        products_df = with_source_name(
            self.store.products.read(), self.store.sources.read()
        )
        product_keys_df = products_df.select(
            col("id").alias("product_id"), "source", "external_id"
        )
        prices_df = self.store.snapshots.read().join(product_keys_df, "product_id")
        return prices_df.select(
            "source",
            "external_id",
            "collected_at",
            "price_eur",
            "price_pre_tax_eur",
            "fetch_id",
        )
