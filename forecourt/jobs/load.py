"""Upsert both feeds into the price store.

There is no transaction across tables. A load writes sources, then products, then snapshots, and
each write depends only on what is on disk. Loads are therefore idempotent: rerunning an interrupted
load completes it, and rerunning a finished one is a no-op.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    when,
    zeroifnull,
)

from forecourt.concurrency import (
    repartition_by_key,
    repartition_by_day,
    estimate_task_count,
)
from forecourt.feeds import BULLETIN_FEED, STATIONS_FEED, Feed
from forecourt.functions.labels import extract_owner
from forecourt.operators import bulletin, stations
from forecourt.operators.merge import (
    INSERT,
    UPDATE,
    changes,
    fill_missing_ids,
    max_id,
    task_row_position,
)
from forecourt.schemas import FETCH_KEY, FILE_KEY
from forecourt.scratch import job_scratch, materialize
from forecourt.sources.fetches import with_fetch_ids
from forecourt.sources.parquet_table import NULL_PARTITION
from forecourt.sources.store import (
    PriceStore,
    with_product_partition,
    with_snapshot_partitions,
)

log = logging.getLogger(__name__)

PRODUCT_KEY = ["source_id", "external_id"]
SNAPSHOT_KEY = ["product_id", "collected_at"]

SourceIds = Mapping[str, int]


class LoadStep(Enum):
    """The steps of a load in execution order. Each marks a durable write."""

    REJECTS = "quarantined bad records"
    SOURCES = "registered sources"
    PRODUCTS = "upserted products"
    CORRECTED_PRICES = "rewrote any partitions with corrected prices"
    NEW_PRICES = "appended the remaining new prices"


@dataclass(frozen=True)
class Updates:
    """Updates from one feed's files: one row per product, and one price per product and date.

    ``dates`` covers the dates in ``prices`` but is much cheaper to compute. Its ``n_rows`` counts
    station records or bulletin statements, which have at most one price per fuel. ``prices`` takes
    the total row count so that it can size its tasks without counting again.
    """

    feed: Feed
    products: DataFrame
    prices: Callable[[int], DataFrame]
    dates: DataFrame

    @classmethod
    def from_records(
        cls, records: DataFrame, validation_summary: DataFrame | None = None
    ) -> "Updates":
        """Build station updates, taking dates from ``stations.summarize_validation`` if given."""
        row_counts = (
            records.withColumn("n_rows", lit(1))
            if validation_summary is None
            else validation_summary
        )
        dates = row_counts.selectExpr("file_name", "raw_day AS collected_at", "n_rows")
        prices = partial(stations.price_updates, records)
        return cls(STATIONS_FEED, stations.product_updates(records), prices, dates)

    @classmethod
    def from_statements(cls, statements: DataFrame) -> "Updates":
        dates = statements.selectExpr(
            "file_name", "week AS collected_at", "1 AS n_rows"
        )
        products = bulletin.build_product_updates(statements)
        prices = bulletin.build_price_updates(statements)
        return cls(BULLETIN_FEED, products, lambda _: prices, dates)


class _IncomingDateStats(NamedTuple):
    """Row count for one source and date. ``day`` is a string, as Python dates end at year 9999."""

    source_id: int
    day: str | None
    partition: str
    n_rows: int


def _union_sources(
    dfs_by_feed: Mapping[Feed, DataFrame], source_ids: SourceIds
) -> DataFrame:
    tagged_dfs = (
        df.withColumn("source_id", lit(source_ids[feed.name]).cast("bigint"))
        for feed, df in dfs_by_feed.items()
    )
    return with_fetch_ids(reduce(DataFrame.unionByName, tagged_dfs))


def _read_product_partitions(
    store: PriceStore, updates: Sequence[Updates], source_ids: SourceIds
) -> DataFrame:
    partitions = (f"source_id={source_ids[update.feed.name]}" for update in updates)
    return store.products.read_partitions(partitions)


def register_sources(store: PriceStore, feeds: Sequence[Feed]) -> SourceIds:
    """Insert any unregistered feeds and return a mapping of source name to id for all sources.

    Existing sources are never updated. New ids skip those referenced by orphaned products or runs.
    """
    existing = store.sources.read()
    source_ids = dict(existing.select("name", "id").collect())
    missing_feeds = [feed for feed in feeds if feed.name not in source_ids]
    if not missing_feeds:
        return source_ids
    referenced_ids = [
        table.read().select("source_id") for table in (store.products, store.runs)
    ]
    last_id = (
        store.spark.range(1)
        .select(max_id(existing.select("id"), *referenced_ids))
        .collect()[0][0]
    )
    new_sources = [
        {
            "id": source_id,
            "name": feed.name,
            "kind": feed.kind,
            "base_url": feed.base_url,
        }
        for source_id, feed in enumerate(missing_feeds, last_id + 1)
    ]
    store.sources.append(store.spark.createDataFrame(pa.Table.from_pylist(new_sources)))
    return source_ids | {row["name"]: row["id"] for row in new_sources}


def upsert_products(
    store: PriceStore,
    updates: Sequence[Updates],
    source_ids: SourceIds,
    loaded_at: datetime,
) -> None:
    """Insert new products and update the title and attributes of existing ones.

    Only buckets with changes are rewritten, and only new products are assigned ids. New ids skip
    those referenced by orphaned snapshots, which would otherwise join to an unrelated product.
    """
    store.products.recover()
    incoming = _union_sources(
        {update.feed: update.products for update in updates}, source_ids
    )
    incoming = materialize(with_product_partition(incoming))
    defaults = {"id": lit(None), "url": lit(None), "first_seen_at": lit(loaded_at)}
    changed = materialize(
        changes(
            store.products.read_partitions(store.products.partitions_of(incoming)),
            incoming.withColumns(defaults),
            PRODUCT_KEY,
            version=list(FETCH_KEY),
            fixed=["id", "category", "url", "first_seen_at"],
        )
    )
    if changed_partitions := store.products.partitions_of(changed):
        last_id = max_id(
            store.products.read().select("id"),
            store.snapshots.read_partitions([f"source_id={NULL_PARTITION}"]).select(
                "product_id"
            ),
            store.orphan_snapshots.read().select("product_id"),
        )
        is_new = col("action") == INSERT
        inserts = fill_missing_ids(changed.filter(is_new), PRODUCT_KEY, after=last_id)
        store.products.upsert(
            changed.filter(~is_new).unionByName(inserts),
            PRODUCT_KEY,
            changed_partitions,
        )


def _to_partitioned_snapshots(df: DataFrame, source_ids: SourceIds) -> DataFrame:
    return with_snapshot_partitions(
        df, station_source_id=lit(source_ids.get(STATIONS_FEED.name))
    )


def _with_product_ids(
    store: PriceStore, update: Updates, source_ids: SourceIds, n_rows: int
) -> DataFrame:
    products = _read_product_partitions(store, [update], source_ids).select(
        extract_owner().alias("owner"),
        col("external_id").alias("product_key"),
        col("id").alias("product_id"),
    )
    # Use between: an equality would become a second join key and force another shuffle of prices.
    matches_product = col("external_id").between(col("product_key"), col("product_key"))
    return (
        update.prices(n_rows)
        .join(products.hint("shuffle_hash"), "owner")
        .filter(matches_product)
    )


def _collect_incoming_stats(
    store: PriceStore, updates: Sequence[Updates], source_ids: SourceIds
) -> list[_IncomingDateStats]:
    """Collect the incoming row count and target snapshot partition for each source and date."""
    dates = _union_sources(
        {update.feed: update.dates for update in updates}, source_ids
    )
    counts = dates.groupBy("source_id", "collected_at").agg(
        F.sum("n_rows").alias("n_rows")
    )
    stats = _to_partitioned_snapshots(counts, source_ids).select(
        "source_id",
        col("collected_at").cast("string"),
        store.snapshots.partition(),
        "n_rows",
    )
    return [_IncomingDateStats(*row) for row in stats.collect()]


def _max_prices_per_partition(
    date_stats: Sequence[_IncomingDateStats],
) -> Mapping[str, int]:
    """Return an upper bound on the number of incoming prices for each snapshot partition."""
    partition_sizes = Counter()
    for stat in date_stats:
        partition_sizes[stat.partition] += stat.n_rows * len(stations.FUELS)
    return partition_sizes


def _filter_prices_by_dates(
    prices: Mapping[Feed, DataFrame],
    date_stats: Sequence[_IncomingDateStats],
    source_ids: SourceIds,
) -> DataFrame:
    """Filter prices by date. Unlike a filter on partition names, this pushes down to the scans."""

    def build_date_filter(feed: Feed) -> Column:
        days = [
            stat.day for stat in date_stats if stat.source_id == source_ids[feed.name]
        ]
        date_literals = ", ".join(f"DATE '{day}'" for day in days if day)
        matches_date = (
            expr(f"collected_at IN ({date_literals})") if date_literals else lit(False)
        )
        return matches_date | isnull("collected_at") if None in days else matches_date

    filtered = {feed: df.filter(build_date_filter(feed)) for feed, df in prices.items()}
    return _to_partitioned_snapshots(_union_sources(filtered, source_ids), source_ids)


def _compute_snapshot_changes(
    store: PriceStore, incoming: DataFrame, partition_sizes: Mapping[str, int]
) -> tuple[DataFrame, list[str], set[str]]:
    """Return the changed rows, the partitions with updates, and the insert-only partitions."""
    snapshots = store.snapshots
    existing = snapshots.read_partitions(partition_sizes)
    incoming = incoming.withColumns({"id": lit(None), "is_available": lit(True)})
    n_rows = max(existing.count(), sum(partition_sizes.values()))
    copartitioned = (
        repartition_by_key(df, *SNAPSHOT_KEY, n_rows=n_rows)
        for df in (existing, incoming)
    )
    changed = changes(
        *copartitioned, SNAPSHOT_KEY, list(FETCH_KEY), fixed=["id", "is_available"]
    )
    changed = materialize(changed.withColumn("place", task_row_position()))
    update_partitions, insert_partitions, n_tasks, max_rows_per_task = changed.agg(
        collect_set(when(col("action") == UPDATE, snapshots.partition())),
        collect_set(when(col("action") == INSERT, snapshots.partition())),
        *(zeroifnull(F.max(f"place.{name}") + 1) for name in ("task", "row")),
    ).first()
    with_ids = changed.withColumn(
        "id", coalesce("id", _generate_snapshot_id(store, n_tasks, max_rows_per_task))
    )
    return with_ids, update_partitions, set(insert_partitions) - set(update_partitions)


def _generate_snapshot_id(
    store: PriceStore, n_tasks: int, max_rows_per_task: int
) -> Column:
    """Reserve an id range and derive a unique id from the task and row index in ``place``."""
    first_id = store.snapshots.reserve_ids(n_tasks * max_rows_per_task)
    return first_id + col("place.row") * n_tasks + col("place.task")


def _write_new_partitions(
    store: PriceStore,
    incoming: DataFrame,
    partition_sizes: Mapping[str, int],
    source_ids: SourceIds,
) -> None:
    """Write partitions that do not exist in the store yet. Ids are assigned after the shuffle."""
    repartitioned = repartition_by_day(
        incoming, "period", "product_id", partition_sizes.values()
    )
    repartitioned = _to_partitioned_snapshots(repartitioned, source_ids).withColumn(
        "place", task_row_position()
    )
    n_rows = sum(partition_sizes.values())
    new_id = _generate_snapshot_id(
        store, estimate_task_count(store.spark, n_rows), n_rows
    )
    with_ids = repartitioned.withColumns({"id": new_id, "is_available": lit(True)})
    store.snapshots.append(with_ids, is_clustered=True)


def _upsert_snapshot_steps(
    store: PriceStore, updates: Sequence[Updates], source_ids: SourceIds
) -> Iterator[LoadStep]:
    """Rewrite only the partitions that contain updated rows, and append to the rest.

    Incoming prices are compared with stored ones only if their partition already exists.
    """
    snapshots = store.snapshots
    snapshots.recover()
    date_stats = _collect_incoming_stats(store, updates, source_ids)
    existing_partitions = {
        name
        for name in _max_prices_per_partition(date_stats)
        if snapshots.has_any([name])
    }
    existing_stats = [
        stat for stat in date_stats if stat.partition in existing_partitions
    ]
    new_stats = [
        stat for stat in date_stats if stat.partition not in existing_partitions
    ]
    prices = {}
    for update in updates:
        n_rows = sum(
            stat.n_rows
            for stat in date_stats
            if stat.source_id == source_ids[update.feed.name]
        )
        prices[update.feed] = _with_product_ids(store, update, source_ids, n_rows)
    if existing_stats:
        incoming = _filter_prices_by_dates(prices, existing_stats, source_ids)
        changed, update_partitions, insert_only_partitions = _compute_snapshot_changes(
            store, incoming, _max_prices_per_partition(existing_stats)
        )
        needs_rewrite = snapshots.partition().isin(update_partitions)
        snapshots.upsert(changed.filter(needs_rewrite), SNAPSHOT_KEY, update_partitions)
    yield LoadStep.CORRECTED_PRICES
    if existing_stats and insert_only_partitions:
        snapshots.append(changed.filter(~needs_rewrite))
    if new_stats:
        incoming = _filter_prices_by_dates(prices, new_stats, source_ids)
        _write_new_partitions(
            store, incoming, _max_prices_per_partition(new_stats), source_ids
        )
    yield LoadStep.NEW_PRICES


def upsert_steps(
    store: PriceStore,
    updates: Sequence[Updates],
    source_ids: SourceIds,
    loaded_at: datetime,
) -> Iterator[LoadStep]:
    """Upsert products and then their prices, yielding after each write."""
    upsert_products(store, updates, source_ids, loaded_at)
    yield LoadStep.PRODUCTS
    yield from _upsert_snapshot_steps(store, updates, source_ids)


def run_steps(steps: Iterator[LoadStep], stop_after: LoadStep | None = None) -> None:
    """Run the load steps to completion, or until ``stop_after`` has finished."""
    for step in steps:
        log.info(step.value)
        if step is stop_after:
            return


def parse_records(records: DataFrame) -> DataFrame:
    """Parse and materialize raw station records once so that multiple loads can reuse them."""
    if stations.is_validated(records):
        return records
    return materialize(stations.prune_raw_fields(records), compression="zstd")


def _load_station_steps(
    store: PriceStore, records: DataFrame, loaded_at: datetime
) -> Iterator[LoadStep]:
    records = parse_records(records)
    validation_summary = materialize(stations.summarize_validation(records))
    quarantine_records(store, validation_summary.drop("n_rows"))
    yield LoadStep.REJECTS
    source_ids = register_sources(store, [STATIONS_FEED])
    yield LoadStep.SOURCES
    yield from upsert_steps(
        store,
        [Updates.from_records(records, validation_summary)],
        source_ids,
        loaded_at,
    )


def quarantine_records(store: PriceStore, records: DataFrame) -> None:
    """Append invalid station records in full to the rejected records table, without duplicates."""
    store.rejected_records.append_missing(
        stations.bad_records(records), stations.RECORD_KEY
    )


def load_station_records(
    store: PriceStore,
    records: DataFrame,
    loaded_at: datetime,
    stop_after: LoadStep | None = None,
) -> None:
    """Quarantine invalid station records and load products and daily prices from the valid ones."""
    with job_scratch(store.spark):
        run_steps(_load_station_steps(store, records, loaded_at), stop_after)


def load_bulletin_cells(
    store: PriceStore, cells: DataFrame, loaded_at: datetime
) -> None:
    """Load products and weekly prices, and record each workbook's accepted and skipped keys."""
    with job_scratch(store.spark):
        headers = materialize(bulletin.extract_sheet_headers(cells))
        # Avoid a broadcast join: headers compress so well that Spark can mistake millions of rows
        # for a small table.
        statements = materialize(
            bulletin.statements(cells, headers.hint("shuffle_hash"))
        )
        source_ids = register_sources(store, [BULLETIN_FEED])
        run_steps(
            upsert_steps(
                store, [Updates.from_statements(statements)], source_ids, loaded_at
            )
        )
        workbooks = headers.select(*FILE_KEY).distinct()
        counters = workbooks.join(
            bulletin.workbook_counters(statements), list(FILE_KEY), "left"
        ).fillna(0)
        store.workbook_counters.append_missing(
            counters, list(store.workbook_counters.columns)
        )
