"""Import exported tables into a new price store. Rerunning the import creates no duplicates."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forecourt import schemas
from forecourt.concurrency import run_concurrently
from forecourt.feeds import STATIONS_FEED
from forecourt.operators.prices import lookup_source_id, with_source_name
from forecourt.sources.store import (
    PriceStore,
    with_product_partition,
    with_snapshot_partitions,
)
from forecourt.sources.tables import Tables

ImportStep = Callable[[PriceStore, Tables], None]


def _with_null_fetch_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(schemas.FETCH_KEY, lit(None)))


def _with_partition_columns(
    tables: Tables, products: DataFrame, join_type: str
) -> DataFrame:
    """Return the snapshots with their source and date partition columns added."""
    product_sources = products.select(col("id").alias("product_id"), "source_id")
    joined = tables.snapshots.select(*schemas.SNAPSHOTS).join(
        product_sources, "product_id", join_type
    )
    return with_snapshot_partitions(
        _with_null_fetch_columns(joined), lookup_source_id(tables, STATIONS_FEED)
    )


def import_sources(store: PriceStore, tables: Tables) -> None:
    store.sources.append_missing(tables.sources, ["id"])


def import_products(store: PriceStore, tables: Tables) -> None:
    store.products.replace_partitions(
        with_product_partition(_with_null_fetch_columns(tables.products))
    )


def import_runs(store: PriceStore, tables: Tables) -> None:
    runs = _with_null_fetch_columns(tables.runs).withColumn("batch_id", lit(None))
    store.runs.append_missing(runs, ["id"])


def import_snapshots(store: PriceStore, tables: Tables) -> None:
    """Partition snapshots by source and month. Those without a product get a null source."""
    store.snapshots.replace_partitions(
        _with_partition_columns(tables, tables.products, "left")
    )


def import_matched_snapshots(store: PriceStore, tables: Tables) -> None:
    """Like ``import_snapshots``, but rows with no product or source go to ``orphan_snapshots``."""
    products = with_source_name(tables.products, tables.sources)
    product_ids = products.select(col("id").alias("product_id"))
    orphans = tables.snapshots.join(product_ids, "product_id", "left_anti")
    run_concurrently(
        store.spark,
        lambda: store.snapshots.replace_partitions(
            _with_partition_columns(tables, products, "inner")
        ),
        lambda: store.orphan_snapshots.append_missing(orphans, ["id"]),
    )


PRODUCT_IMPORT_STEPS = (import_sources, import_products)
PRICE_IMPORT_STEPS = (*PRODUCT_IMPORT_STEPS, import_snapshots)
ALL_IMPORT_STEPS = (*PRICE_IMPORT_STEPS, import_runs)


def import_tables(
    store: PriceStore, tables: Tables, steps: Sequence[ImportStep] = ALL_IMPORT_STEPS
) -> None:
    """Run the given import steps concurrently. The steps are independent of each other."""
    run_concurrently(store.spark, *(partial(step, store, tables) for step in steps))
