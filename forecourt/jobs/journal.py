"""Run journal with one entry per file load attempt.

A run is recorded as ``running`` before the load writes any data, then updated to ``ok`` or
``failed``. A run left in ``running`` means the load was killed.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from forecourt.feeds import FEEDS
from forecourt.functions.dates import is_on
from forecourt.functions.labels import map_values
from forecourt.jobs.delivery import is_bad_file
from forecourt.jobs.load import SourceIds
from forecourt.operators.groups import latest_per_key
from forecourt.operators.merge import assign_increasing_ids
from forecourt.operators.prices import with_source_name
from forecourt.schemas import FILE_KEY
from forecourt.scratch import materialize
from forecourt.sources.store import PriceStore

COUNTER_COLUMNS = ("items_ok", "items_failed")


def get_day_partitions(days: Iterable[date]) -> list[str]:
    return [f"raw_day={day}" for day in days]


def create_runs(
    store: PriceStore,
    audit_df: DataFrame,
    source_ids: SourceIds,
    batch_id: int | None = None,
) -> DataFrame:
    """Create a run starting now for each audited file, with ids ordered by day, feed and file name."""
    feed_order = map_values(
        col("source"), {feed.name: index for index, feed in enumerate(FEEDS)}
    )
    sort_cols = ["raw_day", feed_order, "file_name", "fetch_id"]
    runs = materialize(assign_increasing_ids(audit_df, sort_cols, after=lit(-1)))
    store.runs.recover()
    first_id = store.runs.reserve_ids(runs.agg(zeroifnull(F.max("id") + 1)).first()[0])
    return runs.withColumns(
        {
            "id": col("id") + first_id,
            "source_id": map_values(col("source"), source_ids),
            "started_at": lit(datetime.now(UTC)),
            "batch_id": lit(batch_id).cast("bigint"),
        }
    )


def _with_run_status(
    runs: DataFrame, status: Column, finished_at: datetime | None
) -> DataFrame:
    """Set ``status`` and ``finished_at``, and zero the counters unless the status is ``ok``.

    Counters reflect the items in the input file, not the rows changed by the load.
    """
    runs = runs.withColumns(
        {"status": status, "finished_at": lit(finished_at).cast("timestamp")}
    )
    is_ok = col("status") == "ok"
    return runs.withColumns(
        {name: when(is_ok, col(name)).otherwise(0) for name in COUNTER_COLUMNS}
    )


@contextmanager
def journalled(store: PriceStore, runs: DataFrame) -> Iterator[None]:
    """Mark the runs as ``running`` while the block loads their files, then record the final status.

    Runs for bad files always fail. If the block raises, all runs fail and the exception propagates.
    """
    partitions = store.runs.partitions_of(runs)
    store.runs.upsert(_with_run_status(runs, lit("running"), None), ["id"], partitions)
    final_status = lit("failed")
    try:
        yield
        final_status = when(is_bad_file(), "failed").otherwise("ok")
    finally:
        store.runs.upsert(
            _with_run_status(runs, final_status, datetime.now(UTC)), ["id"], partitions
        )


def get_file_runs(store: PriceStore) -> DataFrame:
    """Return the runs with a non-null file name, which excludes imported runs."""
    runs = store.runs.read().filter(col("file_name").isNotNull())
    return with_source_name(runs, store.sources.read()).select(
        *FILE_KEY,
        "source",
        "status",
        "items_ok",
        "items_failed",
        col("id").alias("run_id"),
    )


def get_first_failed_day(
    store: PriceStore, besides: Sequence[date] = ()
) -> date | None:
    """Return the earliest day, excluding ``besides``, with a file whose latest run is not ``ok``.

    Streaming runs are ignored because files quarantined by a stream do not block later loads.
    """
    runs = store.runs.read().dropna(subset=list(FILE_KEY)).filter("batch_id IS NULL")
    runs = runs.filter(~is_on("raw_day", besides)).select(*FILE_KEY, "id", "status")
    unsuccessful_runs = latest_per_key(runs, list(FILE_KEY), ["id"]).filter(
        col("status") != "ok"
    )
    return unsuccessful_runs.agg(F.min("raw_day")).first()[0]
