"""The scheduled daily job: archive, load, refresh the marts, publish the status."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forecourt.jobs.archive import archive_files
from forecourt.jobs.delivery import Delivery
from forecourt.jobs.journal import get_first_failed_day
from forecourt.jobs.publish import publish
from forecourt.jobs.replay import load_delivery
from forecourt.scratch import job_scratch
from forecourt.sources.store import PriceStore

log = logging.getLogger(__name__)


def refresh(store: PriceStore, files_df: DataFrame) -> date | None:
    """Process one day's landed files, or backfill several missed days in date order.

    Files are always archived. A bad file blocks loading and publishing for its day and all later
    days until it is refetched and its day is rerun; the last published metrics remain in place.
    Returns the day on which the job stopped, or None if every day was published.
    """
    with job_scratch(store.spark):
        delivery = Delivery.decode(archive_files(store, files_df))
        store.runs.recover()
        failed_day = get_first_failed_day(store, besides=delivery.days)
        for day in delivery.days:
            if failed_day and failed_day < day:
                log.warning(
                    "%s is archived but not loaded: %s has failed", day, failed_day
                )
                return day
            if load_delivery(store, delivery.on(day)).stopped_on:
                return day
            publish(store, day, as_of=datetime.now(UTC))
    return None


def get_daily_outcomes(store: PriceStore) -> DataFrame:
    """Return each archived day's outcome: ``published``, with its metrics, or ``stopped``."""
    archived_days_df = store.archive.read().select("raw_day").distinct()
    metrics_df = store.status.read().drop("published_at", "healthy")
    published_df = metrics_df.select(lit("published").alias("outcome"), "*")
    return archived_days_df.join(published_df, "raw_day", "left").fillna(
        {"outcome": "stopped"}
    )
