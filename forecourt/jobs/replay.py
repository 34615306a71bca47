"""Load files from the landing zone in date order, up to the first day that fails validation."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from forecourt.jobs.delivery import Delivery, get_attempted_files
from forecourt.jobs.journal import journalled, create_runs
from forecourt.jobs.load import register_sources, run_steps, upsert_steps
from forecourt.paths import ClusterPath
from forecourt.scratch import job_scratch, materialize_result
from forecourt.sources.landing import read_landing
from forecourt.sources.store import PriceStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOutcome:
    """The day on which a load stopped, if any, and the audit rows for that day's invalid files."""

    stopped_on: date | None
    stopping_files: DataFrame


def load_delivery(store: PriceStore, delivery: Delivery) -> LoadOutcome:
    """Load all days before the first one with an invalid file in one pass, and record the runs.

    The delivery is validated before anything is written, so a day loads for both feeds or for
    neither. Files that block the load are recorded as failed. If a write fails, all files are.
    """
    first_bad_day = delivery.first_bad_day
    attempted_files = (
        get_attempted_files(delivery.audit) if first_bad_day else delivery.audit
    )
    source_ids = register_sources(store, delivery.feeds)
    with job_scratch(store.spark), journalled(
        store, create_runs(store, attempted_files, source_ids)
    ):
        if updates := delivery.before_first_bad_day().updates():
            run_steps(upsert_steps(store, updates, source_ids, datetime.now(UTC)))
    blocking_files = delivery.bad_files().filter(col("raw_day") == lit(first_bad_day))
    if first_bad_day:
        n_files, first_file = blocking_files.agg(count("*"), F.min("file_name")).first()
        log.warning(
            "load stopped at %s by %d bad files, the first being %s",
            first_bad_day,
            n_files,
            first_file,
        )
    return LoadOutcome(first_bad_day, blocking_files)


def replay_landing(
    spark: SparkSession, landing_root: str, store_root: str
) -> LoadOutcome:
    """Build or repair the store at ``store_root`` from all daily folders under ``landing_root``."""

    def run_load() -> DataFrame:
        delivery = Delivery.decode(read_landing(ClusterPath(spark, landing_root)))
        return load_delivery(PriceStore(spark, store_root), delivery).stopping_files

    blocking_files = materialize_result(spark, run_load)
    return LoadOutcome(blocking_files.agg(F.min("raw_day")).first()[0], blocking_files)
