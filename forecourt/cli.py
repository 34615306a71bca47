"""Load fuel price feeds into a Parquet store and query it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import archive, daily, migrate, publish, replay
from forecourt.jobs.delivery import Delivery
from forecourt.paths import ClusterPath
from forecourt.plans import analysis, feeds, loading, predictions, reporting, streams
from forecourt.session import build_session
from forecourt.sources.landing import read_landing, write_landing
from forecourt.sources.store import PriceStore
from forecourt.sources.tables import Tables
from forecourt.streaming.ingest import Ingest

Arguments = argparse.Namespace
EXIT_STOPPED = 1


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``forecourt.plans``, keyed by name."""
    return {
        name: function
        for module in (reporting, loading, feeds, analysis, predictions, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_landed_files(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_landing(ClusterPath(spark, args.landing), args.days)


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _daily(spark: SparkSession, args: Arguments) -> int | None:
    """Archive, load and publish day by day, stopping at a day with a bad file."""
    return (
        EXIT_STOPPED
        if daily.refresh(PriceStore(spark, args.store), _read_landed_files(spark, args))
        else None
    )


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Copy landed files into the store's archive, unparsed."""
    archive.archive_files(
        PriceStore(spark, args.store), _read_landed_files(spark, args)
    )


def _load(spark: SparkSession, args: Arguments) -> int | None:
    """Load landed files in one pass, up to the first day with a bad file."""
    delivery = Delivery.decode(_read_landed_files(spark, args))
    load_result = replay.load_delivery(PriceStore(spark, args.store), delivery)
    if load_result.stopped_on is None:
        return None
    load_result.stopping_files.show(truncate=False)
    return EXIT_STOPPED


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load the files that have landed since the last ingest, setting bad ones aside."""
    Ingest(spark, args.landing, args.store).catch_up()


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Lay the store's archive out as a landing folder again."""
    write_landing(
        PriceStore(spark, args.store).archive.read(), ClusterPath(spark, args.landing)
    )


def _import(spark: SparkSession, args: Arguments) -> None:
    """Start a store from a Parquet export of sources, products, price_snapshots and runs."""
    migrate.import_tables(PriceStore(spark, args.store), Tables(spark, args.folder))


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Put the store's marts in the catalog, and write its figures as today's status."""
    now = datetime.now(UTC)
    publish.publish(PriceStore(spark, args.store), now.date(), now)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on the three marts."""
    publish.publish_marts(Tables(spark, args.store))
    _output_result(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a store or on another folder of tables."""
    query_fn = get_named_queries()[args.name]
    query_kwargs = (
        {"as_of": datetime.now(UTC)}
        if "as_of" in inspect.signature(query_fn).parameters
        else {}
    )
    _output_result(query_fn(spark, args.folder, **query_kwargs), args)


def _build_parser() -> argparse.ArgumentParser:
    days_parser = argparse.ArgumentParser(add_help=False)
    days_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: all"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=50, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, positional_args, parent_parsers in (
        (_daily, ["landing", "store"], [days_parser]),
        (_archive, ["landing", "store"], [days_parser]),
        (_load, ["landing", "store"], [days_parser]),
        (_publish, ["store"], []),
        (_ingest, ["landing", "store"], []),
        (_restore, ["store", "landing"], []),
        (_import, ["folder", "store"], []),
        (_sql, ["store", "statement"], [output_parser]),
        (_query, ["name", "folder"], [output_parser]),
    ):
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__, parents=parent_parsers
        )
        subparser.set_defaults(run=handler)
        for name in positional_args:
            subparser.add_argument(
                name, choices=sorted(get_named_queries()) if name == "name" else None
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if a bad file stopped a load."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
