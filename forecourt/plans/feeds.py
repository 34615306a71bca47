"""Plans that read, validate and analyse the raw feeds before they are loaded."""

import logging

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.delivery import audit_files, get_unreadable_files
from forecourt.jobs.load import quarantine_records
from forecourt.operators import (
    brands,
    bulletin,
    chains,
    identity,
    listings,
    sketches,
    stations,
)
from forecourt.operators.prices import get_station_prices, get_station_products
from forecourt.schemas import FILE_KEY
from forecourt.scratch import materialize, create_scratch_folder
from forecourt.sources import landing, pages, station_files, workbooks
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.store import PriceStore
from forecourt.sources.tables import Tables

log = logging.getLogger(__name__)


def _read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    return landing.get_landed_files(Tables(spark, folder).raw_files)


def _read_bulletin_statements(spark: SparkSession, folder: str) -> DataFrame:
    return bulletin.statements(Tables(spark, folder).bulletin_cells)


def _decode_and_report_unreadable(scan_df: DataFrame) -> DataFrame:
    """Materialize and return the scan so it decodes once; list unreadable files in a side table."""
    scan_df = materialize(scan_df)
    side_output = create_scratch_folder(scan_df.sparkSession, "unreadable-files")
    ParquetTable(side_output, FILE_KEY | {"problem": "string"}).append(
        get_unreadable_files(scan_df)
    )
    log.info("unreadable files are listed in %s", side_output)
    return scan_df


def landing_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write fetched files to daily landing folders and return an inventory per feed and day."""
    root = create_scratch_folder(spark, "landing")
    landing.write_landing(
        landing.get_latest_fetches(Tables(spark, folder).raw_files), root
    )
    return landing.build_landing_inventory(root)


def station_feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the gzipped station documents into one row per listed station."""
    scan_df = station_files.scan_station_files(_read_landed_files(spark, folder))
    return station_files.extract_station_records(_decode_and_report_unreadable(scan_df))


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the two price sheets of every workbook into one row per typed cell."""
    scan_df = workbooks.scan_workbooks(_read_landed_files(spark, folder))
    return workbooks.get_non_empty_cells(_decode_and_report_unreadable(scan_df))


def link_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the history workbook URL from every fetched bulletin page."""
    return pages.extract_history_links(Tables(spark, folder).bulletin_pages)


def landed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landed file to report all errors that would block a load, not only the first."""
    audit_df = audit_files(_read_landed_files(spark, folder))
    return audit_df.select(*FILE_KEY, "source", "verdict", "n_items", "n_bad")


def station_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid station records and list each invalid field with its error reason."""
    store = PriceStore(spark, create_scratch_folder(spark, "store"))
    quarantine_records(store, Tables(spark, folder).station_records)
    return stations.explode_field_errors(store.rejected_records.read())


def station_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per valid station record and priced fuel, with numeric fields parsed."""
    return stations.explode_offers(Tables(spark, folder).station_records)


def load_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the station load, counting prices to insert, update or leave unchanged per day."""
    tables = Tables(spark, folder)
    return stations.load_preview(tables.station_records, get_station_prices(tables))


def price_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's mean station price as of each arrival date, with the revision amount."""
    return stations.price_vintages(Tables(spark, folder).station_records)


def bulletin_melt(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide sheets into per-litre price records, each traceable to its source cell."""
    return bulletin.extract_price_cells(Tables(spark, folder).bulletin_cells)


def tax_kind_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot prices with and without tax into one row per workbook, country, fuel and week."""
    return _read_bulletin_statements(spark, folder).drop("n_cells")


def load_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count the weekly prices that a load accepts and skips in each workbook."""
    return bulletin.workbook_counters(_read_bulletin_statements(spark, folder)).drop(
        "n_items"
    )


def bulletin_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find historical weekly prices that were revised by a later workbook."""
    return bulletin.find_revisions(_read_bulletin_statements(spark, folder))


def station_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the change history of each station's brand, address and coordinates."""
    return listings.build_attribute_history(Tables(spark, folder).station_records)


def station_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Report stations entering, leaving and returning to the feed on each collection day."""
    return listings.station_churn(Tables(spark, folder).station_records)


def station_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Link station IDs that refer to the same physical site over time."""
    tables = Tables(spark, folder)
    return identity.resolve_sites(tables.station_records, get_station_products(tables))


def rebrand_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly prices grouped by point-in-time brand and by current brand."""
    return brands.rebrand_restatement(Tables(spark, folder).station_records)


def brand_spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each raw brand name to its canonical spelling."""
    return brands.group_brand_spellings(Tables(spark, folder).station_records)


def brand_chain_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match misspelt, abbreviated and suffixed brand names to their chains."""
    return chains.match_chains(Tables(spark, folder).station_records)


def approx_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct station counts per province and month from materialized sketches."""
    sketches_df = materialize(
        sketches.build_station_sketches(Tables(spark, folder).station_records)
    )
    return sketches.estimate_station_counts(sketches_df)


def approx_frequent_brands(spark: SparkSession, folder: str) -> DataFrame:
    """Find the brands that account for roughly 1% or more of each month's records."""
    return sketches.find_frequent_brands(Tables(spark, folder).station_records)
