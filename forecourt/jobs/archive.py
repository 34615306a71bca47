"""Byte-for-byte archive of fetched payloads, from which all tables can be rebuilt."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, sha2

from forecourt.operators.merge import merge
from forecourt.schemas import FILE_KEY
from forecourt.sources.store import PriceStore


def archive_files(store: PriceStore, files_df: DataFrame) -> DataFrame:
    """Upsert raw landed files into the archive and return the affected day and feed partitions.

    A fetch only replaces an earlier fetch of the same file. If none of the partitions exist yet,
    the files are appended without a join.
    """
    archive = store.archive
    archive.recover()
    affected_partitions = archive.partitions_of(files_df)
    if archive.has_any(affected_partitions):
        existing_df = archive.read_partitions(affected_partitions)
        archive.rewrite_partitions(
            merge(existing_df, files_df, list(FILE_KEY), version=["fetch_id"])
        )
    else:
        archive.append(files_df)
    return archive.read_partitions(affected_partitions)


def build_archive_manifest(store: PriceStore) -> DataFrame:
    """Compute the size and SHA-256 checksum of each archived file from its stored content."""
    return store.archive.read().select(
        *FILE_KEY,
        "source",
        octet_length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )
