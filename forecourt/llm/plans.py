"""Pipelines that run the corpus operators on a folder of tables with production settings.

The folder holds ``documents``, ``labels``, ``pages`` and ``benchmark``, each as ``<name>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from forecourt.llm.decontamination import mark_contaminated
from forecourt.llm.jaccard import cluster_near_duplicates
from forecourt.llm.main_text import extract_main_text
from forecourt.llm.packing import pack_documents
from forecourt.llm.quality import fit_quality
from forecourt.llm.sharding import assign_shards
from forecourt.llm.substrings import remove_duplicate_substrings
from forecourt.llm.toxicity import fit_toxicity

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 24
TOKENIZER_FILENAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> Path:
    """Return the path of the tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids whose labels are held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~is_held_out())


def _to_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    docs = read_table(spark, folder, "documents")
    return _to_predictions(
        fit_toxicity(docs, training_labels(spark, folder)).score(docs),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality and whether to keep it."""
    docs = read_table(spark, folder, "documents")
    return _to_predictions(
        fit_quality(docs, training_labels(spark, folder)).score(docs), QUALITY_THRESHOLD
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and best-match coverage."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    flagged_df = mark_contaminated(docs, benchmark)
    return flagged_df.select("doc_id", "contaminated", "coverage", "item_ids")


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with a checksum of its text.

    ``law`` is the sharding strategy, here balancing by bytes. ``grown_shard`` is null because,
    unlike with key-based sharding, adding a shard recomputes every shard boundary.
    """
    # Compute the checksum first to avoid shuffling the text.
    checksum = crc32(coalesce("text", lit("")))
    docs = read_table(spark, folder, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with its checksum."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), tokenizer_file(tokenizer_dir)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word substrings and return word counts and a digest of the remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), window=20
    )
    normalized_text = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.85 over 4-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )
