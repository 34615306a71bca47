"""SimHash fingerprints (Charikar, 2002) and near-duplicate search within a Hamming radius.

The search follows Manku, Jain and Das Sarma (2007). Each fingerprint is split into more blocks than
the radius, so near duplicates must match exactly on some blocks. Each combination of those blocks
is the blocking key of one table, and only fingerprints with the same key are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    substring,
    xxhash64,
)

from forecourt.llm import arrays
from forecourt.llm.frames import run_staged_job, join_lookup, apply_arrow_udf
from forecourt.llm.words import count_distinct_hashes_per_text, split_terms
from forecourt.scratch import materialize

FINGERPRINT_BITS = 128
FINGERPRINT_HEX_DIGITS = FINGERPRINT_BITS // 4
MAX_WEIGHTED_WORD_LENGTH = 12
BYTE_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1

TILE_KEY = ("table", "key", "low", "high")


def _compute_simhashes(texts: pa.Array) -> pa.Array:
    words = split_terms(texts)
    hashes = words.hashes()
    term_idx, term_freq, bounds = count_distinct_hashes_per_text(hashes, words.bounds)
    # Integer weights sum exactly, so the fingerprint does not depend on summation order.
    weights = np.rint(
        (1 + np.log(term_freq))
        * np.minimum(words.lengths[term_idx], MAX_WEIGHTED_WORD_LENGTH)
    )
    bin_offsets = arrays.offsets_to_row_indices(bounds) * 256
    votes = []
    for salt in range(FINGERPRINT_BITS // 64):
        for byte in (
            arrays.splitmix64(hashes[term_idx] + salt)
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        ):
            histogram = np.bincount(bin_offsets + byte, weights, len(texts) * 256)
            votes.append(histogram.reshape(-1, 256) @ BYTE_VOTES)
    return pa.array(
        [row.tobytes().hex() for row in np.packbits(np.hstack(votes) > 0, axis=1)]
    )


def simhash(text: Column | str) -> Column:
    """Compute the SimHash fingerprint of a text as a 32-digit hex string.

    Each distinct word, ignoring case and punctuation, contributes to every bit. Its weight grows
    with its log frequency and its length. Length is a proxy for rarity, so the fingerprint depends
    only on the text itself. Null texts and texts with no words get an all-zero fingerprint.
    """
    return apply_arrow_udf(_compute_simhashes, "string", text)


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    def parse_chunk(fingerprint: Column | str, start: int) -> Column:
        return conv(substring(fingerprint, start + 1, 8), 16, 10).cast("long")

    return sum(
        bit_count(parse_chunk(left, i).bitwiseXOR(parse_chunk(right, i)))
        for i in range(0, FINGERPRINT_HEX_DIGITS, 8)
    )


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


@dataclass(frozen=True)
class SimHashBlocking:
    """Blocking scheme for finding fingerprints within a Hamming distance of ``radius``.

    Increasing ``key_blocks`` gives more tables with longer keys, which suits larger corpora. Buckets
    with more than ``tile_size`` fingerprints are split into tiles and compared across multiple
    tasks. Neither setting affects the result.
    """

    radius: int = 6
    key_blocks: int = 2
    tile_size: int = 512

    def __post_init__(self):
        if (
            self.radius < 0
            or self.key_blocks < 1
            or self.radius + self.key_blocks > FINGERPRINT_HEX_DIGITS
        ):
            raise ValueError(
                f"radius and key_blocks must add up to at most {FINGERPRINT_HEX_DIGITS} blocks"
            )

    def keys(self) -> list[tuple[range, ...]]:
        """Return the hex digit ranges that make up each table's blocking key."""
        n_blocks = self.radius + self.key_blocks
        blocks = [
            range(
                i * FINGERPRINT_HEX_DIGITS // n_blocks,
                (i + 1) * FINGERPRINT_HEX_DIGITS // n_blocks,
            )
            for i in range(n_blocks)
        ]
        return list(combinations(blocks, self.key_blocks))

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each tile's rows and near-duplicate pairs.

        To avoid duplicates, a pair is emitted only by the first table that contains it.
        """
        key_masks = _hex_to_uint64(
            "".join(
                "f" if any(digit in block for block in key) else "0"
                for digit in range(FINGERPRINT_HEX_DIGITS)
            )
            for key in self.keys()
        )
        for (table_idx, _, low, high), rows in groupby(
            arrays.records(batches), itemgetter(*TILE_KEY)
        ):
            rows = list(rows)
            bits = _hex_to_uint64(row["fingerprint"] for row in rows)
            side = np.array([row["side"] for row in rows])
            distances = sum(np.bitwise_count(word[:, None] ^ word) for word in bits.T)
            should_compare = (side[:, None] != side) | (low == high)
            left, right = np.nonzero(
                np.triu(should_compare & (distances <= self.radius), 1)
            )
            for mask in key_masks[:table_idx] if len(left) else ():
                is_new = ((bits[left] ^ bits[right]) & mask).any(axis=1)
                left, right = left[is_new], right[is_new]
            if len(left):
                yield pa.RecordBatch.from_pylist(rows), left, right, distances[
                    left, right
                ]


def _hex_to_uint64(fingerprints: Iterator[str]) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(fingerprints)), np.uint64).reshape(
        -1, FINGERPRINT_BITS // 64
    )


def _assign_tiles(df: DataFrame, tables: SimHashBlocking) -> DataFrame:
    """Replicate each distinct fingerprint to its tiles in every bucket, dropping single-row tiles."""
    fingerprint_counts = materialize(
        df.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(count("*").alias("copies"))
    )
    bucket_keys = [
        xxhash64(
            *(substring("fingerprint", block.start + 1, len(block)) for block in key)
        )
        for key in tables.keys()
    ]
    entries = fingerprint_counts.select(
        "*", posexplode(array(*bucket_keys)).alias("table", "key")
    )
    bucket_sizes = entries.groupBy("table", "key").count()
    skewed_buckets = materialize(bucket_sizes.filter(col("count") > tables.tile_size))
    n_splits = ceil(nvl("count", lit(1)) / tables.tile_size)
    return (
        entries.join(skewed_buckets, ["table", "key"], "left")
        .withColumn("side", pmod(xxhash64("fingerprint"), n_splits))
        .withColumn("other", explode(sequence(lit(0), n_splits - 1)))
        .withColumns({"low": least("side", "other"), "high": greatest("side", "other")})
        .select(*TILE_KEY, "side", "fingerprint", "copies")
        .withColumn("is_shared", count("*").over(Window.partitionBy(*TILE_KEY)) > 1)
        .filter("is_shared")
        .sortWithinPartitions(*TILE_KEY, "fingerprint")
    )


def _emit_near_pairs(
    tables: SimHashBlocking, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, left, right, distances in tables.matches(batches):
        columns = [tile["fingerprint"].take(left), tile["fingerprint"].take(right)]
        yield pa.record_batch(
            [*columns, distances.astype(np.int32)], ["one", "other", "distance"]
        )


def _count_neighbors(
    tables: SimHashBlocking, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile, left, right, _ in tables.matches(batches):
        endpoints = np.append(left, right)
        neighbor_copies = tile["copies"].to_numpy()[np.append(right, left)]
        counts = np.bincount(endpoints, neighbor_copies, len(tile)).astype(np.int64)
        yield pa.record_batch(
            {"fingerprint": tile["fingerprint"], "near": counts}
        ).filter(counts > 0)


def find_near_duplicate_pairs(
    df: DataFrame, tables: SimHashBlocking = SimHashBlocking()
) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within the radius, with its distance.

    Each pair appears once, with ``one`` sorting before ``other``. Null fingerprints never match.
    """
    emit_pairs = partial(_emit_near_pairs, tables)
    return _assign_tiles(df, tables).mapInArrow(
        emit_pairs, "one string, other string, distance int"
    )


def with_near_duplicate_counts(
    df: DataFrame, tables: SimHashBlocking = SimHashBlocking()
) -> DataFrame:
    """Add ``n_near``, the number of other rows with a ``fingerprint`` within the radius.

    Identical fingerprints are counted, including those of duplicate rows, without materializing
    the pairs. Null fingerprints have no neighbors. ``df`` is scanned several times, so materialize
    it first.
    """

    def build_counts() -> DataFrame:
        count_neighbors = partial(_count_neighbors, tables)
        return (
            _assign_tiles(df, tables)
            .mapInArrow(count_neighbors, "fingerprint string, near long")
            .union(df.select("fingerprint", lit(1)))
            .groupBy("fingerprint")
            .agg((F.sum("near") - 1).alias("near"))
        )

    neighbor_counts = run_staged_job(df.sparkSession, build_counts)
    joined, match_col = join_lookup(df, neighbor_counts, fingerprint=col("fingerprint"))
    return joined.withColumn("n_near", coalesce(col(match_col)["near"], lit(0))).drop(
        match_col
    )
