"""Shingle sets and prefix filtering, with shingles ordered by ascending corpus frequency.

Two sets can only be similar if their prefixes intersect. Most prefixes contain only shingles that
are unique to their document, so those documents are pruned without any pairwise comparison.

Frequencies cover every shingle of every document. To count them without shuffling a row per
shingle, documents are hash-partitioned into blocks. Each block pre-aggregates its shingles and
emits one packed row per reducer (the ``counter`` column), and each reducer returns the shingles
that occur more than once. Even a shingle found in a third of the corpus costs one entry per block.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from forecourt.llm import arrays
from forecourt.llm.words import encode_utf8, compute_rolling_hashes, tokenize_bytes

ROW_OVERHEAD_BYTES = 64

COUNTS_SCHEMA = "block long, counter long, keys binary, counts binary"
PREFIXES_SCHEMA = "doc_id long, size long, digest binary, first_position long, prefix array<long>, text string"


@dataclass(frozen=True)
class JaccardSimilarity:
    """Sets of ``width``-word shingles are similar if their Jaccard index reaches ``threshold``."""

    width: int
    threshold: Fraction

    def sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A short text is a single shingle."""
        words = tokenize_bytes([text.lower() for text in texts])
        hashes = words.hashes()
        shingles = compute_rolling_hashes(hashes, self.width)
        shingle_sets = []
        for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if stop - start < self.width:
                shingle_sets.append(
                    compute_rolling_hashes(hashes[start:stop], max(stop - start, 1))
                )
            else:
                sorted_shingles = np.sort(shingles[start : stop - self.width + 1])
                shingle_sets.append(
                    sorted_shingles[
                        np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                    ]
                )
        return shingle_sets

    def holds(self, overlap, size, other_size):
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def prefix_length(self, size: int) -> int:
        return int(size * (1 - self.threshold)) + 1


def _build_shingle_sets(
    similarity: JaccardSimilarity, texts: pa.ChunkedArray
) -> list[np.ndarray]:
    return [
        shingles
        for rows in arrays.iter_slices(texts)
        for shingles in similarity.sets(encode_utf8(texts[rows]))
    ]


def _build_count_keys(shingle_sets: list[np.ndarray], num_reducers: int) -> np.ndarray:
    """Build each shingle's aggregation key: its reducer id, followed by 32 bits of its hash.

    Colliding shingles are counted together. That can add candidates, but never drops one.
    """
    shingles = np.concatenate(shingle_sets)
    return (
        ((shingles >> 32) * num_reducers >> 32 << 32) | (shingles & 0xFFFFFFFF)
    ).view(np.int64)


def _pack_counts(
    block_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack each run of keys with the same block and reducer into one row.

    Counts are only used to order the keys, so they are serialized as floats to avoid overflow.
    """
    run_offsets = arrays.get_run_offsets(arrays.is_run_start(block_ids, keys >> 32))
    return pa.table(
        {
            "block": block_ids[run_offsets[:-1]],
            "counter": keys[run_offsets[:-1]] >> 32,
            "keys": arrays.to_binary_array(keys.astype("<u4"), run_offsets),
            "counts": arrays.to_binary_array(counts.astype("<f4"), run_offsets),
        }
    )


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed_keys = rows["keys"].to_pylist()
    lengths = np.array([len(keys) // 4 for keys in packed_keys], np.int64)
    block_ids, reducer_ids = (
        np.repeat(rows[name].to_numpy(), lengths) for name in ("block", "counter")
    )
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<f4")
    return (
        block_ids,
        reducer_ids << 32 | np.frombuffer(b"".join(packed_keys), "<u4"),
        counts,
    )


def _count_block_shingles(
    similarity: JaccardSimilarity, num_reducers: int, docs: pa.Table
) -> pa.Table:
    keys = _build_count_keys(
        _build_shingle_sets(similarity, docs["text"]), num_reducers
    )
    keys, counts = np.unique(keys, return_counts=True)
    return _pack_counts(np.full(len(keys), docs["block"][0].as_py()), keys, counts)


def _aggregate_shared_counts(rows: pa.Table) -> pa.Table:
    block_ids, keys, counts = _unpack_counts(rows)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    return _pack_counts(block_ids[totals > 1], keys[totals > 1], totals[totals > 1])


def _extract_prefixes(
    similarity: JaccardSimilarity,
    num_reducers: int,
    docs: pa.Table,
    shared_counts: pa.Table,
) -> pa.Table:
    shingle_sets = _build_shingle_sets(similarity, docs["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shared_keys, frequencies = _unpack_counts(shared_counts.sort_by("counter"))
    keys = _build_count_keys(shingle_sets, num_reducers)
    is_shared, key_indices = arrays.search_sorted(shared_keys, keys)
    offsets = np.searchsorted(
        np.flatnonzero(is_shared), arrays.lengths_to_offsets(sizes)
    )
    keys = keys[is_shared]
    frequencies = frequencies[key_indices[is_shared]]
    unique_counts = sizes - np.diff(offsets)
    prefixes = []
    for size, num_unique, start, stop in zip(
        sizes.tolist(), unique_counts, offsets[:-1], offsets[1:]
    ):
        if size and (length := similarity.prefix_length(size) - num_unique) > 0:
            rarest_indices = np.lexsort([keys[start:stop], frequencies[start:stop]])[
                :length
            ]
            prefixes.append(keys[start + rarest_indices])
        else:
            prefixes.append(None)
    prefixes = pa.array(prefixes, pa.list_(pa.int64()))
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "size": sizes,
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
            ),
            "first_position": unique_counts,
            "prefix": prefixes,
            "text": pc.if_else(prefixes.is_valid(), docs["text"], None),
        }
    )


def compute_rare_prefixes(
    docs: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``size``, ``digest`` and prefix of its shingle set.

    ``prefix`` lists the keys of the prefix shingles that are shared with other rows, starting at
    ``first_position``. If none are shared, both ``prefix`` and ``text`` are null.
    """
    total_bytes = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_blocks = (total_bytes or 0) // block_bytes + 1
    docs_by_block = (
        docs.select(col("doc_id").cast("long"), "text")
        .withColumn("block", pmod(xxhash64("doc_id", "text"), lit(num_blocks)))
        .groupBy("block")
    )
    shared_counts_df = (
        docs_by_block.applyInArrow(
            lambda rows: _count_block_shingles(similarity, num_blocks, rows),
            COUNTS_SCHEMA,
        )
        .groupBy("counter")
        .applyInArrow(_aggregate_shared_counts, COUNTS_SCHEMA)
    )
    return docs_by_block.cogroup(shared_counts_df.groupBy("block")).applyInArrow(
        lambda rows, shared_counts: _extract_prefixes(
            similarity, num_blocks, rows, shared_counts
        ),
        PREFIXES_SCHEMA,
    )
