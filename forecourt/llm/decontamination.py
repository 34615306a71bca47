"""Benchmark decontamination using greedy string tiling.

A *tile* is a contiguous word sequence shared by a document and a benchmark item; tiles never
overlap. Tiles can appear in any order, so an item is detected even if its sentences are reordered
or some words are changed.

1. Build a fixed-size Bloom filter of the benchmark's *seeds* (n-grams of the minimum tile length).
   Reduce each document to the spans covered by those seeds, since tiles cannot occur elsewhere.
2. Join documents to items on seed. The shared seed count gives an upper bound on a pair's coverage.
3. Tile the pairs that could reach the threshold using running Karp-Rabin matching (Wise, 1993).

Neither table is broadcast, and only the candidate spans are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
    sort_array,
    xxhash64,
)

from forecourt.llm import arrays
from forecourt.llm.frames import run_staged_job, join_lookup, temp_column_name
from forecourt.llm.words import compute_rolling_hashes, split_terms, get_ngram_starts
from forecourt.operators.groups import join_group_summary
from forecourt.scratch import materialize

BLOOM_FILTER_WORDS = 1 << 20
# Sentinel for words that cannot be part of a tile: those filtered out and those already tiled.
GAP_TOKEN = 0

TOKENS_SCHEMA = "id long, version long, tokens array<long>, seeds array<long>"
TILES_SCHEMA = "id long, version long, item_id long, item_size int, tiles array<int>"


def _hash_unmasked_windows(
    tokens: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and Karp-Rabin hashes of all gap-free windows of ``width`` tokens."""
    gap_counts = arrays.lengths_to_offsets(tokens == GAP_TOKEN)
    starts = np.flatnonzero(
        gap_counts[width:] == gap_counts[: max(len(gap_counts) - width, 0)]
    )
    return starts, compute_rolling_hashes(tokens, width)[starts]


def _longest_match_length(
    item: np.ndarray, doc: np.ndarray, shortest: int, longest: int
) -> int:
    """Binary search for the length of the longest gap-free token sequence common to both inputs."""
    best_length = 0
    while shortest <= longest:
        width = (shortest + longest) // 2 if best_length else shortest
        item_hashes = _hash_unmasked_windows(item, width)[1]
        doc_hashes = _hash_unmasked_windows(doc, width)[1]
        if arrays.search_sorted(np.sort(item_hashes), doc_hashes)[0].any():
            best_length, shortest = width, width + 1
        else:
            longest = width - 1
    return best_length


def greedy_string_tiling(
    item: np.ndarray, doc: np.ndarray, shortest: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (item offset, document offset, length), longest first and then leftmost."""
    item = item.astype(np.uint64)
    doc = doc.astype(np.uint64)
    tiles, width = [], min(len(item), len(doc)) + 1
    while width := _longest_match_length(item, doc, shortest, width - 1):
        starts_by_hash = defaultdict(list)
        for start, window_hash in reversed(
            list(zip(*_hash_unmasked_windows(doc, width)))
        ):
            starts_by_hash[window_hash].append(start)
        for start, window_hash in zip(*_hash_unmasked_windows(item, width)):
            window = item[start : start + width]
            while starts_by_hash[window_hash] and GAP_TOKEN not in window:
                doc_start = starts_by_hash[window_hash].pop()
                if np.array_equal(window, doc[doc_start : doc_start + width]):
                    window[:] = doc[doc_start : doc_start + width] = GAP_TOKEN
                    tiles.append((int(start), int(doc_start), width))
    return tiles


def _tile_pairs(
    shortest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_lengths = [
            [
                tile[2]
                for tile in greedy_string_tiling(
                    item.values.to_numpy(), doc.values.to_numpy(), shortest
                )
            ]
            for item, doc in zip(batch["item_tokens"], batch["tokens"])
        ]
        tiles = pa.array(tile_lengths, pa.list_(pa.int32()))
        yield batch.drop_columns(["item_tokens", "tokens"]).append_column(
            "tiles", tiles
        )


def _extract_seeded_spans(
    width: int, seed_filter: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds that pass the Bloom filter, along with the tokens they cover."""
    for batch in arrays.split_batches(batches):
        words = split_terms(batch["text"])
        tokens = words.hashes() | 1
        starts, _ = get_ngram_starts(words.bounds, width)
        seeds = compute_rolling_hashes(tokens, width)[starts]
        if seed_filter is not None:
            mask = (np.uint64(1) << (seeds >> 58)) | (
                np.uint64(1) << (seeds >> 52 & 63)
            )
            in_filter = seed_filter.value[seeds & BLOOM_FILTER_WORDS - 1] & mask == mask
            starts = starts[in_filter]
            seeds = seeds[in_filter]
        covered_lengths = np.minimum(np.diff(starts, append=len(tokens)), width)
        covered_idx = arrays.concat_ranges(starts, covered_lengths)
        gap_idx = np.flatnonzero(np.diff(covered_idx) > 1) + 1
        tokens = np.insert(tokens[covered_idx], gap_idx, GAP_TOKEN).view(np.int64)
        token_bounds = np.searchsorted(
            np.insert(covered_idx, gap_idx, covered_idx[gap_idx]), words.bounds
        )
        seed_bounds = np.searchsorted(starts, words.bounds)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "version": batch["version"],
                "tokens": arrays.to_list_array(tokens, token_bounds),
                "seeds": arrays.to_list_array(seeds.view(np.int64), seed_bounds),
            }
        ).filter(np.diff(seed_bounds) > 0)


def _version_hash(id_col: str) -> Column:
    """Hash the id and text into a join key that works even for null or duplicate ids."""
    return xxhash64(col(id_col).cast("long"), "text")


def _get_candidate_spans(
    df: DataFrame, id_col: str, width: int, seed_filter: Broadcast | None
) -> DataFrame:
    texts = df.select(
        col(id_col).cast("long").alias("id"),
        _version_hash(id_col).alias("version"),
        "text",
    )
    return texts.mapInArrow(
        partial(_extract_seeded_spans, width, seed_filter), TOKENS_SCHEMA
    )


def _build_bloom_filter(item_spans: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets two bits of a single 64-bit word."""
    bit_mask_sql = "shiftleft(1L, int(shiftrightunsigned(seed, {}) & 63))".format
    filter_words = (
        item_spans.select(explode("seeds").alias("seed"))
        .groupBy(col("seed").bitwiseAND(BLOOM_FILTER_WORDS - 1).alias("word"))
        .agg(bit_or(expr(f"{bit_mask_sql(58)} | {bit_mask_sql(52)}")).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bits[filter_words["word"].to_numpy()] = filter_words["bits"].to_numpy()
    return bits.view(np.uint64)


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, shortest: int, threshold: float
) -> DataFrame:
    doc_keys = ["id", "version"]
    item_keys = ["item_id", "item_version"]
    item_spans = _get_candidate_spans(
        benchmark, "item_id", shortest, None
    ).dropDuplicates(doc_keys)
    item_spans = materialize(item_spans.toDF(*item_keys, "item_tokens", "seeds"))
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_spans)
    )
    doc_spans = materialize(
        _get_candidate_spans(docs, "doc_id", shortest, seed_filter).dropDuplicates(
            doc_keys
        )
    )

    item_size = size("item_tokens").alias("item_size")
    candidates = (
        doc_spans.select(*doc_keys, explode(array_distinct("seeds")).alias("seed"))
        .join(
            item_spans.select(*item_keys, item_size, explode("seeds").alias("seed")),
            "seed",
        )
        .groupBy(*doc_keys, *item_keys, "item_size")
        .agg(count("*").alias("shared"))
        .filter(col("shared") * shortest / col("item_size") >= threshold)
    )
    return (
        join_group_summary(
            join_group_summary(candidates, doc_spans.drop("seeds"), doc_keys),
            item_spans.drop("seeds"),
            item_keys,
        )
        .select(*doc_keys, "item_id", "item_size", "item_tokens", "tokens")
        .mapInArrow(partial(_tile_pairs, shortest), TILES_SCHEMA)
        .withColumn(
            "coverage", expr("aggregate(tiles, 0, (a, b) -> a + b) / item_size")
        )
        .filter(col("coverage") >= threshold)
        .select(col("id").alias("doc_id"), "version", "item_id", "coverage", "tiles")
    )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_length: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose tiles cover at least ``threshold`` of the item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation.
    In the output, ``tiles`` lists the tile lengths, ``coverage`` is the fraction of the item's
    words they cover, and ``version`` is a hash of the document's id and text.

    Null texts and texts with fewer than ``min_tile_length`` words never match. Rows with a null id
    are compared normally, duplicate rows count once, and different texts with the same id are
    compared separately.
    """
    if min_tile_length < 1 or not 0 < threshold <= 1:
        raise ValueError("tiles have at least one word, and the threshold is in (0, 1]")
    return run_staged_job(
        docs.sparkSession,
        lambda: _compute_overlaps(docs, benchmark, min_tile_length, threshold),
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_length: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a ``contaminated`` flag, the matching ``item_ids`` and their maximum ``coverage``.

    Clean rows get empty ``item_ids`` and a coverage of 0. See ``find_benchmark_overlaps`` for the
    matching rules.
    """
    overlaps = (
        find_benchmark_overlaps(docs, benchmark, min_tile_length, threshold)
        .groupBy("version")
        .agg(
            sort_array(collect_set("item_id")).alias("items"),
            F.max("coverage").alias("most"),
        )
    )
    joined, match_col = join_lookup(docs, overlaps, version=_version_hash("doc_id"))
    overlap = col(match_col)
    return joined.withColumns(
        {
            "contaminated": overlap.isNotNull(),
            "item_ids": coalesce(overlap["items"], array().cast("array<long>")),
            "coverage": coalesce(overlap["most"], lit(0.0)),
        }
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_tile_length: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows that match a benchmark item. See ``find_benchmark_overlaps`` for the matching rules."""
    version_col = temp_column_name("leaked")
    overlaps = find_benchmark_overlaps(docs, benchmark, min_tile_length, threshold)
    overlaps = overlaps.select(col("version").alias(version_col))
    return docs.join(overlaps, _version_hash("doc_id") == col(version_col), "left_anti")
