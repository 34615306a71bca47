"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic, so passages are routed instead:

1. The *anchor* of a word window is its minimizer: the short n-gram with the smallest hash. Equal
   windows have equal anchors, and adjacent windows usually share one. Windows whose anchor occurs
   only once cannot be duplicates, which prunes most of the corpus.
2. The *home* of an anchor is the first document that contains it. The windows around that first
   occurrence cannot be duplicates. They are indexed in the shard of their home document.
3. The windows of every later occurrence are sent to that shard as queries. A window is a duplicate
   if its matching statistic reaches the window length.
4. A query window with no match in the index may still duplicate another unmatched window. These
   few windows, at the edges of shared passages, are compared with each other by a 128-bit digest.

To handle skew, a home with many passages is salted into parts, each with a copy of its indexed text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from forecourt.llm import arrays
from forecourt.llm.fm_index import FMIndex
from forecourt.llm.frames import (
    run_staged_job,
    join_lookup,
    apply_arrow_udf,
    with_struct_fields,
)
from forecourt.llm.words import (
    TokenizedTexts,
    compute_rolling_hashes,
    tokenize_bytes,
    split_words,
    get_ngram_starts,
)
from forecourt.operators.groups import join_group_summary
from forecourt.scratch import materialize

ANCHOR_WINDOW_RATIO = 0.4
PART_WORDS = 1 << 14
# Each passage has a fixed per-row cost on top of its words, so many short ones also fill a part.
ROW_OVERHEAD_WORDS = 64
STREAMED_PER_INDEXED = 4
WINDOWS_PER_PATTERN = 96

# ``version`` is a hash of the text, used to distinguish different texts with the same id.
PASSAGES_SCHEMA = "doc_id long, version long, home long, indexed boolean, start long, size long, words binary"
MATCHES_SCHEMA = "doc_id long, version long, start long, stop long, digest binary"
CLEANED_SCHEMA = (
    "text string, n_words long, n_removed long,"
    " removed_spans array<struct<start: long, stop: long>>"
)


def _find_anchor_runs(words: TokenizedTexts, window: int) -> tuple[np.ndarray, ...]:
    """Group consecutive windows by anchor position.

    Returns the text index, anchor hash, first word index and window count of each run.
    """
    ngram_size = max(1, round(window * ANCHOR_WINDOW_RATIO))
    ngrams = compute_rolling_hashes(words.hashes(), ngram_size)
    # The high 32 bits order the n-grams; the low 32 bits break ties by leftmost position.
    minimizers = ngrams << 32 | np.arange(len(ngrams), dtype=np.uint64)
    width = ngram_size
    while width < window:
        step = min(width - ngram_size + 1, window - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts, offsets = get_ngram_starts(words.bounds, window)
    anchor_pos = minimizers[starts].astype(np.uint32)
    run_offsets = arrays.get_run_offsets(arrays.is_run_start(anchor_pos))
    text_idx = np.searchsorted(offsets, run_offsets[:-1], "right") - 1
    return (
        text_idx,
        ngrams[anchor_pos[run_offsets[:-1]]].view(np.int64),
        starts[run_offsets[:-1]],
        np.diff(run_offsets),
    )


def _emit_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.split_batches(batches):
        text_idx, anchors, _, _ = _find_anchor_runs(split_words(docs["text"]), window)
        yield pa.record_batch(
            {"doc_id": docs["doc_id"].take(text_idx), "anchor": anchors}
        )


def _extract_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent windows with the same ``home`` and ``indexed`` values into passages."""
    for docs in arrays.split_batches(batches):
        words = split_words(docs["text"])
        anchor_runs = _find_anchor_runs(words, window)
        routes = docs["routes"].flatten().sort(by="anchor")
        is_repeated, route_idx = arrays.search_sorted(
            routes.field("anchor").to_numpy(), anchor_runs[1]
        )
        text_idx, anchors, starts, window_counts = (
            column[is_repeated] for column in anchor_runs
        )
        home_ids = routes.field("home").to_numpy()[route_idx[is_repeated]]

        anchor_order = np.lexsort([anchors, text_idx])
        is_indexed = home_ids == docs["doc_id"].to_numpy()[text_idx]
        is_indexed[anchor_order] &= arrays.is_run_start(
            text_idx[anchor_order], anchors[anchor_order]
        )

        cumulative_gaps = starts - arrays.lengths_to_offsets(window_counts)[:-1]
        run_offsets = arrays.get_run_offsets(
            arrays.is_run_start(text_idx, home_ids, is_indexed, cumulative_gaps)
        )
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        stops = starts[last] + window_counts[last] + window - 1
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(text_idx[first]),
                "version": docs["version"].take(text_idx[first]),
                "home": home_ids[first],
                "indexed": is_indexed[first],
                "start": starts[first] - words.bounds[text_idx[first]],
                "size": stops - starts[first],
                "words": pa.array(
                    map(words.passage, starts[first], stops), pa.binary()
                ),
            }
        )


def _route_passages(docs: DataFrame, window: int) -> DataFrame:
    texts_df = docs.select(col("doc_id").cast("long"), "text").dropna()
    anchors_df = materialize(
        texts_df.mapInArrow(partial(_emit_anchors, window), "doc_id long, anchor long")
    )
    homes_df = anchors_df.groupBy("anchor").agg(
        F.min("doc_id").alias("home"), count("*").alias("uses")
    )
    routes_df = materialize(
        join_group_summary(anchors_df, homes_df.filter("uses > 1"), ["anchor"])
        .groupBy("doc_id")
        .agg(collect_set(struct("anchor", "home")).alias("routes"))
    )
    return (
        texts_df.join(routes_df, "doc_id")
        .withColumn("version", xxhash64("text"))
        .mapInArrow(partial(_extract_passages, window), PASSAGES_SCHEMA)
    )


def _partition_passages(passages_df: DataFrame) -> DataFrame:
    """Repartition passages by ``home`` and the salt column ``part``.

    Indexed passages are replicated to every part of their home and sorted first.
    """
    cost = col("size") + ROW_OVERHEAD_WORDS
    indexed_words = F.sum(when(col("indexed"), cost))
    part_words = greatest(lit(PART_WORDS), STREAMED_PER_INDEXED * indexed_words)
    part_counts_df = passages_df.groupBy("home").agg(
        ceil(F.sum(cost) / part_words).alias("parts")
    )
    num_parts = coalesce("parts", lit(1))
    hashed_part = array(pmod(xxhash64("doc_id", "start"), num_parts))
    target_parts = when(col("indexed"), sequence(lit(0), num_parts - 1)).otherwise(
        hashed_part
    )
    return (
        join_group_summary(
            passages_df,
            materialize(part_counts_df.filter("parts > 1")),
            ["home"],
            "left",
        )
        .select(*passages_df.columns, explode(target_parts).alias("part"))
        .repartition("home", "part")
        .sortWithinPartitions("home", "part", desc("indexed"))
    )


def _match_windows(
    indexed: TokenizedTexts, queries: TokenizedTexts, window: int
) -> np.ndarray:
    """Return a mask of the query windows that occur in an indexed passage."""
    vocabulary, symbols = np.unique(indexed.hashes(), return_inverse=True)
    # Symbol 0 terminates the text and symbol 1 terminates each passage.
    index = FMIndex(np.append(np.insert(symbols + 2, indexed.bounds[1:], 1), 0))
    in_vocabulary, symbols = arrays.search_sorted(vocabulary, queries.hashes())
    symbols = np.where(in_vocabulary, symbols + 2, -1)

    # Split long passages into overlapping patterns to bound the number of steps per search.
    starts, offsets = get_ngram_starts(queries.bounds, window)
    passage_idx = arrays.offsets_to_row_indices(offsets)
    pattern_idx = (starts - queries.bounds[passage_idx]) // WINDOWS_PER_PATTERN
    run_offsets = arrays.get_run_offsets(arrays.is_run_start(passage_idx, pattern_idx))
    pattern_lengths = np.diff(run_offsets) + window - 1
    pattern_offsets = arrays.lengths_to_offsets(pattern_lengths)
    patterns = symbols[arrays.concat_ranges(starts[run_offsets[:-1]], pattern_lengths)]
    match_lengths = index.matching_statistics(patterns, pattern_offsets)
    return match_lengths[get_ngram_starts(pattern_offsets, window)[0]] >= window


def _search_index(
    indexed: set[bytes], queries: list[dict], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans found in the index, and each unmatched window with its digest."""
    if not queries:
        return
    passages = pa.RecordBatch.from_pylist(queries)
    words = tokenize_bytes([b" ".join(row["words"].split()) for row in queries])
    is_match = _match_windows(tokenize_bytes(list(indexed)), words, window)
    window_starts, offsets = get_ngram_starts(words.bounds, window)
    passage_idx = arrays.offsets_to_row_indices(offsets)
    run_offsets = arrays.get_run_offsets(
        arrays.is_run_start(passage_idx, is_match) | ~is_match
    )
    starts = window_starts[run_offsets[:-1]]
    stops = window_starts[run_offsets[1:] - 1] + window
    passage_idx = passage_idx[run_offsets[:-1]]
    is_match = is_match[run_offsets[:-1]]
    byte_spans = zip(
        is_match.tolist(),
        words.starts[starts].tolist(),
        words.stops[stops - 1].tolist(),
    )
    digests = [
        None if matched else xxhash.xxh3_128_digest(words.raw[lo:hi])
        for matched, lo, hi in byte_spans
    ]
    doc_offsets = (passages["start"].to_numpy() - words.bounds[:-1])[passage_idx]
    yield pa.record_batch(
        {
            "doc_id": passages["doc_id"].take(passage_idx),
            "version": passages["version"].take(passage_idx),
            "start": starts + doc_offsets,
            "stop": stops + doc_offsets,
            "digest": pa.array(digests, pa.binary()),
        }
    )


def _search_shards(
    window: int, shard_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer whole (``home``, ``part``) groups into shards and search each shard in turn."""
    indexed, queries, buffered_words = set(), [], 0
    for _, group in groupby(arrays.records(batches), itemgetter("home", "part")):
        for passage in group:
            buffered_words += passage["size"]
            if passage["indexed"]:
                indexed.add(passage["words"])
            else:
                queries.append(passage)
        if buffered_words >= shard_words:
            yield from _search_index(indexed, queries, window)
            indexed, queries, buffered_words = set(), [], 0
    yield from _search_index(indexed, queries, window)


def _find_repeated_spans(docs: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return the possibly overlapping ``spans`` of duplicate words for each document that has any."""
    passages_df = run_staged_job(
        docs.sparkSession, lambda: _route_passages(docs, window)
    )
    search_fn = partial(_search_shards, window, shard_words)
    results_df = materialize(
        _partition_passages(passages_df).mapInArrow(search_fn, MATCHES_SCHEMA)
    )
    unmatched_df = results_df.filter("digest IS NOT NULL")
    position = struct("doc_id", "start")
    first_seen_df = unmatched_df.groupBy("digest").agg(
        F.min(position).alias("first"), count("*").alias("uses")
    )
    duplicates_df = join_group_summary(
        unmatched_df, first_seen_df.filter("uses > 1"), ["digest"]
    ).filter(position > col("first"))
    return (
        results_df.filter("digest IS NULL")
        .unionByName(duplicates_df.select(*results_df.columns))
        .groupBy("doc_id", "version")
        .agg(collect_set(struct("start", "stop")).alias("spans"))
    )


def _merge_spans(spans: list[dict]) -> list[dict]:
    merged = []
    for span in sorted(spans, key=itemgetter("start")):
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    return merged


def _remove_spans(words: TokenizedTexts, text_idx: int, spans: list[dict]) -> bytes:
    """Remove each span and its trailing whitespace, or its leading whitespace if it ends the text."""
    first_word = words.bounds[text_idx]
    num_words = words.bounds[text_idx + 1] - words.bounds[text_idx]
    segments, cursor = [], words.byte_bounds[text_idx]
    for span in spans:
        segments.append(words.raw[cursor : words.starts[first_word + span["start"]]])
        if span["stop"] == num_words:
            return b"".join(segments).rstrip()
        cursor = words.starts[first_word + span["stop"]]
    return b"".join(
        [*segments, words.raw[cursor : words.byte_bounds[text_idx + 1] - 1]]
    )


def _clean_texts(texts: pa.Array, repeats: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    removed_spans = [_merge_spans(spans or []) for spans in repeats.to_pylist()]
    cleaned_texts = [
        _remove_spans(words, i, spans) if spans else None
        for i, spans in enumerate(removed_spans)
    ]
    return arrays.to_struct_array(
        text=pc.coalesce(pa.array(cleaned_texts, texts.type), texts),
        n_words=words.counts,
        n_removed=pa.array(
            sum(s["stop"] - s["start"] for s in spans) for spans in removed_spans
        ),
        removed_spans=pa.array(removed_spans, repeats.type),
    )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, shard_words: int = 1 << 20
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller ``doc_id``, or at a lower position in the same one,
    and is evaluated on the original input. Words are split on ASCII whitespace and compared by a
    64-bit hash, without normalization. Adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans``, the removed word index ranges. The remaining text keeps its whitespace.
    ``shard_words`` is the approximate number of words that a task indexes and searches at a time;
    it does not affect the result.

    A null text stays null and has no words. A row with a null id is left unchanged and never counts
    as an earlier occurrence. Duplicate rows are treated as one document and all get the same result.
    Different texts with the same id are processed separately and can tie for first occurrence.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    spans_df = run_staged_job(
        docs.sparkSession, lambda: _find_repeated_spans(docs, window, shard_words)
    )
    joined_df, lookup_col = join_lookup(
        docs, spans_df, doc_id=col("doc_id"), version=xxhash64("text")
    )
    cleaned_struct = apply_arrow_udf(
        _clean_texts, CLEANED_SCHEMA, "text", col(lookup_col)["spans"]
    )
    return with_struct_fields(joined_df, cleaned_struct).drop(lookup_col)
