"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

Each task tokenizes and packs its own partition in a streaming pass, so no text or tokens are
shuffled and memory usage is independent of corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from forecourt.llm import arrays
from forecourt.llm.tokens import TokenEncoder

BATCH_BYTES = 32 << 20
SEQUENCES_PER_TASK = 1 << 32

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit f of ``spaces`` is set while some bin has f free slots."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces = self.open = self.opened = 0
        self.with_space = defaultdict(list)

    def _take_fullest(self, min_free_space: int) -> tuple[int, int]:
        fit_mask = self.spaces >> min_free_space
        free_space = min_free_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self.with_space[free_space].pop()
        if not self.with_space[free_space]:
            self.spaces ^= 1 << free_space
        self.open -= 1
        return bin_id, free_space

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or a new one, and return (bin id, offset)."""
        if self.spaces >> size:
            bin_id, free_space = self._take_fullest(size)
        else:
            if self.open == self.limit and size < self.capacity:
                self._take_fullest(1)
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > size:
            self.with_space[free_space - size].append(bin_id)
            self.spaces |= 1 << free_space - size
            self.open += 1
        return bin_id, self.capacity - free_space

    def place_all(self, sizes: np.ndarray) -> np.ndarray:
        """Place items in consecutive chunks of ``limit``, largest first within each chunk."""
        order = np.lexsort([-sizes, np.arange(len(sizes)) // self.limit])
        placements = np.empty((len(sizes), 2), np.int64)
        placements[order] = [self.place(size) for size in sizes[order].tolist()]
        return placements.T


@dataclass(frozen=True)
class _Packer:
    tokenizer: str
    capacity: int
    end_id: int
    open_bins: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        bins = OpenBins(self.capacity, self.open_bins)
        for batch in arrays.split_batches(batches, BATCH_BYTES):
            encoder = encoder or TokenEncoder(self.tokenizer)
            token_ids, doc_offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, doc_offsets[1:], self.end_id)
            doc_lengths = np.diff(doc_offsets) + 1
            piece_counts = -(-doc_lengths // self.capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = arrays.concat_ranges(0, piece_counts)
            stop = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * self.capacity
            )
            length = np.minimum(stop, self.capacity)
            bin_id, offset = bins.place_all(length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": arrays.to_binary_array(
                        token_ids, arrays.lengths_to_offsets(length)
                    ),
                    "sequence_id": batch["task"][0].as_py() * SEQUENCES_PER_TASK
                    + bin_id,
                    "offset": offset,
                }
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
) -> DataFrame:
    """Return one row per document ``piece``, with its ``sequence_id`` and ``offset`` in that sequence.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full length.
    ``start`` is the piece's token offset within the document, and ``ids`` holds its ``length`` token
    ids as little-endian 32-bit integers. When a piece fits in none of the ``open_bins`` open
    sequences, the fullest one is permanently closed.

    A null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Partitions are sorted by id and text, so task retries are deterministic.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    packer = _Packer(
        Path(tokenizer_path).read_text("utf-8"), capacity, end_id, open_bins
    )
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("task", spark_partition_id())
        .mapInArrow(packer.pack, PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with its ``ids``, ``length`` and ``segments``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            "length",
            transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "segments"
            ),
        )
    )
