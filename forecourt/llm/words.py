"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from forecourt.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
    get_run_offsets,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
# Non-ASCII punctuation and spaces from the Latin-1, General Punctuation and CJK blocks.
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

HASH_BASE = 0x9E3779B97F4A7C15
LANE_BYTES = 8
LONG_WORD_BYTES = 4 * LANE_BYTES
LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(LANE_BYTES + 1)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts in one buffer, where word ``i`` is ``raw[starts[i]:stops[i]]``.

    Text ``t`` starts at word offset ``bounds[t]`` and byte offset ``byte_bounds[t]``. Its byte range
    includes one appended newline.
    """

    raw: bytes
    byte_bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        return self.stops - self.starts

    def marks(self, characters: bytes) -> np.ndarray:
        """Return the positions of the given ASCII characters in ``raw``."""
        table = bytes(byte in characters for byte in range(256))
        return np.flatnonzero(np.frombuffer(self.raw.translate(table), bool))

    def mark_counts(self, characters: bytes) -> np.ndarray:
        """Count the occurrences of the given ASCII characters in each text."""
        return np.diff(np.searchsorted(self.marks(characters), self.byte_bounds))

    def passage(self, start: int, stop: int) -> bytes:
        """Return the words in ``[start, stop)``, including the separators between them."""
        return self.raw[self.starts[start] : self.stops[stop - 1]]

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, optionally truncated to its first ``max_bytes`` bytes."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        lanes = np.ndarray(
            len(self.raw) - LANE_BYTES + 1, "<u8", self.raw, strides=(1,)
        )
        first_lane = lanes[self.starts] & LANE_MASKS[np.minimum(lengths, LANE_BYTES)]
        hashes = splitmix64(first_lane + lengths.view(np.uint64) * HASH_BASE)
        pending = np.flatnonzero(lengths > LANE_BYTES)
        for offset in range(LANE_BYTES, LONG_WORD_BYTES, LANE_BYTES):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & LANE_MASKS[np.minimum(remaining_bytes, LANE_BYTES)]
            )
            hashes[pending] = splitmix64(hashes[pending] + lane)
            pending = pending[remaining_bytes > LANE_BYTES]
        for word_idx, start in zip(pending, self.starts[pending]):
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.raw[start : start + lengths[word_idx]]
            )
        return hashes


def tokenize_bytes(
    texts: list[bytes], word_byte_table: bytes = NON_WHITESPACE_TABLE
) -> TokenizedTexts:
    """Split encoded texts into words, defined as runs of the bytes flagged in ``word_byte_table``."""
    raw = b"\n".join([b"", *texts, b" " * LANE_BYTES])
    is_word_byte = np.frombuffer(raw.translate(word_byte_table), bool)
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, stops = edges[::2] + 1, edges[1::2] + 1
    byte_bounds = (
        lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64)) + 1
    )
    return TokenizedTexts(
        raw, byte_bounds, starts, stops, np.searchsorted(starts, byte_bounds)
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    return tokenize_bytes(encode_utf8(texts))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric terms, dropping punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
    )
    return tokenize_bytes(encode_utf8(normalized), ALPHANUMERIC_TABLE)


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute the Rabin-Karp hash of every ``width`` consecutive values using prefix sums."""
    num_windows = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), HASH_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(num_windows, pow(HASH_BASE, -1, 1 << 64), np.uint64)
    )
    return splitmix64(
        (prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers
    )


def get_ngram_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each ``width``-word n-gram within a text, and per-text offsets."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), lengths_to_offsets(counts)


def count_distinct_hashes_per_text(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return one position and the count of each distinct hash in each text, and per-text offsets."""
    order = np.empty(len(hashes), np.int64)
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        order[start:stop] = start + hashes[start:stop].argsort()
    run_offsets = get_run_offsets(
        is_run_start(offsets_to_row_indices(bounds), hashes[order])
    )
    return (
        order[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, bounds),
    )
