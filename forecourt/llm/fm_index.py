"""An FM-index over integer symbols with vectorized multi-pattern search."""

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, is_run_start


class RankBitVector:
    """A packed bit vector with constant-time rank (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        bit_offset = (positions & 63).astype(np.uint64)
        lower_bits = self.words[word_idx] & ((np.uint64(1) << bit_offset) - 1)
        return self.ones_before[word_idx] + np.bitwise_count(lower_bits)


class WaveletTree:
    """A frequency-balanced wavelet tree: each node splits its symbols into equally frequent halves.

    Frequent symbols get short paths, so storage is close to the entropy of the sequence. All nodes
    on a level share one bit vector. Every symbol from 0 to the maximum must occur in the sequence.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        self.levels = []
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        while (is_internal := high - low > 1).any():
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]
            sizes = self.smaller[high] - self.smaller[low]
            median = np.searchsorted(self.smaller, self.smaller[low] + sizes // 2)
            split = np.clip(median, low + 1, high - 1)
            goes_right = sequence >= np.repeat(split, sizes)
            bits = RankBitVector(goes_right)
            offset = lengths_to_offsets(sizes)[:-1]
            # The next level stores all left children, then all right children, excluding leaves.
            sequence = np.concatenate([sequence[~goes_right], sequence[goes_right]])
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            child = np.where(high - low > 1, np.cumsum(high - low > 1) - 1, -1)
            self.levels.append((bits, offset, bits.rank(offset), split, child))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        ranks = positions.copy()
        query_idx = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        for bits, offset, ones_before, split, child in self.levels:
            goes_right = symbols >= split[node]
            ones = bits.rank(offset[node] + positions) - ones_before[node]
            ranks[query_idx] = positions = np.where(goes_right, ones, positions - ones)
            node = child[node + goes_right * len(split)]
            if len(active := np.flatnonzero(node >= 0)) < len(node):
                query_idx, node = query_idx[active], node[active]
                symbols = symbols[active]
                positions = positions[active]
        return ranks


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and its longest common prefix (LCP) array."""
    size = len(text)
    ranks = [text.astype(np.int32)]
    suffix_array = np.argsort(text)
    while ranks[-1][suffix_array[-1]] < size - 1:
        step = 1 << len(ranks) - 1
        rank_pairs = ranks[-1].astype(np.int64) << 32
        rank_pairs[:-step] += ranks[-1][step:]
        suffix_array = np.argsort(rank_pairs)
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffix_array] = np.cumsum(is_run_start(rank_pairs[suffix_array])) - 1
    lcp = np.zeros(size - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks[:-1]))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each interior position.

    The first and last values act as sentinels and must be smaller than all others.
    """
    nearest = np.arange(-1, len(values) - 1)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest.astype(np.int32)


class FMIndex:
    """A text's Burrows-Wheeler transform in a wavelet tree, with links to enclosing LCP intervals.

    Neither the text nor its suffix array is stored. The text must end with a unique sentinel
    symbol 0 and contain every symbol up to its maximum.
    """

    def __init__(self, text: np.ndarray):
        suffix_array, lcp = _build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        depth = np.concatenate([[-1], lcp, [-1]])
        self.depth = depth.astype(np.min_scalar_type(-depth.max() - 2))
        self.enclosing_low = _previous_smaller(self.depth)
        self.enclosing_high = self.size - _previous_smaller(self.depth[::-1])[::-1]

    def _prepend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run one backward search step, returning the suffix intervals after prepending ``symbols``."""
        ranks = self.transform.rank(np.tile(symbols, 2), np.concatenate([low, high]))
        return self.transform.smaller[symbols] + ranks.reshape(2, -1)

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in the text starting at each pattern position.

        All patterns are scanned right to left in lockstep. A match that cannot be extended to the
        left is truncated on the right by moving to its enclosing interval. Negative symbols never
        match.
        """
        match_lengths = np.zeros(len(symbols), np.int64)
        start, pos = bounds[:-1], bounds[1:] - 1
        low, high, length = (
            np.zeros_like(pos),
            np.full_like(pos, self.size),
            np.zeros_like(pos),
        )
        while len(active := np.flatnonzero(pos >= start)):
            start, pos, low, high, length = (
                x[active] for x in (start, pos, low, high, length)
            )
            symbol = symbols[pos]
            next_low, next_high = self._prepend(np.maximum(symbol, 0), low, high)
            can_extend = (symbol >= 0) & (next_low < next_high)
            must_truncate = (symbol >= 0) & ~can_extend
            boundary = np.where(self.depth[low] >= self.depth[high], low, high)[
                must_truncate
            ]
            low, high = np.where(can_extend, next_low, 0), np.where(
                can_extend, next_high, self.size
            )
            length = np.where(can_extend, length + 1, 0)
            low[must_truncate], high[must_truncate] = (
                self.enclosing_low[boundary],
                self.enclosing_high[boundary],
            )
            length[must_truncate] = self.depth[boundary]
            match_lengths[pos] = length
            pos = pos - ~must_truncate
        return match_lengths
