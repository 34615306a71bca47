"""Language-agnostic lexicon training: learn which words and word stems predict a label.

Terms that are clearly more frequent in positive documents get two weights. ``purity`` is a lower
bound on the term's precision, the fraction of its documents that are positive. ``blame`` is its
weight in a noisy-OR model that attributes each positive document to its terms, so that a neutral
word that merely co-occurs with predictive ones gets no weight.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, sqrt

from forecourt.llm import arrays
from forecourt.llm.frames import apply_arrow_udf
from forecourt.llm.words import (
    TokenizedTexts,
    count_distinct_hashes_per_text,
    split_terms,
)

NUM_FOLDS = 5
STEM_BYTES = 6
MIN_POSITIVES = 2
MIN_LIFT = 3.0
# Smoothing prior: add one negative document per term, and discount half a positive one as chance.
PRIOR_NEGATIVES = 1.0
CHANCE_CREDIT = 0.5
# Expected fraction of positive documents that no term explains.
LEAK_PROBABILITY = 0.05
CONFIDENCE_Z = 2.0
TOLERANCE = 1e-3
COUNT_BATCH_BYTES = 8 << 20


def hash_terms(words: TokenizedTexts) -> np.ndarray:
    """Return two term hashes per word: one for the full word and one for its stem."""
    return np.column_stack([words.hashes(), ~words.hashes(STEM_BYTES)]).view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes and their weights, which range from 0 to 1."""

    terms: np.ndarray
    purity: np.ndarray
    blame: np.ndarray

    def weigh(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's ``purity`` and ``blame``, taking the maximum over its ``hash_terms``."""
        purity, blame = np.zeros((2, len(terms)))
        match_idx, lexicon_idx = arrays.search_sorted_sparse(self.terms, terms.ravel())
        np.maximum.at(purity, match_idx // 2, self.purity[lexicon_idx])
        np.maximum.at(blame, match_idx // 2, self.blame[lexicon_idx])
        return purity, blame


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_terms(texts)
    terms = hash_terms(words).ravel()
    distinct_idx, _, offsets = count_distinct_hashes_per_text(terms, 2 * words.bounds)
    return terms[distinct_idx], offsets


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, COUNT_BATCH_BYTES):
        terms, offsets = _distinct_terms(batch["text"])
        labels = np.repeat(batch["label"].to_numpy(), np.diff(offsets))
        counts = pa.table({"term": terms, "label": labels}).group_by(
            "term", use_threads=False
        )
        counts = counts.aggregate([("label", "sum"), ("label", "count")])
        yield from counts.select(["term", "label_sum", "label_count"]).to_batches()


def _has_high_lift(positives, total, base_rate: float):
    """Check that a term has enough positives and at least ``MIN_LIFT`` times the base odds."""
    meets_min_lift = positives * (1 - base_rate) >= MIN_LIFT * base_rate * (
        total - positives
    )
    return (positives >= MIN_POSITIVES) & meets_min_lift


def _select_candidate_terms(
    examples: DataFrame, base_rate: float, max_terms: int
) -> np.ndarray:
    positives = col("positives")
    total = col("total")
    top_terms = (
        examples.mapInArrow(_count_terms, "term long, label_sum long, label_count long")
        .groupBy("term")
        .agg(F.sum("label_sum").alias("positives"), F.sum("label_count").alias("total"))
        .filter(_has_high_lift(positives, total, base_rate))
        .orderBy(desc((positives - base_rate * total) / sqrt(total)), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _find_term_occurrences(candidates: np.ndarray, texts: pa.Array) -> pa.ListArray:
    terms, offsets = _distinct_terms(texts)
    match_idx, candidate_idx = arrays.search_sorted_sparse(candidates, terms)
    return arrays.to_list_array(
        candidate_idx.astype(np.int32), np.searchsorted(match_idx, offsets)
    )


def _wilson_lower_bound(positives: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval."""
    z = CONFIDENCE_Z
    margin = z * np.sqrt(positives * (total - positives) / total + z**2 / 4)
    return (positives + z**2 / 2 - margin) / (total + z**2)


def _fit_term_weights(
    candidates: np.ndarray,
    term_idx: np.ndarray,
    doc_idx: np.ndarray,
    labels: np.ndarray,
    train_mask: np.ndarray,
) -> Lexicon:
    """Fit a lexicon on (term, training document) pairs, using expectation maximization for ``blame``."""
    base_rate = (labels[train_mask].sum() + 0.5) / (train_mask.sum() + 1)
    total = np.bincount(term_idx, train_mask[doc_idx], len(candidates))
    is_positive = (train_mask & (labels == 1))[doc_idx]
    positives = np.bincount(term_idx, is_positive, len(candidates))
    term_idx = term_idx[is_positive]
    doc_idx = doc_idx[is_positive]
    selected = _has_high_lift(positives, total, base_rate)
    weights = selected * positives / (total + PRIOR_NEGATIVES)
    max_delta = np.inf
    while max_delta > TOLERANCE:
        prob_unexplained = np.exp(
            np.bincount(doc_idx, np.log1p(-weights[term_idx]), len(labels))
        )
        prob_positive = 1 - (1 - LEAK_PROBABILITY * base_rate) * prob_unexplained
        expected_counts = np.bincount(
            term_idx, weights[term_idx] / prob_positive[doc_idx], len(candidates)
        )
        new_weights = np.maximum(expected_counts - CHANCE_CREDIT, 0) / (
            total + PRIOR_NEGATIVES
        )
        weights, max_delta = new_weights, np.abs(new_weights - weights).max(initial=0)
    return Lexicon(
        candidates[selected],
        _wilson_lower_bound(positives[selected], total[selected]),
        weights[selected].round(6),
    )


def train_lexicons(
    examples: DataFrame, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Train a lexicon of at most ``max_terms`` terms, plus one per fold with that fold held out.

    ``examples`` is a bounded sample with ``text``, ``label`` and ``fold`` columns.
    """
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    candidates = _select_candidate_terms(examples, base_rate, max_terms)
    occurrences = apply_arrow_udf(
        partial(_find_term_occurrences, candidates), "array<int>", "text"
    )
    table = examples.select("label", "fold", occurrences.alias("terms")).toArrow()
    terms = table["terms"].combine_chunks()
    term_idx = terms.flatten().to_numpy()
    doc_idx = terms.value_parent_indices().to_numpy()
    labels = table["label"].to_numpy()
    folds = table["fold"].to_numpy()
    lexicons = [
        _fit_term_weights(candidates, term_idx, doc_idx, labels, folds != held_out)
        for held_out in range(NUM_FOLDS + 1)
    ]
    return lexicons.pop(), lexicons
