"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to
a linear one. Each partition aggregates its own normal equations, so all labelled rows are used while
only one small matrix reaches the solver. Scores are calibrated on exact leave-one-out predictions.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, stddev_pop

from forecourt.llm import arrays
from forecourt.llm.calibration import Isotonic, clean_labels
from forecourt.llm.frames import apply_arrow_udf
from forecourt.llm.words import (
    TokenizedTexts,
    count_distinct_hashes_per_text,
    compute_rolling_hashes,
    split_words,
    get_ngram_starts,
)
from forecourt.scratch import job_scratch, materialize

# Each character class contributes one statistic: its frequency per word.
CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
    b"\n",
)
NUM_STATISTICS = len(CHARACTER_CLASSES) + 8
SHORT_WORD_LENGTH = 3
NUM_SCORE_BINS = 2000
NUM_AGGREGATION_TASKS = 32


def _compute_ngram_ratios(
    words: TokenizedTexts, hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram ratio and the relative frequency of its top n-gram."""
    starts, offsets = get_ngram_starts(words.bounds, ngram_size)
    _, frequency, distinct_offsets = count_distinct_hashes_per_text(
        compute_rolling_hashes(hashes, ngram_size)[starts], offsets
    )
    total = np.diff(offsets) + 1
    return (np.diff(distinct_offsets) + 1) / total, arrays.row_maxima(
        frequency, distinct_offsets
    ) / total


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text with word count, word length, repetition and character statistics."""
    words = split_words(texts)
    hashes = words.hashes()
    num_words = np.maximum(words.counts, 1)
    is_consecutive_repeat = ~arrays.is_run_start(
        arrays.offsets_to_row_indices(words.bounds), hashes
    )
    distinct_word_ratio, top_word_ratio = _compute_ngram_ratios(words, hashes, 1)
    distinct_trigram_ratio, _ = _compute_ngram_ratios(words, hashes, 3)
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(arrays.row_sums(words.lengths, words.bounds) / num_words),
            np.log1p(arrays.row_maxima(words.lengths, words.bounds)),
            arrays.row_sums(words.lengths <= SHORT_WORD_LENGTH, words.bounds)
            / num_words,
            arrays.row_sums(is_consecutive_repeat, words.bounds) / num_words,
            distinct_word_ratio,
            top_word_ratio,
            distinct_trigram_ratio,
            *(
                np.log1p(words.mark_counts(char_class) / num_words)
                for char_class in CHARACTER_CLASSES
            ),
        ]
    )


def _statistics_column() -> Column:
    def compute_statistics_array(texts: pa.Array) -> pa.ListArray:
        offsets = np.arange(len(texts) + 1) * NUM_STATISTICS
        return arrays.to_list_array(compute_text_statistics(texts).ravel(), offsets)

    return apply_arrow_udf(compute_statistics_array, "array<double>", "text").alias(
        "statistics"
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel, plus an intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random features. ``length_scales`` is the kernel's standard deviation per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), num_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, num_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.cos(statistics @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosine_features, np.ones(len(cosine_features))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Isotonic

    def _scores(self, texts: pa.Array) -> pa.Array:
        # Sum row by row so that identical texts get identical scores regardless of batching.
        raw_scores = (self.features(compute_text_statistics(texts)) * self.weights).sum(
            axis=1
        )
        return pa.array(self.calibration(raw_scores.round(9)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a text is high quality. Null text is treated as empty."""
        return docs.withColumn("score", apply_arrow_udf(self._scores, "double", "text"))


def _sum_matrices(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if np.ndim(total := sum(matrices)):
        yield pa.record_batch({"sums": pa.array([total.tobytes()])})


def _compute_gram_matrix(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the upper triangle of the Gram matrix of a partition's features and labels."""

    def compute_batch_gram(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [features(arrays.to_matrix(batch["statistics"])), batch["label"]]
        )
        return (augmented.T @ augmented)[np.triu_indices(augmented.shape[1])]

    return _sum_matrices(map(compute_batch_gram, batches))


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_matrices(np.frombuffer(row["sums"]) for row in arrays.records(batches))


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, ...]:
    partial_sums = (
        examples.mapInArrow(partial(_compute_gram_matrix, features), "sums binary")
        .repartition(NUM_AGGREGATION_TASKS)
        .mapInArrow(_merge_partial_sums, "sums binary")
    )
    upper = np.zeros((len(features.phases) + 2,) * 2)
    upper[np.triu_indices(len(upper))] = sum(
        np.frombuffer(row.sums) for row in partial_sums.collect()
    )
    augmented_gram = upper + np.triu(upper, 1).T
    return augmented_gram[:-1, :-1], augmented_gram[:-1, -1]


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> Isotonic:
    """Fit an isotonic calibration on binned leave-one-out scores."""

    @arrow_udf("double")
    def predict_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        feature_matrix = features(arrays.to_matrix(statistics))
        leverage = ((feature_matrix @ gram_inverse) * feature_matrix).sum(axis=1)
        scores = (feature_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(np.round(scores.clip(-1, 2) * NUM_SCORE_BINS) / NUM_SCORE_BINS)

    score_bins = (
        examples.select(
            predict_leave_one_out("statistics", "label").alias("score"), "label"
        )
        .groupBy("score")
        .agg(F.sum("label"), count("*"))
    )
    return Isotonic.fit(*(column.to_numpy() for column in score_bins.toArrow().columns))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    waves: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on all documents that have a ``quality`` of 0 or 1 in ``labels``.

    The kernel's length scale is ``bandwidth`` standard deviations of each statistic, and ``waves``
    is the number of random Fourier features that approximate it. Null ids and labels are ignored,
    duplicate documents count once per row, and null text is treated as empty. If there are no
    labelled documents, every score is approximately 0.
    """
    with job_scratch(docs.sparkSession):
        examples = materialize(
            docs.select("doc_id", _statistics_column())
            .join(clean_labels(labels, "quality"), "doc_id")
            .drop("doc_id")
        )
        stddevs = examples.agg(
            *(stddev_pop(examples.statistics[i]) for i in range(NUM_STATISTICS))
        )
        length_scales = (
            np.array([round(stddev or 0, 6) or 1.0 for stddev in stddevs.first()])
            * bandwidth
        )
        features = FourierFeatures.draw(length_scales, waves, seed)
        gram, moments = _build_normal_equations(examples, features)
        # Avoid LU decomposition: OpenBLAS can deadlock in it once the process has forked to start the JVM.
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        gram_inverse = (eigenvectors / (eigenvalues + ridge)) @ eigenvectors.T
        weights = gram_inverse @ moments
        return QualityModel(
            features,
            weights,
            _fit_calibration(examples, features, gram_inverse, weights),
        )
