"""Calibrate raw classifier scores into probabilities."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

TIE_BREAK_WEIGHT = 1e-4


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``. Nulls are dropped and conflicts resolve to 1."""
    return (
        labels.select(
            "doc_id", (col(label_col).cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


@dataclass(frozen=True)
class Isotonic:
    """Isotonic regression: a non-decreasing, piecewise linear map from score to positive rate."""

    scores: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, totals: np.ndarray
    ) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm. With no labels, every score maps to 0."""
        if not len(scores):
            return cls(np.zeros(1), np.zeros(1))
        scores, score_indices = np.unique(scores, return_inverse=True)
        pools = []
        positives = np.bincount(score_indices, positives)
        totals = np.bincount(score_indices, totals)
        for score, n_positive, n_total in zip(scores, positives, totals):
            min_score = score
            while pools and pools[-1][2] * n_total >= n_positive * pools[-1][3]:
                min_score, _, prev_positive, prev_total = pools.pop()
                n_positive = n_positive + prev_positive
                n_total = n_total + prev_total
            pools.append((min_score, score, n_positive, n_total))
        pools = np.array(pools)
        return cls(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities, with a small raw score term to break ties in ranking."""
        probabilities = np.interp(scores, self.scores, self.shares)
        return (1 - TIE_BREAK_WEIGHT) * probabilities + TIE_BREAK_WEIGHT * (
            0.5 + np.arctan(scores) / np.pi
        )
