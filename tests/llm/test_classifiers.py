# The toxic and low-quality texts in this module are synthetic test data.
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from forecourt.llm import plans
from forecourt.llm.boosting import BoostedTrees
from forecourt.llm.calibration import Isotonic
from forecourt.llm.lexicon import Lexicon
from forecourt.llm.quality import FourierFeatures, fit_quality, compute_text_statistics
from forecourt.llm.toxicity import fit_toxicity, compute_toxicity_features
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_related_texts
from tests.support.compare import rows


def make_labels(spark, label_rows):
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    return labels.withColumn("quality", col("toxic"))


@given(st.lists(st.booleans(), min_size=1, max_size=12))
def test_isotonic_fit_matches_min_max_formula(labels):
    scores = np.arange(len(labels), dtype=float)
    n = len(labels)
    expected = [
        max(
            min(np.mean(labels[low : high + 1]) for high in range(i, n))
            for low in range(i + 1)
        )
        for i in range(n)
    ]
    fitted = Isotonic.fit(scores, np.array(labels), np.ones(n))(scores)
    assert fitted == pytest.approx(expected, abs=2e-4) and (np.diff(fitted) > 0).all()


def test_boosted_trees_learn_feature_interaction():
    points = np.random.default_rng(0).random((3000, 4))
    labels = (points[:, 0] > 0.3) ^ (points[:, 1] > 0.6)
    trees = BoostedTrees.fit(points[:2000], labels[:2000])
    assert np.mean((trees.margins(points[2000:]) > 0) == labels[2000:]) > 0.93


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 2))
    bandwidths = np.array([1.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_distributed_fit_matches_dense_ridge_solution(spark):
    texts = generate_related_texts(0, crowd=10)
    targets = np.array([len(text) > 500 for text in texts], int)
    labels = make_labels(spark, list(enumerate(targets.tolist())))
    model = fit_quality(make_documents(spark, texts), labels, waves=32, ridge=0.5)
    features = model.features(compute_text_statistics(pa.array(texts)))
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(33), features.T @ targets
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)


def test_toxicity_features_detect_direct_address_all_caps_and_obfuscation():
    texts = [
        "thank you",
        "Idiot.",
        "you utter idiot",
        "what an 1d10t",
        "GO AWAY!!",
        "j e r k",
    ]
    features = compute_toxicity_features(
        pa.array(texts), Lexicon(*np.zeros((3, 0), np.int64))
    )
    assert features["insults"].tolist() == [0, 1, 1, 1, 0, 0]
    assert features["nearest_address"].tolist() == [0, 0, 0.5, 0, 0, 0]
    for name, text_index in (
        ("disguised", 3),
        ("shouted", 4),
        ("mark_runs", 4),
        ("spelt_out", 5),
    ):
        assert np.flatnonzero(features[f"{name}_rate"]).tolist() == [text_index]


@pytest.mark.parametrize(
    ("query", "label"),
    [(plans.toxicity_scores, "toxic"), (plans.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, sample, query, label):
    scored = query(spark, sample).filter("held_out")
    labeled = scored.join(plans.read_table(spark, sample, "labels"), "doc_id")
    predicted, actual = np.array(rows(labeled, "predicted", label)).T
    assert np.mean(predicted == actual) >= 0.94


def test_training_labels_exclude_held_out_documents(spark, sample):
    ids = [doc_id for (doc_id,) in rows(plans.training_labels(spark, sample), "doc_id")]
    assert ids and all(zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids)


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_handles_edge_case_rows_and_missing_labels(spark, fit):
    input_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    docs = make_documents(spark, input_rows).withColumns(
        {"score": lit("?"), "label": lit("mine")}
    )
    labels = make_labels(
        spark, [(0, 0), (3, 1), (3, 0), (4, None), (5, 0), (None, 1), (99, 1)]
    )
    scored = rows(fit(docs, labels).score(docs), "text", "score", "label")
    assert len(scored) == len(input_rows) and len(set(scored)) == len(EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 and label == "mine" for _, score, label in scored)
    assert scored[0][1] == scored[1][1]
    untrained_model = fit(docs.limit(0), labels)
    assert all(score < 0.001 for (score,) in rows(untrained_model.score(docs), "score"))
    assert untrained_model.score(docs.limit(0)).count() == 0
