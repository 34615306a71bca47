import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from forecourt.llm import plans
from forecourt.llm.jaccard import (
    TaskLimits,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from forecourt.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_related_texts
from tests.support.compare import rows

TINY_TASK_SIZES = TaskLimits(block_bytes=30_000, slice_shingles=2000, part_candidates=7)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    sets: dict[int, frozenset], threshold: str
) -> dict[tuple[int, int], float]:
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    }


def reference_duplicate_classes(
    texts: dict[int, str | None], width: int, threshold: str
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    cluster_ids = {doc_id: doc_id for doc_id in sets}
    for pair in brute_force_similar_pairs(sets, threshold):
        low, high = sorted(map(cluster_ids.get, pair))
        cluster_ids = {
            doc_id: low if cluster_id == high else cluster_id
            for doc_id, cluster_id in cluster_ids.items()
        }
    return [(doc_id, len(sets[doc_id]), cluster_ids[doc_id]) for doc_id in sorted(sets)]


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (5, "0.8")])
def test_clusters_match_brute_force(spark, width, threshold):
    texts = (
        generate_related_texts(width)
        + EDGE_CASE_TEXTS * 2
        + ["Two Words", "two\nwords", "É", "é"]
    )
    actual = cluster_near_duplicates(
        make_documents(spark, texts), width, float(threshold), TINY_TASK_SIZES
    )
    assert sorted(rows(actual)) == reference_duplicate_classes(
        dict(enumerate(texts)), width, threshold
    )


def test_similarity_join_returns_each_pair_once(spark):
    boundary_texts = [" ".join(f"t{n}" for n in range(count)) for count in (19, 20, 23)]
    texts = generate_related_texts(1) + boundary_texts
    pairs, membership = find_similar_pairs(
        make_documents(spark, texts), 4, 0.85, TINY_TASK_SIZES
    )
    sets = [shingles(text, 4) for text in texts]
    assert sorted(rows(membership)) == [
        (n, sets.index(shingle_set)) for n, shingle_set in enumerate(sets)
    ]
    expected = brute_force_similar_pairs(
        {sets.index(shingle_set): shingle_set for shingle_set in sets}, "0.85"
    )
    assert 17 / 20 in expected.values()
    assert sorted(rows(pairs)) == [
        (*pair, similarity) for pair, similarity in sorted(expected.items())
    ]


def test_keeps_one_row_per_cluster(spark):
    input_rows = [
        (5, "a b"),
        (2, "A B"),
        (2, "A B"),
        (None, "a b"),
        (None, "a b"),
        (3, ""),
        (4, None),
    ]
    docs = make_documents(spark, input_rows).withColumns(
        {"component_id": lit("mine"), "id": lit(0)}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, "A B"), (3, ""), (4, None), (None, "a b"), (None, "a b")]
    assert sorted(rows(deduplicated), key=repr) == [
        (*row, "mine", 0) for row in expected
    ]


def test_skewed_id_is_partially_deduplicated_before_shuffle(spark):
    input_rows = [(7, f"text {n % 50}") for n in range(300)] + [(8, "other")]
    deduplicated = drop_near_duplicates(materialize(make_documents(spark, input_rows)))
    assert sorted(rows(deduplicated)) == [(7, "text 0"), (8, "other")]
    plan = deduplicated._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_query_matches_reference_on_sample(spark, small_sample):
    texts = dict(
        rows(plans.read_table(spark, small_sample, "documents"), "doc_id", "text")
    )
    actual = plans.near_duplicate_classes(spark, small_sample)
    assert sorted(rows(actual)) == reference_duplicate_classes(texts, 4, "0.85")
