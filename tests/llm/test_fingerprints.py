import random
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from forecourt.llm.fingerprints import (
    SimHashBlocking,
    hamming_similarity,
    find_near_duplicate_pairs,
    simhash,
    with_near_duplicate_counts,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, apply_random_edits, words
from tests.support.compare import rows


def hamming_distance(left: str, right: str) -> int:
    return (int(left, 16) ^ int(right, 16)).bit_count()


def test_simhash_distance_increases_with_edits(spark):
    rng = random.Random(0)
    base = words(rng, 1000, 10**6)
    variants = [
        base,
        apply_random_edits(rng, base, 3),
        base[:500] + words(rng, 500),
        words(rng, 1000),
    ]
    texts = [*map(" ".join, variants), ",\n".join(base).upper(), *EDGE_CASE_TEXTS]
    fingerprints = [
        value for (value,) in rows(make_documents(spark, texts).select(simhash("text")))
    ]
    edited_dist, half_dist, unrelated_dist, reformatted_dist = (
        hamming_distance(fingerprints[0], other) for other in fingerprints[1:5]
    )
    assert reformatted_dist == 0 and edited_dist <= 6 < half_dist < unrelated_dist
    assert fingerprints[5:8] == ["0" * 32] * 3 and len(set(fingerprints[8:])) == 4
    similarity = hamming_similarity(lit(fingerprints[0]), lit(fingerprints[2]))
    assert rows(spark.range(1).select(similarity)) == [(1 - half_dist / 128,)]


@pytest.mark.parametrize(
    "tables", [SimHashBlocking(6, 2, tile_size=16), SimHashBlocking(3, 1)]
)
def test_near_duplicate_search_matches_brute_force(spark, tables):
    rng = random.Random(1)
    centres = [rng.getrandbits(128) for _ in range(4)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(128), rng.randrange(6)))
        for _ in range(200)
    )
    fingerprints = [f"{rng.choice(centres) ^ mask:032x}" for mask in flip_masks]
    df = make_documents(spark, [*fingerprints, None]).toDF("near", "fingerprint")

    pairs = (
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
    )
    assert sorted(rows(find_near_duplicate_pairs(df, tables))) == [
        p for p in pairs if p[2] <= tables.radius
    ]
    counts = [
        sum(hamming_distance(left, right) <= tables.radius for right in fingerprints)
        - 1
        for left in fingerprints
    ]
    actual = rows(with_near_duplicate_counts(df, tables), "near", "n_near")
    assert sorted(actual) == list(enumerate([*counts, 0]))


def test_empty_table(spark):
    empty_df = make_documents(spark, []).withColumn("fingerprint", simhash("text"))
    assert with_near_duplicate_counts(empty_df).isEmpty()
