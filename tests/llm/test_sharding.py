import hashlib
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import lit

from forecourt.llm import plans
from forecourt.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import make_documents
from tests.support.compare import rows


def brute_force_min_capacity(sizes: list[int], n_shards: int) -> int:
    @cache
    def min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return sum(sizes[start:])
        stops = range(start, len(sizes) + 1)
        return min(
            max(sum(sizes[start:stop]), min_capacity(stop, remaining_shards - 1))
            for stop in stops
        )

    return min_capacity(0, n_shards)


def get_shard_sizes(assignments) -> dict[int, int]:
    """Return shard sizes, asserting contiguous slots and ordered, non-overlapping hash ranges."""
    slots = defaultdict(list)
    sizes = Counter()
    hash_shard_pairs = set()
    for text, size, shard, slot in rows(assignments, "text", "size", "shard", "slot"):
        assert size == len((text or "").encode()) + 8
        slots[shard].append(slot)
        sizes[shard] += size
        hash_shard_pairs.add((hashlib.md5((text or "").encode()).hexdigest(), shard))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert len(dict(hash_shard_pairs)) == len(hash_shard_pairs)
    assert [shard for _, shard in sorted(hash_shard_pairs)] == sorted(
        shard for _, shard in hash_shard_pairs
    )
    return sizes


@pytest.mark.parametrize(("shards", "neighbours"), [(1, 500), (5, 1), (9, 500)])
def test_minimizes_largest_shard_size(spark, shards, neighbours):
    rng = random.Random(shards)
    texts = ["é" * int(rng.paretovariate(1.5) * 20) for _ in range(200)]
    group_sizes = Counter()
    for text in texts:
        group_sizes[hashlib.md5(text.encode()).hexdigest()] += len(text.encode()) + 8
    sizes = get_shard_sizes(
        assign_shards(make_documents(spark, texts), shards, neighbours)
    )
    assert sorted(sizes) == list(range(shards))
    assert max(sizes.values()) == brute_force_min_capacity(
        [group_sizes[key] for key in sorted(group_sizes)], shards
    )


def test_skewed_group_leaves_other_shards_balanced(spark):
    texts = ["the same"] * 500 + [f"text {n:03}" for n in range(1000)]
    *others, largest = sorted(
        get_shard_sizes(assign_shards(make_documents(spark, texts), 12)).values()
    )
    assert (
        largest == 500 * 16
        and len(others) == 11
        and max(others) < 1.15 * sum(others) / 11
    )


def test_assigns_and_writes_edge_case_rows(spark, tmp_path):
    input_rows = [(1, None), (2, ""), (None, "a"), (3, "x" * 10**6), (3, "x" * 10**6)]
    docs = make_documents(spark, input_rows).withColumns(
        {"shard": lit("old"), "lane": lit("mine")}
    )
    write_shards(assign_shards(docs, 5), str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(get_shard_sizes(written).values()) == [9, 16, 2 * (10**6 + 8)]
    assert rows(written.select("lane").distinct()) == [("mine",)]
    assert assign_shards(docs.limit(0), 5).count() == 0


def test_query_produces_balanced_shards(spark, sample):
    sizes = dict(
        rows(plans.shard_assignments(spark, sample).groupBy("shard").sum("size"))
    )
    assert (
        sorted(sizes) == list(range(24))
        and max(sizes.values()) < 1.1 * sum(sizes.values()) / 24
    )
