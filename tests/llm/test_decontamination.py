import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.llm.decontamination import (
    find_benchmark_overlaps,
    drop_contaminated,
    greedy_string_tiling,
    mark_contaminated,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, apply_random_edits, words
from tests.support.compare import rows


def reference_greedy_tiling(
    item: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    item, text, tiles = [*item, None], [*text, None], []

    def match_length(a: int, b: int) -> int:
        return next(
            n for n, (x, y) in enumerate(zip(item[a:], text[b:])) if x is None or x != y
        )

    while True:
        neg_length, a, b = min(
            (-match_length(a, b), a, b)
            for a in range(len(item))
            for b in range(len(text))
        )
        if -neg_length < min_length:
            return tiles
        item[a : a - neg_length] = text[b : b - neg_length] = [None] * -neg_length
        tiles.append((a, b, -neg_length))


def items(spark, texts):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(*[st.lists(st.integers(1, 3), max_size=25)] * 2, st.integers(1, 4))
def test_greedy_tiling_matches_reference(item, text, min_length):
    tiles = greedy_string_tiling(np.array(item), np.array(text), min_length)
    assert tiles == reference_greedy_tiling(item, text, min_length)


def test_overlaps_match_all_pairs_tiling(spark):
    rng = random.Random(0)
    questions = [words(rng, rng.randrange(8, 30), 50) for _ in range(5)]
    texts = [
        words(rng, 5, 50)
        + apply_random_edits(rng, rng.choice(questions), rng.randrange(9))
        + words(rng, 5, 50)
        for _ in range(60)
    ]
    coverage = {
        (doc_id, item_id): sum(
            tile[2] for tile in reference_greedy_tiling(question, text, 4)
        )
        / len(question)
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(questions)
    }
    docs = make_documents(spark, map(" ".join, texts))
    benchmark = items(spark, map(" ".join, questions))
    actual = rows(
        find_benchmark_overlaps(docs, benchmark), "doc_id", "item_id", "coverage"
    )
    assert sorted(actual) == [
        (*pair, fraction) for pair, fraction in coverage.items() if fraction >= 0.5
    ]


def test_flags_reordered_passages_and_handles_edge_case_rows(spark):
    first = "Which river runs through Verona?"
    second = "Name the sea that it reaches."
    reordered = f"{second.upper()} {'filler ' * 50_000} “{first}”"
    input_rows = [(-1, reordered)] * 2 + [
        (-1, "clean"),
        (None, first + second),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = make_documents(spark, input_rows).withColumns(
        {"coverage": lit("?"), "version": lit(1)}
    )
    benchmark = items(
        spark,
        [(7, f"{first} {second}"), (7, f"{first} {second}"), (8, None), (9, "one")],
    )
    marked = mark_contaminated(docs, benchmark)
    assert marked.count() == len(input_rows)
    contaminated = rows(marked.filter("contaminated"), "doc_id", "item_ids", "coverage")
    assert sorted(contaminated, key=repr) == [
        (-1, [7], 1.0),
        (-1, [7], 1.0),
        (None, [7], 1.0),
    ]


def test_empty_benchmark_drops_no_documents(spark):
    docs = make_documents(spark, ["a b c d e", None])
    assert rows(drop_contaminated(docs, items(spark, [])).orderBy("doc_id")) == rows(
        docs
    )
