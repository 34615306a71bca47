import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forecourt.llm import plans
from forecourt.llm.fm_index import FMIndex, WaveletTree
from forecourt.llm.substrings import remove_duplicate_substrings
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_related_texts
from tests.support.compare import rows


def reference_deduplicate_substrings(
    texts: dict[int, str | None], window: int
) -> dict[int, list[bytes]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for n, word in enumerate(words) if n not in removed
        ]
    return deduplicated


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=200))
def test_wavelet_tree_rank_matches_prefix_counts(values):
    sequence = np.unique(values, return_inverse=True)[1]
    symbols, positions = np.indices((sequence.max() + 1, len(sequence) + 1)).reshape(
        2, -1
    )
    expected = [
        np.sum(sequence[:position] == symbol)
        for symbol, position in zip(symbols, positions)
    ]
    assert WaveletTree(sequence).rank(symbols, positions).tolist() == expected


def test_wavelet_tree_size_is_near_entropy_bound():
    sequence = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000), return_inverse=True
    )[1]
    probabilities = np.bincount(sequence) / len(sequence)
    bits_per_symbol = sum(
        level[0].words.size * 64 for level in WaveletTree(sequence).levels
    ) / len(sequence)
    assert (
        bits_per_symbol
        < -(probabilities @ np.log2(probabilities)) + 1
        < np.log2(len(probabilities))
    )


@settings(deadline=None)
@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=20), min_size=1, max_size=4),
)
def test_matching_statistics_match_brute_force(text, patterns):
    symbol_ids = {letter: n + 1 for n, letter in enumerate(sorted(set(text)))}
    index = FMIndex(np.array([*map(symbol_ids.get, text), 0]))
    symbols = np.array(
        [symbol_ids.get(letter, -1) for letter in "".join(patterns)], np.int64
    )
    expected = [
        max(
            n
            for n in range(len(pattern) - start + 1)
            if pattern[start : start + n] in text
        )
        for pattern in patterns
        for start in range(len(pattern))
    ]
    offsets = np.cumsum([0, *map(len, patterns)])
    assert index.matching_statistics(symbols, offsets).tolist() == expected


@pytest.mark.parametrize(
    ("window", "shard_words", "crowd"), [(20, 500, 300), (7, 10**6, 30)]
)
def test_substring_deduplication_matches_brute_force(spark, window, shard_words, crowd):
    texts = (
        generate_related_texts(window, crowd)
        + EDGE_CASE_TEXTS
        + [" ".join(map(str, range(30_000))) * 2]
    )
    cleaned = remove_duplicate_substrings(
        make_documents(spark, texts), window, shard_words
    )
    expected = reference_deduplicate_substrings(dict(enumerate(texts)), window)
    result = rows(cleaned, "doc_id", "text", "n_words", "n_removed")
    assert len(result) == len(texts)
    for doc_id, text, n_words, n_removed in result:
        assert (text or "").encode().split() == expected[doc_id]
        assert n_words - n_removed == len(expected[doc_id])
        assert n_removed or text == texts[doc_id]


def test_handles_whitespace_duplicate_or_null_ids_and_extra_columns(spark):
    input_rows = [
        (1, "a b c\nd"),
        (1, "a b c\nd"),
        (2, "x\n\na  b c y\tz"),
        (2, "p q b c d "),
        (None, "a b c"),
        (3, None),
    ]
    docs = make_documents(spark, input_rows).withColumns(
        {"n_words": lit("?"), "spans": lit(7)}
    )
    cleaned = rows(
        remove_duplicate_substrings(docs, 3),
        "doc_id",
        "text",
        "n_words",
        "removed_spans",
        "spans",
    )
    assert sorted(cleaned, key=repr) == [
        (1, "a b c\nd", 4, [], 7),
        (1, "a b c\nd", 4, [], 7),
        (2, "p q", 5, [{"start": 2, "stop": 5}], 7),
        (2, "x\n\ny\tz", 6, [{"start": 1, "stop": 4}], 7),
        (3, None, 0, [], 7),
        (None, "a b c", 3, [], 7),
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents(spark, [])).count() == 0


def test_query_returns_sha256_of_deduplicated_text(spark, small_sample):
    texts = dict(
        rows(plans.read_table(spark, small_sample, "documents"), "doc_id", "text")
    )
    digests = dict(
        rows(plans.repeated_passages(spark, small_sample), "doc_id", "kept_sha256")
    )
    deduplicated = reference_deduplicate_substrings(texts, 20)
    assert digests == {
        doc_id: hashlib.sha256(b" ".join(deduplicated[doc_id])).hexdigest()
        for doc_id in texts
    }
