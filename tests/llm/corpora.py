"""Small synthetic text corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "x" * 100_000,
    "naïve café 日本語 🙂",
    "a\x00b c",
]


def make_documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples, or from plain texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(partitions)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``tokens`` with random substitutions, insertions and deletions."""
    edited = tokens[:]
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def generate_related_texts(seed: int, crowd: int = 60) -> list[str]:
    """Generate a corpus with varying degrees of duplication.

    Includes unrelated texts, exact and near duplicates, edit chains, shared passages and
    repetitive texts.
    """
    rng = random.Random(seed)
    texts = [words(rng, rng.randrange(1, 150)) for _ in range(30)]
    base_text, shared_passage, chain_text = (
        words(rng, 200),
        words(rng, 70),
        words(rng, 150),
    )
    texts += [
        apply_random_edits(rng, base_text, rng.randrange(10)) for _ in range(crowd)
    ]
    texts += [
        words(rng, rng.randrange(12), 3) + shared_passage + words(rng, 5, 2)
        for _ in range(crowd)
    ]
    texts += [chain_text := apply_random_edits(rng, chain_text, 3) for _ in range(15)]
    texts += [
        apply_random_edits(rng, text, rng.randrange(3))
        for text in texts[:30]
        if len(text) > 3
    ]
    texts += [words(rng, 120, 2) for _ in range(6)] + [["la"] * 90, ["la", "di"] * 50]
    rng.shuffle(texts)
    return ["".join(word + rng.choice("     \n\t") for word in text) for text in texts]
