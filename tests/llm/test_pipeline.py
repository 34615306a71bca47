# The insults and the benchmark item in this module are synthetic test data.
import random

import pytest
from pyspark.sql.functions import col, length, lit

import corpus_pipeline
from forecourt.scratch import materialize
from tests.llm.corpora import make_documents, apply_random_edits, words
from tests.support.compare import rows

RUDE, COPY, NEAR_COPY, QUOTING, ONLY_QUOTE, LEAK, NULL, EMPTY = range(200, 208)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("corpus")
    texts = [words(rng, 150) + ["snerk"] * (n % 4 == 0) for n in range(200)]
    question = words(rng, 20)
    texts += [
        ["snerk", *words(rng, 150)],
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        ["so", *texts[3][:60], "there"],
        texts[5][:60],
        words(rng, 40) + question[10:] + question[:10],
    ]
    docs = make_documents(
        spark, [*map(" ".join, texts), None, "", (6, " ".join(texts[6])), (None, "x")]
    )
    tables = {
        "documents": docs.withColumns(
            {"n_chars": length("text"), "n_removed": lit("mine")}
        ),
        "labels": spark.range(200).selectExpr(
            "id AS doc_id", "int(id % 4 = 0) AS toxic"
        ),
        "benchmark": make_documents(spark, [" ".join(question)]).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = [{*range(0, 200, 4), RUDE}, {COPY, NEAR_COPY}, {ONLY_QUOTE}, {LEAK}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, expected):
        filtered = materialize(stage(spark, docs, folder))
        assert filtered.dtypes == docs.dtypes
        assert {
            doc_id
            for (doc_id,) in set(rows(docs, "doc_id")) - set(rows(filtered, "doc_id"))
        } == dropped_ids
        docs = filtered
    assert rows(docs.filter(col("doc_id") == QUOTING)) == [
        (QUOTING, "so there", 8, "mine")
    ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert sorted(rows(pieces, "doc_id"), key=repr) == sorted(
        set(rows(docs, "doc_id")), key=repr
    )


def test_empty_corpus_produces_empty_output(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
