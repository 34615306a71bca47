"""Check that corpus queries match their reference SQL, where defined, when run in DuckDB."""

import duckdb
import pytest

from forecourt.llm import plans, sql
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_related_texts
from tests.support.compare import assert_same_rows, rows

SQL_DEFINITIONS = {
    plans.repeated_passages: sql.REPEATED_PASSAGES_SQL,
    plans.near_duplicate_classes: sql.NEAR_DUPLICATE_CLUSTERS_SQL,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_reference_sql(spark, tmp_path, query):
    texts = list(
        enumerate(
            generate_related_texts(7)
            + EDGE_CASE_TEXTS * 2
            + ["Two Words", "two\vwords"]
        )
    )
    docs = make_documents(spark, texts + texts[:5])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    with duckdb.connect() as connection:
        expected = connection.register("documents", docs.toArrow()).sql(
            SQL_DEFINITIONS[query]
        )
        actual = query(spark, str(tmp_path))
        assert actual.columns == expected.columns
        assert_same_rows(rows(actual), expected.fetchall())
