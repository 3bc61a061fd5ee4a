"""Tests for near-duplicate clustering against the reference SQL query in DuckDB."""

import duckdb
import pytest

from tests.llm.prose import EDGE_CASE_TEXTS, make_documents_df, random_words
from tests.support import assert_rows_equal
from tunemill.llm.corpus import read_table
from tunemill.llm.jaccard_join import document_similarity
from tunemill.llm.jaccard_join_sql import DOCUMENT_SIMILARITY


@pytest.fixture
def awkward_dir(spark, tmp_path):
    """Write edge-case texts and a chain of documents whose ends are only transitively linked."""
    chain = [
        " ".join(random_words("chain", 150)[start : start + 100])
        for start in (20, 0, 30, 10, 50)
    ]
    texts = [*EDGE_CASE_TEXTS[:-1] * 2, "Ka\x0bLO", "ka lo", "É", "é", *chain]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clusters_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = document_similarity(spark, data_dir)
    with duckdb.connect() as connection:
        connection.register(
            "documents", read_table(spark, data_dir, "documents").toArrow()
        )
        expected = connection.sql(DOCUMENT_SIMILARITY)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
