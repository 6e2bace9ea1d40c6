from __future__ import annotations

import pytest

from ringtrace.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_corpus_query_matches_reference_sql(spark, sample_tables, query):
    actual = query(spark, sample_tables)
    expected = run_sql(sample_tables, STATEMENTS[query])
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
