"""Check that each query with a SQL equivalent returns the same results as that SQL."""

from __future__ import annotations

from contextlib import nullcontext
from importlib import import_module

import pytest

from tests.support import (
    assert_same_rows,
    run_queries_concurrently,
    run_sql,
    tiny_limits,
)


def _load_sql_statements() -> dict:
    sql_by_query = {}
    for module_name in (
        "ingest",
        "accounts",
        "links",
        "scores",
        "stores",
        "rings",
        "streams",
        "training",
    ):
        query_module = import_module(f"ringtrace.queries.{module_name}")
        for attr_name, sql in vars(
            import_module(f"ringtrace.queries.{module_name}_sql")
        ).items():
            query = getattr(query_module, attr_name.removesuffix("_SQL").lower(), None)
            if attr_name.endswith("_SQL") and query:
                sql_by_query[query] = sql
    return sql_by_query


SQL_STATEMENTS = _load_sql_statements()


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def outcome(request, spark):
    data_dir = request.getfixturevalue(request.param)
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.originalname == test_query_agrees_with_its_sql.__name__
        and item.callspec.params["outcome"] == request.param
    }
    with tiny_limits(spark) if request.param == "odd_tables" else nullcontext():
        return data_dir, run_queries_concurrently(
            spark,
            [query for query in SQL_STATEMENTS if query in selected_queries],
            data_dir,
        )


@pytest.mark.parametrize("query", SQL_STATEMENTS, ids=lambda query: query.__name__)
def test_query_agrees_with_its_sql(outcome, query):
    data_dir, futures = outcome
    actual = futures[query].result()
    expected = run_sql(data_dir, SQL_STATEMENTS[query])
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
