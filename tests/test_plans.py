"""Physical plan checks for the main jobs, including their intermediate tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from ringtrace.operators import ordering
from ringtrace.queries import accounts, links, scores, structure
from tests.support import run_queries_concurrently, tiny_limits

QUERIES = [
    scores.score_rings,
    scores.score_each_request,
    structure.linked_components,
    links.link_threshold_sweep,
    accounts.node_index,
    accounts.account_split,
    accounts.feature_drift,
]


def get_query_plan(df) -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def plans(spark, sample_tables, odd_tables) -> str:
    captured_plans = []

    def capture_write_plan(write):
        def wrapper(writer, *args, **kwargs):
            captured_plans.append(get_query_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    def capture_query_plan(query):
        def wrapper(*args):
            result_df = query(*args)
            captured_plans.append(get_query_plan(result_df))
            return result_df

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter,
                method,
                capture_write_plan(getattr(DataFrameWriter, method)),
            )
        futures = run_queries_concurrently(
            spark, list(map(capture_query_plan, QUERIES)), sample_tables
        )
        with tiny_limits(spark):
            futures |= run_queries_concurrently(
                spark, list(map(capture_query_plan, QUERIES)), odd_tables
            )
    for future in futures.values():
        future.result()
    return "\n".join(captured_plans)


@pytest.mark.parametrize(
    "operator", ["CartesianProduct", "NestedLoopJoin", "BatchEvalPython"]
)
def test_no_cross_joins_or_row_at_a_time_udfs(plans, operator):
    assert operator not in plans


def test_every_window_is_partitioned(plans):
    partition_specs = re.findall(
        r"\) Window\n.*\nArguments: .*\], (\[.*\]), \[.*\]\n", plans
    )
    assert len(partition_specs) == plans.count(") Window\n") > 0


def test_scans_use_column_pruning_and_predicate_pushdown(plans):
    assert "memo" not in plans
    assert "IsNotNull(acc_num)" in plans


def test_row_index_avoids_single_partition_when_sample_has_no_boundaries(
    spark, monkeypatch
):
    empty_boundaries = ordering.sample_cuts(spark.range(0), ["id"])
    monkeypatch.setattr(ordering, "SLICE_ROWS", 2)
    monkeypatch.setattr(ordering, "sample_cuts", lambda *_: empty_boundaries)
    indexed_df = ordering.with_row_index(spark.range(3), ["id"], "place")
    assert "SinglePartition" not in get_query_plan(indexed_df)
    assert sorted(map(tuple, indexed_df.collect())) == [(0, 0), (1, 1), (2, 2)]
