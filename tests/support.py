"""Test helpers for running queries and comparing their results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ringtrace.runtime.files import SharedPath
from ringtrace.sources.store import Store

TINY_LIMITS = {
    "operators.ordering.SLICE_ROWS": 20,
    "operators.joins.TILE_ROWS": 8,
    "operators.joins.MATCHES_PER_TASK": 2000,
    "operators.graph.MAX_LISTED_KEY_ACCOUNTS": 5,
    "operators.graph.MAX_POOLED_KEYS_PER_ACCOUNT": 3,
    "operators.graph.POOL_ROW_COST": 1,
    "operators.components.EDGES_PER_TASK": 40,
    "operators.traversal.SEATS_PER_TASK": 30,
    "operators.traversal.FIRST_LEVELS": 1,
    "operators.traversal.LIST_LENGTH": 4,
    "learning.neighborhoods.HUB_DEGREE": 6,
    "learning.objective.MAX_BLOCK_LOAD": 40,
    "learning.objective.BLOCKS_PER_TASK": 3,
    "learning.objective.REDUCE_FAN_IN": 2,
    "learning.objective.MAX_TABLED_POOLS": 2,
    "learning.similarity.MAX_CELL_ACCOUNTS": 32,
    "learning.similarity.MEMBERS_PER_TASK": 25,
    "sources.store.FOLDED_PARTS": 2,
}
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the partitioning, batching and pooling thresholds. Results must not depend on them."""
    with pytest.MonkeyPatch.context() as patch:
        for name, value in TINY_LIMITS.items():
            patch.setattr(f"ringtrace.{name}", value)
        spark.conf.set(ARROW_BATCH_SIZE_KEY, 7)
        try:
            yield
        finally:
            spark.conf.unset(ARROW_BATCH_SIZE_KEY)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the nth store commit, once its data is written."""
    original_rename = SharedPath.rename
    commit_counter = itertools.count(1)

    def rename_with_crash(staging_path: SharedPath, commit_path: SharedPath) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_rename(staging_path, commit_path)
        if should_crash:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "rename", rename_with_crash)
        yield


def read_table_text(store: Store, table_name: str) -> str:
    """Return the text of a stored table's part files, concatenated in path order."""
    part_files = sorted(
        file for path in store.paths(table_name) for file in Path(path).glob("part-*")
    )
    return "".join(file.read_text() for file in part_files)


def run_queries_concurrently(
    spark: SparkSession, queries: list[Callable], folder: str
) -> dict[Callable, Future]:
    """Run queries in a thread pool, as small ones are latency-bound. Futures capture any errors."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            q: pool.submit(lambda query: query(spark, folder).toArrow(), q)
            for q in queries
        }


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, (DataFrame, pa.Table)):
        return [tuple(record.values()) for record in records(table)]
    return [tuple(row) for row in table]


def collect_by_account(table: DataFrame | pa.Table, column: str) -> dict:
    collected = records(table)
    assert len({record["acc_num"] for record in collected}) == len(collected)
    return {record["acc_num"]: record[column] for record in collected}


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs are equal as multisets of rows, with a small tolerance for floats."""
    actual, expected = (
        sorted(rows(table), key=_non_float_key) for table in (actual, expected)
    )
    assert [_non_float_key(row) for row in actual] == [
        _non_float_key(row) for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected):
        assert _values_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _non_float_key(value) -> str:
    if isinstance(value, (tuple, list)):
        return f"({','.join(map(_non_float_key, value))})"
    return "~" if isinstance(value, float) else repr(value)


def _values_close(found, wanted) -> bool:
    if isinstance(found, (tuple, list)):
        return all(map(_values_close, found, wanted))
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return found == wanted
