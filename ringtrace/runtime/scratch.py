"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, cuts the lineage, and tells the optimizer its
true size, so a join broadcasts it only when it really is small.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from ringtrace.functions.columns import aliased_exprs
from ringtrace.runtime.files import SharedPath

_run_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ringtrace-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_folders:
            run_dir = (
                SharedPath(spark, get_checkpoint_dir(spark))
                / f"ringtrace-{uuid.uuid4().hex}"
            )
            run_dir.make_temporary_folder()
            _run_folders[app_id] = str(run_dir)
    return f"{_scope.get() or _run_folders[app_id]}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Required for long-running services."""
    scope_dir = SharedPath(spark, scratch_path(spark, "scope"))
    scope_dir.make_temporary_folder()
    token = _scope.set(str(scope_dir))
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(table: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``table`` to scratch storage and read it back using ``spark`` or its own session."""
    spark = spark or table.sparkSession
    return _write_and_read(spark, table, scratch_path(spark, "table"))


def materialize_scoped(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_read(spark, compute(), path)


def materialize_with_metrics(
    table: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``table`` and compute table-level aggregates in the same pass."""
    observation = Observation()
    materialized = materialize(table.observe(observation, *aliased_exprs(**aggregates)))
    return materialized, observation.get


def materialize_with_count(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``table`` and return it with its row count."""
    materialized, metrics = materialize_with_metrics(table, rows="count(*)")
    return materialized, metrics["rows"]


def _write_and_read(spark: SparkSession, table: DataFrame, path: str) -> DataFrame:
    table.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(table.schema).parquet(path)
