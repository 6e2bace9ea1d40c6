"""Streaming Parquet file sources and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ringtrace.kernels.copies import first_of_each
from ringtrace.plans.incremental import Changes
from ringtrace.runtime.files import SharedPath
from ringtrace.runtime.scratch import materialize, scratch_scope
from ringtrace.sources.requests import REQUEST_SCHEMA
from ringtrace.sources.store import Store
from ringtrace.sources.transactions import TRANSACTION_FIELDS, build_schema_ddl

DELIVERY_SCHEMA = build_schema_ddl(
    {"row_seq": "bigint", "batch_date": "date", **TRANSACTION_FIELDS}
)

# Deduplication state holds every row ID seen and would outgrow the heap, so store it on disk with
# RocksDB unless the session overrides these settings.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a folder of Parquet files or a single Parquet file.

    Without a trigger ``interval``, e.g. "1 minute", a job processes all available data and stops.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = 1000
    interval: str | None = None

    def transactions(self) -> DataFrame:
        return self._read(DELIVERY_SCHEMA)

    def requests(self) -> DataFrame:
        return self._read(REQUEST_SCHEMA)

    def append_to(
        self, df: DataFrame, folder: str, partition_cols: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append to the Parquet table ``<folder>/table`` using Spark's file sink commit log."""
        writer = df.writeStream.format("parquet").option("path", f"{folder}/table")
        return self._start(writer.partitionBy(*partition_cols), folder)

    def merge_into(
        self,
        df: DataFrame,
        folder: str,
        changes_for: Callable[[Store, DataFrame], Changes],
    ) -> StreamingQuery:
        """Commit each micro-batch's changes to the store in ``folder``.

        Writes are idempotent: each commit records its batch ID, so replayed batches are skipped.
        """
        store = Store(self.spark, folder)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            if store.notes.get("stream", query_id) != query_id:
                raise RuntimeError(
                    f"{folder} was filled by a stream with another checkpoint"
                )
            with scratch_scope(self.spark):
                # Even a replayed batch must be fully consumed, or Spark won't commit its state.
                materialized_df = materialize(batch_df, self.spark)
                if batch_id > store.notes.get("last_batch", -1):
                    progress = {"stream": query_id, "last_batch": batch_id}
                    store.commit(changes_for(store, materialized_df), notes=progress)

        return self._start(df.writeStream.foreachBatch(merge_batch), folder)

    def _read(self, schema: str) -> DataFrame:
        path = str(self.path)
        if SharedPath(self.spark, path).is_file():
            # The file source requires a folder or a glob, so convert the filename to a glob.
            folder, separator, name = path.rpartition("/")
            path = f"{folder}{separator}{{{name}}}"
        # By default, Spark ignores files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(schema).option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(path)

    def _start(self, writer: DataStreamWriter, folder: str) -> StreamingQuery:
        for key, value in LARGE_STATE_SETTINGS.items():
            self.spark.conf.set(key, self.spark.conf.get(key, value))
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{folder}/checkpoint")
            .start()
        )


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late duplicates arrive.

    Each partition is deduplicated before the shuffle, so that a hot key does not overload the task
    that holds its state.
    """
    locally_deduped_df = df.mapInArrow(
        partial(first_of_each, keys=list(keys)), df.schema
    )
    return locally_deduped_df.dropDuplicates(list(keys))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate; if one fails, stop the others."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
