"""A file-based table store with atomic, exactly-once commits across tables.

Spark writes each change to new subfolders, called parts. A versioned commit record, written last,
lists the parts of every table and the deliveries applied so far. A failed job therefore leaves the
previous version intact, and readers never see a partial write. Replaced parts are removed from the
commit record but are not deleted; ``unused_folders`` lists them for a retention job.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringtrace.functions.columns import to_sql_list
from ringtrace.operators.ordering import top_per_group
from ringtrace.runtime.files import SharedPath
from ringtrace.runtime.session import run_in_parallel

# Compaction threshold: a bucketed table's parts are merged once this many are in the same tier.
FOLDED_PARTS = 8


@dataclass(frozen=True)
class Change:
    """Rows to write to one table, with their file format and layout.

    Files are partitioned by the ``partition_by`` columns, or by a hash bucket of ``lookup_by``.
    The bucket count is the number of shuffle partitions when the table is first written.
    """

    rows: DataFrame
    file_format: str = field(default="parquet", kw_only=True)
    options: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    partition_by: Sequence[str] = field(default=(), kw_only=True)
    lookup_by: Sequence[str] = field(default=(), kw_only=True)


class Replace(Change):
    """Overwrite the table with these rows."""


class Append(Change):
    """Append these rows to the table."""


@dataclass(frozen=True)
class Upsert(Change):
    """Insert or update rows by ``keys``; rows matching ``delete_if`` are tombstones.

    Only the changed rows are written, as a delta that is merged on read. ``lookup_by`` must be a
    subset of ``keys`` and defaults to all of them.
    """

    keys: Sequence[str]
    delete_if: str = "false"


class Store:
    """The latest committed version of the tables in a folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self._commits = self.folder / "commits"
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        self._record: dict[str, Any] = (
            json.loads((self._commits / commit_files[-1]).read_bytes())
            if commit_files
            else {"version": 0, "applied": [], "notes": {}, "tables": {}}
        )

    @property
    def version(self) -> int:
        return self._record["version"]

    @property
    def applied(self) -> list[str]:
        """The names of the deliveries committed so far, in order."""
        return self._record["applied"]

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._record["notes"]

    @property
    def tables(self) -> list[str]:
        return list(self._record["tables"])

    def paths(self, name: str) -> list[str]:
        """Return the folders that contain a table's data files."""
        if name not in self.tables:
            raise FileNotFoundError(f"{self.folder} holds no table '{name}'")
        return [
            f"{self.folder}/{part}" for part in self._record["tables"][name]["parts"]
        ]

    def read(self, name: str, keys_df: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally filtered by a semi join with ``keys_df``.

        ``keys_df`` must include the table's ``lookup_by`` columns, which are used for bucket
        pruning. For an upserted table, its columns must be a subset of the upsert keys.
        """
        df = self._scan(name, self.paths(name), keys_df)
        if "_deleted" in df.columns:
            df = df.where("NOT _deleted")
        return df.drop("_version", "_deleted", "_bucket")

    def lookup(self, name: str, keys_df: DataFrame, like: DataFrame) -> DataFrame:
        """Read matching rows; a missing table yields an empty DataFrame with ``like``'s schema."""
        return self.read(name, keys_df) if name in self.tables else like.limit(0)

    def commit(
        self,
        changes: Mapping[str, Change],
        applied: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
        start_over: bool = False,
    ) -> None:
        """Commit all changes atomically. ``start_over`` discards all previously committed state."""
        existing_tables = {} if start_over else self._record["tables"]
        write_tasks = [
            partial(self._write, name, change, existing_tables.get(name, {}))
            for name, change in changes.items()
        ]
        table_metadata = dict(zip(changes, run_in_parallel(self.spark, *write_tasks)))
        self._publish(table_metadata, applied, notes or {}, start_over)

    def replace_each(self, column: str, values: Iterable[str], change: Replace) -> None:
        """Overwrite the table named by each value with its ``column`` partition, in one write."""
        part = self._new_part(column)
        change.rows.write.save(
            f"{self.folder}/{part}",
            change.file_format,
            partitionBy=column,
            **change.options,
        )
        partition_dirs = set((self.folder / part).names())
        schema = change.rows.drop(column).schema
        table_metadata = {}
        for value in values:
            parts = [
                f"{part}/{name}" for name in partition_dirs & {f"{column}={value}"}
            ]
            table_metadata[value] = _build_table_metadata(change, schema, parts)
        self._publish(table_metadata, (), {}, start_over=False)

    def unused_folders(self) -> list[str]:
        """List subfolders the latest version doesn't reference: replaced parts or failed writes."""
        parts = [
            part
            for metadata in self._record["tables"].values()
            for part in metadata["parts"]
        ]
        referenced_dirs = {part.split("/")[1] for part in parts}
        data_dir = self.folder / "data"
        return [
            f"{data_dir}/{name}"
            for name in data_dir.names()
            if name not in referenced_dirs
        ]

    def _scan(
        self, name: str, paths: list[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the given parts of a table, keeping the latest row per key for upserted tables."""
        metadata = self._record["tables"][name]
        schema = StructType.fromJson(metadata["schema"])
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.options(
            basePath=f"{self.folder}/data", **metadata["options"]
        )
        df = reader.load(paths, metadata["format"], schema)
        if keys_df is not None:
            if bucket_expr := metadata.get("bucket"):
                (bucket_ids,) = keys_df.selectExpr(
                    f"collect_set({bucket_expr})"
                ).first()
                df = df.where(F.col("_bucket").isin(bucket_ids))
            df = df.join(keys_df, keys_df.columns, "left_semi")
        if metadata["keys"] and len(paths) > 1:
            df = top_per_group(df, metadata["keys"], "_version DESC", 1, "_place")
        return df.select(*schema.names)

    def _new_part(self, name: str) -> str:
        """Generate a partition-style path, so Spark reads many parts as one partitioned table."""
        return f"data/part={name}-{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _write(
        self, name: str, change: Change, metadata: Mapping[str, Any]
    ) -> dict[str, Any]:
        metadata = {} if isinstance(change, Replace) else metadata
        df = change.rows
        parts = metadata.get("parts", [])
        write_count = metadata.get("writes", 0) + 1
        keys = _get_upsert_keys(change)
        partition_cols = list(change.partition_by)
        if keys:
            upsert_exprs = (
                f"{change.delete_if} AS _deleted",
                f"{self.version + 1}L AS _version",
            )
            df = df.selectExpr("*", *upsert_exprs)
        bucket_expr = (
            metadata.get("bucket")
            if metadata
            else self._bucket(change.lookup_by or keys)
        )
        if bucket_expr:
            df = df.withColumn("_bucket", F.expr(bucket_expr))
            partition_cols = ["_bucket"]
            if num_to_compact := _count_parts_to_compact(write_count):
                existing_df = self._scan(name, self.paths(name)[-num_to_compact:])
                existing_df = (
                    existing_df.join(df, keys, "left_anti") if keys else existing_df
                )
                df = df.unionByName(existing_df)
                parts = parts[:-num_to_compact]
            if keys and not parts:
                df = df.where("NOT _deleted")
        if partition_cols:
            df = df.hint("rebalance", *partition_cols)
        part = self._new_part(name)
        writer = df.write.partitionBy(*partition_cols).options(**change.options)
        writer.save(f"{self.folder}/{part}", change.file_format)
        return _build_table_metadata(change, df.schema, [*parts, part]) | {
            "bucket": bucket_expr,
            "writes": write_count,
        }

    def _bucket(self, columns: Sequence[str]) -> str | None:
        num_buckets = self.spark.conf.get("spark.sql.shuffle.partitions")
        return (
            f"int(pmod(xxhash64({to_sql_list(columns)}), {num_buckets}))"
            if columns
            else None
        )

    def _publish(
        self,
        tables: Mapping[str, Any],
        applied: Iterable[str],
        notes: Mapping[str, Any],
        start_over: bool,
    ) -> None:
        previous = (
            {"applied": [], "notes": {}, "tables": {}} if start_over else self._record
        )
        record = {
            "version": self.version + 1,
            "applied": [*previous["applied"], *applied],
            "notes": {**previous["notes"], **notes},
            "tables": {**previous["tables"], **tables},
        }
        temp_path = self._commits / f"{uuid.uuid4().hex}.draft"
        temp_path.create(json.dumps(record).encode())
        temp_path.rename(self._commits / f"{record['version']:08d}.json")
        self._record = record


def _count_parts_to_compact(write_count: int) -> int:
    """Return how many recent parts to compact. Tiered compaction rewrites a row once per tier."""
    return (
        0
        if write_count % FOLDED_PARTS
        else FOLDED_PARTS - 1 + _count_parts_to_compact(write_count // FOLDED_PARTS)
    )


def _get_upsert_keys(change: Change) -> list[str]:
    return list(change.keys) if isinstance(change, Upsert) else []


def _build_table_metadata(
    change: Change, schema: StructType, parts: Sequence[str]
) -> dict[str, Any]:
    return {
        "format": change.file_format,
        "options": dict(change.options),
        "schema": schema.jsonValue(),
        "keys": _get_upsert_keys(change),
        "parts": list(parts),
    }
