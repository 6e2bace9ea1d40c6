"""Partition documents into equal-sized shards, clustered by metadata with a k-d tree.

A document's coordinate in a dimension is the byte-weighted rank of its value, which makes string
and numeric dimensions comparable. At each level, every node is split along its widest dimension
at the exact byte-weighted median. Readers that filter on the metadata can then skip most shards.
Only narrow rows are shuffled until the shards are written.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.llm.expressions import null_to_empty
from ringtrace.llm.tables import (
    null_safe_lookup,
    row_key,
    with_documents,
    with_prefix_sums,
)
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_scoped,
)

DIMENSIONS = ("source", "lang", "n_chars")
# Duplicates of a text stay in one shard unless they exceed this fraction of the shard size.
MAX_GROUP_SHARE = 0.1


def assign_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return (doc_id, row_key, size, text_crc32, shard, slot) per (doc_id, text, dimensions) row.

    Nodes are split down to ``target_bytes``, or to the total size divided by ``n_shards`` if given.
    ``size`` is the text's UTF-8 byte length plus 1 for a separator; null text is treated as empty.
    ``slot`` is the 0-based row number within a shard, ordered by ID, nulls first.

    Duplicate texts all use the metadata of the row with the smallest ID, and null metadata sorts
    first. Ties at a median are broken by text hash, so shard sizes stay balanced under skew.
    Every row gets a slot, including duplicates. Documents are never split, so a shard may be empty
    if some documents exceed the target size.
    """

    def compute_assignment() -> DataFrame:
        row_metadata = _compute_row_metadata(docs, dimensions)
        rows, totals = materialize_with_metrics(
            row_metadata, bytes="coalesce(sum(size), 1)"
        )
        shard_count = n_shards or math.ceil(totals["bytes"] / target_bytes)
        points = _with_coordinates(
            rows, len(dimensions), MAX_GROUP_SHARE * totals["bytes"] / shard_count
        )
        points = materialize(
            points.selectExpr("*", "0 AS shard", f"{shard_count} AS leaves")
        )
        for _ in range((shard_count - 1).bit_length()):
            points = _split_nodes(points, len(dimensions))
        assigned = points.select("doc_id", "row_key", "size", "text_crc32", "shard")
        return with_prefix_sums(
            assigned, ["doc_id", "row_key"], ["shard"], slot=F.lit(1)
        )

    return materialize_scoped(docs.sparkSession, compute_assignment)


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write a new Parquet table with one file per shard, sorted by slot.

    Partition directories are named ``shard=N``. Underscores are appended to the partition column
    name if it collides with a column of ``docs``.
    """
    partition_col = "shard"
    while partition_col in map(str.lower, docs.columns):
        partition_col += "_"
    (
        with_documents(assignment.select("row_key", "shard", "slot"), docs)
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
        .select("document.*", F.col("shard").alias(partition_col))
        .write.partitionBy(partition_col)
        .parquet(path)
    )


def _compute_row_metadata(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    text_bytes = null_to_empty("text").cast("binary")
    dimension_cols = (
        F.col(name).alias(f"value{i}") for i, name in enumerate(dimensions)
    )
    return docs.select(
        "doc_id",
        row_key(),
        F.monotonically_increasing_id().alias("row_no"),
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
        F.struct(*dimension_cols).alias("meta"),
    )


def _with_coordinates(
    rows: DataFrame, n_dimensions: int, max_group_bytes: float
) -> DataFrame:
    """Add ``coordinates`` and ``tie``, a tiebreaker shared within each small duplicate group."""
    first_meta = "min(struct(doc_id, meta)).meta"
    groups = rows.groupBy("text_hash").agg(
        *aliased_exprs(bytes="sum(size)", meta=first_meta)
    )
    ranked_groups = groups = materialize(groups.select("text_hash", "bytes", "meta.*"))
    for i in range(n_dimensions):
        weights = groups.groupBy(f"value{i}").agg(*aliased_exprs(bytes="sum(bytes)"))
        ranks = with_prefix_sums(weights, [f"value{i}"], **{f"rank{i}": F.col("bytes")})
        midpoints = ranks.selectExpr(f"value{i}", f"rank{i} + bytes DIV 2 AS rank{i}")
        ranked_groups = null_safe_lookup(ranked_groups, midpoints, [f"value{i}"])
    row_tiebreaker = (
        f"if(bytes > {max_group_bytes}, struct(doc_id, row_key, row_no), NULL)"
    )
    return rows.join(ranked_groups, "text_hash").selectExpr(
        "doc_id",
        "row_key",
        "size",
        "text_crc32",
        f"array({to_sql_list(f'rank{i}' for i in range(n_dimensions))}) AS coordinates",
        f"struct(text_hash, {row_tiebreaker} AS copy) AS tie",
    )


def _split_nodes(points: DataFrame, n_dimensions: int) -> DataFrame:
    """Split each node, identified by its first ``shard`` and its number of ``leaves``.

    If the leaf count is odd, split at the quantile that equalizes leaf sizes instead of the median.
    """
    widths = to_sql_list(
        f"max(coordinates[{i}]) - min(coordinates[{i}])" for i in range(n_dimensions)
    )
    left_bytes = "sum(size) * max((leaves DIV 2) / leaves)"
    nodes = materialize(
        points.groupBy("shard")
        .agg(*aliased_exprs(widths=f"array({widths})", left_bytes=left_bytes))
        .selectExpr(
            "shard",
            "left_bytes",
            "int(array_position(widths, array_max(widths))) AS axis",
        )
    )
    sort_key = F.expr("struct(element_at(coordinates, axis) AS coordinate, tie)")
    keyed = points.join(nodes, "shard").withColumn("key", sort_key)
    with_offsets = with_prefix_sums(keyed, ["key"], ["shard"], before=F.col("size"))
    right_points = with_offsets.where("before + size / 2 > left_bytes")
    medians = materialize(
        right_points.groupBy("shard").agg(*aliased_exprs(median="min(key)"))
    )
    child_cols = {
        "shard": F.expr("if(key >= median, shard + int(leaves DIV 2), shard)"),
        "leaves": F.expr("int(if(key >= median, leaves - leaves DIV 2, leaves DIV 2))"),
    }
    return (
        with_offsets.join(medians, "shard", "left")
        .withColumns(child_cols)
        .select(*points.columns)
    )
