"""DataFrame helpers shared by multiple operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringtrace.runtime.scratch import materialize


def digest(text: Column) -> Column:
    """Return the SHA-256 hash of a string, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def row_key() -> Column:
    """Return a hash of all columns of a document. Rows with the same key are interchangeable.

    Operators work on narrow rows identified by this key, so IDs may be duplicated or null.
    """
    return digest(
        F.to_json(F.struct("*").withField("text", F.sha2("text", 256)))
    ).alias("row_key")


def with_documents(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join on ``row_key`` to add ``document``, a struct of all columns of ``docs``."""
    keyed_docs = docs.select(row_key(), F.struct("*").alias("document"))
    return df.join(keyed_docs.dropDuplicates(["row_key"]), "row_key")


def null_safe_lookup(
    table: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per key, using null-safe equality."""
    aliases = {key: f"looked_up_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return table.join(lookup.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def with_prefix_sums(
    table: DataFrame,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``amounts``, computed per ``within`` group.

    Rows are range-partitioned, so large groups, even of identical rows, are spread across tasks.
    Each partition is summed locally and then offset by the totals of the preceding partitions.
    The order of rows that tie on ``order_by`` is unspecified.
    """

    def sum_preceding(amount: Column, window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount).over(frame), F.lit(0))

    partitioned = materialize(
        table.withColumn("origin_no", F.spark_partition_id())
        .repartitionByRange(*within, *order_by, "origin_no")
        .select(*table.columns, F.spark_partition_id().alias("range_no"))
    )
    range_keys = [*within, "range_no"]
    totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(x).alias(name) for name, x in amounts.items())
    )
    offset_window = Window.partitionBy(*within).orderBy("range_no")
    offsets = totals.select(
        *range_keys,
        *(sum_preceding(F.col(name), offset_window).alias(name) for name in amounts),
    )
    local_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    sums = {
        name: F.col(name) + sum_preceding(amount, local_window)
        for name, amount in amounts.items()
    }
    return (
        null_safe_lookup(partitioned, offsets, range_keys)
        .withColumns(sums)
        .drop("range_no")
    )
