"""Join helpers for cases where a plain equi-join performs poorly."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.runtime.scratch import materialize_with_metrics

TILE_ROWS = 512
MATCHES_PER_TASK = 2_000_000
MAX_TASKS = 100_000


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to avoid skew.

    Each side of a key is hashed into buckets of about ``TILE_ROWS`` rows, and each pair of buckets
    (a tile) gets its own join key. The task count is based on the output size, which adaptive query
    execution cannot see. Both inputs are read twice, so they should be materialized.
    """
    keys = list(keys)
    key_sizes = (
        left.selectExpr(*keys, "true AS is_left")
        .unionByName(right.selectExpr(*keys, "false AS is_left"))
        .groupBy(*keys)
        .agg(
            *aliased_exprs(
                left_rows="count_if(is_left)", right_rows="count_if(NOT is_left)"
            )
        )
        .where("left_rows > 0 AND right_rows > 0")
        .selectExpr("*", "monotonically_increasing_id() AS key_serial")
    )
    key_sizes, metrics = materialize_with_metrics(
        key_sizes, matches="sum(double(left_rows) * right_rows)"
    )
    num_tasks = min(math.ceil((metrics["matches"] or 1) / MATCHES_PER_TASK), MAX_TASKS)
    salted_keys = ["key_serial", "left_strip", "right_strip"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        row_hash = f"xxhash64({to_sql_list(df.columns)})"
        return df.join(key_sizes, keys).selectExpr(
            *df.columns,
            "key_serial",
            f"pmod({row_hash}, {side}_rows DIV {TILE_ROWS} + 1) AS {side}_strip",
            f"explode(sequence(0L, {other_side}_rows DIV {TILE_ROWS})) AS {other_side}_strip",
        )

    salted_left = add_salt(left, "left", "right").repartition(num_tasks, *salted_keys)
    salted_right = (
        add_salt(right, "right", "left")
        .drop(*keys)
        .repartition(num_tasks, *salted_keys)
    )
    return salted_left.join(salted_right.hint("merge"), salted_keys).drop(*salted_keys)


def with_totals(df: DataFrame, totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the columns of ``totals``, which has one row per ``by`` group, to every row."""
    if by:
        return df.join(totals, list(by))
    if totals.isLocal():
        totals_struct = F.from_json(
            F.lit(json.dumps(totals.first().asDict())), totals.schema
        )
    else:
        totals_struct = totals.selectExpr("struct(*)").scalar()
    return df.withColumn("_totals", totals_struct).select(*df.columns, "_totals.*")
