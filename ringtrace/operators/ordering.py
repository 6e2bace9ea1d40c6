"""Ordering and ranking that avoid sorting a whole table or skewed group in a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ringtrace.functions.columns import to_sql_list
from ringtrace.runtime.scratch import materialize_with_count
from ringtrace.settings import SEED

SLICE_ROWS = 200_000
MAX_RANGE_BOUNDS = 32_767


@dataclass(frozen=True)
class RangeBounds:
    """Sampled boundary rows that range-partition large groups into slices of similar size.

    Bound ``i`` (1-based) is the first row of slice ``i``. A group without bounds falls entirely in
    slice 0. The sample only affects task balance, never the result.
    """

    columns: tuple[str, ...]
    rows: Column
    count: int
    in_cut_group: str
    saw_copies: bool

    def assign(self, table: DataFrame) -> DataFrame:
        """Add each row's ``slice``. The binary search only runs for groups that have bounds."""
        if not self.count:
            return table.withColumn("slice", F.lit(0))

        def search_step(index: Column, step: Column) -> Column:
            at_or_past_bound = F.try_element_at(self.rows, index + step) <= F.struct(
                *self.columns
            )
            return F.when(at_or_past_bound, index + step).otherwise(index)

        steps = F.lit([1 << bit for bit in reversed(range(self.count.bit_length()))])
        slice_id = F.aggregate(steps, F.lit(0), search_step)
        return table.withColumn(
            "slice", F.when(F.expr(self.in_cut_group), slice_id).otherwise(0)
        )


def sample_cuts(
    table: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> RangeBounds:
    """Sample about one row in ``SLICE_ROWS`` as range bounds, up to ``MAX_RANGE_BOUNDS``.

    Only groups that are sampled at least twice are split.
    """
    keys = table.select(*within, *order_by)
    group_hash_expr = f"xxhash64({to_sql_list(['0', *within])})"
    samples = (
        keys.sample(1 / SLICE_ROWS, seed=SEED)
        .selectExpr(group_hash_expr, "to_json(struct(*))", f"rand({SEED + 1}) AS lot")
        .orderBy("lot")
        .take(MAX_RANGE_BOUNDS)
    )
    large_groups = {
        group_hash
        for group_hash, count in Counter(row[0] for row in samples).items()
        if count > 1
    }
    bound_counts = Counter(
        row_json for group_hash, row_json, _ in samples if group_hash in large_groups
    )
    return RangeBounds(
        tuple(keys.columns),
        F.sort_array(
            F.from_json(F.lit(f"[{to_sql_list(bound_counts)}]"), ArrayType(keys.schema))
        ),
        len(bound_counts),
        f"{group_hash_expr} IN ({to_sql_list(f'{group_hash}L' for group_hash in large_groups)})",
        saw_copies=bound_counts.total() > len(bound_counts),
    )


def with_row_index(
    table: DataFrame, order_by: Sequence[str], name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based row index per ``within`` group, in ascending ``order_by`` order.

    The ordering must have no ties. Slices are numbered independently. Only a slice's first group
    can have rows in earlier slices, so one offset per slice keeps the index contiguous.
    """
    columns = table.columns
    table, row_count = materialize_with_count(table.withColumn("slice", F.lit(0)))
    offset = F.lit(0)
    if (
        row_count > SLICE_ROWS
        and (bounds := sample_cuts(table, order_by, within)).count
    ):
        table = bounds.assign(table)
        offset = _slice_offset(table, bounds, within)
    row_number = F.row_number().over(
        Window.partitionBy(*within, "slice").orderBy(*order_by)
    )
    return table.select(*columns, (row_number.cast("long") - 1 + offset).alias(name))


def _slice_offset(
    sliced: DataFrame, bounds: RangeBounds, within: Sequence[str]
) -> Column:
    def matches_bound_group(bound_index: Column) -> Column:
        bound = F.get(bounds.rows, bound_index)
        same_group = bound.isNotNull()
        for column in within:
            same_group &= bound[column].eqNullSafe(F.col(column))
        return same_group

    in_lower_group = matches_bound_group(F.col("slice") - 1)
    in_upper_group = matches_bound_group(F.col("slice"))
    tail_counts = (
        sliced.where(in_upper_group)
        .groupBy("slice", in_lower_group.alias("continues"))
        .count()
    )
    offsets = [0] * (bounds.count + 1)
    for slice_id, continues_group, row_count in sorted(tail_counts.collect()):
        offsets[slice_id + 1] = row_count + (
            offsets[slice_id] if continues_group else 0
        )
    offsets_array = F.from_json(F.lit(str(offsets)), "array<bigint>")
    return F.when(in_lower_group, F.get(offsets_array, F.col("slice"))).otherwise(0)


def top_per_group(
    table: DataFrame,
    within: Sequence[str],
    order_by: str,
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL ``order_by``, with a 1-based rank.

    Spark also applies this limit before the shuffle, so a skewed group shuffles few rows per task.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {to_sql_list(within)} ORDER BY {order_by})"
    )
    return table.selectExpr("*", f"{rank_expr} AS {name}").where(f"{name} <= {limit}")


def top_overall(
    table: DataFrame, order_by: Sequence[str], limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows by ascending SQL expressions, with a 1-based rank."""
    keyed = table.selectExpr(
        f"struct({to_sql_list(order_by)}) AS sort_key", "struct(*) AS content"
    )
    top_rows = keyed.orderBy("sort_key").limit(limit)
    return top_rows.selectExpr(
        "posexplode(sort_array(collect_list(struct(sort_key, content))))"
    ).selectExpr(f"pos + 1 AS {name}", "col.content.*")
