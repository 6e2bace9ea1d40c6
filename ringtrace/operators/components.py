"""Connected components by iterative graph contraction.

Each task finds the components of its own partition and roots each at the node with the lowest
seeded hash. Roots that different tasks assign to the same node are linked to form the next, smaller
graph. Reseeding on every pass removes a constant fraction of the nodes, even on a long chain
(Bögeholz, Brand and Todor, 2020). Edges are hash-partitioned on both endpoints, so hubs don't
cause skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ringtrace.functions.columns import aliased_exprs
from ringtrace.kernels.traversal import local_roots
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_scoped,
)
from ringtrace.runtime.session import get_parallelism

EDGES_PER_TASK = 2_000_000


def with_root(nodes: DataFrame, edges: DataFrame, key: str = "acc_num") -> DataFrame:
    """Add ``root``, which two nodes share if and only if a path of (src, dst) edges connects them."""
    edges, num_edges = materialize_with_count(
        edges.select("src", "dst").where("src != dst")
    )
    num_tasks = max(
        math.ceil(num_edges / EDGES_PER_TASK), get_parallelism(edges.sparkSession)
    )
    parent_maps: list[DataFrame] = []
    while num_tasks > 1:
        sort_key = f"struct(xxhash64({len(parent_maps)}, root), root)"
        partition_roots = materialize(
            _merge_locally(edges, num_tasks, len(parent_maps))
        )
        parents = materialize(
            partition_roots.groupBy("node").agg(
                *aliased_exprs(root=f"min_by(root, {sort_key})")
            )
        )
        parent_maps.append(parents)
        edges, num_edges = materialize_with_count(
            _contract_edges(partition_roots, parents)
        )
        num_tasks = math.ceil(num_edges / EDGES_PER_TASK)

    roots = materialize(_merge_locally(edges, 1, len(parent_maps)))
    for parents in reversed(parent_maps[1:]):
        roots = materialize(_resolve_roots(parents, roots))
    rooted = nodes.selectExpr("*", f"{key} AS root")
    for parent_map in [*parent_maps[:1], roots]:
        rooted = _resolve_roots(rooted, parent_map)
    return rooted


def with_component(
    accounts: DataFrame, edges: DataFrame, output_col: str = "component"
) -> DataFrame:
    """Add each account's component id (its smallest ``acc_num``) and ``<output_col>_size``."""
    rooted = materialize_scoped(
        accounts.sparkSession, lambda: with_root(accounts, edges)
    )
    agg_exprs = aliased_exprs(
        **{output_col: "min(acc_num)", f"{output_col}_size": "count(*)"}
    )
    return rooted.join(
        materialize(rooted.groupBy("root").agg(*agg_exprs)), "root"
    ).drop("root")


def _merge_locally(edges: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    key_type = edges.schema["src"].dataType.simpleString()
    partitioned = (
        edges.repartition(num_tasks, "src", "dst")
        if num_tasks > 1
        else edges.coalesce(1)
    )
    hash_exprs = (
        f"xxhash64({seed}, src) AS src_lot",
        f"xxhash64({seed}, dst) AS dst_lot",
    )
    return partitioned.selectExpr("*", *hash_exprs).mapInArrow(
        local_roots, f"node {key_type}, root {key_type}"
    )


def _contract_edges(partition_roots: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the edges from nodes to their local roots, mapping both endpoints to their parents."""
    return (
        _resolve_roots(partition_roots, parents)
        .join(parents.withColumnRenamed("root", "parent"), "node")
        .where("root != parent")
        .selectExpr("least(root, parent) AS src", "greatest(root, parent) AS dst")
        .distinct()
    )


def _resolve_roots(df: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace ``root`` with its own root in ``parents``, if it has one."""
    root_lookup = parents.selectExpr("node AS root", "root AS onward")
    other_cols = [column for column in df.columns if column != "root"]
    return df.join(root_lookup, "root", "left").selectExpr(
        *other_cols, "coalesce(onward, root) AS root"
    )
