"""Graph traversal over account links: hop distances, reach and risk propagation.

Distances and reach are unaffected by duplicate neighbors, so they traverse the bipartite
account-link graph without expanding a key into account pairs.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from ringtrace.functions.columns import aliased_exprs
from ringtrace.kernels.traversal import local_hops
from ringtrace.operators.components import with_root
from ringtrace.operators.encoding import join_endpoint_attributes
from ringtrace.operators.graph import AccountGraph, Pools
from ringtrace.operators.links import Links, star_edges
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_scoped,
)
from ringtrace.runtime.session import get_parallelism

FIRST_LEVELS = 3
SEATS_PER_TASK = 500_000
SKETCH_PRECISION = 11
ITERATIONS_PER_TABLE = 5
LIST_LENGTH = 1024


def link_memberships(links: Links) -> DataFrame:
    """Return (link, acc_num) rows, where a link is an IP, a zip or a burst pair."""
    key_members = links.members.selectExpr(
        "concat(key_type, ':', key_value) AS link", "acc_num"
    )
    burst_members = links.bursts.where("acc_a != acc_b").selectExpr(
        "to_json(array(acc_a, acc_b)) AS link",
        "explode(array(acc_a, acc_b)) AS acc_num",
    )
    return key_members.union(burst_members)


def find_nearest_sources(links: Links, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from (acc_num, source) rows.

    Returns every reached account with its ``hops`` and the smallest ``source`` at that distance.
    The first levels have large frontiers and run as Spark joins. The remaining graph is split into
    connected components, and each one that fits in a task is searched to completion locally, so a
    long chain does not cost a job per hop. Larger components continue with distributed joins.
    """
    return materialize_scoped(
        sources.sparkSession, lambda: _breadth_first_search(links, sources)
    )


def _breadth_first_search(links: Links, sources: DataFrame) -> DataFrame:
    memberships = link_memberships(links)
    depth = 0
    max_levels = FIRST_LEVELS
    frontier, frontier_size = materialize_with_count(
        sources.select("acc_num", "source")
    )
    results = [frontier.selectExpr("*", "0 AS hops")]
    while frontier_size:
        visited = [frontier.limit(0)]
        while frontier_size and len(visited) <= max_levels:
            reached = _spread(memberships, frontier, "source", "min(source)")
            next_frontier = reached.join(
                frontier.union(visited[-1]), "acc_num", "left_anti"
            )
            visited.append(frontier)
            (frontier, frontier_size), depth = (
                materialize_with_count(next_frontier),
                depth + 1,
            )
            results.append(frontier.selectExpr("*", f"{depth} AS hops"))
        if frontier_size:
            memberships = materialize(
                memberships.join(
                    reduce(DataFrame.union, visited), "acc_num", "left_anti"
                )
            )
            local_results, memberships, frontier, frontier_size = (
                _search_small_components(memberships, frontier)
            )
            results.append(
                local_results.selectExpr("acc_num", "source", f"hops + {depth} AS hops")
            )
            max_levels *= 2
    return reduce(DataFrame.union, results)


def _search_small_components(
    memberships: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Run a local breadth-first search on each component that fits in a task.

    Returns the reached accounts and the large components' memberships, frontier and frontier size.
    """
    components = materialize(
        with_root(memberships, star_edges(memberships, ["link"])).join(
            frontier, "acc_num", "left"
        )
    )
    component_sizes, metrics = materialize_with_metrics(
        components.groupBy("root")
        .agg(*aliased_exprs(size="count(*)", starts="count(source)"))
        .where("starts > 0"),
        seats="sum(size)",
        large=f"count_if(size > {SEATS_PER_TASK})",
    )
    components = components.join(component_sizes, "root")
    num_buckets = max(
        (metrics["seats"] or 0) // SEATS_PER_TASK + 1,
        get_parallelism(memberships.sparkSession),
    )
    local_results = (
        components.where(f"size <= {SEATS_PER_TASK}")
        .selectExpr(
            "link",
            "acc_num",
            "source",
            f"pmod(xxhash64(root), {num_buckets}) AS bundle",
        )
        .groupBy("bundle")
        .applyInArrow(local_hops, f"{frontier.schema.toDDL()}, hops int")
    )
    if not metrics["large"]:
        return local_results, memberships, frontier, 0
    large_components = materialize(components.where(f"size > {SEATS_PER_TASK}"))
    next_frontier = (
        large_components.where("source IS NOT NULL")
        .select("acc_num", "source")
        .distinct()
    )
    return (
        local_results,
        large_components.select("link", "acc_num"),
        *materialize_with_count(next_frontier),
    )


def two_hop_reach(links: Links) -> DataFrame:
    """Estimate the number of accounts within two hops of each linked account with HyperLogLog."""
    memberships = link_memberships(links)
    sketch_aggs = aliased_exprs(
        sketch=f"hll_sketch_agg(xxhash64(acc_num), {SKETCH_PRECISION})"
    )
    union_expr = "hll_union_agg(sketch)"
    one_hop = _aggregate_messages(
        memberships, memberships.groupBy("link").agg(*sketch_aggs), "sketch", union_expr
    )
    two_hops = _spread(memberships, materialize(one_hop), "sketch", union_expr)
    return two_hops.selectExpr("acc_num", "hll_sketch_estimate(sketch) AS reach")


def _spread(
    memberships: DataFrame, values: DataFrame, column: str, agg_expr: str
) -> DataFrame:
    """Aggregate ``column`` over each account's neighbors, including the account itself."""
    link_values = (
        memberships.join(values, "acc_num")
        .groupBy("link")
        .agg(*aliased_exprs(**{column: agg_expr}))
    )
    return _aggregate_messages(memberships, link_values, column, agg_expr)


def _aggregate_messages(
    memberships: DataFrame, link_values: DataFrame, column: str, agg_expr: str
) -> DataFrame:
    messages = memberships.join(materialize(link_values), "link")
    return messages.groupBy("acc_num").agg(*aliased_exprs(**{column: agg_expr}))


def propagate_risk(
    graph: AccountGraph, seeds: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add ``risk`` to ``seeds``, which has (acc_num, is_seed) for all accounts.

    The base value is 1 for seeds and 0 otherwise. Each iteration sets an account's risk to
    ``(1 - damping) * base + damping * mean(neighbor risk)``. The loop uses numeric node ids and
    adjacency lists, so it joins one row per account rather than one per edge.
    """
    iterate = partial(_iterate_risk, graph, seeds, iterations, damping)
    return materialize_scoped(seeds.sparkSession, iterate)


def _iterate_risk(
    graph: AccountGraph, seeds: DataFrame, iterations: int, damping: float
) -> DataFrame:
    accounts = materialize(
        graph.with_degree(seeds).selectExpr(
            "*", "monotonically_increasing_id() AS node"
        )
    )
    adjacency = _build_adjacency_lists(graph, accounts)
    pooled_graph = index_pools(graph, accounts)
    nodes = accounts.selectExpr("node AS acc_num", "degree", "double(is_seed) AS base")
    mean_expr = "coalesce(try_divide(greatest(sum(risk), 0D), max(degree)), 0D)"
    update_aggs = aliased_exprs(
        risk=f"least({1 - damping!r}D * max(base) + {damping!r}D * {mean_expr}, 1D)"
    )
    risks = nodes.selectExpr("acc_num", "base AS risk")
    for iteration in range(1, iterations + 1):
        messages = adjacency.join(risks, "acc_num").selectExpr(
            "explode(receivers) AS acc_num", "risk"
        )
        if pooled_graph:
            messages = messages.union(
                pooled_graph.neighbor_sums(risks, ["risk"]).select(*messages.columns)
            )
        risks = (
            messages.unionByName(nodes, allowMissingColumns=True)
            .groupBy("acc_num")
            .agg(*update_aggs)
        )
        if pooled_graph or iteration % ITERATIONS_PER_TABLE == 0:
            risks = materialize(risks)
    account_risks = accounts.join(risks.withColumnRenamed("acc_num", "node"), "node")
    return account_risks.select(*seeds.columns, "risk")


def _build_adjacency_lists(graph: AccountGraph, accounts: DataFrame) -> DataFrame:
    """Group direct edges by source node id, splitting high-degree nodes across several rows."""
    bucket_expr = f"pmod(hash(dst), src_degree DIV {LIST_LENGTH} + 1)"
    return materialize(
        join_endpoint_attributes(graph.direct, accounts)
        .groupBy(*aliased_exprs(acc_num="src_node", part=bucket_expr))
        .agg(*aliased_exprs(receivers="collect_list(dst_node)"))
        .drop("part")
    )


def index_pools(graph: AccountGraph, accounts: DataFrame) -> AccountGraph | None:
    """Return the pooled subgraph keyed by node id, or None if the graph has no pools."""
    if graph.pools is None:
        return None

    def map_to_node_ids(df: DataFrame, endpoint: str) -> DataFrame:
        joined = df.join(
            accounts.selectExpr(f"acc_num AS {endpoint}", "node"), endpoint
        )
        return materialize(joined.drop(endpoint).withColumnRenamed("node", endpoint))

    empty_edges = accounts.selectExpr("node AS src", "node AS dst").limit(0)
    feeds = map_to_node_ids(graph.pools.feeds, "src")
    reads = map_to_node_ids(graph.pools.reads, "dst")
    return AccountGraph(empty_edges, Pools(feeds, reads))
