"""Community detection by modularity optimization with local moves (Blondel et al., 2008).

Sweeps operate on integer node ids. Edges and key memberships are cached and partitioned by their
source's ``page``, a contiguous range of ids, so only the labels are shuffled to join with them.
Accounts on the same key get adjacent ids, so most of their messages are aggregated map-side.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame

from ringtrace.functions.columns import aliased_exprs
from ringtrace.operators.components import with_component
from ringtrace.operators.encoding import join_endpoint_attributes
from ringtrace.operators.graph import AccountGraph
from ringtrace.operators.links import Links, to_directed_edges
from ringtrace.operators.ordering import top_per_group, with_row_index
from ringtrace.operators.traversal import index_pools
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_scoped,
)
from ringtrace.settings import SEED

# Each key's most common communities are candidates; an account scores those with the most support.
CANDIDATES_PER_KEY = 3
MAX_CANDIDATES = 6
MIN_MODULARITY_GAIN = Fraction(1, 1000)
PAGE_ACCOUNTS = 256


@dataclass(frozen=True)
class _RoutingTables:
    """The graph by node id. In the first three tables, ``page`` and ``line`` locate the source."""

    edges: DataFrame
    bursts: DataFrame
    to_keys: DataFrame
    from_keys: DataFrame
    pooled: AccountGraph | None


def find_communities(
    accounts: DataFrame, links: Links, graph: AccountGraph
) -> DataFrame:
    """Return (acc_num, neighbors, community, community_size) rows; each community is connected.

    Accounts are initially grouped by their largest key, whose members form a clique. In each sweep,
    half of the accounts may move to the candidate with the highest modularity gain; alternating
    halves keeps two accounts from swapping communities forever. Iteration stops when a round over
    both halves no longer improves modularity. The same rule applies to keys of every size.
    """
    graph = graph.without_loops()

    def compute_labels() -> DataFrame:
        key_sizes = links.key_sizes().selectExpr(
            "*", "monotonically_increasing_id() AS key_no"
        )
        memberships = links.members.join(materialize(key_sizes), links.key)
        nodes = _init_labels_by_largest_key(accounts, memberships)
        with _cached_routing_tables(nodes, memberships, links, graph) as routes:
            return _run_sweeps(nodes, routes).selectExpr(
                "name AS acc_num", "neighbors", "label"
            )

    state = materialize_scoped(accounts.sparkSession, compute_labels)
    internal_edges = links.among(state, same=["label"]).spanning_edges()
    return with_component(state.drop("label"), internal_edges, "community")


def _init_labels_by_largest_key(accounts: DataFrame, seats: DataFrame) -> DataFrame:
    """Return each account's ``node`` id, initial ``label`` and unshared key count (``lone_keys``)."""
    key_hash = "xxhash64(key_type, key_value)"
    largest_key = seats.groupBy("acc_num").agg(
        *aliased_exprs(
            lot=f"max_by({key_hash}, struct(accounts, {key_hash}))",
            lone_keys="count_if(accounts = 1)",
        )
    )
    hashed = accounts.join(largest_key, "acc_num", "left").selectExpr(
        "acc_num",
        "coalesce(lot, xxhash64(acc_num)) AS lot",
        "coalesce(lone_keys, 0) AS lone_keys",
    )
    nodes = materialize(with_row_index(hashed, ["lot", "acc_num"], "node"))
    labels = nodes.groupBy("lot").agg(*aliased_exprs(label="min(node)"))
    return materialize(nodes.join(labels, "lot").drop("lot"))


@contextmanager
def _cached_routing_tables(
    nodes: DataFrame, seats: DataFrame, links: Links, graph: AccountGraph
) -> Iterator[_RoutingTables]:
    node_ids = nodes.select("acc_num", "node")

    def partition_by_page(
        table: DataFrame, source_col: str, *columns: str
    ) -> DataFrame:
        page_exprs = (
            f"{source_col} DIV {PAGE_ACCOUNTS} AS page",
            f"int({source_col} % {PAGE_ACCOUNTS}) AS line",
        )
        return table.selectExpr(*page_exprs, *columns).repartition("page")

    shared_keys = seats.where("accounts > 1").join(node_ids, "acc_num")
    shared_keys = materialize(
        shared_keys.selectExpr("key_no", "acc_num AS name", "node AS acc_num")
    )
    burst_edges = join_endpoint_attributes(to_directed_edges(links.bursts), node_ids)
    tables = (
        partition_by_page(
            join_endpoint_attributes(graph.direct, node_ids),
            "src_node",
            "dst_node AS acc_num",
        ),
        partition_by_page(
            burst_edges, "src_node", "dst_node AS acc_num", "dst AS name"
        ),
        partition_by_page(shared_keys, "acc_num", "key_no"),
    )
    try:
        yield _RoutingTables(
            *(t.persist() for t in tables), shared_keys, index_pools(graph, node_ids)
        )
    finally:
        for table in tables:
            table.unpersist()


def _run_sweeps(nodes: DataFrame, routes: _RoutingTables) -> DataFrame:
    """Return the converged state, where ``acc_num`` is the node id and ``name`` the account key."""
    state = nodes.selectExpr("acc_num AS name", "node AS acc_num", "lone_keys", "label")
    endpoints = routes.edges.selectExpr("acc_num", "1L AS neighbors")
    if routes.pooled:
        endpoints = endpoints.union(
            routes.pooled.neighbor_sums(state).select(*endpoints.columns)
        )
    degrees = endpoints.groupBy("acc_num").agg(
        *aliased_exprs(neighbors="sum(neighbors)")
    )
    state, metrics = materialize_with_metrics(
        state.join(degrees, "acc_num", "left").fillna({"neighbors": 0}),
        volume="sum(neighbors)",
    )
    best_state, best_modularity = state, Fraction(-1)
    for sweep in count() if metrics["volume"] else ():
        next_state, modularity = _run_sweep(state, routes, metrics["volume"], sweep)
        if sweep % 2 == 0:
            if modularity < best_modularity + MIN_MODULARITY_GAIN:
                return state if modularity > best_modularity else best_state
            best_state, best_modularity = state, modularity
        state = next_state
    return state


def _run_sweep(
    state: DataFrame, routes: _RoutingTables, total_volume: int, sweep: int
) -> tuple[DataFrame, Fraction]:
    """Run one sweep and return the new state and the exact modularity of the input state."""
    active_condition = f"pmod(xxhash64({SEED}, {sweep // 2}, name), 2) = {sweep % 2}"
    current_labels = state.select("acc_num", "label")
    pages = current_labels.groupBy(
        *aliased_exprs(page=f"acc_num DIV {PAGE_ACCOUNTS}")
    ).agg(
        *aliased_exprs(labels="sort_array(collect_list(struct(acc_num, label))).label")
    )
    candidates = _candidate_labels(state, pages, routes, active_condition).union(
        current_labels
    )
    neighbor_labels = _with_source_label(routes.edges, pages).selectExpr(
        "acc_num", "label", "1L AS ties"
    )
    if routes.pooled:
        candidates = materialize(candidates.distinct())
        pooled = routes.pooled.neighbor_sums(
            current_labels, per=["label"], wanted=candidates
        )
        neighbor_labels = neighbor_labels.union(
            pooled.select("acc_num", "label", "neighbors")
        )
    candidate_weights = (
        neighbor_labels.selectExpr("*", "false AS is_choice")
        .union(candidates.selectExpr("*", "0L", "true"))
        .groupBy("acc_num", "label")
        .agg(*aliased_exprs(ties="sum(ties)", is_choice="any(is_choice)"))
        .where("is_choice")
    )
    volumes = state.groupBy("label").agg(*aliased_exprs(volume="sum(neighbors)"))
    volume_without_self = "volume - IF(label = present, neighbors, 0)"
    gain = f"ties - double(neighbors) * ({volume_without_self}) / {total_volume}"
    next_state, metrics = materialize_with_metrics(
        candidate_weights.join(volumes, "label")
        .join(state.withColumnRenamed("label", "present"), "acc_num")
        .groupBy("acc_num", "name", "lone_keys", "neighbors")
        .agg(
            *aliased_exprs(
                label=f"max_by(label, struct({gain}, label = present, label))",
                inner_ties="max(IF(label = present, ties, 0))",
                inner_volume="max(IF(label = present, volume, 0))",
            )
        ),
        actual="sum(inner_ties)",
        by_chance="sum(CAST(neighbors AS DECIMAL(18, 0)) * inner_volume)",
    )
    modularity = Fraction(
        metrics["actual"] * total_volume - int(metrics["by_chance"]), total_volume**2
    )
    return next_state.select(*state.columns), modularity


def _candidate_labels(
    state: DataFrame, pages: DataFrame, routes: _RoutingTables, active_condition: str
) -> DataFrame:
    """Return (acc_num, label) rows for the top labels on each account's keys and burst partners."""
    key_label_counts = (
        _with_source_label(routes.to_keys, pages).groupBy("key_no", "label").count()
    )
    key_candidates = top_per_group(
        key_label_counts, ["key_no"], "count DESC, label", CANDIDATES_PER_KEY
    )
    burst_labels = _with_source_label(routes.bursts.where(active_condition), pages)
    support = (
        routes.from_keys.where(active_condition)
        .join(key_candidates, "key_no")
        .select("acc_num", "label", "count")
        .union(burst_labels.selectExpr("acc_num", "label", "1L"))
        .union(
            state.where(f"lone_keys > 0 AND {active_condition}").select(
                "acc_num", "label", "lone_keys"
            )
        )
        .groupBy("acc_num", "label")
        .agg(*aliased_exprs(support="sum(count)"))
    )
    top_candidates = top_per_group(
        support, ["acc_num"], "support DESC, label", MAX_CANDIDATES
    )
    return top_candidates.select("acc_num", "label")


def _with_source_label(routes: DataFrame, pages: DataFrame) -> DataFrame:
    return routes.join(pages.hint("shuffle_hash"), "page").selectExpr(
        "*", "labels[line] AS label"
    )
