"""The account graph, stored so that the cost of a hot IP or zip is linear in its member count.

All accounts on a key are neighbors of each other. A small key is expanded into direct edges. A hot
key is not: its members form a *pool*, whose aggregate is computed once and read by all of them.

A neighbor must be counted once even if several keys are shared. By inclusion-exclusion, an account
with hot keys A and B therefore reads three pools: the members of A, the members of B and, with a
negative sign, their intersection. It contributes to exactly the same pools, so its number of pool
rows depends only on how many hot keys it has, not on their size. An account's neighbors are its
direct neighbors plus the signed sum of its pools, minus its own contribution to them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.joins import tiled_join
from ringtrace.operators.links import (
    PAIR,
    Links,
    to_directed_edges,
    to_undirected_pairs,
)
from ringtrace.operators.ordering import top_per_group, with_row_index
from ringtrace.runtime.scratch import materialize, materialize_with_count
from ringtrace.runtime.session import run_in_parallel

# These thresholds affect how an edge is stored, never whether it exists.
MAX_LISTED_KEY_ACCOUNTS = 128
MAX_POOLED_KEYS_PER_ACCOUNT = 12
# In a training step, one pool row costs about as much as this many direct edges.
POOL_ROW_COST = 64

# Deduplicates pooled edges: true in exactly one of the pools that link two distinct accounts.
PAIR_DEDUP_CONDITION = "src != dst AND NOT arrays_overlap(larger_keys, readers_keys)"


@dataclass(frozen=True)
class Pools:
    """The members of each pool, and the readers that have those members as neighbors.

    ``feeds`` has (pool, src, sign). ``reads`` has (pool, dst, own), where ``own`` is the sign of the
    reader's own contribution, or 0. For non-intersection pools, both tables also have the account's
    ``larger_keys``; two accounts that share one of those are already linked by that key's pool.
    """

    feeds: DataFrame
    reads: DataFrame

    def where(self, condition: str) -> Pools:
        return Pools(self.feeds.where(condition), self.reads.where(condition))

    def without_intersections(self) -> Pools:
        """Drop intersection pools. The rest cover the same neighbors, possibly with duplicates."""
        return self.where("larger_keys IS NOT NULL")


@dataclass(frozen=True)
class AccountGraph:
    """A graph of direct (src, dst) edges, including all self-loops, plus pools for any hot keys."""

    direct: DataFrame
    pools: Pools | None = None
    by: tuple[str, ...] = ()

    def edges(self) -> DataFrame:
        """Return each directed edge once. Meant for exports; other methods don't expand pools."""
        columns = [*self.by, "src", "dst"]
        if self.pools is None:
            return self.direct.select(*columns)
        base_pools = self.pools.without_intersections()
        readers = base_pools.reads.withColumnRenamed("larger_keys", "readers_keys")
        pooled = tiled_join(base_pools.feeds, readers, [*self.by, "pool"]).where(
            PAIR_DEDUP_CONDITION
        )
        return self.direct.select(*columns).union(pooled.select(*columns))

    def without_loops(self) -> AccountGraph:
        return AccountGraph(self.direct.where("src != dst"), self.pools, self.by)

    def into(self, accounts: DataFrame) -> AccountGraph:
        """Restrict the graph to edges whose destination is in ``accounts``."""
        receivers = accounts.selectExpr(*self.by, "acc_num AS dst")

        def filter_to_receivers(routes: DataFrame) -> DataFrame:
            return routes.join(receivers, [*self.by, "dst"], "left_semi")

        pools = self.pools and Pools(
            self.pools.feeds, filter_to_receivers(self.pools.reads)
        )
        return AccountGraph(filter_to_receivers(self.direct), pools, self.by)

    def batches(self, condition: str) -> AccountGraph:
        """Restrict the graph to batches that match a SQL condition on the ``by`` columns."""
        pools = self.pools and self.pools.where(condition)
        return AccountGraph(self.direct.where(condition), pools, self.by)

    def neighbor_sums(
        self,
        values: DataFrame,
        columns: Sequence[str] = (),
        per: Sequence[str] = (),
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """For each account, sum ``columns`` over its neighbors' rows in ``values``.

        ``neighbors`` counts those rows, and ``listed_neighbors`` those reached by a direct edge.
        Sums are also grouped by the ``per`` columns of ``values``. ``wanted`` limits the computation
        to the given (acc_num, *per) rows. Accounts with no matching neighbors are omitted.
        """
        by = list(self.by)
        sum_cols = ["neighbors", *columns]
        messages = values.selectExpr(
            *by, "acc_num AS src", *per, "1L AS neighbors", *columns
        )
        if self.pools:
            messages = materialize(messages)
        group_cols = [*by, "dst", *per]
        terms = self._deliver(self.direct, messages, "src", per, wanted).selectExpr(
            *group_cols, *sum_cols, "1L AS listed_neighbors"
        )
        if self.pools:
            pool_totals = (
                self.pools.feeds.join(messages, [*by, "src"])
                .groupBy(*by, "pool", *per)
                .agg(
                    *aliased_exprs(
                        **{column: f"sum(sign * {column})" for column in sum_cols}
                    )
                )
            )
            pooled = self._deliver(
                self.pools.reads, materialize(pool_totals), "pool", per, wanted
            )
            self_routes = self.pools.reads.groupBy(*by, "dst").agg(
                *aliased_exprs(own="sum(own)", src="dst")
            )
            self_messages = self._deliver(self_routes, messages, "src", per, wanted)
            terms = terms.union(pooled.selectExpr(*group_cols, *sum_cols, "0L")).union(
                self_messages.selectExpr(
                    *group_cols, *[f"-own * {column}" for column in sum_cols], "0L"
                )
            )
        return (
            terms.groupBy(*group_cols)
            .agg(
                *aliased_exprs(
                    **{name: f"sum({name})" for name in [*sum_cols, "listed_neighbors"]}
                )
            )
            .where("neighbors > 0")
            .withColumnRenamed("dst", "acc_num")
        )

    def with_degree(self, accounts: DataFrame, output_col: str = "degree") -> DataFrame:
        """Add each account's degree in the subgraph induced by ``accounts``."""
        degrees = self.neighbor_sums(accounts).selectExpr(
            *self.by, "acc_num", f"neighbors AS {output_col}"
        )
        return accounts.join(degrees, [*self.by, "acc_num"], "left").fillna(
            {output_col: 0}
        )

    def top_neighbors(
        self,
        values: DataFrame,
        column: str,
        limit: int,
        per: Sequence[str] = (),
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Return (src, dst) edges from each account's top ``limit`` neighbors by ``column``.

        ``per`` and ``wanted`` work as in ``neighbor_sums``; ``place`` is the 1-based rank.
        """
        by = list(self.by)
        order_by = f"{column} DESC, src"
        messages = values.selectExpr(*by, "acc_num AS src", *per, column)
        candidates = self._deliver(self.direct, messages, "src", per, wanted)
        if self.pools:
            base_pools = self.pools.without_intersections()
            # Keep one extra row, since the reader itself may be among its pool's top rows.
            pool_values = base_pools.feeds.join(messages, [*by, "src"]).select(
                "pool", *messages.columns
            )
            top_per_pool = materialize(
                top_per_group(pool_values, ["pool", *per], order_by, limit + 1)
            )
            pooled = self._deliver(base_pools.reads, top_per_pool, "pool", per, wanted)
            pool_candidates = pooled.where("own = 0 OR src != dst").select(
                *candidates.columns
            )
            candidates = candidates.union(pool_candidates.distinct())
        return top_per_group(candidates, [*by, "dst", *per], order_by, limit)

    def senders(self, wanted: DataFrame, per: Sequence[str]) -> DataFrame:
        """Return the (acc_num, *per) rows required in ``values``: ``wanted`` and its neighbors."""
        by = list(self.by)
        receivers = wanted.selectExpr(*by, "acc_num AS dst", *per)
        required = wanted.select(*by, "acc_num", *per).union(
            self.direct.join(receivers, [*by, "dst"]).select(*by, "src", *per)
        )
        if self.pools:
            base_pools = self.pools.without_intersections()
            required_pools = (
                base_pools.reads.join(receivers, [*by, "dst"])
                .select("pool", *per)
                .distinct()
            )
            pool_members = base_pools.feeds.join(materialize(required_pools), "pool")
            required = required.union(pool_members.select(*by, "src", *per))
        return required.distinct()

    def with_hubs_pooled(self, hubs: DataFrame) -> AccountGraph:
        """Return an equivalent graph with each hub's direct neighbors moved into a pool."""
        join_keys = [*self.by, "dst"]
        hubs = hubs.selectExpr(*self.by, "acc_num AS dst").selectExpr(
            "*",
            f"to_json(struct({to_sql_list(join_keys)})) AS pool",
            "CAST(array() AS ARRAY<BIGINT>) AS larger_keys",
        )
        feeds = self.direct.join(hubs, join_keys).selectExpr(
            "* EXCEPT (dst)", "1 AS sign"
        )
        reads = hubs.selectExpr("*", "0 AS own")
        if self.pools:
            feeds = feeds.unionByName(self.pools.feeds)
            reads = reads.unionByName(self.pools.reads)
        direct = self.direct.join(hubs, join_keys, "left_anti")
        return AccountGraph(direct, Pools(feeds, reads), self.by)

    def _deliver(
        self,
        routes: DataFrame,
        messages: DataFrame,
        source_col: str,
        per: Sequence[str],
        wanted: DataFrame | None,
    ) -> DataFrame:
        """Join ``messages`` to ``routes`` on ``source_col``; ``wanted``, if given, filters ``dst``."""
        if wanted is None:
            return routes.join(messages, [*self.by, source_col])
        receivers = wanted.selectExpr(*self.by, "acc_num AS dst", *per)
        return routes.join(receivers, [*self.by, "dst"]).join(
            messages, [*self.by, source_col, *per]
        )


def build_graph(links: Links) -> AccountGraph:
    """Build the deduplicated union of shared-IP, shared-zip and burst edges, materialized for reuse.

    An account gets a self-loop if it has at least two rows on a key where it is active, or a burst
    with itself.
    """
    return _assemble_graph(links, keep=materialize)


def list_edges(links: Links) -> DataFrame:
    """Return the graph's directed edges without materializing them, for a single read."""
    return _assemble_graph(links, keep=lambda edges: edges).edges()


def find_hot_keys(links: Links) -> DataFrame:
    """Return the keys with too many ``accounts`` to expand into pairs."""
    return links.key_sizes().where(f"accounts > {MAX_LISTED_KEY_ACCOUNTS}")


def _assemble_graph(
    links: Links, keep: Callable[[DataFrame], DataFrame]
) -> AccountGraph:
    by = list(links.by)
    spark = links.members.sparkSession
    hot_keys = find_hot_keys(links)
    bursts_and_loops = links.bursts.select(*by, *PAIR).union(
        links.members.where("n_rows > 1").select(*by, "acc_num", "acc_num")
    )
    if hot_keys.isEmpty():
        pairs = bursts_and_loops.union(_small_key_pairs(links)).distinct()
        return AccountGraph(keep(to_directed_edges(pairs, by)), None, links.by)

    hot_keys, memberships, pooled_keys = _rank_hot_keys(links, hot_keys)

    def build_direct_edges() -> DataFrame:
        key_pairs = _small_key_pairs(links.without_keys(hot_keys))
        pairs = (
            bursts_and_loops.union(key_pairs)
            .union(_overflow_pairs(memberships, pooled_keys, by))
            .distinct()
        )
        for endpoint in PAIR:
            endpoint_keys = pooled_keys.selectExpr(
                *by, f"acc_num AS {endpoint}", f"keys AS keys_{endpoint}"
            )
            pairs = pairs.join(endpoint_keys, [*by, endpoint], "left")
        is_unpooled = (
            "acc_a = acc_b OR arrays_overlap(keys_acc_a, keys_acc_b) IS NOT TRUE"
        )
        return keep(to_directed_edges(pairs.where(is_unpooled), by))

    return AccountGraph(
        *run_in_parallel(
            spark, build_direct_edges, lambda: _build_pools(pooled_keys, by)
        ),
        links.by,
    )


def _rank_hot_keys(
    links: Links, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return hot keys ranked by descending size, their members, and each account's keys to pool."""
    account_cols = [*links.by, "acc_num"]
    with_sort_key = hot_keys.selectExpr("*", "-accounts AS smallness")
    hot_keys = materialize(
        with_row_index(with_sort_key, ["smallness", *links.key], "key_no")
    )
    members = links.members.join(hot_keys, links.key)
    memberships = materialize(members.select(*account_cols, "key_no", "accounts"))
    # Each extra key doubles an account's pools, so pool it only if direct edges would cost more.
    pooled_keys = materialize(
        top_per_group(memberships, account_cols, "key_no", MAX_POOLED_KEYS_PER_ACCOUNT)
        .where(f"place = 1 OR shiftleft({POOL_ROW_COST}L, place - 1) <= accounts")
        .groupBy(*account_cols)
        .agg(*aliased_exprs(keys="sort_array(collect_list(key_no))"))
    )
    return hot_keys, memberships, pooled_keys


def _small_key_pairs(links: Links) -> DataFrame:
    """The pairs on keys that are known to hold at most ``MAX_LISTED_KEY_ACCOUNTS`` accounts."""
    return (
        links.members.groupBy(*links.key)
        .agg(*aliased_exprs(accounts="collect_list(acc_num)"))
        .where("size(accounts) > 1")
        .selectExpr(*links.by, "accounts", "explode(accounts) AS acc_a")
        .selectExpr(*links.by, "acc_a", "explode(accounts) AS acc_b")
        .where("acc_a < acc_b")
    )


def _overflow_pairs(
    memberships: DataFrame, pooled_keys: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return the pairs on the smallest hot keys of the rare accounts with too many keys to pool."""
    overflow = (
        memberships.join(pooled_keys, [*by, "acc_num"])
        .where("NOT array_contains(keys, key_no)")
        .selectExpr("key_no", "acc_num AS src")
    )
    edges = tiled_join(
        overflow, memberships.withColumnRenamed("acc_num", "dst"), ["key_no"]
    )
    return to_undirected_pairs(edges.where("src != dst"), by)


def _build_pools(pooled_keys: DataFrame, by: Sequence[str]) -> Pools:
    """Build a pool for every subset of an account's pooled keys that another account shares."""
    subsets = materialize(
        pooled_keys.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(keys)) - 1)) AS choice"
        )
        .selectExpr(
            "*", "filter(keys, (key, place) -> getbit(choice, place) = 1) AS chosen"
        )
        .selectExpr(
            *by,
            "acc_num",
            "array_join(chosen, '/') AS pool",
            "IF(size(chosen) % 2 = 1, 1, -1) AS sign",
            "IF(size(chosen) = 1, filter(keys, key -> key < chosen[0]), NULL) AS larger_keys",
        )
    )
    singleton_pools = (
        subsets.where("larger_keys IS NULL").groupBy("pool").count().where("count = 1")
    )
    singleton_pools, num_singletons = materialize_with_count(singleton_pools)
    if num_singletons:
        subsets = materialize(subsets.join(singleton_pools, "pool", "left_anti"))
    return Pools(
        feeds=subsets.withColumnRenamed("acc_num", "src"),
        reads=subsets.withColumnsRenamed({"acc_num": "dst", "sign": "own"}),
    )
