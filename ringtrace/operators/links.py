"""Account links, stored without expanding shared keys into account pairs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.bursts import find_burst_pairs
from ringtrace.operators.profiles import key_counts
from ringtrace.runtime.scratch import materialize
from ringtrace.runtime.session import run_in_parallel
from ringtrace.settings import LINK_FAMILIES, LinkRules

LINK_KEYS = ("ip", "zip")
PAIR = ("acc_a", "acc_b")


@dataclass(frozen=True)
class Links:
    """The active accounts for each IP and zip, and the account pairs that form bursts.

    Each table has at most twice as many rows as there are transactions, regardless of key skew.
    """

    members: DataFrame
    bursts: DataFrame
    by: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        return [*self.by, "key_type", "key_value"]

    def key_sizes(self) -> DataFrame:
        """Count the active ``accounts`` for each key."""
        return self.members.groupBy(*self.key).agg(*aliased_exprs(accounts="count(*)"))

    def without_keys(self, keys: DataFrame) -> Links:
        """Exclude the given IPs and zips, leaving bursts unchanged."""
        return replace(self, members=self.members.join(keys, self.key, "left_anti"))

    def among(self, accounts: DataFrame, same: Sequence[str] = ()) -> Links:
        """Keep links between the given accounts where both match on the ``same`` columns."""
        accounts = accounts.select(*self.by, "acc_num", *same)
        bursts = self.bursts.join(
            accounts.withColumnRenamed("acc_num", "acc_a"), [*self.by, "acc_a"]
        ).join(
            accounts.withColumnRenamed("acc_num", "acc_b"), [*self.by, "acc_b", *same]
        )
        return Links(
            self.members.join(accounts, [*self.by, "acc_num"]),
            bursts,
            (*self.by, *same),
        )

    def variants(self, conditions: Mapping[str, tuple[str, str]]) -> Links:
        """Return filtered subsets of the links as batches keyed by a ``variant`` column.

        ``conditions`` maps each variant name to SQL predicates for (members, bursts).
        """

        def tag_variants(df: DataFrame, index: int) -> DataFrame:
            variant_exprs = to_sql_list(
                f"IF({filters[index]}, '{name}', NULL)"
                for name, filters in conditions.items()
            )
            exploded = df.selectExpr("*", f"explode(array({variant_exprs})) AS variant")
            return exploded.where("variant IS NOT NULL")

        return Links(
            tag_variants(self.members, 0),
            tag_variants(self.bursts, 1),
            (*self.by, "variant"),
        )

    def spanning_edges(self) -> DataFrame:
        """Return a sparse edge set that preserves connectivity: a star per key, plus the bursts."""
        burst_edges = self.bursts.selectExpr("acc_a AS src", "acc_b AS dst")
        return star_edges(self.members, self.key).unionByName(burst_edges)

    def shared_keys(self, pairs: DataFrame) -> DataFrame:
        """Given distinct pairs, return a ``members`` row per key on which both accounts are active.

        The join starts from the account with fewer keys, so an account with many keys is not
        expanded once per neighbor.
        """
        pair_cols = [*self.by, *PAIR]
        account_cols = [*self.by, "acc_num"]
        keys_per_account = materialize(self.members.groupBy(*account_cols).count())
        pairs_with_counts = pairs.select(*pair_cols)
        for endpoint in PAIR:
            endpoint_counts = keys_per_account.selectExpr(
                *self.by, f"acc_num AS {endpoint}", f"count AS keys_{endpoint}"
            )
            pairs_with_counts = pairs_with_counts.join(
                endpoint_counts, [*self.by, endpoint]
            )
        other_keys = self.members.selectExpr(*self.key, "acc_num AS other")
        return (
            pairs_with_counts.selectExpr(
                *pair_cols,
                "IF(keys_acc_a <= keys_acc_b, acc_a, acc_b) AS acc_num",
                "IF(keys_acc_a <= keys_acc_b, acc_b, acc_a) AS other",
            )
            .join(self.members, account_cols)
            .join(other_keys, [*self.key, "other"], "left_semi")
        )

    def evidence(self, pairs: DataFrame) -> DataFrame:
        """Add shared IP, shared zip and burst counts to distinct pairs with ``acc_a <= acc_b``."""
        pair_cols = [*self.by, *PAIR]
        count_aggs = aliased_exprs(
            **{f"shared_{key}s": f"count_if(key_type = '{key}')" for key in LINK_KEYS}
        )
        return (
            pairs.join(
                self.shared_keys(pairs).groupBy(*pair_cols).agg(*count_aggs),
                pair_cols,
                "left",
            )
            .join(self.bursts, pair_cols, "left")
            .fillna(0, ["shared_ips", "shared_zips", "bursts"])
        )


def active_members(counts: DataFrame, min_txns: int) -> DataFrame:
    """Filter ``key_counts`` output to IP and zip rows with at least ``min_txns`` transactions."""
    active = counts.where(f"key_type IN {LINK_KEYS} AND n_txns >= {min_txns}")
    return active.drop("first_seq", "totals")


def find_links(
    transactions: DataFrame,
    rules: LinkRules,
    families: Sequence[str] = LINK_FAMILIES,
    by: Sequence[str] = (),
) -> Links:
    """Build and materialize the links for the given families."""
    key_types = [family for family in families if family in LINK_KEYS]

    def build_members() -> DataFrame:
        members = active_members(
            key_counts(transactions, key_types or LINK_KEYS, by), rules.min_txns
        )
        return materialize(members) if key_types else members.limit(0)

    def build_bursts() -> DataFrame:
        if "burst" not in families:
            return find_burst_pairs(transactions.limit(0), rules.max_gap_s, by).limit(0)
        return materialize(find_burst_pairs(transactions, rules.max_gap_s, by))

    return Links(
        *run_in_parallel(transactions.sparkSession, build_members, build_bursts),
        tuple(by),
    )


def star_edges(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build an edge from each member of a group to the group's minimum ``acc_num``."""
    centers = members.groupBy(*group_cols).agg(*aliased_exprs(dst="min(acc_num)"))
    return members.join(materialize(centers), list(group_cols)).selectExpr(
        "acc_num AS src", "dst"
    )


def to_undirected_pairs(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normalize (src, dst) edges to pairs with ``acc_a <= acc_b``."""
    return edges.selectExpr(
        *by, "least(src, dst) AS acc_a", "greatest(src, dst) AS acc_b"
    )


def to_directed_edges(pairs: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Expand distinct pairs into edges in both directions; a self-loop yields a single edge."""
    stack_expr = "stack(2, acc_a, acc_b, acc_b, nullif(acc_a, acc_b)) AS (src, dst)"
    return pairs.selectExpr(stack_expr, *extra_cols).where("dst IS NOT NULL")


def replicate_per_variant(df: DataFrame, variants: Iterable[str]) -> DataFrame:
    """Replicate every row once per graph ``variant``."""
    return df.selectExpr(
        "*", f"explode(array({to_sql_list(map(repr, variants))})) AS variant"
    )
