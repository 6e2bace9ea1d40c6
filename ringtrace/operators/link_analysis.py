"""Link rule diagnostics: key activity, threshold sweeps and neighborhood statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.encoding import join_endpoint_attributes
from ringtrace.operators.graph import AccountGraph, build_graph, find_hot_keys
from ringtrace.operators.joins import with_totals
from ringtrace.operators.links import (
    LINK_KEYS,
    PAIR,
    Links,
    find_links,
    replicate_per_variant,
)
from ringtrace.operators.profiles import key_counts
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from ringtrace.runtime.session import create_small_dataframe
from ringtrace.settings import SCORING_LINKS, TRAINING_LINKS, LinkRules

MAGNITUDE_BITS = 16

_KEY = ["key_type", "key_value"]


def summarize_key_activity(transactions: DataFrame) -> DataFrame:
    """Count each account's rows per IP and zip, and flag whether it is active under each preset."""
    counts = materialize(key_counts(transactions, LINK_KEYS).drop("first_seq"))
    totals = materialize(
        counts.groupBy(*_KEY).agg(*aliased_exprs(key_rows="sum(n_rows)"))
    )
    return counts.join(totals, _KEY).selectExpr(
        "*",
        f"key_rows > 1 AND n_txns >= {TRAINING_LINKS.min_txns} AS active_training",
        f"key_rows > 1 AND n_txns >= {SCORING_LINKS.min_txns} AS active_scoring",
    )


def key_fanout(
    transactions: DataFrame, labels: DataFrame, rules: LinkRules
) -> DataFrame:
    """Count the edges and rings on each shared key without generating the edges."""
    per_label = (
        materialize(key_counts(transactions, LINK_KEYS).drop("first_seq"))
        .join(labels, "acc_num")
        .groupBy(*_KEY, "fraud_ring_id")
        .agg(
            *aliased_exprs(
                n_rows="sum(n_rows)", active=f"count_if(n_txns >= {rules.min_txns})"
            )
        )
    )
    agg_exprs = aliased_exprs(
        key_rows="sum(n_rows)",
        accounts="sum(active)",
        edges="sum(active) * (sum(active) - 1)",
        ring_accounts="sum(IF(fraud_ring_id != 0, active, 0))",
        rings="count_if(fraud_ring_id != 0 AND active > 0)",
    )
    key_stats = materialize(
        per_label.groupBy(*_KEY).agg(*agg_exprs).where("accounts > 1")
    )
    return with_totals(
        key_stats, key_stats.agg(*aliased_exprs(all_edges="sum(double(edges))"))
    ).selectExpr(
        *_KEY,
        "key_rows",
        "accounts",
        "edges",
        "edges / all_edges AS edge_share",
        "ring_accounts",
        "rings",
    )


def sweep_thresholds(
    transactions: DataFrame, labels: DataFrame, grid: Sequence[LinkRules]
) -> DataFrame:
    """Measure the size and purity of the graph for each set of rules in ``grid``.

    Links are computed once, under the loosest rules. Each pair is deduplicated to its strongest
    evidence, which determines the graphs it belongs to. Pairs where both accounts are on hot keys
    are not enumerated; they are counted on pooled graphs restricted to those accounts.
    """
    loosest_rules = LinkRules(
        min(r.min_txns for r in grid), max(r.max_gap_s for r in grid)
    )
    variant_filters = {
        f"rules_{index}": (
            f"n_txns >= {rules.min_txns}",
            f"min_gap_s < {rules.max_gap_s}",
        )
        for index, rules in enumerate(grid)
    }
    link_conditions = {
        name: f"({' OR '.join(conditions)})"
        for name, conditions in variant_filters.items()
    }
    links = find_links(transactions, loosest_rules)
    hot_keys, num_hot_keys = materialize_with_count(find_hot_keys(links))
    hot_key_accounts = links.members.join(hot_keys, _KEY).selectExpr(
        "acc_num", "true AS in_crowd"
    )
    accounts = materialize(
        labels.join(hot_key_accounts.distinct(), "acc_num", "left").fillna(
            {"in_crowd": False}
        )
    )
    pairs, loop_counts = materialize_with_metrics(
        _strongest_evidence(links, hot_keys, accounts),
        **{
            name: f"count_if(acc_a = acc_b AND {is_linked})"
            for name, is_linked in link_conditions.items()
        },
    )
    degrees = _listed_degrees(pairs, link_conditions)
    if num_hot_keys:
        degrees = degrees.union(
            _hot_key_degrees(links, accounts.where("in_crowd"), variant_filters)
        )
    sum_exprs = aliased_exprs(**{name: f"sum({name})" for name in degrees.columns[1:]})
    stack_args = to_sql_list(
        f"'{n}', sum({n}), count_if({n} > 0), max({n}), sum({n}_ring)"
        for n in link_conditions
    )
    columns = "variant, ends, linked, max_neighbors, ring_ends"
    per_account = degrees.groupBy("acc_num").agg(*sum_exprs)
    variant_stats = per_account.selectExpr(
        f"stack({len(link_conditions)}, {stack_args}) AS ({columns})"
    )
    results = create_small_dataframe(
        transactions.sparkSession,
        [
            (name, rules.min_txns, rules.max_gap_s, loop_counts[name])
            for name, rules in zip(link_conditions, grid)
        ],
        "variant string, min_txns int, max_gap_s int, self_loops bigint",
    ).join(variant_stats, "variant", "left")
    return with_totals(
        results.fillna(0), labels.agg(*aliased_exprs(everyone="count(*)"))
    ).selectExpr(
        "min_txns",
        "max_gap_s",
        "ends DIV 2 AS pairs",
        "self_loops",
        "everyone - linked AS unlinked",
        "max_neighbors",
        "ring_ends DIV 2 AS same_ring_pairs",
    )


def _strongest_evidence(
    links: Links, hot_keys: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return each pair and self-loop with its strongest link evidence.

    ``n_txns`` is the highest transaction count that both accounts reach on a shared key, and
    ``min_gap_s`` is their shortest burst gap.
    """
    endpoints = accounts.selectExpr(
        "acc_num", "struct(acc_num, fraud_ring_id, in_crowd) AS who"
    )
    key_pairs = (
        links.without_keys(hot_keys)
        .members.join(endpoints, "acc_num")
        .groupBy(*_KEY)
        .agg(*aliased_exprs(members="collect_list(struct(who, n_txns))"))
        .selectExpr("members", "inline(members) AS (a, a_txns)")
        .selectExpr("a", "a_txns", "inline(members) AS (b, b_txns)")
        .where("a.acc_num < b.acc_num")
        .selectExpr("a", "b", "least(a_txns, b_txns) AS n_txns")
    )
    bursts = links.bursts.withColumnsRenamed({"acc_a": "src", "acc_b": "dst"})
    bursts = join_endpoint_attributes(bursts, endpoints).selectExpr(
        "src_who AS a", "dst_who AS b", "min_gap_s"
    )
    pair_exprs = aliased_exprs(
        acc_a="a.acc_num",
        acc_b="b.acc_num",
        same_ring="a.fraud_ring_id != 0 AND a.fraud_ring_id = b.fraud_ring_id",
    )
    self_loops = links.members.where("n_rows > 1")
    return (
        key_pairs.unionByName(bursts, allowMissingColumns=True)
        .where("a.acc_num = b.acc_num OR NOT (a.in_crowd AND b.in_crowd)")
        .select(*pair_exprs, "n_txns", "min_gap_s")
        .union(self_loops.selectExpr("acc_num", "acc_num", "false", "n_txns", "NULL"))
        .groupBy(*PAIR)
        .agg(
            *aliased_exprs(
                same_ring="any(same_ring)",
                n_txns="max(n_txns)",
                min_gap_s="min(min_gap_s)",
            )
        )
    )


def _listed_degrees(pairs: DataFrame, link_conditions: Mapping[str, str]) -> DataFrame:
    """Return one row per pair endpoint, with 0/1 neighbor and same-ring counts for each variant."""
    count_exprs = {}
    for name, is_linked in link_conditions.items():
        count_exprs[name] = f"IF({is_linked}, 1L, 0L)"
        count_exprs[f"{name}_ring"] = f"IF({is_linked} AND same_ring, 1L, 0L)"
    endpoints = pairs.where("acc_a != acc_b").selectExpr(
        "*", "explode(array(acc_a, acc_b)) AS acc_num"
    )
    return endpoints.select("acc_num", *aliased_exprs(**count_exprs))


def _hot_key_degrees(
    links: Links,
    hot_key_accounts: DataFrame,
    variant_filters: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Count neighbors among ``hot_key_accounts``, in the column order of ``_listed_degrees``."""
    graph = build_graph(
        links.among(hot_key_accounts.select("acc_num")).variants(variant_filters)
    ).without_loops()
    accounts = replicate_per_variant(hot_key_accounts, variant_filters)
    ring_members = accounts.where("fraud_ring_id != 0")
    ring_degrees = graph.neighbor_sums(
        ring_members, per=["fraud_ring_id"], wanted=ring_members
    )
    count_exprs = []
    for name in variant_filters:
        for null_check in ("IS NULL", "IS NOT NULL"):
            count_exprs.append(
                f"IF(variant = '{name}' AND fraud_ring_id {null_check}, neighbors, 0L)"
            )
    degrees = graph.neighbor_sums(accounts).unionByName(
        ring_degrees, allowMissingColumns=True
    )
    return degrees.selectExpr("acc_num", *count_exprs)


def compare_spending(profiles: DataFrame, graph: AccountGraph) -> DataFrame:
    """Compare each account's mean amount with the mean and maximum of its neighbors' means.

    Amounts are bucketed by magnitude and rescaled per bucket before summing. This keeps an outlier
    from overflowing a pool total or causing catastrophic cancellation when it is subtracted again.
    """
    loop_free_graph = graph.without_loops()
    exponent = "int(least(coalesce(log2(abs(amt_mean)), 0), 1023))"
    unit = f"pow(2, {exponent} DIV {MAGNITUDE_BITS} * {MAGNITUDE_BITS})"
    amounts = profiles.selectExpr("acc_num", "amt_mean", f"{unit} AS unit").selectExpr(
        "*", "amt_mean / unit AS units", "int(amt_mean IS NOT NULL) AS known"
    )
    mean_expr = "aggregate(bands, 0D, (mean, band) -> mean + try_divide(band.units, known) * band.unit)"
    buckets_expr = (
        "sort_array(collect_list(struct(unit, coalesce(units, 0D) AS units)))"
    )
    neighbor_means = (
        loop_free_graph.neighbor_sums(amounts, ["units", "known"], per=["unit"])
        .groupBy("acc_num")
        .agg(
            *aliased_exprs(
                linked_accounts="sum(neighbors)", known="sum(known)", bands=buckets_expr
            )
        )
        .selectExpr("acc_num", "linked_accounts", f"{mean_expr} AS neighbor_amt_mean")
    )
    neighbor_maxima = loop_free_graph.top_neighbors(
        amounts.where("known = 1"), "amt_mean", 1
    ).selectExpr("dst AS acc_num", "amt_mean AS neighbor_amt_max")
    return (
        profiles.select("acc_num", "amt_mean", "trans_count")
        .join(neighbor_means, "acc_num", "left")
        .join(neighbor_maxima, "acc_num", "left")
        .fillna({"linked_accounts": 0})
    )


def degree_histogram(labels: DataFrame, graph: AccountGraph) -> DataFrame:
    """Count accounts by degree, excluding self-loops, in power-of-two buckets: 0, 1, 2-3, 4-7, ..."""
    bucket_expr = "IF(degree = 0, 0, shiftleft(1L, length(bin(degree)) - 1))"
    agg_exprs = aliased_exprs(
        accounts="count(*)",
        ring_accounts="count_if(fraud_ring_id != 0)",
        edges="sum(degree)",
    )
    degrees = graph.without_loops().with_degree(labels)
    return degrees.groupBy(*aliased_exprs(min_neighbors=bucket_expr)).agg(*agg_exprs)
