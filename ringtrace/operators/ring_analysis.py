"""Reports on labeled and predicted rings. ``labels`` has every account's ``fraud_ring_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.components import with_component
from ringtrace.operators.graph import AccountGraph, build_graph
from ringtrace.operators.links import Links, replicate_per_variant
from ringtrace.operators.ordering import top_per_group
from ringtrace.operators.rings import ring_members
from ringtrace.runtime.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000

_RING_KEY = ["fraud_ring_id"]


def ring_cohesion(labels: DataFrame, graph: AccountGraph) -> DataFrame:
    """Count each ring's internal and external linked pairs and compute its density."""
    loopless_graph = graph.without_loops()
    members = ring_members(labels)
    internal_degrees = loopless_graph.neighbor_sums(
        members, per=_RING_KEY, wanted=members
    )
    count_aggs = aliased_exprs(
        members="count(*)",
        inner_pairs="sum(inside) DIV 2",
        outer_pairs="sum(degree - inside)",
        detached_members="count_if(inside = 0)",
    )
    return (
        loopless_graph.with_degree(labels)
        .where("fraud_ring_id != 0")
        .join(
            internal_degrees.selectExpr("acc_num", "neighbors AS inside"),
            "acc_num",
            "left",
        )
        .fillna({"inside": 0})
        .groupBy(*_RING_KEY)
        .agg(*count_aggs)
        .selectExpr(
            "*",
            "try_divide(2D * inner_pairs, members * (members - 1D)) AS density",
            "try_divide(inner_pairs, inner_pairs + outer_pairs) AS inner_share",
        )
    )


def links_between_rings(labels: DataFrame, links: Links) -> DataFrame:
    """Count linked pairs, IP-linked pairs and accounts involved for each pair of linked rings."""
    members = ring_members(labels)
    variant_filters = {"all": ("true", "true"), "ip": ("key_type = 'ip'", "false")}
    graph = build_graph(links.among(members).variants(variant_filters))
    sources = replicate_per_variant(
        members.withColumnRenamed("fraud_ring_id", "other_ring"), variant_filters
    )
    is_ring_a = "fraud_ring_id < other_ring"
    count_aggs = aliased_exprs(
        linked_pairs=f"sum(IF({is_ring_a} AND variant = 'all', neighbors, 0))",
        ip_pairs=f"sum(IF({is_ring_a} AND variant = 'ip', neighbors, 0))",
        accounts_a=f"count_if({is_ring_a} AND variant = 'all')",
        accounts_b=f"count_if(NOT {is_ring_a} AND variant = 'all')",
    )
    ring_cols = "fraud_ring_id, other_ring"
    return (
        graph.neighbor_sums(sources, per=["other_ring"])
        .join(members, "acc_num")
        .where("fraud_ring_id != other_ring")
        .groupBy(
            *aliased_exprs(
                ring_a=f"least({ring_cols})", ring_b=f"greatest({ring_cols})"
            )
        )
        .agg(*count_aggs)
    )


def clean_neighbors_of_rings(labels: DataFrame, graph: AccountGraph) -> DataFrame:
    """Return non-fraud accounts linked to ring members, each with its most connected ring."""
    non_fraud_graph = graph.without_loops().into(labels.where("fraud_ring_id = 0"))
    exposure_aggs = aliased_exprs(
        ring_neighbors="sum(neighbors)",
        top_ring_id="min_by(fraud_ring_id, struct(-neighbors, fraud_ring_id))",
        top_ring_neighbors="max(neighbors)",
    )
    neighbors_per_ring = non_fraud_graph.neighbor_sums(
        ring_members(labels), per=_RING_KEY
    )
    return (
        non_fraud_graph.with_degree(labels, "neighbors")
        .where("fraud_ring_id = 0")
        .join(neighbors_per_ring.groupBy("acc_num").agg(*exposure_aggs), "acc_num")
        .selectExpr(
            "acc_num",
            "neighbors",
            "ring_neighbors",
            "ring_neighbors / neighbors AS ring_share",
            "top_ring_id",
            "top_ring_neighbors",
        )
    )


def find_shared_ring_ips(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Find IPs used by two or more members of a ring, with member, row and non-member counts."""
    account_ip_counts = (
        transactions.where("ip_address IS NOT NULL")
        .groupBy("ip_address", "acc_num")
        .count()
    )
    usage = materialize(
        account_ip_counts.join(labels, "acc_num")
        .groupBy("fraud_ring_id", "ip_address")
        .agg(*aliased_exprs(members="count(*)", member_rows="sum(count)"))
    )
    return (
        usage.where("fraud_ring_id != 0 AND members > 1")
        .join(
            usage.groupBy("ip_address").agg(*aliased_exprs(users="sum(members)")),
            "ip_address",
        )
        .selectExpr(*usage.columns, "users - members AS outsiders")
    )


def most_shared_ips(
    transactions: DataFrame, labels: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each ring's top ``limit`` IPs from ``find_shared_ring_ips`` by member count."""
    order_by = "members DESC, member_rows DESC, ip_address"
    ranked = top_per_group(
        find_shared_ring_ips(transactions, labels),
        _RING_KEY,
        order_by,
        limit,
        "ip_rank",
    )
    return ranked.select(
        *_RING_KEY, "ip_rank", "ip_address", "members", "member_rows", "outsiders"
    )


def amount_quantiles(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute approximate amount quantiles per label, using sketches merged map-side."""
    probabilities = to_sql_list(map(str, QUANTILES.values()))
    percentile_expr = (
        f"percentile_approx(amt, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    quantile_cols = [
        f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return (
        transactions.select("acc_num", "amt")
        .where("amt IS NOT NULL")
        .join(materialize(ring_members(labels)), "acc_num", "left")
        .groupBy(*aliased_exprs(fraud_ring_id="coalesce(fraud_ring_id, 0)"))
        .agg(*aliased_exprs(n_rows="count(*)", found=percentile_expr))
        .selectExpr(*_RING_KEY, "n_rows", *quantile_cols)
    )


def summarize_rings(decisions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarize each flagged ring's members, amount, IPs and active period on deduplicated rows."""
    members = decisions.where("flagged")
    account_ip_aggs = aliased_exprs(
        n_rows="count(*)",
        amt="sum(amt)",
        earliest="min(unix_time)",
        latest="max(unix_time)",
    )
    ring_aggs = aliased_exprs(
        n_rows="sum(n_rows)",
        total_amt="coalesce(sum(amt), 0D)",
        ips="count(DISTINCT ip_address)",
        first_time="min(earliest)",
        last_time="max(latest)",
    )
    activity = (
        transactions.select("row_seq", "acc_num", "ip_address", "amt", "unix_time")
        .distinct()
        .groupBy("acc_num", "ip_address")
        .agg(*account_ip_aggs)
        .join(members, "acc_num")
        .groupBy(*_RING_KEY)
        .agg(*ring_aggs)
    )
    member_aggs = aliased_exprs(
        members="count(*)",
        overridden_members="count_if(overridden)",
        mean_fraud_score="avg(fraud_score)",
    )
    return members.groupBy(*_RING_KEY).agg(*member_aggs).join(activity, _RING_KEY)


def find_ring_components(members: DataFrame, links: Links) -> DataFrame:
    """Find the connected components of each ring, using only links between its own members."""
    internal_edges = links.among(members, same=_RING_KEY).spanning_edges()
    components = with_component(
        members.select("acc_num", *_RING_KEY), internal_edges, "fragment"
    )
    counts = components.groupBy(*_RING_KEY).agg(
        *aliased_exprs(fragments_in_ring="count_if(acc_num = fragment)")
    )
    with_counts = components.join(materialize(counts), _RING_KEY)
    return with_counts.select(*components.columns, "fragments_in_ring")
