"""Account graph structure queries: components, communities, distances and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.operators.communities import find_communities
from ringtrace.operators.components import with_component
from ringtrace.operators.graph import build_graph
from ringtrace.operators.links import find_links
from ringtrace.operators.ring_analysis import find_ring_components
from ringtrace.operators.rings import ring_members
from ringtrace.operators.traversal import (
    find_nearest_sources,
    propagate_risk,
    two_hop_reach,
)
from ringtrace.queries.tables import Tables
from ringtrace.settings import SCORING_LINKS


def linked_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each incoming account to its connected component."""
    incoming = Tables(spark, folder).incoming()
    edges = find_links(incoming, SCORING_LINKS).spanning_edges()
    return with_component(incoming.select("acc_num").distinct(), edges)


def ring_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each predicted ring into its connected components."""
    scored = Tables(spark, folder).scored()
    return find_ring_components(scored.members, scored.batch.links)


def hops_to_known_ring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's hop count to the nearest ring member and that member's ring ID."""
    labels, links = Tables(spark, folder).labels_and_links()
    sources = ring_members(labels).withColumnRenamed("fraud_ring_id", "source")
    distances = labels.join(find_nearest_sources(links, sources), "acc_num", "left")
    return distances.selectExpr("acc_num", "hops", "source AS nearest_ring_id")


def risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a model-free risk score per account by propagating risk from known ring members."""
    labels, links = Tables(spark, folder).labels_and_links()
    seeds = labels.selectExpr("acc_num", "fraud_ring_id != 0 AS is_seed")
    return propagate_risk(build_graph(links), seeds).withColumnRenamed(
        "is_seed", "is_member"
    )


def link_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect connected, densely linked communities in the training graph."""
    accounts, links = Tables(spark, folder).labels_and_links()
    return find_communities(accounts.select("acc_num"), links, build_graph(links))


def approx_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many accounts are within two hops of each account and can affect its score."""
    accounts, links = Tables(spark, folder).labels_and_links()
    degrees = build_graph(links).without_loops().with_degree(accounts, "neighbors")
    reach_expr = "IF(neighbors = 0, 1, greatest(reach, neighbors + 1)) AS reach"
    estimates = degrees.join(two_hop_reach(links), "acc_num", "left")
    return estimates.selectExpr("acc_num", "neighbors", reach_expr)
