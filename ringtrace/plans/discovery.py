"""Discover candidate fraud rings not seen in training.

The ring classifier can only predict rings in its training data. A binary (member vs. clean)
classifier generalizes to new rings, and its hidden-layer embeddings identify similar suspects.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ringtrace.functions.columns import aliased_exprs
from ringtrace.functions.vectors import cosine
from ringtrace.kernels.network import Network
from ringtrace.operators.components import with_component
from ringtrace.operators.encoding import join_endpoint_attributes
from ringtrace.operators.links import Links, active_members
from ringtrace.plans.batch import Batch
from ringtrace.plans.experiments import member_probabilities
from ringtrace.plans.training import (
    DEFAULT_SETTINGS,
    TrainingSet,
    fit,
    prepare_training,
)
from ringtrace.runtime.scratch import materialize
from ringtrace.runtime.session import run_in_parallel
from ringtrace.settings import SCORING_LINKS, TRAINING_LINKS, TrainingSettings


@dataclass(frozen=True)
class DiscoveryRules:
    """Thresholds for embedding similarity, candidate size and overlap with known rings."""

    min_similarity: float = 0.5
    min_accounts: int = 3
    max_known_share: float = 0.25


DEFAULT_RULES = DiscoveryRules()


def discover_rings(
    history: DataFrame,
    incoming: DataFrame,
    rules: DiscoveryRules = DEFAULT_RULES,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a binary membership classifier on ``history`` and cluster the suspects in ``incoming``."""
    batch = Batch(incoming, SCORING_LINKS)

    def train_classifier() -> tuple[TrainingSet, Network]:
        data = prepare_training(history, binary=True)
        return data, fit(_exclude_suspect_negatives(data, rules), settings).network

    (data, network), neighborhoods = run_in_parallel(
        batch.spark, train_classifier, lambda: batch.neighborhoods
    )
    suspects = (
        member_probabilities(neighborhoods, network, data.targets, ["embedding"])
        .where("flagged AND NOT label <=> 1")
        .select("acc_num", "member_prob", "embedding")
    )
    # A single batch contains only some of a ring's links, so combine historical and incoming links.
    historical_links = data.batch.links
    combined_links = Links(
        historical_links.members.unionByName(
            active_members(batch.counts, TRAINING_LINKS.min_txns)
        ),
        historical_links.bursts.unionByName(batch.links.bursts),
    )
    return propose_rings(
        suspects, data.targets.where("label = 1"), combined_links, rules
    )


def _exclude_suspect_negatives(data: TrainingSet, rules: DiscoveryRules) -> TrainingSet:
    """Exclude clean-labeled accounts on IPs with at least ``min_accounts`` accounts from the loss.

    Undiscovered rings are labeled clean, so the model would otherwise learn to miss them.
    """
    links = data.batch.links
    shared_ips = links.key_sizes().where(
        f"key_type = 'ip' AND accounts >= {rules.min_accounts}"
    )
    shared_ip_members = links.members.join(materialize(shared_ips), links.key)
    suspect_negatives = shared_ip_members.selectExpr(
        "acc_num", "0L AS label"
    ).distinct()
    filtered_targets = data.targets.join(
        suspect_negatives, suspect_negatives.columns, "left_anti"
    )
    return replace(
        data,
        targets=filtered_targets.selectExpr("* EXCEPT (is_test)", "false AS is_test"),
    )


def propose_rings(
    suspects: DataFrame,
    known_members: DataFrame,
    links: Links,
    rules: DiscoveryRules = DEFAULT_RULES,
) -> DataFrame:
    """Cluster suspects, given as (acc_num, member_prob, embedding) rows, into candidate rings.

    The highest-scoring suspect on each IP is its representative, which avoids generating all pairs
    per key. A suspect is linked to that representative and to its burst partners if their
    embeddings are similar. A shared zip code is too weak a signal to count as a link.

    Returns one row per member; ``candidate`` is the smallest account number in its component.
    ``known_share`` is the fraction of ``known_members`` among the suspicious accounts on the
    component's IPs. A component with a high share extends a known ring and is filtered out.
    """
    suspects = materialize(suspects)
    scores = suspects.drop("embedding")
    suspicious_accounts = scores.unionByName(
        known_members.select("acc_num"), allowMissingColumns=True
    )
    ip_members = links.members.where("key_type = 'ip'").select("key_value", "acc_num")
    ip_suspects = materialize(
        ip_members.join(suspicious_accounts, "acc_num").distinct()
    )
    ip_aggs = aliased_exprs(
        leader="max_by(acc_num, struct(member_prob, acc_num))",
        known_share="avg(int(member_prob IS NULL))",
    )
    ip_stats = materialize(ip_suspects.groupBy("key_value").agg(*ip_aggs))
    ip_suspects = ip_suspects.where("member_prob IS NOT NULL").join(
        ip_stats, "key_value"
    )

    edges = (
        ip_suspects.selectExpr("acc_num AS src", "leader AS dst")
        .union(links.bursts.select("acc_a", "acc_b"))
        .where("src != dst")
    )
    similarity = cosine("src_embedding", "dst_embedding")
    similar_pairs = join_endpoint_attributes(edges, suspects).where(
        f"{similarity} >= {rules.min_similarity}"
    )
    components = with_component(scores, similar_pairs, "candidate")
    components = components.where(f"candidate_size >= {rules.min_accounts}")
    candidate_aggs = aliased_exprs(
        candidate_score="avg(member_prob)", known_share="coalesce(avg(share), 0D)"
    )
    known_shares = ip_suspects.groupBy("acc_num").agg(
        *aliased_exprs(share="avg(known_share)")
    )
    candidates = (
        components.join(known_shares, "acc_num", "left")
        .groupBy("candidate")
        .agg(*candidate_aggs)
        .where(f"known_share <= {rules.max_known_share}")
    )
    return components.join(materialize(candidates), "candidate").select(
        "acc_num",
        "member_prob",
        "candidate",
        "candidate_size",
        "candidate_score",
        "known_share",
    )
