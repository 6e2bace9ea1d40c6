"""Queries for building account graph edges and analyzing the link rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.operators.bursts import find_burst_pairs
from ringtrace.operators.graph import build_graph, list_edges
from ringtrace.operators.labels import label_accounts
from ringtrace.operators.link_analysis import (
    summarize_key_activity,
    compare_spending,
    degree_histogram,
    key_fanout,
    sweep_thresholds,
)
from ringtrace.operators.links import to_directed_edges, find_links, to_undirected_pairs
from ringtrace.plans.exports import (
    export_numbered_graph,
    build_graph_without_high_fanout_keys,
)
from ringtrace.queries.tables import Tables
from ringtrace.runtime.scratch import materialize
from ringtrace.runtime.session import run_in_parallel
from ringtrace.settings import SCORING_LINKS, TRAINING_LINKS, LinkRules

MAX_ACCOUNTS_PER_KEY = 20
THRESHOLD_SWEEP_RULES = [
    LinkRules(min_txns, gap) for min_txns in (1, 2, 3) for gap in (300, 900)
]


def key_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize account activity per IP and ZIP code, flagging whether it meets link thresholds."""
    return summarize_key_activity(Tables(spark, folder).history())


def shared_ip_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return edges between accounts with historical transactions from the same IP."""
    return list_edges(
        find_links(Tables(spark, folder).history(), TRAINING_LINKS, ["ip"])
    )


def shared_zip_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return edges between incoming accounts that transacted repeatedly in the same ZIP code."""
    return list_edges(
        find_links(Tables(spark, folder).incoming(), SCORING_LINKS, ["zip"])
    )


def burst_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return edges between accounts that transacted consecutively on one IP within the max gap."""
    return to_directed_edges(
        find_burst_pairs(Tables(spark, folder).history(), TRAINING_LINKS.max_gap_s)
    )


def training_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training graph's shared-IP, shared-ZIP and burst edges from historical data."""
    return list_edges(find_links(Tables(spark, folder).history(), TRAINING_LINKS))


def scoring_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return graph edges for the incoming transactions using the stricter scoring thresholds."""
    return list_edges(find_links(Tables(spark, folder).incoming(), SCORING_LINKS))


def numbered_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return training edges with contiguous node IDs and class labels for graph ML libraries."""
    tables = Tables(spark, folder)
    store = tables.new_store("numbered-graph")
    export_numbered_graph(store, tables.history())
    return store.read("edges")


def edge_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared IPs, shared ZIP codes and bursts for each linked pair of incoming accounts."""
    links = find_links(Tables(spark, folder).incoming(), SCORING_LINKS)
    return links.evidence(to_undirected_pairs(list_edges(links).where("src < dst")))


def link_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Report the edge fan-out of each shared IP and ZIP code and how well it separates rings."""
    history_df = Tables(spark, folder).history()
    return key_fanout(
        history_df, materialize(label_accounts(history_df)), TRAINING_LINKS
    )


def link_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute graph metrics on historical data across activity and time-gap thresholds."""
    history_df = Tables(spark, folder).history()
    return sweep_thresholds(
        history_df, materialize(label_accounts(history_df)), THRESHOLD_SWEEP_RULES
    )


def edges_without_crowded_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return training edges, excluding IP and ZIP keys shared by more than 20 accounts."""
    tables = Tables(spark, folder)
    links = find_links(tables.history(), TRAINING_LINKS)
    store = tables.new_store("skipped-keys")
    return build_graph_without_high_fanout_keys(
        store, links, MAX_ACCOUNTS_PER_KEY
    ).edges()


def neighborhood_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each incoming account's spending with that of its neighbors."""
    batch = Tables(spark, folder).scoring_batch()
    return compare_spending(
        *run_in_parallel(spark, lambda: batch.profiles, lambda: batch.graph)
    )


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training graph's degree histogram with account and ring member counts."""
    labels_df, links = Tables(spark, folder).labels_and_links()
    return degree_histogram(labels_df, build_graph(links))
