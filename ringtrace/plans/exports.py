"""Export the training graph for use in external tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringtrace.operators.encoding import (
    join_endpoint_attributes,
    index_by_first_appearance,
)
from ringtrace.operators.graph import AccountGraph, build_graph
from ringtrace.operators.labels import label_accounts
from ringtrace.operators.links import Links
from ringtrace.plans.batch import Batch
from ringtrace.plans.training import build_targets
from ringtrace.runtime.scratch import materialize
from ringtrace.runtime.session import run_in_parallel
from ringtrace.settings import TRAINING_FEATURES, TRAINING_LINKS
from ringtrace.sources.store import Replace, Store


def export_numbered_graph(store: Store, transactions: DataFrame) -> None:
    """Write ``nodes`` (node ID, account, features, class) and ``edges`` between those node IDs.

    All joins use the account as the join key, so node IDs, features and classes stay aligned.
    """
    batch = Batch(transactions, TRAINING_LINKS, TRAINING_FEATURES)

    def build_node_index() -> DataFrame:
        targets = build_targets(label_accounts(transactions), holdout=False)
        return materialize(
            index_by_first_appearance(transactions).join(targets, "acc_num")
        )

    node_index, (features, graph) = run_in_parallel(
        store.spark, build_node_index, batch.features_and_graph
    )
    nodes = node_index.join(features, "acc_num").select(
        "node_id", "acc_num", "features", "class_no"
    )
    endpoints = node_index.selectExpr("acc_num", "node_id AS id", "class_no AS class")
    edges = join_endpoint_attributes(graph.edges(), endpoints).select(
        "src_id", "dst_id", "src_class", "dst_class"
    )
    store.commit({"nodes": Replace(nodes), "edges": Replace(edges)})


def build_graph_without_high_fanout_keys(
    store: Store, links: Links, max_accounts: int
) -> AccountGraph:
    """Build the graph without keys shared by more than ``max_accounts`` accounts.

    Excluded keys are written to ``skipped_keys``. Intended for analysts who do not treat a busy
    gateway IP or a city zip code as evidence of a link. No other job skips keys.
    """
    store.commit(
        {"skipped_keys": Replace(links.key_sizes().where(f"accounts > {max_accounts}"))}
    )
    return build_graph(links.without_keys(store.read("skipped_keys")))
