"""Single-machine reference implementations of the graph algorithms and GNN, using all edges."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from ringtrace.kernels.network import Network
from ringtrace.queries.common_sql import build_statement
from ringtrace.queries.links_sql import SCORING_EDGES_SQL, TRAINING_EDGES_SQL
from ringtrace.queries.training_sql import LABELED_GRAPH_CTE
from tests.support import rows, run_sql

Adjacency = dict[str, set[str]]


def build_adjacency(
    accounts: Iterable[str], edges: Iterable[tuple[str, str]]
) -> Adjacency:
    neighbors = {account: set() for account in accounts}
    for src, dst in edges:
        neighbors[dst].add(src)
    return neighbors


def load_graph(data_dir: str, table: str) -> Adjacency:
    """Load the training graph for ``txn_history`` or the scoring graph for ``txn_incoming``."""
    accounts = run_sql(
        data_dir, f"SELECT DISTINCT acc_num FROM {table} WHERE acc_num IS NOT NULL"
    )
    edges = run_sql(
        data_dir, TRAINING_EDGES_SQL if table == "txn_history" else SCORING_EDGES_SQL
    )
    return build_adjacency(accounts["acc_num"].to_pylist(), rows(edges))


def filter_intra_group_edges(graph: Adjacency, groups: dict) -> Adjacency:
    return {
        a: {b for b in graph[a] if b in groups and groups[b] == groups[a]}
        for a in groups
    }


def distances(graph: Adjacency, sources: Iterable[str]) -> dict[str, int]:
    hops = dict.fromkeys(sources, 0)
    queue = list(hops)
    for account in queue:
        for neighbor in graph[account].difference(hops):
            hops[neighbor] = hops[account] + 1
            queue.append(neighbor)
    return hops


def components(graph: Adjacency) -> dict[str, tuple[str, int]]:
    """Map each account to the minimum account ID and the size of its connected component."""
    component_by_account = {}
    for account in graph:
        if account not in component_by_account:
            members = distances(graph, [account])
            component_by_account.update(
                dict.fromkeys(members, (min(members), len(members)))
            )
    return component_by_account


def modularity(graph: Adjacency, community: dict[str, str]) -> float:
    internal_degree = 0
    volumes = dict.fromkeys(community.values(), 0)
    for account, neighbors in graph.items():
        volumes[community[account]] += len(neighbors - {account})
        internal_degree += sum(
            community[neighbor] == community[account]
            for neighbor in neighbors - {account}
        )
    total_degree = sum(volumes.values())
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


@dataclass
class DenseGraph:
    """The labeled training graph as dense matrices; ``mean`` is the row-normalized adjacency."""

    accounts: list[str]
    features: np.ndarray
    mean: np.ndarray
    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, data_dir: str) -> DenseGraph:
        select_sql = """SELECT acc_num, x, class_no, weight
            FROM inputs JOIN labeled USING (acc_num) JOIN classes USING (class_no)"""
        accounts, *columns = zip(
            *rows(run_sql(data_dir, build_statement(LABELED_GRAPH_CTE, select_sql)))
        )
        features, classes, weights = map(np.array, columns)
        graph = load_graph(data_dir, "txn_history")
        adjacency = np.array(
            [[other in graph[account] for other in accounts] for account in accounts]
        )
        mean = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        return cls(list(accounts), features, mean, classes, weights)

    def logits(
        self, network: Network, dropout_mask: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Run the forward pass. Accepts complex values to support complex-step differentiation."""

        def apply_layer(inputs: np.ndarray, params: np.ndarray) -> np.ndarray:
            return np.hstack([self.mean @ inputs, inputs]) @ params[:-1] + params[-1]

        pre_activations = apply_layer(self.features, network.first)
        return apply_layer(
            pre_activations * (pre_activations.real > 0) * dropout_mask, network.second
        )

    def loss(self, network: Network, dropout_mask: np.ndarray | float = 1.0) -> complex:
        logits = self.logits(network, dropout_mask)
        cross_entropy = (
            np.log(np.exp(logits).sum(axis=1))
            - logits[range(len(logits)), self.classes]
        )
        return self.weights @ cross_entropy / self.weights.sum()

    def slope(
        self,
        network: Network,
        direction: Network,
        dropout_mask: np.ndarray | float = 1.0,
    ) -> float:
        """Compute the directional derivative of the loss using the complex-step method."""
        perturbed = Network(
            *(layer + 1e-20j * step for layer, step in zip(network, direction))
        )
        return self.loss(perturbed, dropout_mask).imag / 1e-20
