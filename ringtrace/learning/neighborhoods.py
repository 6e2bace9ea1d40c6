"""Graph inputs for the network: precomputed per-account features and message-passing neighbors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ringtrace.functions.columns import to_sql_list
from ringtrace.operators.graph import AccountGraph
from ringtrace.runtime.scratch import materialize, materialize_with_metrics
from ringtrace.settings import FEATURES

# Above this many listed neighbors, an account's neighbors are pooled and summed across many tasks.
HUB_DEGREE = 20_000


@dataclass(frozen=True)
class Neighborhoods:
    """A graph and its ``accounts``, with ``degree``, ``listed_neighbors`` and ``inputs`` columns.

    ``inputs`` concatenates the mean neighbor features and the account's own features. It does not
    depend on the weights, so it is computed once for all models and training steps. No account in
    ``graph`` has more than ``HUB_DEGREE`` listed neighbors.
    """

    accounts: DataFrame
    graph: AccountGraph

    def batches(self, condition: str) -> Neighborhoods:
        """Filter to the batches that match a SQL condition on the ``by`` columns."""
        return Neighborhoods(
            self.accounts.where(condition), self.graph.batches(condition)
        )


def with_neighbor_mean(features: DataFrame, graph: AccountGraph) -> DataFrame:
    """Add ``degree`` and ``neighbor_mean``, which is all zeros for an account without neighbors."""
    join_keys = [*graph.by, "acc_num"]
    feature_cols = [f"part_{index}" for index in range(len(FEATURES))]
    values = features.selectExpr(
        *join_keys, *[f"features[{i}] AS {c}" for i, c in enumerate(feature_cols)]
    )
    mean_exprs = to_sql_list(
        f"coalesce({column} / neighbors, 0D)" for column in feature_cols
    )
    return features.join(
        graph.neighbor_sums(values, feature_cols), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "features",
        "coalesce(neighbors, 0) AS degree",
        "coalesce(listed_neighbors, 0) AS listed_neighbors",
        f"array({mean_exprs}) AS neighbor_mean",
    )


def build_neighborhoods(features: DataFrame, graph: AccountGraph) -> Neighborhoods:
    """Build neighborhoods from (acc_num, features) rows and the graph over those accounts."""
    inputs = with_neighbor_mean(features, graph).selectExpr(
        *graph.by,
        "acc_num",
        "degree",
        "listed_neighbors",
        "concat(neighbor_mean, features) AS inputs",
    )
    is_hub = f"listed_neighbors > {HUB_DEGREE}"
    accounts, metrics = materialize_with_metrics(inputs, hubs=f"count_if({is_hub})")
    if metrics["hubs"]:
        hubs = materialize(accounts.where(is_hub).select(*graph.by, "acc_num"))
        graph = graph.with_hubs_pooled(hubs)
    return Neighborhoods(accounts, graph)
