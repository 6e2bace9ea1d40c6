"""Tests for scoring with multiple networks at once, using a synthetic graph."""

from __future__ import annotations

from pyspark.sql.types import ArrayType

from ringtrace.learning.inference import apply_networks
from ringtrace.learning.neighborhoods import Neighborhoods
from ringtrace.learning.training import init_network
from ringtrace.operators.graph import AccountGraph
from ringtrace.settings import ModelShape
from tests.support import assert_same_rows


def test_pooling_does_not_add_per_network_array_columns_to_edges(spark, monkeypatch):
    networks = {
        f"of_{units}": init_network(ModelShape(units, 3), 1) for units in (3, 8, 5)
    }
    ids_df = spark.range(40).selectExpr("id", "string(id) AS acc_num")
    inputs_expr = "transform(sequence(1, 20), n -> sin(id * n)) AS inputs"
    accounts_df = ids_df.selectExpr(
        "acc_num", "IF(id < 4, 10L, 0L) AS degree", inputs_expr
    )
    graph = AccountGraph(ids_df.selectExpr("acc_num AS src", "string(id % 4) AS dst"))
    original_map_in_arrow = type(accounts_df).mapInArrow
    array_column_counts = []

    def spy_map_in_arrow(df, *args):
        array_column_counts.append(
            sum(isinstance(field.dataType, ArrayType) for field in df.schema)
        )
        return original_map_in_arrow(df, *args)

    def compute_logits(account_graph: AccountGraph):
        scored_df = apply_networks(
            Neighborhoods(accounts_df, account_graph), networks, ["logits"]
        )
        return scored_df.selectExpr(
            "acc_num", *[f"{name}.logits AS {name}" for name in networks]
        )

    monkeypatch.setattr(type(accounts_df), "mapInArrow", spy_map_in_arrow)
    assert_same_rows(
        compute_logits(graph.with_hubs_pooled(ids_df.where("id < 2"))),
        compute_logits(graph),
    )
    assert set(array_column_counts) == {1}
