"""Tests for the cost of community detection, using synthetic transactions."""

from __future__ import annotations

from ringtrace.operators.communities import find_communities
from ringtrace.operators.graph import AccountGraph, build_graph
from ringtrace.operators.links import find_links
from ringtrace.settings import TRAINING_LINKS
from tests import made_up
from tests.support import collect_by_account


def test_edges_are_scanned_once_across_all_iterations(spark):
    shared_zip_records = [{"acc_num": n, "zip": n // 5} for n in range(10)]
    bridge_records = [{"acc_num": n, "ip_address": "shared"} for n in (4, 5)]
    transactions_df = made_up.transactions(spark, *shared_zip_records, *bridge_records)
    links = find_links(transactions_df, TRAINING_LINKS)
    rows_read = spark.sparkContext.accumulator(0)
    edges_df = build_graph(links).direct

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    graph = AccountGraph(edges_df.mapInArrow(count_rows, edges_df.schema))
    communities_df = find_communities(
        transactions_df.select("acc_num").distinct(), links, graph
    )
    assert collect_by_account(communities_df, "community") == {
        str(n): str(n // 5 * 5) for n in range(10)
    }
    assert rows_read.value == edges_df.count()
