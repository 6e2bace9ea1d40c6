"""Queries for analyzing labeled fraud rings and their neighboring accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.operators import ring_analysis
from ringtrace.operators.graph import build_graph
from ringtrace.operators.labels import label_accounts
from ringtrace.operators.rings import ring_members
from ringtrace.queries.tables import Tables
from ringtrace.runtime.scratch import materialize
from ringtrace.runtime.session import run_in_parallel
from ringtrace.sources.reports import read_report, build_ring_report


def known_ring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labeled rings as flat and nested JSON reports, then read back and join both."""
    tables = Tables(spark, folder)
    members_df = materialize(ring_members(label_accounts(tables.history())))
    flat_report, nested_report = run_in_parallel(
        spark,
        lambda: build_ring_report(members_df),
        lambda: build_ring_report(members_df, nested=True),
    )
    store = tables.new_store("reports")
    store.commit({"flat": flat_report, "nested": nested_report})
    nested_df = read_report(store, "nested", nested=True).withColumnRenamed(
        "accounts", "members"
    )
    return read_report(store, "flat").join(nested_df, "fraud_ring_id")


def known_ring_cohesion(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each labeled ring's internal edge density and external connectivity."""
    labels_df, links = Tables(spark, folder).labels_and_links()
    return ring_analysis.ring_cohesion(labels_df, build_graph(links))


def ring_to_ring_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find linked pairs of labeled rings, which may belong to the same fraud operation."""
    return ring_analysis.links_between_rings(*Tables(spark, folder).labels_and_links())


def ring_shared_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ring's top five shared IPs and how many non-members blocking each would affect."""
    history_df = Tables(spark, folder).history()
    return ring_analysis.most_shared_ips(
        history_df, materialize(label_accounts(history_df))
    )


def suspect_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts labeled clean that are directly linked to ring members."""
    labels_df, links = Tables(spark, folder).labels_and_links()
    return ring_analysis.clean_neighbors_of_rings(labels_df, build_graph(links))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate amount quantiles for each labeled ring and for the clean accounts."""
    history_df = Tables(spark, folder).history()
    return ring_analysis.amount_quantiles(history_df, label_accounts(history_df))
