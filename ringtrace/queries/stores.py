"""Jobs that write or maintain stored tables and return the results read back from the store."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.plans import daily
from ringtrace.plans.batch import Batch
from ringtrace.plans.incremental import (
    apply_delivery,
    edge_changes,
    profile_changes,
    stored_edges,
    read_stored_profiles,
)
from ringtrace.plans.rescoring import update_predictions
from ringtrace.plans.training import replace_graph
from ringtrace.queries.tables import Tables
from ringtrace.settings import TRAINING_FEATURES, TRAINING_LINKS
from ringtrace.sources import property_graph
from ringtrace.sources.store import Store


def graph_replace_export(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the stored graph with the training graph and return nodes with scaled features."""
    tables = Tables(spark, folder)
    store = tables.new_store("graph")
    replace_graph(store, Batch(tables.history(), TRAINING_LINKS, TRAINING_FEATURES))
    return property_graph.read_account_nodes(store)


def graph_scoring_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the scored batch as bulk-load CSVs and return nodes with edge counts and ring IDs."""
    store = _export_scored_batch(Tables(spark, folder))
    rings = property_graph.read_graph_table(store, "in_fraud_ring").drop("type")
    return property_graph.read_account_nodes(store).join(rings, "acc_num", "left")


def graph_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RELATED and IN_FRAUD_RING edges read back from the bulk-load export."""
    return property_graph.read_relationships(
        _export_scored_batch(Tables(spark, folder))
    )


def ring_member_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 50 (account, ring) matches in the exported graph."""
    store = _export_scored_batch(Tables(spark, folder), without={"related"})
    return property_graph.get_first_ring_matches(store)


def graph_append_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Append each daily scoring run to the graph store and return node and edge counts per day."""
    tables = Tables(spark, folder)
    store = tables.new_store("graph")
    daily.append_daily_runs(
        store, tables.incoming(), tables.model(), tables.overrides()
    )
    return property_graph.count_nodes_and_edges_by_run(store, "batch_date")


def account_node_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily profiles into the historical nodes and return the latest node per account."""
    tables = Tables(spark, folder)
    store = tables.new_store("accounts")
    daily.init_account_nodes(store, tables.history())
    daily.upsert_account_nodes(store, tables.incoming())
    return store.read("accounts")


def ring_membership_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert daily ring memberships and return each account's current ring and start date."""
    tables = Tables(spark, folder)
    store = tables.new_store("memberships")
    daily.upsert_memberships(
        store, tables.incoming(), tables.model(), tables.overrides()
    )
    return store.read("memberships")


def profile_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build lifetime profiles by incrementally merging the history, backlog and latest day."""
    tables = Tables(spark, folder)
    store = tables.new_store("profiles")
    incoming = tables.incoming()
    is_latest = F.col("batch_date") == F.lit(
        incoming.agg(F.max("batch_date")).first()[0]
    )
    apply_delivery(store, "history", tables.history(), profile_changes)
    apply_delivery(
        store, "backlog", incoming.where(~is_latest), profile_changes, source_no=1
    )
    apply_delivery(
        store, "latest", incoming.where(is_latest), profile_changes, source_no=1
    )
    return read_stored_profiles(store)


def edges_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge incoming transactions into the stored training graph and flag the new edges."""
    tables = Tables(spark, folder)
    store = tables.new_store("edges")
    compute_changes = partial(edge_changes, rules=TRAINING_LINKS)
    apply_delivery(store, "history", tables.history(), compute_changes)
    apply_delivery(store, "incoming", tables.incoming(), compute_changes, source_no=1)
    is_new_expr = f"since_version = {store.version} AS is_new"
    return stored_edges(store).selectExpr("src", "dst", is_new_expr)


def rescore_after_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's stored lifetime-graph prediction before and after the latest day."""
    tables = Tables(spark, folder)
    store = tables.new_store("predictions")
    history = tables.history()
    incoming = tables.incoming()
    model = replace(tables.model(), encoder=Batch(history, TRAINING_LINKS).encoder)
    latest_date = tables.read("txn_incoming").agg(F.max("batch_date")).first()[0]
    is_latest = F.coalesce(F.col("batch_date") == F.lit(latest_date), F.lit(False))
    sort_key = F.expr(
        "named_struct('source', int(batch_date IS NOT NULL), 'row', row_seq)"
    )
    all_txns = history.unionByName(incoming, True).withColumn("row_seq", sort_key)

    accounts = all_txns.groupBy("acc_num").agg(
        F.bool_or(is_latest).alias("in_delivery")
    )
    for stage, txns in (("before", all_txns.where(~is_latest)), ("after", all_txns)):
        update_predictions(store, f"{stage} {latest_date}", txns, model)
        predictions = store.read("predictions").toDF(
            "acc_num", f"class_{stage}", f"score_{stage}"
        )
        accounts = accounts.join(predictions, "acc_num", "left")
    return accounts


def _export_scored_batch(tables: Tables, without: Collection[str] = ()) -> Store:
    store = tables.new_store("bulk-load")
    graph_tables = tables.scored().graph_tables()
    export_tables = {
        name: df for name, df in graph_tables.items() if name not in without
    }
    property_graph.export_for_bulk_load(store, export_tables)
    return store
