"""Streaming jobs that process all available input and return their final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.plans.incremental import stored_edges, read_stored_profiles
from ringtrace.queries.tables import Tables
from ringtrace.sources.store import Store
from ringtrace.streaming import transactions
from ringtrace.streaming.feeds import Feed, await_all
from ringtrace.streaming.requests import serve_requests
from ringtrace.streaming.sessions import maintain_sessions, shared_sessions


def stream_transaction_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the transaction feed exactly once, dropping rows with no account."""
    feed, output_dir = _prepare_stream(Tables(spark, folder))
    await_all(*transactions.land_transactions(feed, output_dir))
    return transactions.read_landed(spark, output_dir)


def stream_account_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Update account profiles incrementally as transactions arrive."""
    feed, output_dir = _prepare_stream(Tables(spark, folder))
    await_all(transactions.maintain_profiles(feed, output_dir))
    return read_stored_profiles(Store(spark, output_dir))


def stream_burst_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain burst edges, correcting them for late-arriving transactions."""
    feed, output_dir = _prepare_stream(Tables(spark, folder))
    await_all(transactions.maintain_edges(feed, output_dir, ["burst"]))
    return stored_edges(Store(spark, output_dir)).select("src", "dst")


def stream_shared_ip_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Add each shared-IP edge as soon as both accounts are active on the IP."""
    feed, output_dir = _prepare_stream(Tables(spark, folder))
    await_all(transactions.maintain_edges(feed, output_dir, ["ip"]))
    return stored_edges(Store(spark, output_dir)).select("src", "dst")


def stream_scoring_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the full scoring graph (IP, zip and burst edges) as transactions arrive."""
    feed, output_dir = _prepare_stream(Tables(spark, folder))
    await_all(transactions.maintain_edges(feed, output_dir))
    return stored_edges(Store(spark, output_dir)).select("src", "dst")


def stream_burst_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sessions in which multiple accounts transact in quick succession from one IP."""
    feed, output_dir = _prepare_stream(Tables(spark, folder))
    await_all(maintain_sessions(feed, output_dir))
    return shared_sessions(Store(spark, output_dir))


def stream_ring_ip_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit alerts for transactions from an IP shared by members of a known ring."""
    tables = Tables(spark, folder)
    feed, output_dir = _prepare_stream(tables)
    await_all(transactions.alert_on_ring_ips(feed, tables.history(), output_dir))
    return Store(spark, output_dir).read("alerts")


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring service and return one response per request."""
    tables = Tables(spark, folder)
    feed, output_dir = _prepare_stream(tables, "score_requests")
    await_all(serve_requests(feed, tables.model(), tables.overrides(), output_dir))
    return Store(spark, output_dir).read("answers")


def _prepare_stream(tables: Tables, name: str = "txn_incoming") -> tuple[Feed, str]:
    return Feed(tables.spark, tables.path(name)), tables.new_folder("stream")
