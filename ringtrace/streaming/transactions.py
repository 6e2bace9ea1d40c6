"""Streaming jobs that land transactions and maintain the profile, edge and alert tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ringtrace.operators.bursts import EVENT_COLUMNS
from ringtrace.operators.labels import label_accounts
from ringtrace.operators.ring_analysis import find_shared_ring_ips
from ringtrace.operators.rings import ring_members
from ringtrace.plans.incremental import Changes, edge_changes, profile_changes
from ringtrace.runtime.scratch import materialize, scratch_scope
from ringtrace.settings import LINK_FAMILIES, SCORING_LINKS, LinkRules
from ringtrace.sources.store import Append, Replace, Store
from ringtrace.sources.transactions import clean_transactions, conform_to_schema
from ringtrace.streaming.feeds import DELIVERY_SCHEMA, Feed, deduplicate_stream

_ALERT_KEYS = ["row_seq", "fraud_ring_id"]


def land_transactions(feed: Feed, folder: str) -> list[StreamingQuery]:
    """Append deduplicated rows to ``landed``, or to ``quarantine`` if ``acc_num`` is null.

    Both tables are partitioned by ``batch_date``.
    """
    transactions = conform_to_schema(feed.transactions(), ["batch_date"])
    sink_filters = {"landed": "acc_num IS NOT NULL", "quarantine": "acc_num IS NULL"}
    return [
        feed.append_to(
            deduplicate_stream(transactions.where(condition), ["row_seq"]),
            f"{folder}/{name}",
            ["batch_date"],
        )
        for name, condition in sink_filters.items()
    ]


def read_landed(spark: SparkSession, folder: str, name: str = "landed") -> DataFrame:
    df = spark.read.schema(DELIVERY_SCHEMA).parquet(f"{folder}/{name}/table")
    return df.selectExpr("row_seq", "batch_date", "* EXCEPT (row_seq, batch_date)")


def maintain_profiles(feed: Feed, folder: str) -> StreamingQuery:
    """Upsert account profiles for each micro-batch. Read them with ``read_stored_profiles``."""
    return feed.merge_into(
        clean_transactions(feed.transactions()), folder, profile_changes
    )


def maintain_edges(
    feed: Feed,
    folder: str,
    families: Sequence[str] = LINK_FAMILIES,
    rules: LinkRules = SCORING_LINKS,
) -> StreamingQuery:
    """Add qualifying edges and retract invalidated burst edges.

    Read the result with ``stored_edges``.
    """
    events = clean_transactions(feed.transactions()).select(
        *EVENT_COLUMNS, "trans_num", "zip"
    )
    return feed.merge_into(
        events, folder, partial(edge_changes, rules=rules, families=families)
    )


def alert_on_ring_ips(feed: Feed, history: DataFrame, folder: str) -> StreamingQuery:
    """Append one row to ``alerts`` for each incoming transaction and known ring sharing its IP.

    Ring IPs and members are written to ``watchlist/`` at startup, and each micro-batch looks up
    only the IPs and accounts it contains.
    """
    watchlist = Store(feed.spark, f"{folder}/watchlist")
    with scratch_scope(feed.spark):
        labels = materialize(label_accounts(history))
        ips = find_shared_ring_ips(history, labels).select(
            "ip_address", "fraud_ring_id"
        )
        members = Replace(ring_members(labels), lookup_by=["acc_num"])
        watchlist.commit(
            {"ips": Replace(ips, lookup_by=["ip_address"]), "members": members}
        )

    def build_changes(store: Store, batch_df: DataFrame) -> Changes:
        watchlist_ips = watchlist.read("ips", batch_df.select("ip_address"))
        matches = materialize(
            batch_df.join(watchlist_ips, "ip_address").dropDuplicates(_ALERT_KEYS)
        )
        members = watchlist.read("members", matches.select("acc_num"))
        alerts = (
            matches.join(
                store.lookup("alerts", matches.select(*_ALERT_KEYS), like=matches),
                _ALERT_KEYS,
                "left_anti",
            )
            .join(members.selectExpr("*", "true AS is_member"), members.columns, "left")
            .fillna({"is_member": False})
            .select(*_ALERT_KEYS, "acc_num", "ip_address", "unix_time", "is_member")
        )
        return {"alerts": Append(alerts, lookup_by=_ALERT_KEYS)}

    events = clean_transactions(feed.transactions()).select(*EVENT_COLUMNS)
    return feed.merge_into(events, folder, build_changes)
