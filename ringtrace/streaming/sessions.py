"""Sessionization of transactions by IP address, based on an inactivity gap.

``session_window`` requires a watermark, which would drop late rows, and shuffles all rows for an IP
to one task. Instead, rows are pre-aggregated into time buckets (slots) as wide as the gap. All rows
in a slot belong to one session, so even a high-volume gateway IP has one span per slot to merge.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringtrace.functions.columns import aliased_exprs
from ringtrace.operators.bursts import EVENT_COLUMNS, time_bucket, filter_burst_events
from ringtrace.plans.incremental import SLOT_COLUMNS, Changes, read_slots
from ringtrace.runtime.scratch import materialize
from ringtrace.settings import SCORING_LINKS
from ringtrace.sources.store import Append, Store, Upsert
from ringtrace.sources.transactions import conform_to_schema
from ringtrace.streaming.feeds import Feed, deduplicate_stream

_SESSION_KEYS = ["ip_address", "start_time"]
_SESSION_AGGREGATES = {
    "end_time": "max(end_time)",
    "n_rows": "sum(n_rows)",
    "total_amt": "sum(total_amt)",
}


def maintain_sessions(
    feed: Feed, folder: str, max_gap_s: int = SCORING_LINKS.max_gap_s
) -> StreamingQuery:
    """Incrementally update the ``sessions`` table, deduplicating input by ``row_seq``."""
    events = filter_burst_events(conform_to_schema(feed.transactions())).select(
        *EVENT_COLUMNS, "amt"
    )
    build_changes = partial(session_changes, max_gap_s=max_gap_s)
    return feed.merge_into(
        deduplicate_stream(events, ["row_seq"]), folder, build_changes
    )


def shared_sessions(store: Store) -> DataFrame:
    """Return the stored sessions with at least two distinct accounts."""
    return store.read("sessions").where("accounts > 1")


def session_changes(store: Store, rows: DataFrame, max_gap_s: int) -> Changes:
    """Build upserts for new, extended or merged sessions, and deletes for superseded ones."""
    visit_aggs = aliased_exprs(
        first_time="min(unix_time)",
        end_time="max(unix_time)",
        n_rows="count(*)",
        total_amt="coalesce(sum(amt), 0D)",
    )
    visits = materialize(
        rows.groupBy(
            "ip_address", *aliased_exprs(slot=time_bucket(max_gap_s)), "acc_num"
        ).agg(*visit_aggs)
    )
    slot_aggs = aliased_exprs(
        first_time="min(first_time)", **_SESSION_AGGREGATES, is_new="true"
    )
    spans = visits.groupBy(*SLOT_COLUMNS).agg(*slot_aggs).drop("slot")
    if "sessions" in store.tables:
        stored_sessions = _read_adjacent_sessions(store, visits, max_gap_s)
        spans = spans.union(
            stored_sessions.selectExpr(*_SESSION_KEYS, *_SESSION_AGGREGATES, "false")
        )
    spans = materialize(_sessionize(spans, max_gap_s))

    first_slot, last_slot = (
        time_bucket(max_gap_s, column) for column in ("start_time", "end_time")
    )
    session_slots = materialize(
        spans.groupBy(*_SESSION_KEYS)
        .agg(*aliased_exprs(**_SESSION_AGGREGATES, changed="bool_or(is_new)"))
        .where("changed")
        .selectExpr("*", f"explode(sequence({first_slot}, {last_slot})) AS slot")
    )
    all_visitors = new_visitors = visits.select(*SLOT_COLUMNS, "acc_num")
    if "visitors" in store.tables:
        all_visitors = new_visitors.union(
            read_slots(store, "visitors", session_slots.select(*SLOT_COLUMNS))
        )
    sessions = (
        all_visitors.join(session_slots, SLOT_COLUMNS)
        .groupBy(*_SESSION_KEYS, *_SESSION_AGGREGATES)
        .agg(*aliased_exprs(accounts="count(DISTINCT acc_num)"))
        .select(*_SESSION_KEYS, "end_time", "n_rows", "accounts", "total_amt")
    )
    tombstones = spans.where("NOT is_new AND first_time != start_time").selectExpr(
        "ip_address", "first_time AS start_time"
    )
    upserts = sessions.unionByName(tombstones, allowMissingColumns=True)
    return {
        "sessions": Upsert(
            upserts, _SESSION_KEYS, delete_if="n_rows IS NULL", lookup_by=["ip_address"]
        ),
        "visitors": Append(new_visitors, lookup_by=SLOT_COLUMNS),
    }


def _read_adjacent_sessions(
    store: Store, visits: DataFrame, max_gap_s: int
) -> DataFrame:
    """Read stored sessions that overlap or adjoin the slot range of their IP's new visits."""
    range_aggs = aliased_exprs(first_slot="min(slot)", last_slot="max(slot)")
    slot_ranges = visits.groupBy("ip_address").agg(*range_aggs)
    return (
        store.read("sessions", slot_ranges.select("ip_address"))
        .join(slot_ranges, "ip_address")
        .where(f"{time_bucket(max_gap_s, 'end_time')} >= first_slot - 1")
        .where(f"{time_bucket(max_gap_s, 'start_time')} <= last_slot + 1")
    )


def _sessionize(spans: DataFrame, max_gap_s: int) -> DataFrame:
    """Assign each span to a session by adding the session's ``start_time``."""
    window_prefix = "PARTITION BY ip_address ORDER BY first_time, is_new ROWS BETWEEN UNBOUNDED PRECEDING"
    gap_expr = f"try_subtract(first_time, max(end_time) OVER ({window_prefix} AND 1 PRECEDING))"
    flagged_spans = spans.selectExpr(
        "*", f"IF({gap_expr} < {max_gap_s}, NULL, first_time) AS opens"
    )
    start_expr = f"max(opens) OVER ({window_prefix} AND CURRENT ROW) AS start_time"
    return flagged_spans.selectExpr(*spans.columns, start_expr)
