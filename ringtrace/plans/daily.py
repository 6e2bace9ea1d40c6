"""Incrementally update stored tables from daily batches.

Each job processes only the dates not yet applied to its store, so jobs are idempotent and resume
after a restart. A backlog is merged ``days_per_commit`` days at a time, which gives the same result
as merging day by day with fewer scans of the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.profiles import PROFILE_COLUMNS, build_account_profiles
from ringtrace.plans.scoring import get_batch_dates, score_batch
from ringtrace.runtime.scratch import materialize, scratch_scope
from ringtrace.sources.models import Model
from ringtrace.sources.store import Append, Store, Upsert

DAYS_PER_COMMIT = 7

_DAY_KEY = ["batch_date"]


def append_daily_runs(
    store: Store,
    deliveries: DataFrame,
    model: Model,
    overrides: DataFrame | None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> None:
    """Score each new day independently and append its nodes and edges, partitioned by ``batch_date``."""
    date_chunks = _chunk_dates(
        _get_unprocessed_dates(store, deliveries), days_per_commit
    )
    for dates in date_chunks if date_chunks or store.tables else [[]]:
        with scratch_scope(store.spark):
            tables = score_batch(
                _filter_by_dates(deliveries, dates), model, overrides, _DAY_KEY
            ).graph_tables()
            changes = {
                name: Append(df, partition_by=_DAY_KEY) for name, df in tables.items()
            }
            store.commit(changes, map(str, dates))


def init_account_nodes(store: Store, history: DataFrame) -> None:
    """Initialize the ``accounts`` table from historical profiles if it does not exist."""
    if "accounts" not in store.tables:
        nodes = build_account_profiles(history).selectExpr(
            "*", "date(NULL) AS last_batch", "0L AS batches", "true AS in_history"
        )
        store.commit({"accounts": Upsert(nodes, ["acc_num"])})


def upsert_account_nodes(
    store: Store, deliveries: DataFrame, days_per_commit: int = DAYS_PER_COMMIT
) -> None:
    """Upsert each account's latest daily profile and its batch count into ``accounts``."""
    dates = _get_unprocessed_dates(store, deliveries)
    with scratch_scope(store.spark):
        profiles = materialize(
            build_account_profiles(_filter_by_dates(deliveries, dates), _DAY_KEY)
        )
        for chunk in _chunk_dates(dates, days_per_commit):
            store.commit(
                {
                    "accounts": build_node_upsert(
                        store, _filter_by_dates(profiles, chunk)
                    )
                },
                map(str, chunk),
            )


def build_node_upsert(store: Store, daily_profiles: DataFrame) -> Upsert:
    """Build an upsert that merges daily profiles with the matching stored account nodes."""
    initial_cols = aliased_exprs(
        last_batch="batch_date", batches="1L", in_history="false"
    )
    merge_aggs = aliased_exprs(
        profile=f"max_by(struct({to_sql_list(PROFILE_COLUMNS)}), struct(last_batch))",
        last_batch="max(last_batch)",
        batches="sum(batches)",
        in_history="bool_or(in_history)",
    )
    updates = daily_profiles.select("acc_num", *PROFILE_COLUMNS, *initial_cols)
    nodes = (
        updates.unionByName(
            store.lookup("accounts", updates.select("acc_num"), like=updates)
        )
        .groupBy("acc_num")
        .agg(*merge_aggs)
        .select("acc_num", "profile.*", "last_batch", "batches", "in_history")
    )
    return Upsert(nodes, ["acc_num"])


def upsert_memberships(
    store: Store,
    deliveries: DataFrame,
    model: Model,
    overrides: DataFrame | None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> None:
    """Score each new day independently and insert, update or delete its accounts in ``memberships``."""
    dates = _get_unprocessed_dates(store, deliveries)
    if not dates and store.tables:
        return
    if store.applied and str(dates[0]) < max(store.applied):
        raise ValueError(
            f"{dates[0]} arrives after {max(store.applied)}; days must come in order"
        )
    with scratch_scope(store.spark):
        decisions = score_batch(
            _filter_by_dates(deliveries, dates), model, overrides, _DAY_KEY
        ).decisions
        for chunk in _chunk_dates(dates, days_per_commit) or [[]]:
            changes = build_membership_upsert(store, _filter_by_dates(decisions, chunk))
            store.commit({"memberships": changes}, map(str, chunk))


def build_membership_upsert(store: Store, decisions: DataFrame) -> Upsert:
    """Build an upsert of each account's latest streak of days in one ring, including stored days."""
    initial_cols = aliased_exprs(
        since_batch="batch_date", last_batch="batch_date", confirmations="1L"
    )
    streak_aggs = aliased_exprs(
        since_batch="min(since_batch)",
        last_batch="max(last_batch)",
        confirmations="sum(confirmations)",
    )
    updates = decisions.select("acc_num", "fraud_ring_id", *initial_cols)
    stored = store.lookup("memberships", updates.select("acc_num"), like=updates)
    account_window = "OVER (PARTITION BY acc_num)"
    other_ring_date = "IF(fraud_ring_id = final_ring, NULL, last_batch)"
    latest_streaks = (
        updates.selectExpr("*", "false AS is_stored")
        .unionByName(stored.selectExpr("*", "true AS is_stored"))
        .selectExpr(
            "*",
            f"max_by(fraud_ring_id, last_batch) {account_window} AS final_ring",
            f"bool_or(is_stored) {account_window} AS was_member",
        )
        .where("final_ring != 0 OR was_member")
        .selectExpr("*", f"max({other_ring_date}) {account_window} AS broken")
        .where("broken IS NULL OR last_batch > broken")
        .groupBy("acc_num", "fraud_ring_id")
        .agg(*streak_aggs)
    )
    return Upsert(latest_streaks, ["acc_num"], delete_if="fraud_ring_id = 0")


def _get_unprocessed_dates(store: Store, deliveries: DataFrame) -> list[date]:
    applied = set(store.applied)
    return [day for day in get_batch_dates(deliveries) if str(day) not in applied]


def _filter_by_dates(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    return df.where(F.col("batch_date").isin(list(dates)))


def _chunk_dates(dates: list[date], size: int) -> list[list[date]]:
    return [dates[start : start + size] for start in range(0, len(dates), size)]
