"""Incrementally update stored profiles and edges from a new delivery.

Each ``*_changes`` function looks up the stored rows affected by the new transactions and returns
only the changed rows. Batch jobs commit the changes with ``apply_delivery``; streaming jobs commit
once per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import aliased_exprs
from ringtrace.operators.bursts import (
    EVENT_COLUMNS,
    find_burst_pairs,
    time_bucket,
    filter_burst_events,
)
from ringtrace.operators.joins import tiled_join
from ringtrace.operators.links import (
    LINK_KEYS,
    PAIR,
    to_directed_edges,
    to_undirected_pairs,
)
from ringtrace.operators.profiles import (
    key_counts,
    merge_summaries,
    summaries_to_profiles,
    summarize_accounts,
)
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from ringtrace.runtime.session import run_in_parallel
from ringtrace.settings import LINK_FAMILIES, LinkRules
from ringtrace.sources.store import Append, Change, Store, Upsert

Changes = dict[str, Change]

SLOT_COLUMNS = ["ip_address", "slot"]

_KEY_COLUMNS = ["key_type", "key_value"]
_MEMBER_COLUMNS = [*_KEY_COLUMNS, "acc_num"]


def apply_delivery(
    store: Store,
    name: str,
    transactions: DataFrame,
    changes_for: Callable[[Store, DataFrame], Changes],
    source_no: int = 0,
) -> None:
    """Commit a delivery's changes, unless a delivery with this name has already been applied.

    Rows are ordered by ``source_no``, then by ``row_seq`` within each source.
    """
    if name not in store.applied:
        sort_key = F.expr(f"named_struct('source', {source_no}, 'row', row_seq)")
        with scratch_scope(store.spark):
            store.commit(
                changes_for(store, transactions.withColumn("row_seq", sort_key)), [name]
            )


def profile_changes(store: Store, transactions: DataFrame) -> Changes:
    """Return upserts for ``counts`` and ``summaries``, the state tables used to derive profiles."""
    counts = materialize(key_counts(transactions))
    if "summaries" not in store.tables:
        summaries = summarize_accounts(transactions, counts)
    else:
        counts = materialize(
            counts.unionByName(store.read("counts", counts.select(*_MEMBER_COLUMNS)))
            .groupBy(*_MEMBER_COLUMNS)
            .agg(
                *aliased_exprs(
                    n_rows="sum(n_rows)",
                    n_txns="sum(n_txns)",
                    first_seq="min(first_seq)",
                )
            )
        )
        new_summaries = materialize(summarize_accounts(transactions, counts))
        summaries = merge_summaries(
            store.read("summaries", new_summaries.select("acc_num")), new_summaries
        )
    return {
        "counts": Upsert(counts, _MEMBER_COLUMNS),
        "summaries": Upsert(summaries, ["acc_num"]),
    }


def read_stored_profiles(store: Store) -> DataFrame:
    return summaries_to_profiles(store.read("summaries"))


def edge_changes(
    store: Store,
    transactions: DataFrame,
    rules: LinkRules,
    families: Sequence[str] = LINK_FAMILIES,
) -> Changes:
    """Return changes to ``pairs``, which tracks each link's support, and to its state tables.

    Shared-key support is permanent. Bursts are counted because a late-arriving row can invalidate one.
    """
    tasks = []
    if key_types := [family for family in families if family in LINK_KEYS]:
        tasks.append(
            partial(
                _compute_key_support_delta,
                store,
                transactions,
                key_types,
                rules.min_txns,
            )
        )
    if "burst" in families:
        tasks.append(
            partial(_compute_burst_support_delta, store, transactions, rules.max_gap_s)
        )
    support_deltas, state_changes = zip(*run_in_parallel(store.spark, *tasks))
    support_aggs = {"shares_key": "bool_or(shares_key)", "bursts": "sum(bursts)"}
    pairs = (
        reduce(DataFrame.unionByName, support_deltas)
        .groupBy(*PAIR)
        .agg(*aliased_exprs(**support_aggs, since_version=f"{store.version + 1}L"))
        .where("shares_key OR bursts != 0")
    )
    if "pairs" in store.tables:
        pairs = materialize(pairs)
        stored_filter = f"FILTER (WHERE since_version <= {store.version})"
        is_unchanged = " AND ".join(
            f"{agg} <=> {agg} {stored_filter}" for agg in support_aggs.values()
        )
        pairs = (
            pairs.unionByName(store.read("pairs", pairs.select(*PAIR)))
            .groupBy(*PAIR)
            .agg(
                *aliased_exprs(
                    **support_aggs,
                    since_version="min(since_version)",
                    unchanged=is_unchanged,
                )
            )
            .where("NOT unchanged")
            .drop("unchanged")
        )
    changes = {
        name: change
        for task_changes in state_changes
        for name, change in task_changes.items()
    }
    return {**changes, "pairs": Upsert(pairs, PAIR)}


def stored_edges(store: Store) -> DataFrame:
    """Return the supported directed edges, with the store version in which each first appeared."""
    return to_directed_edges(
        store.read("pairs").where("shares_key OR bursts > 0"), ["since_version"]
    )


def read_slots(store: Store, name: str, slots: DataFrame) -> DataFrame:
    """Read the rows of an append-only table that match the given (ip_address, slot) keys.

    Deliveries arrive roughly in time order, so the slot range filter lets the scan skip older files.
    """
    slots, bounds = materialize_with_metrics(
        slots, earliest="min(slot)", latest="max(slot)"
    )
    return store.read(name, slots).where(
        F.col("slot").between(bounds["earliest"], bounds["latest"])
    )


def _compute_key_support_delta(
    store: Store, transactions: DataFrame, key_types: Sequence[str], min_txns: int
) -> tuple[DataFrame, Changes]:
    """Pair each newly active account on a key with all active accounts on that key."""
    counts = key_counts(transactions, key_types).drop("first_seq")
    activity = materialize(
        counts.selectExpr("*", "true AS touched", "false AS was_active")
    )
    if "activity" in store.tables:
        stored = store.read(
            "activity", materialize(activity.select(*_KEY_COLUMNS).distinct())
        )
        merge_aggs = aliased_exprs(
            n_rows="sum(n_rows)",
            n_txns="sum(n_txns)",
            touched="bool_or(touched)",
            was_active="bool_or(was_active)",
        )
        combined = activity.union(
            stored.selectExpr("*", "false", f"n_txns >= {min_txns}")
        )
        activity = materialize(combined.groupBy(*_MEMBER_COLUMNS).agg(*merge_aggs))
    active = activity.where(f"n_txns >= {min_txns}")
    newly_active = active.where("NOT was_active").selectExpr(
        *_KEY_COLUMNS, "acc_num AS src"
    )
    joined = tiled_join(
        newly_active,
        active.selectExpr(*_KEY_COLUMNS, "acc_num AS dst", "was_active"),
        _KEY_COLUMNS,
    )
    self_loops = active.where("touched AND n_rows > 1").select("acc_num", "acc_num")
    pairs = to_undirected_pairs(joined.where("was_active OR src < dst")).union(
        self_loops
    )
    updates = activity.where("touched").select(*counts.columns)
    changes = {"activity": Upsert(updates, _MEMBER_COLUMNS, lookup_by=_KEY_COLUMNS)}
    return pairs.selectExpr("*", "true AS shares_key", "0L AS bursts"), changes


def _compute_burst_support_delta(
    store: Store, transactions: DataFrame, max_gap_s: int
) -> tuple[DataFrame, Changes]:
    """Compute the difference in nearby burst counts with and without the new rows.

    A row can only create or invalidate bursts within ``max_gap_s`` of it, so only its own and
    adjacent time slots are read.
    """
    new_events = filter_burst_events(transactions).selectExpr(
        *EVENT_COLUMNS, f"{time_bucket(max_gap_s)} AS slot"
    )

    def count_bursts(events: DataFrame, sign: int) -> DataFrame:
        pairs = find_burst_pairs(events, max_gap_s)
        return pairs.selectExpr(
            *PAIR, "false AS shares_key", f"{sign} * bursts AS bursts"
        )

    changes = {"events": Append(new_events, lookup_by=SLOT_COLUMNS)}
    if "events" not in store.tables:
        return count_bursts(new_events, 1), changes
    slots = new_events.selectExpr(
        "ip_address", "explode(sequence(slot - 1, slot + 1)) AS slot"
    ).distinct()
    stored_events = materialize(read_slots(store, "events", slots))
    return (
        count_bursts(stored_events.unionByName(new_events), 1).union(
            count_bursts(stored_events, -1)
        ),
        changes,
    )
