"""Detect bursts: transactions in quick succession from the same IP address."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.ordering import sample_cuts

EVENT_COLUMNS = ("ip_address", "unix_time", "row_seq", "acc_num")


def filter_burst_events(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null account, IP address or timestamp, which cannot be part of a burst."""
    return transactions.dropna(subset=["acc_num", "ip_address", "unix_time"])


def time_bucket(seconds: int, time_col: str = "unix_time") -> str:
    """Return a SQL expression for the index of the ``seconds``-wide bucket of ``time_col``."""
    return f"({time_col} DIV {seconds} - int({time_col} % {seconds} < 0))"


def find_burst_pairs(
    transactions: DataFrame, max_gap_s: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return account pairs (``acc_a <= acc_b``) with their ``bursts`` count and ``min_gap_s``.

    Each IP's rows are sorted by time, then input order; consecutive rows less than ``max_gap_s``
    apart form a burst. To handle skew from a gateway IP or a spike within one second, rows are
    range-partitioned into slices at sampled boundaries. Each boundary row is also appended to the
    preceding slice, so ``lead`` can find the successor of that slice's last row.
    """
    ip_keys = [*by, "ip_address"]
    order_by = ["unix_time", "row_seq", "acc_num"]
    events = filter_burst_events(transactions).select(*by, *EVENT_COLUMNS)
    bounds = sample_cuts(events, order_by, within=ip_keys)
    if bounds.saw_copies:
        # A row sampled twice is heavily duplicated. Range boundaries cannot split identical rows,
        # so pre-aggregate them.
        events = bounds.assign(
            events.groupBy(*events.columns).agg(*aliased_exprs(copies="count(*)"))
        )
    else:
        events = bounds.assign(events.selectExpr("*", "1L AS copies"))
    if bounds.count:
        boundary_rows = events.sparkSession.range(0, 1, 1, 1).select(
            F.posexplode(bounds.rows)
        )
        events = events.unionByName(
            boundary_rows.selectExpr("col.*", "1L AS copies", "pos AS slice")
        )
    over_clause = f"OVER (PARTITION BY {to_sql_list(ip_keys)}, slice ORDER BY {to_sql_list(order_by)})"
    with_next_event = events.selectExpr(
        *by,
        "acc_num",
        "copies",
        f"lead(acc_num) {over_clause} AS next_acc",
        f"try_subtract(lead(unix_time) {over_clause}, unix_time) AS next_gap",
    )
    return (
        with_next_event.selectExpr(
            *by,
            "acc_num",
            "stack(2, next_acc, next_gap, 1L, acc_num, 0L, copies - 1) AS (other, gap, times)",
        )
        .where(f"gap < {max_gap_s} AND times > 0")
        .groupBy(
            *by,
            *aliased_exprs(
                acc_a="least(acc_num, other)", acc_b="greatest(acc_num, other)"
            ),
        )
        .agg(*aliased_exprs(bursts="sum(times)", min_gap_s="min(gap)"))
    )
