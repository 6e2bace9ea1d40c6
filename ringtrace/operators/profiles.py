"""Account profiles: per-account aggregates of spend, location, time and IP usage.

A profile is a projection of a summary, and summaries from different deliveries can be merged.
High-volume accounts are aggregated map-side with fixed-size state per group, so an account with a
third of all rows, or with millions of IPs, does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.ordering import sample_cuts

KEY_COLUMNS = {"ip": "ip_address", "zip": "zip", "state": "state"}
ACCOUNT_KEY_TYPE = "account"

_ACTIVITY_AGGS = {
    "n_rows": "count(*)",
    "n_txns": "count(trans_num)",
    "first_seq": "min(row_seq)",
}
_TOTALS_AGGS = {
    "amt_n": "count(amt)",
    "amt_mean": "avg(amt)",
    "amt_squares": "var_pop(amt) * count(amt)",
    "trans_count": "count(trans_num)",
    "ip_trans_freq": "count(trans_num, ip_address)",
    "pop_n": "count(city_pop)",
    "pop_mean": "avg(city_pop)",
    "time_n": "count(unix_time)",
    "time_mean": "avg(unix_time)",
    "first_time": "min(unix_time)",
    "last_time": "max(unix_time)",
}
_TOTALS_STRUCT = (
    f"struct({to_sql_list(f'{sql} AS {name}' for name, sql in _TOTALS_AGGS.items())})"
)

# For each key type, select the value with the lowest rank, breaking ties by smallest value.
_RANK_EXPRS = {"state": "-n_rows", "ip": "-n_rows", "zip": "first_seq"}

_PROFILE_EXPRS = {
    "amt_mean": "amt_mean",
    "amt_std": "IF(amt_n > 1, sqrt(amt_squares / (amt_n - 1)), 0D)",
    "trans_count": "trans_count",
    "state": "coalesce(leading_state.value, 'Unknown')",
    "zip": "leading_zip.value",
    "city_pop": "pop_mean",
    "unix_time_mean": "time_mean",
    "time_span": "try_subtract(last_time, first_time)",
    "ip_address": "coalesce(leading_ip.value, 'Unknown')",
    "ip_trans_freq": "ip_trans_freq",
}
PROFILE_COLUMNS = tuple(_PROFILE_EXPRS)


def key_counts(
    transactions: DataFrame,
    key_types: Sequence[str] = tuple(KEY_COLUMNS),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each account's activity per IP, zip or state.

    ``n_rows`` counts all rows, ``n_txns`` counts those with a transaction id, and ``first_seq`` is
    the position of the earliest row in input order.
    """
    keys = {key_type: KEY_COLUMNS[key_type] for key_type in key_types}
    return _group_by_key(transactions, keys, by).agg(*aliased_exprs(**_ACTIVITY_AGGS))


def counts_and_totals(transactions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all ``key_counts`` and one ``totals`` row per account in the same pass.

    A typical account's rows are too scattered for map-side aggregation, so they are shuffled
    unaggregated, once rather than once per key. Only skewed accounts are pre-aggregated.
    """
    totals_expr = f"IF(key_type = '{ACCOUNT_KEY_TYPE}', {_TOTALS_STRUCT}, NULL)"
    account_cols = [*by, "acc_num"]

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        grouped = _group_by_key(df, {**KEY_COLUMNS, ACCOUNT_KEY_TYPE: "''"}, by)
        return grouped.agg(*aliased_exprs(**_ACTIVITY_AGGS, totals=totals_expr))

    has_id = "IF(trans_num IS NULL, NULL, true) AS trans_num"
    df = transactions.selectExpr("* EXCEPT (trans_num)", has_id)
    bounds = sample_cuts(df, [], within=account_cols)
    if not bounds.count:
        return aggregate_by_key(df.repartition(*account_cols))
    non_skewed = df.where(f"NOT {bounds.in_cut_group}").repartition(*account_cols)
    return aggregate_by_key(non_skewed).union(
        aggregate_by_key(df.where(bounds.in_cut_group))
    )


def summarize_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reduce ``counts_and_totals`` output to one mergeable summary row per account."""
    top_value_aggs = {
        f"leading_{key_type}": f"min(named_struct('rank', {rank}, 'value', key_value))"
        f" FILTER (WHERE key_type = '{key_type}')"
        for key_type, rank in _RANK_EXPRS.items()
    }
    summaries = counts.groupBy(*by, "acc_num").agg(
        *aliased_exprs(totals="max(totals)", **top_value_aggs)
    )
    return summaries.select(*by, "acc_num", "totals.*", *top_value_aggs)


def summarize_accounts(transactions: DataFrame, counts: DataFrame) -> DataFrame:
    """Summarize accounts using cumulative ``key_counts`` that include earlier transactions."""
    totals = transactions.groupBy("acc_num").agg(*aliased_exprs(totals=_TOTALS_STRUCT))
    return summarize_counts(counts.unionByName(totals, allowMissingColumns=True))


def merge_summaries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two summaries computed from disjoint rows.

    The top values in ``later`` must come from cumulative counts that include the earlier rows.
    Counts only increase, so the overall top value is then one of the two. Squared deviations are
    merged with the pairwise formula of Chan, Golub and LeVeque to avoid precision loss.
    """
    merge_aggs = {name: f"sum({name})" for name in _TOTALS_AGGS}
    for prefix in ("amt", "pop", "time"):
        merge_aggs[f"{prefix}_mean"] = (
            f"try_divide(sum({prefix}_n * {prefix}_mean), sum({prefix}_n))"
        )
    merge_aggs["amt_squares"] = (
        "sum(amt_squares) + pow(max(amt_mean) - min(amt_mean), 2)"
        " * min(amt_n) * try_divide(max(amt_n), sum(amt_n))"
    )
    merge_aggs["first_time"], merge_aggs["last_time"] = (
        "min(first_time)",
        "max(last_time)",
    )
    merge_aggs.update(
        {f"leading_{key_type}": f"min(leading_{key_type})" for key_type in _RANK_EXPRS}
    )
    return (
        earlier.unionByName(later).groupBy("acc_num").agg(*aliased_exprs(**merge_aggs))
    )


def summaries_to_profiles(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Derive the profile columns from account summaries."""
    return summaries.select(*by, "acc_num", *aliased_exprs(**_PROFILE_EXPRS))


def build_account_profiles(
    transactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build one profile per account.

    ``state`` and ``ip_address`` are the most frequent values, or 'Unknown'; ``zip`` is the first
    in input order; ``ip_trans_freq`` counts the transactions that have an IP.
    """
    return summaries_to_profiles(
        summarize_counts(counts_and_totals(transactions, by), by), by
    )


def _group_by_key(
    transactions: DataFrame, keys: Mapping[str, str], by: Sequence[str]
) -> GroupedData:
    stack_args = to_sql_list(
        f"'{key_type}', {value_expr}" for key_type, value_expr in keys.items()
    )
    return (
        transactions.selectExpr(
            "*", f"stack({len(keys)}, {stack_args}) AS (key_type, key_value)"
        )
        .where("key_value IS NOT NULL")
        .groupBy(*by, "key_type", "key_value", "acc_num")
    )
