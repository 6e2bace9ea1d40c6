"""Data quality checks, drift metrics and cardinality estimates to run before a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.encoding import MIN_DEVIATION
from ringtrace.operators.joins import with_totals
from ringtrace.runtime.scratch import materialize
from ringtrace.sources.transactions import (
    TRANSACTION_FIELDS,
    conform_to_schema,
    require_columns,
)

NUMERIC_FEATURES = (
    "amt_mean",
    "amt_std",
    "trans_count",
    "city_pop",
    "unix_time_mean",
    "time_span",
    "ip_trans_freq",
)
OUTLIER_DEVIATIONS = 3
SKETCH_PRECISION = 14


def column_quality(df: DataFrame, table_name: str) -> DataFrame:
    """Compute data quality metrics for each transaction field.

    Counts nulls, distinct values, rows with the most frequent value, and accounts with only nulls.
    """
    require_columns(df, TRANSACTION_FIELDS, table_name)
    conformed = conform_to_schema(df)
    num_fields = len(TRANSACTION_FIELDS)
    # Adding zero normalizes -0 to 0.
    value_stack_args = to_sql_list(
        f"'{name}', string({name}{' + 0D' if dtype == 'double' else ''})"
        for name, dtype in TRANSACTION_FIELDS.items()
    )
    value_stats = (
        conformed.selectExpr(
            f"stack({num_fields}, {value_stack_args}) AS (column_name, value)"
        )
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(*aliased_exprs(distinct_values="count(*)", top_value_rows="max(count)"))
    )
    non_null_aggs = {name: f"count({name})" for name in TRANSACTION_FIELDS}
    null_stack_args = to_sql_list(
        f"'{name}', sum(n_rows), sum(n_rows - {name}), count_if({name} = 0 AND owner IS NOT NULL)"
        for name in TRANSACTION_FIELDS
    )
    return (
        conformed.groupBy(*aliased_exprs(owner="acc_num"))
        .agg(*aliased_exprs(n_rows="count(*)", **non_null_aggs))
        .selectExpr(
            f"stack({num_fields}, {null_stack_args}) AS (column_name, n_rows, missing, accounts_without)"
        )
        .join(value_stats, "column_name", "left")
        .fillna(0)
        .selectExpr(
            f"'{table_name}' AS table_name",
            "column_name",
            "n_rows",
            "missing",
            "distinct_values",
            "top_value_rows",
            "accounts_without",
        )
    )


def profile_drift(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Measure the drift of each numeric feature between historical and incoming profiles."""

    def build_moment_aggs(prefix: str) -> dict[str, str]:
        return {
            f"{prefix}_{moment}_{feature}": f"{agg_func}({feature})"
            for feature in NUMERIC_FEATURES
            for moment, agg_func in (("mean", "avg"), ("std", "stddev_pop"))
        }

    baseline = materialize(history.agg(*aliased_exprs(**build_moment_aggs("history"))))
    outlier_aggs = {
        f"outside_{feature}": f"avg(int(abs({feature} - history_mean_{feature})"
        f" > {OUTLIER_DEVIATIONS} * history_std_{feature}))"
        for feature in NUMERIC_FEATURES
    }
    incoming_stats = with_totals(incoming, baseline).agg(
        *aliased_exprs(**build_moment_aggs("incoming"), **outlier_aggs)
    )
    metrics = (
        "history_mean",
        "history_std",
        "incoming_mean",
        "incoming_std",
        "outside",
    )
    stack_args = to_sql_list(
        to_sql_list([f"'{feature}'", *[f"{metric}_{feature}" for metric in metrics]])
        for feature in NUMERIC_FEATURES
    )
    has_variance = f"history_std > {MIN_DEVIATION}"
    return (
        with_totals(incoming_stats, baseline)
        .selectExpr(
            f"stack({len(NUMERIC_FEATURES)}, {stack_args}) AS (feature, {to_sql_list(metrics)})"
        )
        .selectExpr(
            "* EXCEPT (outside)",
            f"IF({has_variance}, (incoming_mean - history_mean) / history_std, NULL) AS shift",
            f"IF({has_variance}, outside, NULL) AS outside_share",
        )
    )


def estimate_sizes(transactions: DataFrame) -> DataFrame:
    """Estimate distinct accounts, IPs, zips and account-IP pairs with HyperLogLog.

    Returns one row per state and one overall row.
    """
    distinct_cols = {
        "accounts": ["acc_num"],
        "ips": ["ip_address"],
        "zips": ["zip"],
        "account_ips": ["acc_num", "ip_address"],
    }
    # Hash the values first because HLL sketches ignore empty strings.
    sketch_aggs = {
        name: f"hll_sketch_agg(xxhash64({to_sql_list(columns)}), {SKETCH_PRECISION})"
        f" FILTER (WHERE {columns[-1]} IS NOT NULL)"
        for name, columns in distinct_cols.items()
    }
    estimate_aggs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in distinct_cols
    }
    state_sketches = transactions.groupBy(
        *aliased_exprs(state="coalesce(state, 'Unknown')")
    ).agg(*aliased_exprs(n_rows="count(*)", **sketch_aggs))
    total_aggs = aliased_exprs(n_rows="coalesce(sum(n_rows), 0)", **estimate_aggs)
    per_state = (
        state_sketches.groupBy("state")
        .agg(*total_aggs)
        .selectExpr("'state' AS scope", "*")
    )
    return per_state.union(
        state_sketches.agg(*total_aggs).selectExpr("'all'", "'all'", "*")
    )
