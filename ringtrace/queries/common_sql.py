"""Shared common table expressions (CTEs) for the DuckDB reference queries.

Each rule is implemented naively, with all-pairs joins and full-table windows, to stay independent
of the Spark implementation under test. The ``batch`` column partitions independent batches.
"""

from __future__ import annotations

from ringtrace.settings import FEATURES

PROFILE_COLUMNS = """acc_num, amt_mean, amt_std, trans_count, state, zip, city_pop, unix_time_mean,
    time_span, ip_address, ip_trans_freq"""

ALL_TRANSACTIONS_SUBQUERY = """(
    SELECT * REPLACE ([0, row_seq] AS row_seq) FROM txn_history
    UNION ALL BY NAME SELECT * REPLACE ([1, row_seq] AS row_seq) FROM txn_incoming)"""


def build_statement(*parts: str) -> str:
    """Build a WITH statement from CTE definitions followed by a final SELECT."""
    return f"WITH {','.join(parts[:-1])}\n{parts[-1]}"


def transactions(source: str, batch: str = "0") -> str:
    return f"""
tx AS (
    SELECT {batch} AS batch, * REPLACE (
        CASE WHEN isfinite(amt) THEN amt END AS amt,
        CASE WHEN isfinite(city_pop) THEN city_pop END AS city_pop)
    FROM {source} WHERE acc_num IS NOT NULL)"""


def edges(min_txns: int, max_gap_s: int) -> str:
    return f"""
activity AS (
    SELECT batch, key_type, key_value, acc_num, count(*) AS n_rows, count(trans_num) AS n_txns
    FROM (SELECT *, 'ip' AS key_type, ip_address AS key_value FROM tx
          UNION ALL SELECT *, 'zip', zip FROM tx)
    WHERE key_value IS NOT NULL GROUP BY ALL),
key_edges AS (
    SELECT batch, key_type, key_value, a.acc_num AS src, b.acc_num AS dst
    FROM activity a JOIN activity b USING (batch, key_type, key_value)
    WHERE a.n_txns >= {min_txns} AND b.n_txns >= {min_txns}
      AND (a.acc_num != b.acc_num OR a.n_rows > 1)),
bursts AS (
    SELECT batch, acc_num AS src, lead(acc_num) OVER in_time AS dst,
           lead(unix_time) OVER in_time - unix_time AS gap
    FROM tx WHERE ip_address IS NOT NULL AND unix_time IS NOT NULL
    WINDOW in_time AS (PARTITION BY batch, ip_address ORDER BY unix_time, row_seq)
    QUALIFY gap < {max_gap_s}),
burst_edges AS (SELECT batch, src, dst FROM bursts UNION SELECT batch, dst, src FROM bursts),
edges AS (SELECT batch, src, dst FROM key_edges UNION SELECT * FROM burst_edges)"""


def _build_mode_subquery(column: str) -> str:
    return f"""(
        SELECT batch, acc_num, {column} FROM tx WHERE {column} IS NOT NULL
        GROUP BY batch, acc_num, {column}
        QUALIFY row_number() OVER (
            PARTITION BY batch, acc_num ORDER BY count(*) DESC, {column}) = 1)"""


PROFILES_CTE = f"""
totals AS (
    SELECT batch, acc_num, avg(amt) AS amt_mean, coalesce(stddev_samp(amt), 0) AS amt_std,
           count(trans_num) AS trans_count,
           first(zip ORDER BY row_seq) FILTER (zip IS NOT NULL) AS zip,
           avg(city_pop) AS city_pop, avg(unix_time) AS unix_time_mean,
           max(unix_time) - min(unix_time) AS time_span,
           count(trans_num) FILTER (ip_address IS NOT NULL) AS ip_trans_freq
    FROM tx GROUP BY ALL),
profiles AS (
    SELECT totals.*, coalesce(state, 'Unknown') AS state,
           coalesce(ip_address, 'Unknown') AS ip_address
    FROM totals
    LEFT JOIN {_build_mode_subquery("state")} USING (batch, acc_num)
    LEFT JOIN {_build_mode_subquery("ip_address")} USING (batch, acc_num)),
coded AS (
    SELECT *, dense_rank() OVER (PARTITION BY batch ORDER BY state) - 1 AS state_code,
           dense_rank() OVER (PARTITION BY batch ORDER BY ip_address) - 1 AS ip_address_code,
           CASE WHEN zip IS NULL THEN -1
                ELSE dense_rank() OVER (PARTITION BY batch ORDER BY zip NULLS LAST) - 1
           END AS zip_code
    FROM profiles)"""

UNSCALED_COLUMNS = [
    f"{name}_code" if name in ("state", "zip", "ip_address") else name
    for name in FEATURES
]


def standardized(column: str) -> str:
    mean, stddev = (
        f"{agg}({column}) OVER (PARTITION BY batch)" for agg in ("avg", "stddev_pop")
    )
    return f"coalesce(CASE WHEN {stddev} > 1e-9 THEN ({column} - {mean}) / {stddev} END, 0)"


SCORING_INPUTS_CTE = f"""
inputs AS (SELECT batch, acc_num, [{", ".join(map(standardized, UNSCALED_COLUMNS))}] AS x FROM coded)"""

TRAINING_NODES_CTE = f"""
nodes AS (
    SELECT acc_num, {standardized("amt_mean")} AS amt_mean, {standardized("amt_std")} AS amt_std,
           trans_count, state_code AS state,
           CASE WHEN regexp_full_match(zip, '[0-9]{{1,15}}') THEN zip::BIGINT ELSE 0 END AS zip,
           {standardized("city_pop")} AS city_pop,
           {standardized("unix_time_mean")} AS unix_time_mean,
           {standardized("time_span")} AS time_span,
           {standardized("ip_trans_freq")} AS ip_trans_freq, ip_address, ip_address_code
    FROM coded)"""

LABELS_CTE = """
first_labels AS (
    SELECT acc_num, coalesce(
        first(fraud_ring_id ORDER BY row_seq) FILTER (fraud_ring_id IS NOT NULL), 0) AS ring
    FROM txn_history WHERE acc_num IS NOT NULL GROUP BY ALL),
labeled AS (
    SELECT *, CASE WHEN ring = 0 THEN 0
                   ELSE dense_rank() OVER (PARTITION BY ring = 0 ORDER BY ring) END::INT AS class_no
    FROM first_labels),
classes AS (
    SELECT class_no, ring AS fraud_ring_id, count(*) AS accounts,
           least(greatest(count(*) OVER () / count(*) / sum(1 / count(*)) OVER (), 0.1), 5)
               AS weight
    FROM labeled GROUP BY class_no, ring)"""


def build_neighbor_means_cte(name: str, source: str) -> str:
    return f"""
{name} AS (
    SELECT batch, acc_num, max(degree) AS degree, list(mean ORDER BY place) AS mean
    FROM (SELECT own.batch, own.acc_num, place, count(other.acc_num) AS degree,
                 coalesce(avg(other.x[place]), 0) AS mean
          FROM (SELECT batch, acc_num, generate_subscripts(x, 1) AS place FROM {source}) own
          LEFT JOIN edges ON edges.batch = own.batch AND dst = own.acc_num
          LEFT JOIN {source} other ON other.batch = own.batch AND other.acc_num = src
          GROUP BY ALL)
    GROUP BY ALL)"""


def _build_layer_cte(name: str, source: str, model: str, activation: str) -> str:
    def build_weights_expr(suffix: str) -> str:
        return f"any_value(weights::DOUBLE[]) FILTER (tensor = '{name}_{suffix}') AS {suffix}_row"

    pre_activation = "list_dot_product(mean, neighbor_row) + list_dot_product(x, self_row) + bias_row[1]"
    return f"""{build_neighbor_means_cte(f"{name}_means", source)},
{name} AS (
    SELECT batch, acc_num, list({activation.format(pre_activation)} ORDER BY row_no) AS x
    FROM {source} JOIN {name}_means USING (batch, acc_num),
         (SELECT row_no, {build_weights_expr("neighbor")}, {build_weights_expr("self")}, {build_weights_expr("bias")}
          FROM model_weights WHERE model_name = '{model}' AND starts_with(tensor, '{name}')
          GROUP BY row_no)
    GROUP BY ALL)"""


def network(model: str = "current", source: str = "inputs") -> str:
    """Build the ``layer1``, ``layer2`` and ``scores`` CTEs from ``source`` features and ``edges``."""
    return f"""{_build_layer_cte("layer1", source, model, "greatest({}, 0)")},
{_build_layer_cte("layer2", "layer1", model, "{}")},
scores AS (
    SELECT batch, acc_num, predicted_class, list_max(odds) / list_sum(odds) AS class_prob,
           odds[1] / list_sum(odds) AS clean_prob,
           list_max(odds[2:]) / list_sum(odds) AS fraud_score
    FROM (SELECT *, [exp((z - center) / (spread + 1e-6)) FOR z IN x] AS odds
          FROM (SELECT *, (list_position(x, list_max(x)) - 1)::INT AS predicted_class,
                       list_avg(x) AS center, list_stddev_samp(x) AS spread
                FROM layer2)))"""


DECISIONS_CTE = """
decisions AS (
    SELECT scores.*, coalesce(decided, predicted_class) AS fraud_ring_id,
           decided IS NOT NULL AS overridden
    FROM scores LEFT JOIN (
        SELECT acc_num, last(fraud_ring_id ORDER BY override_seq) AS decided
        FROM ring_overrides WHERE fraud_ring_id IS NOT NULL GROUP BY ALL) USING (acc_num)),
members AS (SELECT * FROM decisions WHERE fraud_ring_id != 0),
rings AS (
    SELECT batch, fraud_ring_id, list(acc_num ORDER BY acc_num) AS accounts
    FROM members GROUP BY ALL)"""

HISTORY_CTE = transactions("txn_history")
INCOMING_CTE = transactions("txn_incoming")
DAILY_CTE = transactions("txn_incoming", batch="batch_date")
TRAINING_GRAPH_CTE = edges(1, 900)
SCORING_GRAPH_CTE = edges(2, 300)
SCORING_CTE = ",".join(
    [PROFILES_CTE, SCORING_INPUTS_CTE, SCORING_GRAPH_CTE, network(), DECISIONS_CTE]
)
