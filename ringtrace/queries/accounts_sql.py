"""DuckDB reference SQL for the queries in ``accounts``."""

from __future__ import annotations

from ringtrace.operators.quality import NUMERIC_FEATURES
from ringtrace.queries.common_sql import (
    HISTORY_CTE,
    INCOMING_CTE,
    LABELS_CTE,
    PROFILE_COLUMNS,
    PROFILES_CTE,
    SCORING_INPUTS_CTE,
    TRAINING_NODES_CTE,
    UNSCALED_COLUMNS,
    build_statement,
)
from ringtrace.settings import FEATURES

_ENCODED_COLUMNS = ("state", "zip", "ip_address")
_HISTORY_AND_INCOMING_CTES = f"""
history AS ({build_statement(HISTORY_CTE, PROFILES_CTE, "SELECT * FROM coded")}),
incoming AS ({build_statement(INCOMING_CTE, PROFILES_CTE, "SELECT * FROM profiles")})"""

ACCOUNT_PROFILE_SQL = build_statement(
    HISTORY_CTE, PROFILES_CTE, f"SELECT {PROFILE_COLUMNS} FROM profiles"
)

CATEGORY_CODES_SQL = build_statement(
    HISTORY_CTE,
    PROFILES_CTE,
    " UNION ALL ".join(
        f"SELECT '{name}' AS feature, {name}_code AS code, {name} AS value, count(*) AS accounts"
        " FROM coded GROUP BY ALL"
        for name in _ENCODED_COLUMNS
    ),
)

NODE_INDEX_SQL = """
SELECT acc_num, row_number() OVER (ORDER BY min(row_seq)) - 1 AS first_seen_id,
       row_number() OVER (ORDER BY acc_num) - 1 AS sorted_id
FROM txn_history WHERE acc_num IS NOT NULL GROUP BY acc_num"""

SCORING_FEATURES_SQL = build_statement(
    INCOMING_CTE,
    PROFILES_CTE,
    SCORING_INPUTS_CTE,
    "SELECT acc_num, x AS features FROM inputs",
)

TRAINING_FEATURES_SQL = build_statement(
    HISTORY_CTE,
    PROFILES_CTE,
    TRAINING_NODES_CTE,
    f"SELECT acc_num, [{', '.join(FEATURES[:-1])}, ip_address_code] AS features FROM nodes",
)

_CODE_LOOKUP_EXPRS = ", ".join(
    f"(SELECT coalesce(min({name}_code), -1) FROM history WHERE {name} = incoming.{name})"
    f" AS {name}_code"
    for name in _ENCODED_COLUMNS
)
_FROZEN_FEATURE_EXPRS = ", ".join(
    f"coalesce(({name} - (SELECT avg({name}) FROM history)) / (SELECT stddev_pop({name})"
    f" FROM history HAVING stddev_pop({name}) > 1e-9), 0)"
    for name in UNSCALED_COLUMNS
)
_UNSEEN_COUNT_EXPR = " + ".join(
    f"({name} IS NOT NULL AND {name}_code = -1)::INT" for name in _ENCODED_COLUMNS
)

FROZEN_FEATURES_SQL = build_statement(
    _HISTORY_AND_INCOMING_CTES,
    f"""SELECT acc_num, [{_FROZEN_FEATURE_EXPRS}] AS features, {_UNSEEN_COUNT_EXPR} AS unseen
    FROM (SELECT *, {_CODE_LOOKUP_EXPRS} FROM incoming)""",
)

FEATURE_DRIFT_SQL = build_statement(
    _HISTORY_AND_INCOMING_CTES,
    " UNION ALL ".join(
        f"""
    SELECT '{name}' AS feature, history_mean, history_std, avg({name}) AS incoming_mean,
           stddev_pop({name}) AS incoming_std,
           CASE WHEN history_std > 1e-9 THEN (avg({name}) - history_mean) / history_std
           END AS shift,
           CASE WHEN history_std > 1e-9
                THEN avg((abs({name} - history_mean) > 3 * history_std)::INT) END AS outside_share
    FROM (SELECT avg({name}) AS history_mean, stddev_pop({name}) AS history_std FROM history)
    LEFT JOIN incoming ON true GROUP BY history_mean, history_std"""
        for name in NUMERIC_FEATURES
    ),
)

ACCOUNT_LABELS_SQL = build_statement(
    LABELS_CTE, "SELECT acc_num, ring AS fraud_ring_id, class_no FROM labeled"
)

LABEL_CONFLICTS_SQL = build_statement(
    HISTORY_CTE,
    LABELS_CTE,
    """SELECT acc_num, list(fraud_ring_id ORDER BY fraud_ring_id) AS ring_ids,
           ring AS chosen_ring_id,
           first(fraud_ring_id ORDER BY n DESC, fraud_ring_id) AS majority_ring_id,
           sum(n)::BIGINT AS labeled_rows,
           (sum(n) FILTER (fraud_ring_id != ring))::BIGINT AS dissenting_rows
    FROM (SELECT acc_num, fraud_ring_id, count(*) AS n
          FROM tx WHERE fraud_ring_id IS NOT NULL GROUP BY ALL)
    JOIN labeled USING (acc_num) GROUP BY acc_num, ring HAVING count(*) > 1""",
)

CLASS_WEIGHTS_SQL = build_statement(LABELS_CTE, "SELECT * FROM classes")
