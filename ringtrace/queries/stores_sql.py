"""DuckDB SQL equivalents of the ``stores`` jobs, using full recomputation instead of merges."""

from __future__ import annotations

from ringtrace.queries.common_sql import (
    ALL_TRANSACTIONS_SUBQUERY,
    DAILY_CTE,
    HISTORY_CTE,
    INCOMING_CTE,
    PROFILE_COLUMNS,
    PROFILES_CTE,
    SCORING_CTE,
    TRAINING_GRAPH_CTE,
    TRAINING_NODES_CTE,
    build_statement,
    transactions,
)
from ringtrace.queries.links_sql import TRAINING_EDGES_SQL

_RELATED_COUNT_EXPR = "(SELECT count(*) FROM edges WHERE src = acc_num) AS related"

GRAPH_REPLACE_EXPORT_SQL = build_statement(
    HISTORY_CTE,
    PROFILES_CTE,
    TRAINING_NODES_CTE,
    TRAINING_GRAPH_CTE,
    f"SELECT * EXCLUDE (ip_address_code), {_RELATED_COUNT_EXPR} FROM nodes",
)

GRAPH_SCORING_EXPORT_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    f"""SELECT acc_num, amt_mean, amt_std, trans_count, state_code AS state, zip_code AS zip,
           city_pop, unix_time_mean, time_span::DOUBLE AS time_span,
           ip_trans_freq::DOUBLE AS ip_trans_freq, ip_address, {_RELATED_COUNT_EXPR}, fraud_ring_id AS ring_id
    FROM coded LEFT JOIN members USING (acc_num)""",
)

GRAPH_RELATIONSHIPS_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    """SELECT src, dst, 'RELATED' AS type FROM edges
    UNION ALL SELECT acc_num, fraud_ring_id::VARCHAR, 'IN_FRAUD_RING' FROM members""",
)

RING_MEMBER_LOOKUP_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    """SELECT (row_number() OVER (ORDER BY fraud_ring_id, acc_num))::INT AS match_no,
           fraud_ring_id AS ring_id, acc_num, amt_mean, trans_count, ip_address
    FROM members JOIN profiles USING (acc_num) QUALIFY match_no <= 50""",
)

GRAPH_APPEND_RUNS_SQL = build_statement(
    DAILY_CTE,
    SCORING_CTE,
    """SELECT batch AS batch_date, count(*) AS account_nodes,
           (SELECT count(*) FROM edges WHERE batch = decisions.batch) AS related_edges,
           count(DISTINCT nullif(fraud_ring_id, 0)) AS ring_nodes,
           count(nullif(fraud_ring_id, 0)) AS ring_edges
    FROM decisions GROUP BY batch""",
)

ACCOUNT_NODE_UPSERT_SQL = build_statement(
    transactions(ALL_TRANSACTIONS_SUBQUERY, batch="coalesce(batch_date, '-infinity')"),
    PROFILES_CTE,
    f"""SELECT {PROFILE_COLUMNS}, nullif(batch, '-infinity') AS last_batch,
           count(*) FILTER (isfinite(batch)) OVER account AS batches,
           bool_or(isinf(batch)) OVER account AS in_history
    FROM profiles WINDOW account AS (PARTITION BY acc_num)
    QUALIFY batch = max(batch) OVER account""",
)

RING_MEMBERSHIP_UPSERT_SQL = build_statement(
    DAILY_CTE,
    SCORING_CTE,
    """SELECT acc_num, fraud_ring_id, min(batch) AS since_batch, max(batch) AS last_batch,
           count(*) AS confirmations
    FROM members
    WHERE NOT EXISTS (SELECT 1 FROM decisions later
                      WHERE later.acc_num = members.acc_num AND later.batch > members.batch
                        AND later.fraud_ring_id != members.fraud_ring_id)
    GROUP BY ALL""",
)

PROFILE_INCREMENTAL_MERGE_SQL = build_statement(
    transactions(ALL_TRANSACTIONS_SUBQUERY),
    PROFILES_CTE,
    f"SELECT {PROFILE_COLUMNS} FROM profiles",
)

EDGES_INCREMENTAL_MERGE_SQL = build_statement(
    transactions(ALL_TRANSACTIONS_SUBQUERY),
    TRAINING_GRAPH_CTE,
    f"""SELECT src, dst, known IS NULL AS is_new
    FROM edges LEFT JOIN (SELECT *, true AS known FROM ({TRAINING_EDGES_SQL})) USING (src, dst)""",
)
