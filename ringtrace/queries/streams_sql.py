"""DuckDB SQL equivalents of the ``streams`` jobs, computed over the full feed in one batch."""

from __future__ import annotations

from ringtrace.queries.common_sql import (
    INCOMING_CTE,
    LABELS_CTE,
    PROFILE_COLUMNS,
    PROFILES_CTE,
    SCORING_GRAPH_CTE,
    build_statement,
)
from ringtrace.queries.scores_sql import SCORED_REQUESTS_CTE
from ringtrace.sources.transactions import TRANSACTION_FIELDS

STREAM_TRANSACTION_INGEST_SQL = build_statement(
    INCOMING_CTE,
    f"SELECT DISTINCT row_seq, batch_date, {', '.join(TRANSACTION_FIELDS)} FROM tx",
)

STREAM_ACCOUNT_PROFILE_SQL = build_statement(
    INCOMING_CTE, PROFILES_CTE, f"SELECT {PROFILE_COLUMNS} FROM profiles"
)

STREAM_BURST_EDGES_SQL = build_statement(
    INCOMING_CTE, SCORING_GRAPH_CTE, "SELECT src, dst FROM burst_edges"
)

STREAM_SHARED_IP_EDGES_SQL = build_statement(
    INCOMING_CTE,
    SCORING_GRAPH_CTE,
    "SELECT DISTINCT src, dst FROM key_edges WHERE key_type = 'ip'",
)

STREAM_SCORING_EDGES_SQL = build_statement(
    INCOMING_CTE, SCORING_GRAPH_CTE, "SELECT src, dst FROM edges"
)

STREAM_BURST_SESSIONS_SQL = build_statement(
    INCOMING_CTE,
    """
marked AS (
    SELECT *, unix_time - lag(unix_time) OVER (
        PARTITION BY ip_address ORDER BY unix_time, row_seq) >= 300 AS opens
    FROM (SELECT DISTINCT ON (row_seq) * FROM tx)
    WHERE ip_address IS NOT NULL AND unix_time IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip_address ORDER BY unix_time) AS run
    FROM marked)""",
    """SELECT ip_address, min(unix_time) AS start_time, max(unix_time) AS end_time,
           count(*) AS n_rows, count(DISTINCT acc_num) AS accounts,
           coalesce(sum(amt), 0) AS total_amt
    FROM numbered GROUP BY ip_address, run HAVING accounts > 1""",
)

STREAM_RING_IP_ALERTS_SQL = build_statement(
    INCOMING_CTE,
    LABELS_CTE,
    """SELECT DISTINCT row_seq, watched.ring AS fraud_ring_id, acc_num, ip_address, unix_time,
           labeled.ring IS NOT DISTINCT FROM watched.ring AS is_member
    FROM tx
    JOIN (SELECT ip_address, ring FROM txn_history JOIN labeled USING (acc_num) WHERE ring != 0
          GROUP BY ALL HAVING count(DISTINCT acc_num) > 1) watched USING (ip_address)
    LEFT JOIN labeled USING (acc_num)""",
)

STREAM_SCORE_REQUESTS_SQL = build_statement(
    SCORED_REQUESTS_CTE,
    """SELECT request_id,
           CASE WHEN items IS NULL THEN 'invalid' WHEN n IS NULL THEN 'empty' ELSE 'scored' END
               AS status,
           coalesce(n, 0) AS n_accounts, coalesce(found, []) AS rings
    FROM requests
    LEFT JOIN (SELECT batch AS request_id, count(*) AS n FROM profiles GROUP BY ALL)
    USING (request_id)
    LEFT JOIN (SELECT batch AS request_id,
                      list(struct_pack(fraud_ring_id, accounts) ORDER BY fraud_ring_id) AS found
               FROM rings GROUP BY ALL)
    USING (request_id)""",
)
