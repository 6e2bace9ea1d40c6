"""DuckDB reference SQL for the queries in ``links``."""

from __future__ import annotations

from ringtrace.queries.accounts_sql import NODE_INDEX_SQL
from ringtrace.queries.common_sql import (
    HISTORY_CTE,
    INCOMING_CTE,
    LABELS_CTE,
    PROFILES_CTE,
    SCORING_GRAPH_CTE,
    TRAINING_GRAPH_CTE,
    edges,
    build_statement,
)

KEY_ACTIVITY_SQL = build_statement(
    HISTORY_CTE,
    TRAINING_GRAPH_CTE,
    """SELECT *, key_rows > 1 AND n_txns >= 1 AS active_training, n_txns >= 2 AS active_scoring
    FROM (SELECT * EXCLUDE (batch),
                 (sum(n_rows) OVER (PARTITION BY key_type, key_value))::BIGINT AS key_rows
          FROM activity)""",
)

SHARED_IP_EDGES_SQL = build_statement(
    HISTORY_CTE,
    TRAINING_GRAPH_CTE,
    "SELECT DISTINCT src, dst FROM key_edges WHERE key_type = 'ip'",
)

SHARED_ZIP_EDGES_SQL = build_statement(
    INCOMING_CTE,
    SCORING_GRAPH_CTE,
    "SELECT DISTINCT src, dst FROM key_edges WHERE key_type = 'zip'",
)

BURST_EDGES_SQL = build_statement(
    HISTORY_CTE, TRAINING_GRAPH_CTE, "SELECT src, dst FROM burst_edges"
)

TRAINING_EDGES_SQL = build_statement(
    HISTORY_CTE, TRAINING_GRAPH_CTE, "SELECT src, dst FROM edges"
)

SCORING_EDGES_SQL = build_statement(
    INCOMING_CTE, SCORING_GRAPH_CTE, "SELECT src, dst FROM edges"
)

NUMBERED_EDGES_SQL = build_statement(
    HISTORY_CTE,
    TRAINING_GRAPH_CTE,
    LABELS_CTE,
    f"nodes AS (SELECT * FROM ({NODE_INDEX_SQL}) JOIN labeled USING (acc_num))",
    """SELECT a.first_seen_id AS src_id, b.first_seen_id AS dst_id,
           a.class_no AS src_class, b.class_no AS dst_class
    FROM edges JOIN nodes a ON a.acc_num = src JOIN nodes b ON b.acc_num = dst""",
)

EDGE_EVIDENCE_SQL = build_statement(
    INCOMING_CTE,
    SCORING_GRAPH_CTE,
    """SELECT src AS acc_a, dst AS acc_b, count(*) FILTER (key_type = 'ip') AS shared_ips,
           count(*) FILTER (key_type = 'zip') AS shared_zips, count(gap) AS bursts,
           min(gap) AS min_gap_s
    FROM (SELECT src, dst, key_type FROM key_edges UNION ALL BY NAME
          SELECT least(src, dst) AS src, greatest(src, dst) AS dst, gap FROM bursts)
    WHERE src < dst GROUP BY ALL""",
)

LINK_KEY_FANOUT_SQL = build_statement(
    LABELS_CTE,
    f"""SELECT key_type, key_value, key_rows, count(*) AS accounts,
           count(*) * (count(*) - 1) AS edges,
           count(*) * (count(*) - 1) / sum(count(*) * (count(*) - 1)) OVER () AS edge_share,
           count(nullif(ring, 0)) AS ring_accounts, count(DISTINCT nullif(ring, 0)) AS rings
    FROM ({KEY_ACTIVITY_SQL}) JOIN labeled USING (acc_num)
    WHERE active_training GROUP BY key_type, key_value, key_rows HAVING count(*) > 1""",
)


def _build_graph_metrics_sql(min_txns: int, max_gap_s: int) -> str:
    metrics_sql = f"""SELECT {min_txns} AS min_txns, {max_gap_s} AS max_gap_s,
           count(*) FILTER (src < dst) AS pairs, count(*) FILTER (src = dst) AS self_loops,
           (SELECT count(*) FROM labeled) - count(DISTINCT src) FILTER (src != dst) AS unlinked,
           (SELECT coalesce(max(n), 0) FROM (
               SELECT count(*) AS n FROM edges WHERE src != dst GROUP BY src)) AS max_neighbors,
           count(*) FILTER (src < dst AND a.ring = b.ring AND a.ring != 0) AS same_ring_pairs
    FROM edges JOIN labeled a ON a.acc_num = src JOIN labeled b ON b.acc_num = dst"""
    return f"({build_statement(edges(min_txns, max_gap_s), metrics_sql)})"


LINK_THRESHOLD_SWEEP_SQL = build_statement(
    HISTORY_CTE,
    LABELS_CTE,
    " UNION ALL ".join(
        _build_graph_metrics_sql(min_txns, gap)
        for min_txns in (1, 2, 3)
        for gap in (300, 900)
    ),
)

EDGES_WITHOUT_CROWDED_KEYS_SQL = build_statement(
    HISTORY_CTE,
    TRAINING_GRAPH_CTE,
    """SELECT src, dst FROM key_edges
    JOIN (SELECT key_type, key_value FROM activity WHERE n_txns > 0
          GROUP BY ALL HAVING count(*) <= 20) USING (key_type, key_value)
    UNION SELECT src, dst FROM burst_edges""",
)

NEIGHBORHOOD_SPEND_SQL = build_statement(
    INCOMING_CTE,
    PROFILES_CTE,
    SCORING_GRAPH_CTE,
    """SELECT own.acc_num, own.amt_mean, own.trans_count, count(src) AS linked_accounts,
           avg(other.amt_mean) AS neighbor_amt_mean, max(other.amt_mean) AS neighbor_amt_max
    FROM profiles own
    LEFT JOIN edges ON dst = own.acc_num AND src != dst
    LEFT JOIN profiles other ON other.acc_num = src GROUP BY ALL""",
)

DEGREE_DISTRIBUTION_SQL = build_statement(
    HISTORY_CTE,
    TRAINING_GRAPH_CTE,
    LABELS_CTE,
    """SELECT CASE WHEN n = 0 THEN 0 ELSE pow(2, floor(log2(n))) END::BIGINT AS min_neighbors,
           count(*) AS accounts, count(nullif(ring, 0)) AS ring_accounts, sum(n)::BIGINT AS edges
    FROM (SELECT acc_num, ring, count(src) AS n
          FROM labeled LEFT JOIN edges ON dst = acc_num AND src != dst GROUP BY ALL)
    GROUP BY ALL""",
)
