"""DuckDB reference SQL for the queries in ``rings``."""

from __future__ import annotations

from ringtrace.queries.common_sql import (
    HISTORY_CTE,
    LABELS_CTE,
    TRAINING_GRAPH_CTE,
    build_statement,
)

_LABELED_EDGES_CTE = f"""{HISTORY_CTE}, {LABELS_CTE}, {TRAINING_GRAPH_CTE},
ties AS (
    SELECT src, dst, a.ring AS src_ring, b.ring AS dst_ring
    FROM edges JOIN labeled a ON a.acc_num = src JOIN labeled b ON b.acc_num = dst
    WHERE src != dst)"""

KNOWN_RING_REPORT_SQL = build_statement(
    LABELS_CTE,
    """SELECT ring AS fraud_ring_id, list(acc_num ORDER BY acc_num) AS accounts,
           list({'acc_num': acc_num} ORDER BY acc_num) AS members
    FROM labeled WHERE ring != 0 GROUP BY ring""",
)

KNOWN_RING_COHESION_SQL = build_statement(
    _LABELED_EDGES_CTE,
    """SELECT *, inner_pairs / nullif(members * (members - 1) / 2, 0) AS density,
           inner_pairs / nullif(inner_pairs + outer_pairs, 0) AS inner_share
    FROM (SELECT ring AS fraud_ring_id, count(DISTINCT acc_num) AS members,
                 count(*) FILTER (dst_ring = ring AND src < dst) AS inner_pairs,
                 count(*) FILTER (dst_ring != ring) AS outer_pairs,
                 count(DISTINCT acc_num) - count(DISTINCT src) FILTER (dst_ring = ring)
                     AS detached_members
          FROM labeled LEFT JOIN ties ON src = acc_num WHERE ring != 0 GROUP BY ring)""",
)

RING_TO_RING_LINKS_SQL = build_statement(
    _LABELED_EDGES_CTE,
    """SELECT src_ring AS ring_a, dst_ring AS ring_b, count(*) AS linked_pairs,
           count(key_type) AS ip_pairs, count(DISTINCT src) AS accounts_a,
           count(DISTINCT dst) AS accounts_b
    FROM ties
    LEFT JOIN (SELECT DISTINCT src, dst, key_type FROM key_edges WHERE key_type = 'ip')
    USING (src, dst)
    WHERE src_ring != 0 AND dst_ring != 0 AND src_ring < dst_ring GROUP BY ALL""",
)

RING_SHARED_IPS_SQL = build_statement(
    HISTORY_CTE,
    LABELS_CTE,
    """SELECT ring AS fraud_ring_id,
           (row_number() OVER (
               PARTITION BY ring ORDER BY members DESC, member_rows DESC, ip_address))::INT
               AS ip_rank,
           ip_address, members, member_rows, users - members AS outsiders
    FROM (SELECT ring, ip_address, count(DISTINCT acc_num) AS members, count(*) AS member_rows
          FROM tx JOIN labeled USING (acc_num) WHERE ring != 0 GROUP BY ALL)
    JOIN (SELECT ip_address, count(DISTINCT acc_num) AS users FROM tx GROUP BY ALL)
    USING (ip_address)
    WHERE members > 1 QUALIFY ip_rank <= 5""",
)

SUSPECT_NEIGHBORS_SQL = build_statement(
    _LABELED_EDGES_CTE,
    """SELECT src AS acc_num, sum(n)::BIGINT AS neighbors,
           (sum(n) FILTER (dst_ring != 0))::BIGINT AS ring_neighbors,
           ring_neighbors / neighbors AS ring_share,
           first(dst_ring ORDER BY n DESC, dst_ring) FILTER (dst_ring != 0) AS top_ring_id,
           max(n) FILTER (dst_ring != 0) AS top_ring_neighbors
    FROM (SELECT src, dst_ring, count(*) AS n FROM ties WHERE src_ring = 0 GROUP BY ALL)
    GROUP BY src HAVING ring_neighbors > 0""",
)
