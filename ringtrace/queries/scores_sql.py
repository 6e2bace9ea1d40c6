"""DuckDB reference SQL for the queries in ``scores``."""

from __future__ import annotations

from ringtrace.queries.common_sql import (
    DAILY_CTE,
    INCOMING_CTE,
    SCORING_CTE,
    network,
    build_statement,
    transactions,
)
from ringtrace.queries.ingest_sql import REQUEST_RECORDS_CTE
from ringtrace.settings import FEATURES

SCORED_REQUESTS_CTE = ",".join(
    [REQUEST_RECORDS_CTE, transactions("records", batch="request_id"), SCORING_CTE]
)

SCORE_RINGS_SQL = build_statement(
    INCOMING_CTE, SCORING_CTE, "SELECT fraud_ring_id, accounts FROM rings"
)

SCORE_EACH_REQUEST_SQL = build_statement(
    SCORED_REQUESTS_CTE,
    "SELECT batch AS request_id, fraud_ring_id, accounts FROM rings",
)

SCORE_DAILY_BATCHES_SQL = build_statement(
    DAILY_CTE,
    SCORING_CTE,
    "SELECT batch AS batch_date, fraud_ring_id, accounts FROM rings",
)

NEIGHBOR_MEAN_FEATURES_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    "SELECT acc_num, degree, mean AS neighbor_mean FROM layer1_means",
)

HIDDEN_EMBEDDINGS_SQL = build_statement(
    INCOMING_CTE, SCORING_CTE, "SELECT acc_num, x AS embedding FROM layer1"
)

CLASS_LOGITS_SQL = build_statement(
    INCOMING_CTE, SCORING_CTE, "SELECT acc_num, x AS logits FROM layer2"
)

CLASS_PROBABILITIES_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    """SELECT acc_num, list(z ORDER BY place) AS normalized_logits,
           list(share ORDER BY place) AS probabilities
    FROM (SELECT *, exp(z) / sum(exp(z)) OVER (PARTITION BY acc_num) AS share
          FROM (SELECT acc_num, generate_subscripts(x, 1) AS place,
                       (unnest(x) - center) / (spread + 1e-6) AS z
                FROM (SELECT *, list_avg(x) AS center, list_stddev_samp(x) AS spread FROM layer2)))
    GROUP BY acc_num""",
)

ACCOUNT_SCORES_SQL = build_statement(
    INCOMING_CTE, SCORING_CTE, "SELECT * EXCLUDE (batch) FROM scores"
)

OVERRIDDEN_PREDICTIONS_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    """SELECT acc_num, predicted_class, fraud_ring_id, overridden, fraud_ring_id != 0 AS flagged
    FROM decisions""",
)

OVERRIDE_AUDIT_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    """SELECT override_seq, acc_num, fraud_ring_id, predicted_class::BIGINT AS model_ring_id,
           CASE WHEN acc_num IS NULL OR fraud_ring_id IS NULL THEN 'incomplete'
                WHEN EXISTS (SELECT 1 FROM ring_overrides later
                             WHERE later.acc_num = given.acc_num AND later.fraud_ring_id IS NOT NULL
                               AND later.override_seq > given.override_seq) THEN 'superseded'
                WHEN predicted_class IS NULL THEN 'account_absent'
                WHEN predicted_class = fraud_ring_id THEN 'confirms'
                WHEN predicted_class = 0 THEN 'flags'
                WHEN fraud_ring_id = 0 THEN 'clears' ELSE 'moves' END AS outcome
    FROM ring_overrides given LEFT JOIN scores USING (acc_num)""",
)

TOP_RISK_ACCOUNTS_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    """SELECT acc_num, (row_number() OVER (ORDER BY fraud_score DESC, acc_num))::INT AS risk_rank,
           predicted_class, fraud_score, amt_mean, trans_count, ip_address
    FROM members JOIN profiles USING (acc_num) WHERE NOT overridden QUALIFY risk_rank <= 100""",
)

PREDICTED_RING_SUMMARY_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    """SELECT * FROM (
        SELECT fraud_ring_id, count(*) AS members,
               count(*) FILTER (overridden) AS overridden_members,
               avg(fraud_score) AS mean_fraud_score
        FROM members GROUP BY ALL)
    JOIN (
        SELECT fraud_ring_id, count(*) AS n_rows, coalesce(sum(amt), 0) AS total_amt,
               count(DISTINCT ip_address) AS ips, min(unix_time) AS first_time,
               max(unix_time) AS last_time
        FROM (SELECT DISTINCT ON (row_seq) * FROM tx) JOIN members USING (acc_num) GROUP BY ALL)
    USING (fraud_ring_id)""",
)

MODEL_COMPARISON_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    f"""SELECT a.predicted_class AS previous_class, b.predicted_class AS current_class,
           count(*) AS accounts, avg(a.fraud_score) AS previous_score,
           avg(b.fraud_score) AS current_score
    FROM ({build_statement(network("previous"), "SELECT * FROM scores")}) a
    JOIN scores b USING (acc_num) GROUP BY ALL""",
)


def _build_feature_ablation_sql(index: int) -> str:
    ablation_cte = f"""neutralized AS (
        SELECT batch, acc_num, x[:{index}] || [0::DOUBLE] || x[{index + 2}:] AS x FROM inputs)"""
    return f"""
    SELECT {index} AS feature_no,
           count(*) FILTER (a.predicted_class != b.predicted_class) AS changed,
           count(*) FILTER (a.predicted_class != 0 AND b.predicted_class = 0) AS cleared,
           count(*) FILTER (a.predicted_class = 0 AND b.predicted_class != 0) AS newly_flagged,
           avg(abs(a.fraud_score - b.fraud_score)) AS mean_score_change
    FROM scores a
    JOIN ({build_statement(ablation_cte, network(source="neutralized"), "SELECT * FROM scores")}) b
    USING (acc_num)"""


FEATURE_IMPORTANCE_SQL = build_statement(
    INCOMING_CTE,
    SCORING_CTE,
    " UNION ALL ".join(map(_build_feature_ablation_sql, range(len(FEATURES)))),
)
