"""DuckDB SQL equivalents of the ``training`` queries that do not require gradients."""

from __future__ import annotations

from ringtrace.queries.common_sql import (
    HISTORY_CTE,
    LABELS_CTE,
    PROFILES_CTE,
    SCORING_INPUTS_CTE,
    TRAINING_GRAPH_CTE,
    network,
    build_statement,
)

LABELED_GRAPH_CTE = ",".join(
    [HISTORY_CTE, PROFILES_CTE, SCORING_INPUTS_CTE, TRAINING_GRAPH_CTE, LABELS_CTE]
)


def _build_loss_sql(model: str) -> str:
    loss_sql = f"""SELECT '{model}' AS model_name, count(*) AS accounts,
           coalesce(sum(weight), 0) AS weight_sum,
           sum(weight * (top + ln(list_sum([exp(z - top) FOR z IN x])) - x[class_no + 1]))
               / sum(weight) AS loss
    FROM (SELECT *, list_max(x) AS top FROM layer2)
    JOIN labeled USING (acc_num) JOIN classes USING (class_no) WHERE class_no < len(x)"""
    return f"({build_statement(network(model), loss_sql)})"


WEIGHTED_LOSS_SQL = build_statement(
    LABELED_GRAPH_CTE,
    f"{_build_loss_sql('current')} UNION ALL {_build_loss_sql('previous')}",
)

MODEL_CONFUSION_SQL = build_statement(
    LABELED_GRAPH_CTE,
    network(),
    """SELECT class_no AS true_class, predicted_class, count(*) AS accounts,
           count(*) / sum(count(*)) OVER (PARTITION BY class_no) AS share_of_true,
           count(*) / sum(count(*)) OVER (PARTITION BY predicted_class) AS share_of_predicted
    FROM scores JOIN labeled USING (acc_num) GROUP BY class_no, predicted_class""",
)
