"""Map predicted classes to rings. Each ring is a class; its members need not be linked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.runtime.scratch import materialize


def class_to_ring_id(
    ring_ids: Sequence[int] | None, column: str = "predicted_class"
) -> str:
    """Build SQL that maps a class index to its ring id, or to itself if ``ring_ids`` is None."""
    if ring_ids is None:
        return f"bigint({column})"
    return f"get(array({to_sql_list(f'{ring_id}L' for ring_id in ring_ids)}), {column})"


def get_latest_overrides(overrides: DataFrame) -> DataFrame:
    """Return each account's latest non-null override as ``decided_ring_id``."""
    valid_overrides = overrides.dropna(subset=["acc_num", "fraud_ring_id"])
    latest_aggs = aliased_exprs(
        decided_ring_id="max_by(fraud_ring_id, override_seq)",
        decided_seq="max(override_seq)",
    )
    return valid_overrides.groupBy("acc_num").agg(*latest_aggs)


def audit_overrides(overrides: DataFrame, decisions: DataFrame) -> DataFrame:
    """Report the outcome of each analyst override in a scored batch, with the model prediction."""
    outcome_expr = """CASE WHEN acc_num IS NULL OR fraud_ring_id IS NULL THEN 'incomplete'
                      WHEN override_seq < decided_seq THEN 'superseded'
                      WHEN model_ring_id IS NULL THEN 'account_absent'
                      WHEN fraud_ring_id = model_ring_id THEN 'confirms'
                      WHEN fraud_ring_id = 0 THEN 'clears'
                      WHEN model_ring_id = 0 THEN 'flags'
                      ELSE 'moves' END"""
    return (
        overrides.join(materialize(get_latest_overrides(overrides)), "acc_num", "left")
        .join(decisions.select("acc_num", "model_ring_id"), "acc_num", "left")
        .withColumn("outcome", F.expr(outcome_expr))
        .select("override_seq", "acc_num", "fraud_ring_id", "model_ring_id", "outcome")
    )


def apply_overrides(
    predictions: DataFrame, latest_overrides: DataFrame | None
) -> DataFrame:
    """Resolve each account's ring, preferring ``get_latest_overrides`` over ``model_ring_id``."""
    if latest_overrides is None:
        with_overrides = predictions.selectExpr("*", "bigint(NULL) AS decided_ring_id")
    else:
        with_overrides = predictions.join(latest_overrides, "acc_num", "left")
    ring_id_expr = "coalesce(decided_ring_id, model_ring_id)"
    return with_overrides.selectExpr(
        *predictions.columns,
        f"{ring_id_expr} AS fraud_ring_id",
        "decided_ring_id IS NOT NULL AS overridden",
        f"{ring_id_expr} != 0 AS flagged",
    )


def ring_members(accounts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return (fraud_ring_id, acc_num) rows, excluding ring 0 (non-fraud)."""
    return accounts.where("fraud_ring_id != 0").select(*by, "fraud_ring_id", "acc_num")


def collect_rings(members: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each ring's members into a sorted ``accounts`` array, which must fit in one row."""
    account_aggs = aliased_exprs(accounts="sort_array(collect_list(acc_num))")
    return members.groupBy(*by, "fraud_ring_id").agg(*account_aggs)
