"""Tests for the materialization cost of the link threshold sweep on synthetic payments."""

from __future__ import annotations

from ringtrace.operators.link_analysis import sweep_thresholds
from ringtrace.settings import LinkRules
from tests import made_up
from tests.stored import stored_rows
from tests.support import assert_same_rows


def test_each_pair_is_materialized_once_across_all_rules(spark):
    payments = [{"acc_num": n % 20, "zip": "1", "trans_num": n} for n in range(50)]
    labels_df = spark.range(20).selectExpr(
        "string(id) AS acc_num", "id % 2 AS fraud_ring_id"
    )
    rule_grid = [LinkRules(min_txns, 300) for min_txns in (1, 2, 3, 4)]
    with stored_rows() as row_counts:
        actual_df = sweep_thresholds(
            made_up.transactions(spark, *payments), labels_df, rule_grid
        )
    expected = [
        (1, 300, 190, 20, 0, 19, 45),
        (2, 300, 190, 20, 0, 19, 45),
        (3, 300, 45, 10, 10, 9, 10),
        (4, 300, 0, 0, 20, 0, 0),
    ]
    assert_same_rows(actual_df, expected)
    assert max(row_counts) == 190 + 20
