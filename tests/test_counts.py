"""Tests for the shuffle behavior of per-account aggregation, using synthetic transactions."""

from __future__ import annotations

from ringtrace.operators.profiles import counts_and_totals
from tests import made_up
from tests.support import assert_same_rows
from tests.test_plans import get_query_plan


def test_transactions_are_shuffled_once_unless_account_is_skewed(spark, monkeypatch):
    records = [
        {"acc_num": n if n % 3 else 0, "zip": n % 7, "amt": n} for n in range(600)
    ]
    transactions_df = made_up.transactions(spark, *records)
    baseline_df = counts_and_totals(transactions_df)
    plan = get_query_plan(baseline_df).partition("\n\n")[0]
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )

    monkeypatch.setattr("ringtrace.operators.ordering.SLICE_ROWS", 20)
    skew_split_df = counts_and_totals(transactions_df)
    plan = get_query_plan(skew_split_df).partition("\n\n")[0]
    assert plan.count("Exchange") == 2 and plan.rindex("Exchange") < plan.rindex(
        "Generate"
    )
    flatten_exprs = "* EXCEPT (totals)", "totals.*"
    assert_same_rows(
        skew_split_df.selectExpr(*flatten_exprs), baseline_df.selectExpr(*flatten_exprs)
    )
