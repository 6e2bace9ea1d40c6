"""The high-fanout threshold controls how a key is stored and must not affect any result."""

from __future__ import annotations

import pytest

from ringtrace.operators.link_analysis import compare_spending
from ringtrace.plans.batch import Batch
from ringtrace.queries import links, scores, structure
from ringtrace.settings import TRAINING_LINKS
from tests import made_up
from tests.support import (
    assert_same_rows,
    collect_by_account,
    rows,
    run_queries_concurrently,
    tiny_limits,
)

QUERIES = [
    structure.link_communities,
    scores.sampled_neighbors,
    links.neighborhood_spend,
]


def test_default_and_tiny_limits_return_same_rows(spark, odd_tables):
    default_futures = run_queries_concurrently(spark, QUERIES, odd_tables)
    with tiny_limits(spark):
        tiny_limit_futures = run_queries_concurrently(spark, QUERIES, odd_tables)
    for query in QUERIES:
        assert_same_rows(
            tiny_limit_futures[query].result(), default_futures[query].result()
        )


def test_outlier_amount_causes_no_precision_loss_around_fanout_threshold(spark):
    zip_groups = [
        (size, outlier) for size in (128, 129) for outlier in (1e18, -1.7e308)
    ]
    payments = [
        {"acc_num": f"{zip_code}/{n}", "zip": zip_code, "amt": 12.34 if n else outlier}
        for zip_code, (size, outlier) in enumerate(zip_groups)
        for n in range(size)
    ]
    batch = Batch(made_up.transactions(spark, *payments), TRAINING_LINKS)
    neighbor_means = collect_by_account(
        compare_spending(batch.profiles, batch.graph), "neighbor_amt_mean"
    )
    for zip_code, (size, outlier) in enumerate(zip_groups):
        assert neighbor_means[f"{zip_code}/0"] == pytest.approx(12.34)
        assert neighbor_means[f"{zip_code}/1"] == pytest.approx(outlier / (size - 1))
