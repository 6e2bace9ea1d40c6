"""Tests comparing iterative, sampled and approximate queries with brute-force references."""

from __future__ import annotations

import bisect
import math
from collections import Counter
from contextlib import nullcontext

import numpy as np
import pytest

from ringtrace.queries import accounts, ingest, rings, scores, structure
from ringtrace.queries.accounts_sql import ACCOUNT_LABELS_SQL, SCORING_FEATURES_SQL
from ringtrace.queries.common_sql import HISTORY_CTE, LABELS_CTE, build_statement
from ringtrace.queries.links_sql import EDGE_EVIDENCE_SQL
from ringtrace.queries.scores_sql import (
    CLASS_LOGITS_SQL,
    HIDDEN_EMBEDDINGS_SQL,
    SCORE_RINGS_SQL,
)
from ringtrace.queries.tables import Tables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_account,
    records,
    rows,
    run_queries_concurrently,
    run_sql,
    tiny_limits,
)

QUERIES = [
    structure.risk_propagation,
    structure.hops_to_known_ring,
    structure.link_communities,
    structure.ring_fragments,
    structure.linked_components,
    structure.approx_two_hop_reach,
    scores.prediction_explanations,
    scores.sampled_neighbors,
    scores.similar_accounts,
    accounts.account_split,
    ingest.approx_graph_size,
    rings.approx_amount_quantiles,
]


@pytest.fixture(scope="module", params=["sample_tables", "odd_tables", "empty_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def limits(spark, folder, odd_tables):
    return lambda: tiny_limits(spark) if folder == odd_tables else nullcontext()


@pytest.fixture(scope="module")
def result(spark, folder, limits):
    with limits():
        futures = run_queries_concurrently(spark, QUERIES, folder)
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def history(folder):
    return brute_force.load_graph(folder, "txn_history")


@pytest.fixture(scope="module")
def incoming(folder):
    return brute_force.load_graph(folder, "txn_incoming")


@pytest.fixture(scope="module")
def labels(folder):
    return collect_by_account(run_sql(folder, ACCOUNT_LABELS_SQL), "fraud_ring_id")


def test_connected_components_match_brute_force(result, incoming):
    expected = [
        (account, *component)
        for account, component in brute_force.components(incoming).items()
    ]
    assert_same_rows(result(structure.linked_components), expected)


def test_fragments_use_only_intra_ring_edges(result, folder, incoming):
    predicted_rings = rows(run_sql(folder, SCORE_RINGS_SQL))
    ring_by_account = {
        account: ring_id for ring_id, members in predicted_rings for account in members
    }
    fragments = brute_force.components(
        brute_force.filter_intra_group_edges(incoming, ring_by_account)
    )
    counts = Counter(ring_by_account[root] for root, _ in set(fragments.values()))
    expected = [
        (a, ring_by_account[a], *fragments[a], counts[ring_by_account[a]])
        for a in ring_by_account
    ]
    assert_same_rows(result(structure.ring_fragments), expected)


def test_hops_to_nearest_ring_breaks_ties_by_lowest_ring_id(result, history, labels):
    hops_by_ring = {
        ring: brute_force.distances(history, [a for a in labels if labels[a] == ring])
        for ring in set(labels.values()) - {0}
    }
    expected = [
        (
            a,
            *min(
                [(hops[a], ring) for ring, hops in hops_by_ring.items() if a in hops]
                or [(None, None)]
            ),
        )
        for a in labels
    ]
    assert_same_rows(result(structure.hops_to_known_ring), expected)


def test_risk_propagation_matches_brute_force(result, history, labels):
    risk = base_risk = {account: float(label != 0) for account, label in labels.items()}
    for _ in range(20):
        means = {
            a: sum(map(risk.get, neighbors)) / max(len(neighbors), 1)
            for a, neighbors in history.items()
        }
        risk = {a: 0.15 * base_risk[a] + 0.85 * means[a] for a in base_risk}
    actual = result(structure.risk_propagation)
    assert_same_rows(actual, [(a, bool(base_risk[a]), risk[a]) for a in base_risk])
    assert all(
        (value == 0) == (risk[a] == 0)
        for a, value in collect_by_account(actual, "risk").items()
    )


def test_communities_are_connected_with_high_modularity(
    result, history, folder, sample_tables
):
    actual = result(structure.link_communities)
    community_by_account = collect_by_account(actual, "community")
    components = brute_force.components(
        brute_force.filter_intra_group_edges(history, community_by_account)
    )
    assert_same_rows(
        actual, [(a, len(history[a] - {a}), *components[a]) for a in history]
    )
    if folder == sample_tables:
        assert brute_force.modularity(history, community_by_account) >= 0.6


def test_approx_two_hop_reach_is_within_tolerance(result, history):
    actual = rows(result(structure.approx_two_hop_reach))
    assert len(actual) == len(history)
    for account, num_neighbors, approx_reach in actual:
        exact_reach = len(
            {account}.union(history[account], *map(history.get, history[account]))
        )
        assert num_neighbors == len(history[account] - {account}) < approx_reach
        assert abs(approx_reach - exact_reach) <= (
            max(0.1 * exact_reach, 2) if num_neighbors else 0
        )


def test_sampled_neighbors(result, folder, incoming):
    features = collect_by_account(run_sql(folder, SCORING_FEATURES_SQL), "features")
    actual = rows(result(scores.sampled_neighbors))
    assert len(actual) == len(incoming)
    for account, degree, sampled, mean in actual:
        assert degree == len(incoming[account])
        assert sampled == sorted(incoming[account] & set(sampled))
        assert len(sampled) == min(degree, 10)
        vectors = [features[neighbor] for neighbor in sampled] or [np.zeros(10)]
        np.testing.assert_allclose(mean, np.mean(vectors, axis=0), atol=1e-9)


def test_pseudorandom_queries_are_independent_of_partitioning(
    spark, result, folder, limits, tmp_path
):
    for name in ("txn_history.parquet", "txn_incoming.parquet"):
        spark.read.parquet(f"{folder}/{name}").repartition(3).write.parquet(
            str(tmp_path / name)
        )
    queries = [
        structure.link_communities,
        scores.sampled_neighbors,
        accounts.account_split,
    ]
    with limits():
        rerun_futures = run_queries_concurrently(spark, queries, str(tmp_path))
    for query in queries:
        assert_same_rows(rerun_futures[query].result(), result(query))


def test_similar_accounts(result, folder):
    embeddings = collect_by_account(run_sql(folder, HIDDEN_EMBEDDINGS_SQL), "embedding")
    matrix = np.array(list(embeddings.values()))
    actual = sorted(rows(result(scores.similar_accounts)))
    assert [row[:2] for row in actual] == [
        (a, n) for a in sorted(embeddings) for n in range(1, 6)
    ]
    recall_hits = 0
    for start in range(0, len(actual), 5):
        account, matches = actual[start][0], [
            row[:1:-1] for row in actual[start : start + 5]
        ]
        exact_distances = dict(
            zip(embeddings, np.linalg.norm(matrix - embeddings[account], axis=1))
        )
        assert matches == sorted(matches)
        assert len({neighbor for _, neighbor in matches} - {account}) == 5
        assert all(
            distance == pytest.approx(exact_distances[neighbor], abs=1e-8)
            for distance, neighbor in matches
        )
        kth_distance = sorted(exact_distances.values())[5]
        recall_hits += sum(
            exact_distances[neighbor] <= kth_distance + 1e-9 for _, neighbor in matches
        )
    assert recall_hits >= 0.8 * len(actual)


def test_explanations_decompose_margin_and_list_top_neighbors(
    spark, result, folder, incoming
):
    logits = collect_by_account(run_sql(folder, CLASS_LOGITS_SQL), "logits")
    embeddings = collect_by_account(run_sql(folder, HIDDEN_EMBEDDINGS_SQL), "embedding")
    evidence = {row[:2]: row[2:5] for row in rows(run_sql(folder, EDGE_EVIDENCE_SQL))}
    output_weights = Tables(spark, folder).model().network.second
    actual = records(result(scores.prediction_explanations))
    flagged = sorted(account for account in logits if np.argmax(logits[account]))
    assert sorted(row["acc_num"] for row in actual) == flagged
    for row in actual:
        account, margin_weights = (
            row["acc_num"],
            output_weights[:, row["predicted_class"]] - output_weights[:, 0],
        )
        effects = {
            a: margin_weights[:128] @ embeddings[a] / row["degree"]
            for a in incoming[account]
        }
        assert row["margin"] == pytest.approx(max(logits[account]) - logits[account][0])
        assert row["own_effect"] == pytest.approx(
            margin_weights[128:-1] @ embeddings[account]
        )
        assert row["neighbor_effect"] == pytest.approx(sum(effects.values()))
        assert row["bias_effect"] == pytest.approx(margin_weights[-1])
        top_effects = sorted(effects.values(), reverse=True)[:3]
        assert [
            neighbor["effect"] for neighbor in row["top_neighbors"]
        ] == pytest.approx(top_effects)
        for neighbor_id, effect, *links in (
            neighbor.values() for neighbor in row["top_neighbors"]
        ):
            assert effect == pytest.approx(effects[neighbor_id])
            assert (
                neighbor_id == account
                or tuple(links) == evidence[tuple(sorted((account, neighbor_id)))]
            )


def test_split_holds_out_one_fifth_of_accounts(result, labels):
    actual = result(accounts.account_split)
    assert collect_by_account(actual, "fraud_ring_id") == labels
    assert sum(collect_by_account(actual, "is_test").values()) == math.ceil(
        len(labels) / 5
    )


def test_approx_graph_size_is_within_tolerance(result, folder):
    select_sql = """SELECT if(grouping(region) = 1, 'all', 'state'), coalesce(region, 'all'), count(*),
        count(DISTINCT acc_num), count(DISTINCT ip_address), count(DISTINCT zip),
        count(DISTINCT (acc_num, ip_address)) FILTER (ip_address IS NOT NULL)
        FROM (SELECT *, coalesce(state, 'Unknown') AS region FROM tx) GROUP BY ROLLUP (region)"""
    expected = sorted(rows(run_sql(folder, build_statement(HISTORY_CTE, select_sql))))
    actual = sorted(rows(result(ingest.approx_graph_size)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimates, exact_counts in zip(actual, expected):
        assert estimates[3:] == pytest.approx(exact_counts[3:], rel=0.05)


def test_approx_quantiles_are_observed_amounts_within_rank_error(result, folder):
    select_sql = """SELECT ring, list(amt ORDER BY amt) FROM tx JOIN labeled USING (acc_num)
        WHERE amt IS NOT NULL GROUP BY ring"""
    amounts = dict(
        rows(run_sql(folder, build_statement(HISTORY_CTE, LABELS_CTE, select_sql)))
    )
    actual = rows(result(rings.approx_amount_quantiles))
    assert sorted(row[:2] for row in actual) == sorted(
        (r, len(a)) for r, a in amounts.items()
    )
    for ring, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = amounts[ring].index(value) + 1
            max_rank = bisect.bisect_right(amounts[ring], value)
            assert (
                min_rank - 0.001 * count - 1
                <= probability * count
                <= max_rank + 0.001 * count + 1
            )
