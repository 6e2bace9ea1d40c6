"""Worked example with five synthetic accounts and hand-computed expected results.

Under the training link rules, a to d share an IP and a to c share a zip. Under the scoring rules,
a and b share both, and a burst links b and c. The current model flags accounts with above-average
spend; the previous model flags none.
"""

from __future__ import annotations

import json
import math
from datetime import date

import numpy as np
import pytest
from ringtrace.learning.training import unflatten
from ringtrace.operators.links import find_links
from ringtrace.plans.exports import (
    export_numbered_graph,
    build_graph_without_high_fanout_keys,
)
from ringtrace.queries import accounts, links, rings, stores
from ringtrace.queries.tables import Tables
from ringtrace.settings import FEATURES, SCORER_SHAPE, TRAINING_LINKS
from ringtrace.sources.models import iter_tensors
from ringtrace.sources.property_graph import export_for_bulk_load
from ringtrace.sources.store import Store
from ringtrace.sources.transactions import LABELED_FIELDS
from tests import made_up
from tests.support import assert_same_rows, read_table_text

PAYMENTS = [
    ("a", "t", 10, "NY", "100", 1000, 0, "i1", 7),
    ("a", "t", 30, "NY", "100", 1000, 100, "i1", 9),
    ("b", "t", 20, "NY", "100", 1000, 200, "i1", 7),
    ("b", "t", 60, "NY", "100", 1000, 1000, "i1", None),
    ("c", "t", 60, "CA", "100", 1000, 1100, "i1", 9),
    ("d", "t", 80, "CA", "200", 1000, 1600, "i1", None),
    ("e", "t", None, "CA", "300", 1000, 0, "i2", None),
]
OVERRIDES = [(0, "a", 5), (1, "a", 1), (2, "e", 0), (3, "z", 4), (4, None, 1)]
# Unscaled features for accounts a to e, with state, zip and IP label-encoded.
PROFILES = np.array(
    [
        [20, 200**0.5, 2, 1, 0, 1000, 50, 100, 2, 0],
        [40, 800**0.5, 2, 1, 0, 1000, 600, 800, 2, 0],
        [60, 0, 1, 0, 0, 1000, 1100, 0, 1, 0],
        [80, 0, 1, 0, 1, 1000, 1600, 0, 1, 0],
        [np.nan, 0, 1, 0, 2, 1000, 0, 0, 1, 1],
    ]
)
MEANS = np.nanmean(PROFILES, axis=0)
SPREADS = np.nanstd(PROFILES, axis=0)


def scaled(profiles: np.ndarray) -> np.ndarray:
    return np.nan_to_num((profiles - MEANS) / np.where(SPREADS, SPREADS, np.inf))


def fraud_score_from_logit(logit: float) -> float:
    """Return the fraud score when one of the 216 logits has this value and the rest are 0."""
    return 1 / (1 + 215 * math.exp(-logit / (logit / 216**0.5 + 1e-6)))


PARTIALLY_SCALED_PROFILES = scaled(PROFILES)
PARTIALLY_SCALED_PROFILES[:, [2, 3, 9]] = PROFILES[:, [2, 3, 9]]
PARTIALLY_SCALED_PROFILES[:, 4] = [100, 100, 100, 200, 300]
EVEN, SCORE_C, SCORE_D = (
    fraud_score_from_logit(excess / 500**0.5) for excess in (0, 10, 30)
)
EXPECTED_REPORT = [{"fraud_ring_id": 1, "accounts": ["a", "c", "d"]}]


def write_example_tables(data_dir, incoming_rows: list[tuple]) -> str:
    def build_payment_records(payment_rows: list[tuple]) -> list[dict]:
        records = (dict(zip(LABELED_FIELDS, row)) for row in payment_rows)
        batch_date = date(2024, 7, 1)
        return [
            {"row_seq": n, "batch_date": batch_date, **row}
            for n, row in enumerate(records)
        ]

    weights = []
    for name, slope in (("current", 1), ("previous", 0)):
        network = unflatten(np.zeros(SCORER_SHAPE.parameters), SCORER_SHAPE)
        network.first[10, 0] = network.second[128, 1] = slope
        for tensor_name, matrix in iter_tensors(network):
            weights += [
                (name, tensor_name, n, row) for n, row in enumerate(matrix.tolist())
            ]
    tables = {
        "txn_history": build_payment_records(PAYMENTS),
        "txn_incoming": build_payment_records(incoming_rows),
        "ring_overrides": made_up.rows_to_dicts("ring_overrides", OVERRIDES),
        "model_weights": made_up.rows_to_dicts("model_weights", weights),
    }
    for name, table_records in tables.items():
        made_up.write_table(data_dir / f"{name}.parquet", name, table_records)
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return Tables(
        spark, write_example_tables(tmp_path_factory.mktemp("worked"), PAYMENTS)
    )


def test_new_account_features_and_drift_use_historical_statistics(spark, tmp_path):
    data_dir = write_example_tables(
        tmp_path, [("x", "t", 150, "TX", "200", 5, 670, "i9")]
    )
    profile = np.array([150.0, 0, 1, -1, 1, 5, 670, 0, 1, -1])
    assert_same_rows(
        accounts.frozen_features(spark, data_dir), [("x", scaled(profile).tolist(), 2)]
    )
    feature_stats = zip(FEATURES, MEANS, SPREADS, profile, scaled(profile))
    expected_drift = [
        (
            name,
            mean,
            stddev,
            value,
            0.0,
            *((z_score, float(z_score > 3)) if stddev else (None, None)),
        )
        for name, mean, stddev, value, z_score in feature_stats
        if name not in ("state", "zip", "ip_address")
    ]
    assert_same_rows(accounts.feature_drift(spark, data_dir), expected_drift)


def test_incoming_batch_updates_existing_predictions_and_adds_new_ones(spark, tmp_path):
    data_dir = write_example_tables(
        tmp_path, [(account, "t", 140, "NY", "9", 5, 0, account) for account in "ax"]
    )
    expected = [
        ("a", True, 0, EVEN, 1, SCORE_C),
        ("b", False, 0, EVEN, 0, EVEN),
        ("c", False, 1, SCORE_C, 1, SCORE_C),
        ("d", False, 1, SCORE_D, 1, SCORE_D),
        ("e", False, 0, EVEN, 0, EVEN),
        ("x", True, None, None, 1, fraud_score_from_logit(90 / 500**0.5)),
    ]
    assert_same_rows(stores.rescore_after_delivery(spark, data_dir), expected)


def test_skipped_high_fanout_key_is_recorded_with_account_count(
    spark, tables, tmp_path
):
    store = Store(spark, tmp_path)
    graph = build_graph_without_high_fanout_keys(
        store, find_links(tables.history(), TRAINING_LINKS), 3
    )
    assert_same_rows(store.read("skipped_keys"), [("ip", "i1", 4)])
    assert_same_rows(graph.edges(), map(tuple, "aa bb ab ba ac ca bc cb cd dc".split()))


def test_exported_nodes_include_ids_features_and_classes(spark, tables, tmp_path):
    store = Store(spark, tmp_path)
    export_numbered_graph(store, tables.history())
    expected = zip(
        range(5), "abcde", PARTIALLY_SCALED_PROFILES.tolist(), [1, 1, 2, 0, 0]
    )
    assert_same_rows(store.read("nodes"), expected)


def test_bulk_load_headers_match_data_columns(spark, tables, tmp_path):
    store = Store(spark, tmp_path)
    export_for_bulk_load(store, tables.scored().graph_tables())

    def read_first_row(table_name: str) -> dict[str, str]:
        header = (tmp_path / "headers" / f"{table_name}.csv").read_text().strip()
        first_line = min(read_table_text(store, table_name).split())
        return dict(zip(header.split(","), first_line.split(","), strict=True))

    start_node = {":START_ID(Account)": "a"}
    account = read_first_row("accounts")
    assert read_first_row("related") == {
        **start_node,
        ":END_ID(Account)": "a",
        ":TYPE": "RELATED",
    }
    membership = {":END_ID(FraudRing)": "1", ":TYPE": "IN_FRAUD_RING"}
    assert read_first_row("in_fraud_ring") == {**start_node, **membership}
    assert read_first_row("rings") == {"ring_id:ID(FraudRing)": "1"}
    assert (account["acc_num:ID(Account)"], account["time_span:double"]) == (
        "a",
        "100.0",
    )
