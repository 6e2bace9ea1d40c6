"""Tests for profile, encoding, label, link and scoring rules against hand-computed results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ringtrace.functions.vectors import cosine, cross_entropy
from ringtrace.kernels.network import scores
from ringtrace.operators.encoding import (
    join_endpoint_attributes,
    index_by_first_appearance,
)
from ringtrace.operators.graph import build_graph
from ringtrace.operators.labels import (
    label_accounts,
    index_classes,
    split_accounts,
    with_class_weights,
)
from ringtrace.operators.links import find_links
from ringtrace.operators.profiles import build_account_profiles
from ringtrace.operators.quality import column_quality
from ringtrace.plans.batch import Batch
from ringtrace.settings import LINK_FAMILIES, SCORING_LINKS, TRAINING_LINKS
from ringtrace.sources.transactions import (
    LABELED_FIELDS,
    MissingColumnError,
    from_records,
)
from tests.support import assert_same_rows, collect_by_account, rows

# Synthetic edge cases: tied state counts, leading nulls, input order that differs from time order,
# an explicit label 0, equal timestamps, gaps of exactly 299, 300 and 900 seconds, and null keys.
CASES = [
    ("b", "u1", 10, "TX", None, 100, 0, "i1", None),
    ("b", "u2", 30, "CA", "20002", 300, 299, "i1", 7),
    ("a", "u3", 5, "NY", "20002", 100, 599, "i1", 7),
    ("c", "u4", 8, None, "30003", 50, 700, None, None),
    ("d", None, 4, "WA", "40004", 70, 1000, "i2", 9),
    ("e", "u6", 6, "WA", "50005", 90, 1000, "i2", 0),
    ("f", "u7", 2, "WA", None, 20, 1900, "i2", None),
    ("e", "u8", 12, "WA", "40004", 90, 800, None, 9),
    (None, "u9", 1, "WA", "40004", 90, 300, "i1", 3),
]


@pytest.fixture(scope="module")
def cases(spark):
    return from_records(spark, [dict(zip(LABELED_FIELDS, row)) for row in CASES])


def test_profiles(cases):
    expected = [
        ("a", 5.0, 0.0, 1, "NY", "20002", 100.0, 599.0, 0, "i1", 1),
        ("b", 20.0, math.sqrt(200), 2, "CA", "20002", 200.0, 149.5, 299, "i1", 2),
        ("c", 8.0, 0.0, 1, "Unknown", "30003", 50.0, 700.0, 0, "Unknown", 0),
        ("d", 4.0, 0.0, 0, "WA", "40004", 70.0, 1000.0, 0, "i2", 0),
        ("e", 9.0, math.sqrt(18), 2, "WA", "50005", 90.0, 900.0, 200, "i2", 1),
        ("f", 2.0, 0.0, 1, "WA", None, 20.0, 1900.0, 0, "i2", 1),
    ]
    assert_same_rows(build_account_profiles(cases), expected)


@pytest.mark.parametrize(
    ("rules", "families", "pairs"),
    [
        (TRAINING_LINKS, ["ip"], ["ab", "bb", "ef"]),
        (TRAINING_LINKS, ["zip"], ["ab"]),
        (TRAINING_LINKS, ["burst"], ["ab", "bb", "de"]),
        (SCORING_LINKS, ["ip"], ["bb"]),
        (SCORING_LINKS, ["zip"], []),
        (SCORING_LINKS, LINK_FAMILIES, ["bb", "de"]),
    ],
)
def test_edges(cases, rules, families, pairs):
    edges_df = build_graph(find_links(cases, rules, families)).edges()
    assert_same_rows(edges_df, {*pairs, *(pair[::-1] for pair in pairs)})


def test_category_codes_follow_sort_order(cases):
    encoded_df = Batch(cases, SCORING_LINKS).coded_profiles
    assert collect_by_account(encoded_df, "state_code") == dict(
        a=1, b=0, c=2, d=3, e=3, f=3
    )
    assert collect_by_account(encoded_df, "zip_code") == dict(
        a=0, b=0, c=1, d=2, e=3, f=-1
    )


def test_node_id_mapping_round_trips(spark, cases):
    index_df = index_by_first_appearance(cases)
    assert collect_by_account(index_df, "node_id") == dict(b=0, a=1, c=2, d=3, e=4, f=5)
    edge_df = spark.createDataFrame([("a", "f")], "src string, dst string")
    encoded_df = join_endpoint_attributes(edge_df, index_df).selectExpr(
        "src_node_id AS src", "dst_node_id AS dst"
    )
    decoded_df = join_endpoint_attributes(encoded_df, index_df, key="node_id").select(
        "src_acc_num", "dst_acc_num"
    )
    assert (rows(encoded_df), rows(decoded_df)) == ([(1, 5)], [("a", "f")])


def test_class_indices_and_weights(cases):
    classes_df = with_class_weights(index_classes(label_accounts(cases)))
    assert_same_rows(
        classes_df, [(0, 0, 3, 6 / 11), (1, 7, 2, 9 / 11), (2, 9, 1, 18 / 11)]
    )


def test_class_zero_stays_reserved_without_clean_accounts(cases):
    classes_df = index_classes(label_accounts(cases.where("fraud_ring_id != 0")))
    assert_same_rows(classes_df, [(1, 7, 2), (2, 9, 2)])


def test_train_test_split_is_uniform_and_independent_of_partitioning(spark):
    accounts_df = spark.range(1001).selectExpr("string(id) AS acc_num")
    is_test_by_account = collect_by_account(split_accounts(accounts_df), "is_test")
    assert is_test_by_account == collect_by_account(
        split_accounts(accounts_df.repartition(3)), "is_test"
    )
    assert sum(is_test_by_account.values()) == 201
    assert 75 < sum(is_test_by_account[str(i)] for i in range(500)) < 125


def test_from_records_accepts_mixed_numeric_and_string_values(spark):
    records = [
        {"acc_num": 17, "zip": 501.0, "amt": math.nan},
        {"acc_num": "17", "amt": 2},
        {},
    ]
    actual_df = from_records(spark, records).select("row_seq", "acc_num", "zip", "amt")
    assert_same_rows(actual_df, [(0, "17", "501", None), (1, "17", None, 2.0)])


def test_missing_column_error_includes_column_name(cases):
    with pytest.raises(
        MissingColumnError, match="payments lacks required columns: city_pop"
    ):
        column_quality(cases.drop("city_pop"), "payments")


def test_scores_from_logits():
    actual = scores(np.array([[1.0, 2.0, 3.0], [1.0, 3.0, 3.0], [4.0, 4.0, 4.0]]))
    assert list(actual["predicted_class"]) == [2, 1, 0]
    assert actual["clean_prob"][[0, 2]] == pytest.approx([0.090031, 1 / 3], abs=1e-6)
    assert actual["fraud_score"][0] == pytest.approx(0.665241, abs=1e-6)


def test_fraud_score_is_zero_when_model_has_only_clean_class():
    assert list(scores(np.array([[2.0]]))["fraud_score"]) == [0.0]


def test_vector_expressions(spark):
    actual_df = spark.range(1).selectExpr(
        cross_entropy("array(0D, ln(3))", "1"),
        cross_entropy("array(1e6D, 0D)", "1"),
        cosine("array(1D, 0D)", "array(1D, 1D)"),
        cosine("array(0D, 0D)", "array(1D, 1D)"),
    )
    assert tuple(actual_df.first()) == pytest.approx(
        (math.log(4 / 3), 1e6, math.sqrt(0.5), 0.0)
    )
