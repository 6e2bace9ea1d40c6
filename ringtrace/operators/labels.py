"""Ring labels, class indices, class weights and the train/test split."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from ringtrace.functions.columns import aliased_exprs
from ringtrace.operators.joins import with_totals
from ringtrace.operators.ordering import with_row_index
from ringtrace.settings import SEED

MIN_CLASS_WEIGHT = 0.1
MAX_CLASS_WEIGHT = 5.0
TEST_SHARE = Fraction(1, 5)


def label_accounts(transactions: DataFrame) -> DataFrame:
    """Label each account with its first ring id in input order, or 0 (clean) if it has none."""
    first_ring_id = (
        "min_by(fraud_ring_id, row_seq) FILTER (WHERE fraud_ring_id IS NOT NULL)"
    )
    return transactions.groupBy("acc_num").agg(
        *aliased_exprs(fraud_ring_id=f"coalesce({first_ring_id}, 0)")
    )


def index_classes(labels: DataFrame) -> DataFrame:
    """Return each label's account count and ``class_no``: 0 for clean, then rings in id order."""
    class_sizes = labels.groupBy("fraud_ring_id").agg(
        *aliased_exprs(accounts="count(*)", is_ring="fraud_ring_id != 0")
    )
    return with_row_index(
        class_sizes, ["fraud_ring_id"], "place", within=["is_ring"]
    ).selectExpr(
        "int(IF(is_ring, place + 1, 0)) AS class_no", "fraud_ring_id", "accounts"
    )


def with_class_weights(classes: DataFrame) -> DataFrame:
    """Add ``weight``: inverse class frequency, normalized by its mean and clipped to fixed bounds."""
    mean_inverse_freq = classes.agg(*aliased_exprs(mean_rarity="avg(1D / accounts)"))
    weight = f"least(greatest(1D / accounts / mean_rarity, {MIN_CLASS_WEIGHT}), {MAX_CLASS_WEIGHT})"
    return with_totals(classes, mean_inverse_freq).selectExpr(
        *classes.columns, f"{weight} AS weight"
    )


def split_accounts(
    accounts: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``test_share`` of the accounts, rounded up.

    Accounts are sampled by a hash of their key, so the split is deterministic for a set of keys.
    """
    hashed = accounts.selectExpr("*", f"xxhash64({seed}, acc_num) AS lot")
    ranked = with_row_index(hashed, ["lot", "acc_num"], "place")
    is_test = f"place * {test_share.denominator} < everyone * {test_share.numerator}"
    return with_totals(
        ranked, ranked.agg(*aliased_exprs(everyone="count(*)"))
    ).selectExpr(*accounts.columns, f"{is_test} AS is_test")


def find_conflicting_labels(transactions: DataFrame) -> DataFrame:
    """Return accounts with multiple ring ids, along with the assigned and the most frequent id."""
    label_counts = (
        transactions.where("fraud_ring_id IS NOT NULL")
        .groupBy("acc_num", "fraud_ring_id")
        .agg(*aliased_exprs(n_rows="count(*)", first_seq="min(row_seq)"))
    )
    agg_exprs = aliased_exprs(
        ring_ids="sort_array(collect_list(fraud_ring_id))",
        chosen_ring_id="min_by(fraud_ring_id, first_seq)",
        majority_ring_id="min_by(fraud_ring_id, struct(-n_rows, fraud_ring_id))",
        labeled_rows="sum(n_rows)",
        dissenting_rows="sum(n_rows) - min_by(n_rows, first_seq)",
    )
    return label_counts.groupBy("acc_num").agg(*agg_exprs).where("size(ring_ids) > 1")
