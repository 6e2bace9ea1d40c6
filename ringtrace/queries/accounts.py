"""Queries for account profiles, features and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.functions.columns import aliased_exprs
from ringtrace.operators.encoding import (
    UNKNOWN_CODE,
    index_by_first_appearance,
    index_by_key,
)
from ringtrace.operators.labels import (
    find_conflicting_labels,
    label_accounts,
    index_classes,
    split_accounts,
    with_class_weights,
)
from ringtrace.operators.profiles import build_account_profiles
from ringtrace.operators.quality import profile_drift
from ringtrace.plans.batch import Batch
from ringtrace.queries.tables import Tables
from ringtrace.runtime.scratch import materialize
from ringtrace.settings import SCORING_LINKS, TRAINING_FEATURES, TRAINING_LINKS
from ringtrace.sources.models import load_encoder, save_encoder


def account_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per account summarizing its spending, location, timing and IP usage."""
    return build_account_profiles(Tables(spark, folder).history())


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dense category code and account count for each state, zip and IP value."""
    batch = Batch(Tables(spark, folder).history(), TRAINING_LINKS)
    null_zip_counts = (
        batch.profiles.where("zip IS NULL")
        .selectExpr("'zip' AS feature", "zip AS value", f"{UNKNOWN_CODE}L AS code")
        .groupBy("feature", "value", "code")
        .agg(*aliased_exprs(accounts="count(*)"))
    )
    return batch.codes.unionByName(null_zip_counts).select(
        "feature", "code", "value", "accounts"
    )


def node_index(spark: SparkSession, folder: str) -> DataFrame:
    """Assign dense node IDs to accounts, both by first appearance and by sorted key."""
    indexed_accounts = index_by_first_appearance(
        Tables(spark, folder).history(), "first_seen_id"
    )
    return index_by_key(indexed_accounts, "sorted_id")


def scoring_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten standardized scoring features per incoming account, fitted on the batch."""
    return Tables(spark, folder).scoring_batch().features.select("acc_num", "features")


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten training features per account; six are standardized and zip is a raw number."""
    batch = Batch(Tables(spark, folder).history(), TRAINING_LINKS, TRAINING_FEATURES)
    return batch.features.select("acc_num", "features")


def frozen_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return features for incoming accounts using a saved encoder fitted on historical data."""
    tables = Tables(spark, folder)
    encoder_path = tables.new_folder("encoder")
    save_encoder(spark, encoder_path, Batch(tables.history(), TRAINING_LINKS).encoder)
    batch = Batch(
        tables.incoming(), SCORING_LINKS, encoder=load_encoder(spark, encoder_path)
    )
    unseen_count_expr = " + ".join(
        f"int({column} IS NOT NULL AND {column}_code = {UNKNOWN_CODE})"
        for column in batch.recipe.coded
    )
    return batch.features.selectExpr(
        "acc_num", "features", f"{unseen_count_expr} AS unseen"
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure numeric feature drift between historical and incoming accounts."""
    tables = Tables(spark, folder)
    return profile_drift(
        build_account_profiles(tables.history()),
        build_account_profiles(tables.incoming()),
    )


def account_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's ring label and the class index used for training."""
    labels = materialize(label_accounts(Tables(spark, folder).history()))
    indexed_labels = labels.join(index_classes(labels), "fraud_ring_id")
    return indexed_labels.select("acc_num", "fraud_ring_id", "class_no")


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts whose transactions have conflicting ring labels."""
    return find_conflicting_labels(Tables(spark, folder).history())


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weight of each class in the training loss."""
    return with_class_weights(
        index_classes(label_accounts(Tables(spark, folder).history()))
    )


def account_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the accounts."""
    return split_accounts(label_accounts(Tables(spark, folder).history()))
