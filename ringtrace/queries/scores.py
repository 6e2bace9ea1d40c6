"""Queries for scoring incoming transactions with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.functions.columns import aliased_exprs
from ringtrace.kernels.network import Network
from ringtrace.learning.evaluation import compare_networks, neutralize_features
from ringtrace.learning.explanations import explain_flagged
from ringtrace.learning.inference import apply_network, embed_accounts
from ringtrace.learning.neighborhoods import Neighborhoods, with_neighbor_mean
from ringtrace.learning.similarity import find_similar_accounts
from ringtrace.operators.graph import AccountGraph
from ringtrace.operators.ordering import top_overall
from ringtrace.operators.ring_analysis import summarize_rings
from ringtrace.operators.rings import audit_overrides
from ringtrace.operators.sampling import sample_neighbors
from ringtrace.plans.scoring import run_scoring, score_days, score_requests
from ringtrace.queries.tables import CURRENT_MODEL, PREVIOUS_MODEL, Tables
from ringtrace.runtime.scratch import materialize
from ringtrace.runtime.session import run_in_parallel
from ringtrace.sources.csv_extracts import read_lines

REVIEW_QUEUE_LENGTH = 100


def score_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Score the incoming batch end to end, write the report and graph, and return the rings."""
    tables = Tables(spark, folder)
    input_paths = map(tables.path, ("txn_incoming", "model_weights", "ring_overrides"))
    return run_scoring(
        spark, *input_paths, tables.new_folder("scoring"), CURRENT_MODEL
    ).rings


def ring_report_file(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scoring job and return the numbered lines of its single-file report."""
    tables = Tables(spark, folder)
    input_paths = map(tables.path, ("txn_incoming", "model_weights", "ring_overrides"))
    output_dir = tables.new_folder("scoring")
    run_scoring(
        spark,
        *input_paths,
        output_dir,
        CURRENT_MODEL,
        report_file=f"{output_dir}/rings.json",
    )
    return read_lines(spark, f"{output_dir}/rings.json").select("line_no", "line")


def score_each_request(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request on its own graph and return the predicted rings."""
    tables = Tables(spark, folder)
    model = tables.model()
    output_dir = tables.new_folder("requests")
    return score_requests(
        tables.read("score_requests"), model, tables.overrides(), output_dir
    )


def score_daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Score each daily batch on its own graph and return the predicted rings."""
    tables = Tables(spark, folder)
    model = tables.model()
    report_store = tables.new_store("daily-reports")
    return score_days(report_store, tables.incoming(), model, tables.overrides())


def neighbor_mean_features(spark: SparkSession, folder: str) -> DataFrame:
    """Average the features of each account's neighbors (the model's message-passing step)."""
    features_df, graph = Tables(spark, folder).scoring_batch().features_and_graph()
    return with_neighbor_mean(features_df, graph).select(
        "acc_num", "degree", "neighbor_mean"
    )


def sampled_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to ten neighbors per account and average their features."""
    batch = Tables(spark, folder).scoring_batch()
    features_df, graph = batch.features_and_graph()
    sampled_edges_df = materialize(sample_neighbors(batch.links).drop("seed"))
    neighbors_df = sampled_edges_df.groupBy(*aliased_exprs(acc_num="dst")).agg(
        *aliased_exprs(names="collect_list(src)")
    )
    means_df = with_neighbor_mean(features_df, AccountGraph(sampled_edges_df)).select(
        "acc_num", "neighbor_mean"
    )
    return (
        graph.with_degree(features_df.select("acc_num"))
        .join(neighbors_df, "acc_num", "left")
        .join(means_df, "acc_num")
        .selectExpr(
            "acc_num",
            "degree",
            "sort_array(coalesce(names, array())) AS sampled",
            "neighbor_mean AS sampled_mean",
        )
    )


def hidden_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's embedding from the current model's first layer."""
    return embed_accounts(*_load_graph_and_network(Tables(spark, folder)))


def class_logits(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's raw class logits."""
    return apply_network(*_load_graph_and_network(Tables(spark, folder)), ["logits"])


def class_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's normalized logits and class probabilities."""
    output_columns = ["normalized_logits", "probabilities"]
    return apply_network(
        *_load_graph_and_network(Tables(spark, folder)), output_columns
    )


def account_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's predicted class, class probabilities and fraud score."""
    return apply_network(*_load_graph_and_network(Tables(spark, folder)))


def overridden_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's final ring assignment and whether an analyst override set it."""
    return Tables(spark, folder).scored().decisions.drop("fraud_score", "model_ring_id")


def override_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the effect of each analyst override, or the reason it was not applied."""
    tables = Tables(spark, folder)
    return audit_overrides(tables.overrides(), tables.scored().decisions)


def top_risk_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review queue of the 100 highest-risk flagged accounts with no analyst override."""
    scored = Tables(spark, folder).scored()
    unreviewed_df = scored.decisions.where("flagged AND NOT overridden")
    queue_df = top_overall(
        unreviewed_df, ["-fraud_score", "acc_num"], REVIEW_QUEUE_LENGTH, "risk_rank"
    )
    profiles_df = scored.batch.profiles.select(
        "acc_num", "amt_mean", "trans_count", "ip_address"
    )
    ranked_df = queue_df.select(
        "acc_num", "risk_rank", "predicted_class", "fraud_score"
    )
    return ranked_df.join(profiles_df, "acc_num")


def predicted_ring_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each predicted ring's size, total amount, IPs, time range and mean fraud score."""
    scored = Tables(spark, folder).scored()
    return summarize_rings(scored.decisions, scored.batch.transactions)


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the account classes predicted by the previous and current models."""
    tables = Tables(spark, folder)
    previous_network = tables.model(PREVIOUS_MODEL).network
    current_network = tables.model().network
    return compare_networks(
        tables.scoring_batch().neighborhoods, previous_network, current_network
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much predictions change when each feature is ablated (set to zero)."""
    return neutralize_features(*_load_graph_and_network(Tables(spark, folder)))


def similar_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each account's five most similar accounts according to the model."""
    return find_similar_accounts(*_load_graph_and_network(Tables(spark, folder)))


def prediction_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the neighbors, links and features that explain each flagged account's prediction."""
    tables = Tables(spark, folder)
    network = tables.model().network
    batch = tables.scoring_batch()
    return explain_flagged(batch.neighborhoods, batch.links, network)


def _load_graph_and_network(tables: Tables) -> tuple[Neighborhoods, Network]:
    """Load the incoming batch and current model, validating the model before processing the batch."""
    batch, model = run_in_parallel(tables.spark, tables.scoring_batch, tables.model)
    return batch.neighborhoods, model.network
