"""Score transactions with a saved model to produce fraud rings, a report and a property graph."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.learning.inference import apply_network
from ringtrace.operators.encoding import raw_feature_expr
from ringtrace.operators.ordering import with_row_index
from ringtrace.operators.rings import (
    apply_overrides,
    collect_rings,
    get_latest_overrides,
    ring_members,
    class_to_ring_id,
)
from ringtrace.plans.batch import Batch
from ringtrace.plans.ingest import records_to_transactions, ingest_requests
from ringtrace.runtime.scratch import materialize, materialize_scoped, scratch_scope
from ringtrace.runtime.session import run_in_parallel
from ringtrace.settings import FEATURES, SCORING_FEATURES, SCORING_LINKS
from ringtrace.sources.models import Model, ModelError, load_model
from ringtrace.sources.property_graph import build_account_tables, build_ring_tables
from ringtrace.sources.reports import (
    read_report,
    build_ring_report,
    write_daily_reports,
    write_report_file,
)
from ringtrace.sources.store import Append, Store
from ringtrace.sources.transactions import clean_transactions, read_transactions

_PREDICTION_COLUMNS = ("predicted_class", "fraud_ring_id", "fraud_score")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoredBatch:
    """A batch and its ``decisions``: each account's class, fraud score and ring after overrides."""

    batch: Batch
    decisions: DataFrame

    @property
    def members(self) -> DataFrame:
        return ring_members(self.decisions, self.batch.by)

    def graph_tables(self) -> dict[str, DataFrame]:
        batch = self.batch
        feature_exprs = [
            raw_feature_expr(feature, batch.recipe) for feature in FEATURES
        ]
        account_tables = build_account_tables(
            batch.coded_profiles, feature_exprs, batch.graph.edges(), batch.by
        )
        return {**account_tables, **build_ring_tables(self.members, batch.by)}


@dataclass(frozen=True)
class ScoringOutcome:
    """The result of a scoring run, including the error if the graph write failed."""

    rings: DataFrame
    reports: Store
    graph_error: Exception | None


def score_batch(
    transactions: DataFrame,
    model: Model,
    overrides: DataFrame | None = None,
    by: Sequence[str] = (),
    frozen: bool = False,
) -> ScoredBatch:
    """Build a graph from cleaned transactions and score each ``by`` group independently.

    Category encoding and scaling are fitted per batch. With ``frozen``, the model's encoder is
    used instead, so an account's features don't depend on unrelated accounts.
    """
    if frozen and model.encoder is None:
        raise ModelError("this model was saved without its encoder")
    feature_config = model.encoder.recipe if model.encoder else SCORING_FEATURES
    batch = Batch(
        transactions,
        SCORING_LINKS,
        feature_config,
        by,
        model.encoder if frozen else None,
    )
    latest_overrides = None if overrides is None else get_latest_overrides(overrides)
    scores = apply_network(
        batch.neighborhoods, model.network, ["predicted_class", "fraud_score"]
    )
    predictions = scores.selectExpr(
        "*", f"{class_to_ring_id(model.ring_ids)} AS model_ring_id"
    )
    return ScoredBatch(
        batch, materialize(apply_overrides(predictions, latest_overrides))
    )


def run_scoring(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    overrides_path: str | None,
    output_folder: str,
    model_name: str | None = None,
    run_id: str | None = None,
    frozen: bool = False,
    columns: Mapping[str, str] | None = None,
    report_file: str | None = None,
) -> ScoringOutcome:
    """Score a Parquet table as one batch, append it to ``graph/`` and overwrite ``reports/``.

    Nothing is written if the model cannot be loaded. A graph write error is logged and returned,
    and the report is still written. A ``run_id`` that is already in the graph is not appended
    again. ``columns`` maps transaction fields to source column names, and ``report_file`` is
    overwritten with the report as a single file.
    """
    model, transactions, overrides = run_in_parallel(
        spark,
        lambda: load_model(spark, model_path, model_name),
        lambda: clean_transactions(read_transactions(spark, input_path, columns)),
        lambda: spark.read.parquet(overrides_path) if overrides_path else None,
    )
    with scratch_scope(spark):
        scored = score_batch(transactions, model, overrides, frozen=frozen)
        outcome = publish_run(scored, output_folder, run_id)
    if report_file:
        write_report_file(outcome.reports, "rings", report_file)
    return outcome


def score_files(
    spark: SparkSession,
    folder: str,
    model: Model,
    overrides: DataFrame | None,
    output_folder: str,
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Score and publish as ``run_scoring`` does, and return each account's prediction.

    ``first_row`` is the zero-based index of the account's first row across all input files.
    """
    raw_transactions = read_transactions(spark, folder, columns)

    def score_and_publish() -> DataFrame:
        scored = score_batch(clean_transactions(raw_transactions), model, overrides)
        publish_run(scored, output_folder)
        indexed_rows = with_row_index(
            raw_transactions.select("row_seq", "acc_num"), ["row_seq"], "place"
        )
        return (
            scored.decisions.join(scored.batch.profiles, "acc_num")
            .join(
                indexed_rows.groupBy("acc_num").agg(F.min("place").alias("first_row")),
                "acc_num",
            )
            .select("acc_num", "first_row", "zip", *_PREDICTION_COLUMNS)
        )

    return materialize_scoped(spark, score_and_publish)


def publish_run(
    scored: ScoredBatch, folder: str, run_id: str | None = None
) -> ScoringOutcome:
    """Append a scored batch to ``graph/`` and overwrite ``reports/``, even if the append fails."""
    spark = scored.batch.spark
    reports = Store(spark, f"{folder}/reports")

    def append_graph() -> Exception | None:
        try:
            append_run(
                Store(spark, f"{folder}/graph"), scored, run_id or uuid.uuid4().hex
            )
        except Exception as error:
            log.exception("the graph in %s/graph was not updated", folder)
            return error
        return None

    graph_error, _ = run_in_parallel(
        spark,
        append_graph,
        lambda: reports.commit({"rings": build_ring_report(scored.members)}),
    )
    return ScoringOutcome(read_report(reports, "rings"), reports, graph_error)


def append_run(store: Store, scored: ScoredBatch, run_id: str) -> None:
    """Idempotently append a run's nodes and edges to the graph store, tagged with ``run_id``."""
    if run_id not in store.applied:
        tables = scored.graph_tables().items()
        changes = {
            name: Append(df.withColumn("run_id", F.lit(run_id))) for name, df in tables
        }
        store.commit(changes, applied=[run_id])


def score_requests(
    requests: DataFrame, model: Model, overrides: DataFrame | None, output_folder: str
) -> DataFrame:
    """Score requests independently, write ``reports/`` and quarantine invalid requests in ``ingest/``."""
    by = ["request_id"]
    records = ingest_requests(requests, f"{output_folder}/ingest").read("transactions")
    reports = Store(requests.sparkSession, f"{output_folder}/reports")
    with scratch_scope(reports.spark):
        members = score_batch(
            records_to_transactions(records), model, overrides, by
        ).members
        reports.commit({"rings": build_ring_report(members, by)})
    return read_report(reports, "rings", by)


def get_batch_dates(deliveries: DataFrame) -> list[date]:
    """Return the distinct ``batch_date`` values in ascending order."""
    return sorted(
        row.batch_date for row in deliveries.select("batch_date").distinct().collect()
    )


def score_days(
    reports: Store, deliveries: DataFrame, model: Model, overrides: DataFrame | None
) -> DataFrame:
    """Score each ``batch_date`` independently in a single pass and overwrite those dates' reports."""
    spark, by = reports.spark, ["batch_date"]

    def score() -> DataFrame:
        return score_batch(deliveries, model, overrides, by).members

    members, dates = run_in_parallel(
        spark,
        lambda: materialize_scoped(spark, score),
        lambda: get_batch_dates(deliveries),
    )
    write_daily_reports(reports, members, dates)
    return collect_rings(members, by)
