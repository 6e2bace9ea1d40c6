"""Train on labeled transactions to produce a saved model, predicted rings and a property graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.learning.checkpoints import Checkpoints
from ringtrace.learning.evaluation import holdout_by_ring
from ringtrace.learning.inference import apply_network
from ringtrace.learning.neighborhoods import Neighborhoods
from ringtrace.learning.objective import Objective
from ringtrace.learning.training import TrainingRun, train
from ringtrace.operators.labels import (
    label_accounts,
    index_classes,
    split_accounts,
    with_class_weights,
)
from ringtrace.operators.rings import ring_members, class_to_ring_id
from ringtrace.plans.batch import Batch
from ringtrace.plans.ingest import lines_to_transactions, ingest_extracts
from ringtrace.runtime.scratch import materialize, materialize_scoped
from ringtrace.runtime.session import run_in_parallel
from ringtrace.settings import (
    FEATURES,
    SCORING_FEATURES,
    TRAINING_FEATURES,
    TRAINING_LINKS,
    FeatureConfig,
    TrainingSettings,
)
from ringtrace.sources.models import Model, load_model, save_model
from ringtrace.sources.property_graph import build_account_tables, build_ring_tables
from ringtrace.sources.reports import build_ring_report, write_report_file
from ringtrace.sources.store import Replace, Store

MAX_RINGS = 30_000
DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class TrainingSet:
    """A labeled batch. ``ring_ids`` maps class indices to ring IDs, starting with 0 for clean."""

    batch: Batch
    targets: DataFrame
    ring_ids: tuple[int, ...]

    def model(self, run: TrainingRun) -> Model:
        return Model(run.network, self.ring_ids, run.settings, self.batch.encoder)


def build_targets(labels: DataFrame, holdout: bool = True) -> DataFrame:
    """Return (acc_num, label, is_test, class_no, weight) rows, with weights computed over all accounts."""
    labels = materialize(labels)
    split_labels = (
        split_accounts(labels)
        if holdout
        else labels.selectExpr("*", "false AS is_test")
    )
    classes = materialize(with_class_weights(index_classes(labels)))
    return materialize(
        split_labels.join(classes, "fraud_ring_id").selectExpr(
            "acc_num", "fraud_ring_id AS label", "is_test", "class_no", "weight"
        )
    )


def prepare_training(
    transactions: DataFrame,
    feature_config: FeatureConfig = SCORING_FEATURES,
    binary: bool = False,
) -> TrainingSet:
    """Build the features, graph and targets. With ``binary``, all rings are mapped to label 1."""
    batch = Batch(transactions, TRAINING_LINKS, feature_config)
    labels = label_accounts(transactions)

    def prepare_targets() -> tuple[DataFrame, tuple[int, ...]]:
        if binary:
            binary_labels = labels.selectExpr(
                "acc_num", "bigint(fraud_ring_id != 0) AS fraud_ring_id"
            )
            return build_targets(binary_labels), (0, 1)
        targets = build_targets(labels)
        rings = (
            targets.where("label != 0").select("label").distinct().take(MAX_RINGS + 1)
        )
        if len(rings) > MAX_RINGS:
            raise ValueError(
                f"the network has one output per ring, for at most {MAX_RINGS} rings"
            )
        return targets, (0, *sorted(row.label for row in rings))

    targets_and_ring_ids, _ = run_in_parallel(
        batch.spark, prepare_targets, batch.features_and_graph
    )
    return TrainingSet(batch, *targets_and_ring_ids)


def fit(
    data: TrainingSet,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    model_folder: str | None = None,
    track_test_loss: bool = False,
    stop_after: int | None = None,
) -> TrainingRun:
    """Train the network from randomly initialized weights.

    With a ``model_folder``, state is checkpointed after every step, an interrupted run resumes from
    its last complete checkpoint, and the final model is saved there. Training restarts from scratch
    if the data has changed.
    """
    run = TrainingRun.fresh(settings, len(data.ring_ids))
    spark = data.batch.spark
    with Objective(data.batch.neighborhoods, data.targets) as objective:
        if model_folder is None:
            return train(objective, [run], track_test_loss, stop_after=stop_after)[0]
        fingerprint = f"{data.batch.fingerprint}/{objective.fingerprint}"
        with Checkpoints(
            spark, f"{model_folder}/checkpoints", run, fingerprint
        ) as checkpoints:
            (run,) = train(
                objective,
                [checkpoints.latest()],
                track_test_loss,
                checkpoints.save,
                stop_after,
            )
    if run.is_finished:
        save_model(spark, model_folder, data.model(run))
    return run


def predict_rings(
    neighborhoods: Neighborhoods, targets: DataFrame, model: Model
) -> DataFrame:
    """Return each account's label, train/test assignment and ``predicted_ring_id``."""
    return apply_network(
        neighborhoods, model.network, ["predicted_class"], targets
    ).selectExpr(
        *neighborhoods.graph.by,
        "acc_num",
        "label",
        "is_test",
        f"{class_to_ring_id(model.ring_ids)} AS predicted_ring_id",
    )


def train_and_predict(
    data: TrainingSet, model_folder: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a model, reload it from ``model_folder`` and predict rings for all accounts.

    Per-ring precision and recall on the test set are written to the folder's ``holdout`` table.
    """
    spark = data.batch.spark
    run = fit(data, settings, model_folder)
    model = load_model(spark, model_folder)
    predictions = materialize(
        predict_rings(data.batch.neighborhoods, data.targets, model)
    )
    Store(spark, model_folder).commit(
        {"holdout": Replace(holdout_by_ring(predictions))}
    )
    first_loss, last_loss = (
        F.lit(run.losses[index]).cast("double") for index in (0, -1)
    )
    return predictions.withColumns({"first_loss": first_loss, "last_loss": last_loss})


def replace_graph(store: Store, batch: Batch) -> None:
    """Overwrite the entire store with the batch's account nodes (with scaled features) and edges."""
    features, graph = batch.features_and_graph()
    feature_exprs = [f"features[{index}]" for index in range(len(FEATURES))]
    tables = build_account_tables(features, feature_exprs, graph.edges())
    store.commit({name: Replace(df) for name, df in tables.items()}, start_over=True)


def run_training(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output_folder: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
    feature_config: FeatureConfig = TRAINING_FEATURES,
    report_file: str | None = None,
) -> DataFrame:
    """Train on labeled CSV extracts, and return every account's label and predicted ring.

    Under ``output_folder``, writes parsed and rejected lines to ``ingest/``, the property graph to
    ``graph/`` and predicted rings to ``reports/``. The report also overwrites ``report_file``, if set.
    """
    paths = input_path, model_folder, output_folder
    predictions = materialize_scoped(
        spark, lambda: _train_and_publish(spark, *paths, settings, feature_config)
    )
    if report_file:
        write_report_file(
            Store(spark, f"{output_folder}/reports"), "rings", report_file
        )
    return predictions


def _train_and_publish(
    spark: SparkSession,
    input_path: str,
    model_folder: str,
    output_folder: str,
    settings: TrainingSettings,
    feature_config: FeatureConfig,
) -> DataFrame:
    lines = ingest_extracts(spark, input_path, f"{output_folder}/ingest").read(
        "transactions"
    )
    data = prepare_training(lines_to_transactions(lines), feature_config)
    graph, reports = (
        Store(spark, f"{output_folder}/{name}") for name in ("graph", "reports")
    )
    run_in_parallel(
        spark,
        lambda: replace_graph(graph, data.batch),
        lambda: data.batch.neighborhoods,
    )

    predictions = train_and_predict(data, model_folder, settings)
    members = ring_members(
        predictions.withColumnRenamed("predicted_ring_id", "fraud_ring_id")
    )
    run_in_parallel(
        spark,
        lambda: graph.commit(
            {name: Replace(df) for name, df in build_ring_tables(members).items()}
        ),
        lambda: reports.commit({"rings": build_ring_report(members)}),
    )
    degrees = data.batch.neighborhoods.accounts.select("acc_num", "degree")
    return predictions.join(degrees, "acc_num").select(
        "acc_num",
        "label",
        "degree",
        "is_test",
        "predicted_ring_id",
        "first_loss",
        "last_loss",
    )
