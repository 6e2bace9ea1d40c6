"""Accessors for the standard tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.operators.labels import label_accounts
from ringtrace.operators.links import Links, find_links
from ringtrace.plans.batch import Batch
from ringtrace.plans.scoring import ScoredBatch, score_batch
from ringtrace.runtime.scratch import materialize, scratch_path
from ringtrace.runtime.session import enable_skew_handling, run_in_parallel
from ringtrace.settings import SCORING_LINKS, TRAINING_LINKS
from ringtrace.sources.models import Model, load_model
from ringtrace.sources.store import Store
from ringtrace.sources.transactions import clean_transactions

CURRENT_MODEL = "current"
PREVIOUS_MODEL = "previous"


class Tables:
    """Reader for tables stored as ``<name>.parquet`` files or directories, listed in the README."""

    def __init__(self, spark: SparkSession, folder: str):
        enable_skew_handling(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def history(self) -> DataFrame:
        """Return the cleaned, labeled transactions."""
        return clean_transactions(self.read("txn_history"))

    def incoming(self) -> DataFrame:
        """Return the cleaned, unlabeled transactions with their ``batch_date``."""
        return clean_transactions(self.read("txn_incoming"), ["batch_date"])

    def overrides(self) -> DataFrame:
        return self.read("ring_overrides")

    def model(self, name: str = CURRENT_MODEL) -> Model:
        return load_model(self.spark, self.path("model_weights"), name)

    def labels_and_links(self) -> tuple[DataFrame, Links]:
        """Return historical account labels and the links built with the training rules."""
        history = self.history()
        labels, links = run_in_parallel(
            self.spark,
            lambda: materialize(label_accounts(history)),
            lambda: find_links(history, TRAINING_LINKS),
        )
        return labels, links

    def scoring_batch(self) -> Batch:
        """Return all incoming transactions as a single batch."""
        return Batch(self.incoming(), SCORING_LINKS)

    def scored(self) -> ScoredBatch:
        """Score the incoming batch with the current model and apply analyst overrides."""
        return score_batch(
            *run_in_parallel(self.spark, self.incoming, self.model, self.overrides)
        )

    def new_folder(self, prefix: str) -> str:
        return scratch_path(self.spark, prefix)

    def new_store(self, prefix: str) -> Store:
        return Store(self.spark, self.new_folder(prefix))
