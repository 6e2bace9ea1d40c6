"""Queries for ingesting and validating input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.operators.quality import column_quality, estimate_sizes
from ringtrace.plans.ingest import ingest_extracts, ingest_requests
from ringtrace.queries.tables import Tables
from ringtrace.sources.models import publish_valid_models


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the labeled CSV extracts and return the valid rows as typed transactions."""
    tables = Tables(spark, folder)
    store = ingest_extracts(
        spark, tables.path("csv_lines"), tables.new_folder("ingest")
    )
    return store.read("transactions")


def csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined CSV lines with their rejection reasons."""
    tables = Tables(spark, folder)
    store = ingest_extracts(
        spark, tables.path("csv_lines"), tables.new_folder("ingest")
    )
    return store.read("quarantine")


def request_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the JSON scoring requests and return the valid records as typed transactions."""
    tables = Tables(spark, folder)
    store = ingest_requests(tables.read("score_requests"), tables.new_folder("ingest"))
    return store.read("transactions")


def model_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each saved model, publish the valid ones and return the validation results."""
    tables = Tables(spark, folder)
    return publish_valid_models(
        tables.read("model_weights"), tables.new_folder("models")
    )


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing and duplicate values for each column of both transaction tables."""
    tables = Tables(spark, folder)
    history_df, incoming_df = (
        column_quality(tables.read(name), name)
        for name in ("txn_history", "txn_incoming")
    )
    return history_df.union(incoming_df)


def approx_graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct counts of accounts, IPs and ZIP codes for job sizing."""
    return estimate_sizes(Tables(spark, folder).history())
