"""Load CSV extracts and JSON requests into a typed table, and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringtrace.runtime.scratch import materialize, scratch_scope
from ringtrace.sources.csv_extracts import (
    get_accepted_lines,
    parse_lines,
    read_lines,
    get_rejected_lines,
)
from ringtrace.sources.requests import (
    get_accepted_records,
    deduplicate_requests,
    parse_requests,
    get_rejected_records,
)
from ringtrace.sources.store import Replace, Store
from ringtrace.sources.transactions import clean_transactions


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV lines from a folder of CSV files or from a ``.parquet`` table of such lines."""
    if str(path).rstrip("/").endswith(".parquet"):
        return spark.read.parquet(str(path)).select("file_name", "line_no", "line")
    return read_lines(spark, path)


def ingest_extracts(spark: SparkSession, path: str, output_folder: str) -> Store:
    """Parse CSV extracts and write every data line to either ``transactions`` or ``quarantine``."""
    with scratch_scope(spark):
        parsed = materialize(parse_lines(read_extracts(spark, path)))
        return _publish(
            output_folder, get_accepted_lines(parsed), get_rejected_lines(parsed)
        )


def ingest_requests(requests: DataFrame, output_folder: str) -> Store:
    """Deduplicate and parse (request_id, payload) rows into ``transactions`` and ``quarantine``."""
    with scratch_scope(requests.sparkSession):
        parsed = materialize(parse_requests(deduplicate_requests(requests)))
        return _publish(
            output_folder, get_accepted_records(parsed), get_rejected_records(parsed)
        )


def lines_to_transactions(lines: DataFrame) -> DataFrame:
    """Convert accepted CSV lines to cleaned transactions, sequenced by file name and line number."""
    return clean_transactions(
        lines.selectExpr("*", "struct(file_name, line_no) AS row_seq")
    )


def records_to_transactions(records: DataFrame) -> DataFrame:
    """Convert accepted records to cleaned transactions, sequenced within each ``request_id``."""
    return clean_transactions(
        records.withColumnRenamed("record_no", "row_seq"), ["request_id"]
    )


def _publish(folder: str, accepted: DataFrame, rejected: DataFrame) -> Store:
    store = Store(accepted.sparkSession, folder)
    store.commit({"transactions": Replace(accepted), "quarantine": Replace(rejected)})
    return store
