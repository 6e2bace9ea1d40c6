"""Schema and readers for the typed transaction table used as input by all operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ringtrace.functions.columns import finite_or_null, to_sql_list
from ringtrace.runtime.session import create_small_dataframe

TRANSACTION_FIELDS = {
    "acc_num": "string",
    "trans_num": "string",
    "amt": "double",
    "state": "string",
    "zip": "string",
    "city_pop": "double",
    "unix_time": "bigint",
    "ip_address": "string",
}
LABELED_FIELDS = {**TRANSACTION_FIELDS, "fraud_ring_id": "bigint"}

_FILE_ORDER = "struct(_metadata.file_path, _metadata.row_index)"


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "input"
) -> None:
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks required columns: {to_sql_list(missing)}"
        )


def build_schema_ddl(fields: Mapping[str, str]) -> str:
    return to_sql_list(f"{name} {dtype}" for name, dtype in fields.items())


def conform_to_schema(
    df: DataFrame,
    extra_cols: Sequence[str] = (),
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast the transaction fields to their schema types, replacing NaN and infinity with null.

    ``columns`` maps field names to source column names in ``df``. ``row_seq`` defines the input
    order and may be a number, a string or a struct of those; Parquet input without it is ordered
    by file path and row index. ``row_seq``, ``fraud_ring_id`` (if present) and ``extra_cols`` are
    also retained; all other columns are dropped.
    """
    if columns:
        require_columns(df, columns.values())
        df = df.withColumns({field: df[f"`{name}`"] for field, name in columns.items()})
    if "row_seq" not in df.columns:
        with suppress(AnalysisException):
            df = df.selectExpr("*", f"{_FILE_ORDER} AS row_seq")
    require_columns(df, ["row_seq", *extra_cols, *TRANSACTION_FIELDS])
    fields = LABELED_FIELDS if "fraud_ring_id" in df.columns else TRANSACTION_FIELDS
    casts = []
    for name, dtype in fields.items():
        expr = f"try_cast({name} AS {dtype})"
        casts.append(f"{finite_or_null(expr) if dtype == 'double' else expr} AS {name}")
    return df.selectExpr("row_seq", *extra_cols, *casts)


def clean_transactions(
    df: DataFrame,
    extra_cols: Sequence[str] = (),
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply ``conform_to_schema`` and drop rows with a null ``acc_num``."""
    return conform_to_schema(df, extra_cols, columns).where("acc_num IS NOT NULL")


def read_transactions(
    spark: SparkSession, path: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Read Parquet files recursively and conform them to the transaction schema.

    Falls back to partition discovery if any fields are missing from the files.
    """
    df = spark.read.parquet(path, recursiveFileLookup=True)
    if any(
        (columns or {}).get(field, field) not in df.columns
        for field in TRANSACTION_FIELDS
    ):
        with suppress(AnalysisException):
            df = spark.read.parquet(path)
    return conform_to_schema(df, columns=columns)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create cleaned transactions from dicts, using each record's position as ``row_seq``."""

    def to_string(value: object) -> str | None:
        if value is None or value != value:
            return None
        is_integral_float = isinstance(value, float) and value.is_integer()
        return str(int(value) if is_integral_float else value)

    rows = [
        (row_seq, *(to_string(record.get(name)) for name in LABELED_FIELDS))
        for row_seq, record in enumerate(records)
    ]
    schema = build_schema_ddl(
        {"row_seq": "bigint", **dict.fromkeys(LABELED_FIELDS, "string")}
    )
    return clean_transactions(create_small_dataframe(spark, rows, schema))
