"""Parsing of scoring requests, each a JSON array of transaction records.

``from_json`` reads ``17.5`` and ``"17.5"`` as the same string, but only the number is a valid
amount. To tell them apart, every JSON string is prefixed with a marker before parsing. A parsed
value without the marker was not a JSON string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import aliased_exprs
from ringtrace.sources.transactions import TRANSACTION_FIELDS, build_schema_ddl

REQUEST_SCHEMA = "request_id bigint, received_at timestamp_ntz, payload string"

_STRING_MARKER = "s"
_JSON_STRING_PATTERN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return one (request_id, payload) row per request ID."""
    return requests.select("request_id", "payload").dropDuplicates(["request_id"])


def parse_requests(requests: DataFrame) -> DataFrame:
    """Explode deduplicated requests into one typed row per array element.

    ``reason`` explains why an element was rejected. An invalid or empty payload produces a single
    row with a null ``record_no``.
    """
    marked_json = F.regexp_replace(
        "payload", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    # Spark ignores text after the first JSON value, so append an unmarked sentinel that no payload
    # can contain. It parses as the second element only if the payload is exactly one value.
    wrapped_json = F.concat(F.lit("["), marked_json, F.lit(',["end"]]'))
    is_valid = (
        "size(frame) = 2 AND get(frame, 1) = array('end') AND get(frame, 0) IS NOT NULL"
    )
    record_schema = build_schema_ddl(
        {_STRING_MARKER + name: "string" for name in TRANSACTION_FIELDS}
    )
    casts = {
        name: _build_cast_expr(f"record.{_STRING_MARKER}{name}", dtype)
        for name, dtype in TRANSACTION_FIELDS.items()
    }
    reason = """CASE WHEN NOT is_valid THEN 'invalid_payload'
                     WHEN record_no IS NULL THEN 'empty_payload'
                     WHEN startswith(element, '{') IS NOT TRUE THEN 'not_an_object'
                     WHEN acc_num IS NULL THEN 'no_account' END"""
    return (
        requests.withColumn(
            "frame",
            F.from_json(wrapped_json, "array<array<string>>", _STRICT_JSON_OPTIONS),
        )
        .selectExpr("request_id", f"({is_valid}) IS TRUE AS is_valid", "frame")
        .selectExpr(
            "request_id",
            "is_valid",
            "posexplode_outer(IF(is_valid, get(frame, 0), NULL)) AS (record_no, element)",
        )
        .withColumn(
            "record", F.from_json("element", record_schema, _STRICT_JSON_OPTIONS)
        )
        .select("*", *aliased_exprs(**casts))
        .select(
            "request_id",
            "record_no",
            *TRANSACTION_FIELDS,
            *aliased_exprs(reason=reason),
        )
    )


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NULL").drop("reason")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return invalid payloads and rejected elements. Empty arrays are valid and are excluded."""
    return parsed_df.where("reason != 'empty_payload'").select(
        "request_id", "record_no", "reason"
    )


def _build_cast_expr(expr: str, dtype: str) -> str:
    is_integer = f"{expr} RLIKE '^-?[0-9]+$'"
    if dtype == "string":
        is_string = f"startswith({expr}, '{_STRING_MARKER}')"
        return f"CASE WHEN {is_string} THEN substr({expr}, 2) WHEN {is_integer} THEN {expr} END"
    is_castable = (
        is_integer if dtype == "bigint" else f"{expr} RLIKE '^-?([0-9]|Infinity)'"
    )
    return f"IF({is_castable}, try_cast({expr} AS {dtype}), NULL)"
