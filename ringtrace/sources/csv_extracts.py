"""Line-based reader for labeled CSV extracts.

Spark's CSV reader applies one column order to all files and does not expose line numbers. Column
order varies between extracts and rejected lines must be traceable, so lines are parsed here with
built-in functions. Fields never span lines, so large files can be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.functions.columns import finite_or_null, to_sql_list, aliased_exprs
from ringtrace.runtime.files import SharedPath
from ringtrace.runtime.scratch import materialize
from ringtrace.sources.transactions import LABELED_FIELDS

# Strings that are parsed as null.
NULL_VALUES = ("", "NA", "NaN", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"^(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"
_DECIMAL_PATTERN = (
    r"^ *+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?) *+\z"
)
_INTEGER_PATTERN = r"^ *+([+-]?[0-9]++)(?:\.0)? *+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a directory as (file_name, line_no, line) rows with 1-based line numbers.

    Subdirectories are read recursively, and ``file_name`` is relative to the input directory.
    """
    prefix = SharedPath(spark, path).nearest_folder().rstrip("/") + "/"
    uri_path = "regexp_replace(_metadata.file_path, '^[^:]+:(//[^/]*)?', '')"
    split_keys = ["file_name", "split_start"]
    lines = materialize(
        spark.read.text(str(path), recursiveFileLookup=True).selectExpr(
            f"substr(url_decode(replace({uri_path}, '+', '%2B')), {len(prefix) + 1}) AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line",
        )
    )
    lines_before = (
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY split_start) - n_lines"
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(*aliased_exprs(n_lines="count(*)", first_serial="min(serial)"))
        .selectExpr(*split_keys, f"{lines_before} - first_serial + 1 AS shift")
    )
    return lines.join(materialize(offsets), split_keys).selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines into typed columns, setting ``reason`` and ``line`` for rejected rows."""
    positions = to_sql_list(
        f"int(array_position(fields, '{name}'))" for name in LABELED_FIELDS
    )
    headers = materialize(
        lines.where("line_no = 1")
        .groupBy("file_name")
        .agg(*aliased_exprs(line="min(line)"))
        .select("file_name", _split_fields())
        .selectExpr(
            "file_name", "size(fields) AS width", f"array({positions}) AS places"
        )
    ).where("array_min(places) > 0")
    raw_exprs = {}
    for index, name in enumerate(LABELED_FIELDS):
        field_expr = f"get(fields, places[{index}] - 1)"
        raw_exprs[f"{name}_text"] = (
            f"IF({field_expr} IN {NULL_VALUES}, NULL, {field_expr})"
        )
    casts = {
        name: _build_cast_expr(f"{name}_text", dtype)
        for name, dtype in LABELED_FIELDS.items()
    }
    cast_failed = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)"
        for name, dtype in LABELED_FIELDS.items()
        if dtype != "string"
    )
    reason = f"""CASE WHEN places IS NULL THEN 'bad_header'
                      WHEN fields IS NULL OR size(fields) != width THEN 'bad_shape'
                      WHEN {cast_failed} THEN 'bad_number'
                      WHEN acc_num IS NULL THEN 'no_account' END"""
    return (
        lines.where("line_no != 1 AND line != ''")
        .join(headers, "file_name", "left")
        .select("*", _split_fields())
        .select("*", *aliased_exprs(**raw_exprs))
        .select("*", *aliased_exprs(**casts))
        .select(
            "file_name",
            "line_no",
            *LABELED_FIELDS,
            *aliased_exprs(reason=reason),
            "line",
        )
        .withColumn("line", F.expr("IF(reason IS NULL, NULL, line)"))
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NULL").select(
        "file_name", "line_no", *LABELED_FIELDS
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line"
    )


def _split_fields() -> Column:
    """Split ``line`` into unquoted fields, returning null if its quoting is malformed."""
    line = F.col("line")
    tokens = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )

    def unquote(token: Column) -> Column:
        unescaped = F.replace(
            F.substring(token, 2, F.length(token) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(token.startswith('"'), unescaped).otherwise(token)

    return (
        F.when(~line.contains('"'), F.split(line, ","))
        .when(line.rlike(_VALID_LINE_PATTERN), F.transform(tokens, unquote))
        .alias("fields")
    )


def _build_cast_expr(expr: str, dtype: str) -> str:
    if dtype == "double":
        return finite_or_null(
            f"try_cast(regexp_extract({expr}, r'{_DECIMAL_PATTERN}') AS DOUBLE)"
        )
    if dtype == "bigint":
        return f"try_cast(regexp_extract({expr}, r'{_INTEGER_PATTERN}') AS BIGINT)"
    return expr
