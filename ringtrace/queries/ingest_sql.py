"""DuckDB reference SQL for the queries in ``ingest``."""

from __future__ import annotations

from ringtrace.queries.common_sql import build_statement
from ringtrace.sources.transactions import LABELED_FIELDS, TRANSACTION_FIELDS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_CSV_CAST_TEMPLATES = {
    "string": "{0}",
    "double": r"""CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END""",
    "bigint": r"try_cast(regexp_extract({0}, '^ *([+-]?\d+)(\.0)? *$', 1) AS BIGINT)",
}
_CSV_TEXT_EXPRS = ", ".join(
    f"fields[list_position(header, '{name}')] AS {name}_text" for name in LABELED_FIELDS
)
_CSV_CAST_EXPRS = ", ".join(
    f"{_CSV_CAST_TEMPLATES[dtype].format(f'{name}_text')} AS {name}"
    for name, dtype in LABELED_FIELDS.items()
)
_CAST_FAILED_CONDITION = " OR ".join(
    f"{name}_text IS NOT NULL AND {name} IS NULL" for name in LABELED_FIELDS
)

_PARSED_LINES_CTE = f"""
unquoted AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN [
        CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] END AS texts
    FROM csv_lines),
data_lines AS (
    SELECT *, [CASE WHEN f NOT IN ('', 'NA', 'NaN', 'null') THEN f END FOR f IN texts] AS fields
    FROM unquoted
    LEFT JOIN (SELECT file_name, texts AS header FROM unquoted WHERE line_no = 1) USING (file_name)
    WHERE line_no != 1 AND line != ''),
parsed AS (
    SELECT *, CASE WHEN list_has_all(header, {list(LABELED_FIELDS)}) IS NOT TRUE THEN 'bad_header'
                   WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
                   WHEN {_CAST_FAILED_CONDITION} THEN 'bad_number'
                   WHEN acc_num IS NULL THEN 'no_account' END AS reason
    FROM (SELECT *, {_CSV_CAST_EXPRS} FROM (SELECT *, {_CSV_TEXT_EXPRS} FROM data_lines)))"""

CSV_INGEST_SQL = build_statement(
    _PARSED_LINES_CTE,
    f"SELECT file_name, line_no, {', '.join(LABELED_FIELDS)} FROM parsed WHERE reason IS NULL",
)

CSV_REJECTS_SQL = build_statement(
    _PARSED_LINES_CTE,
    "SELECT file_name, line_no, reason, line FROM parsed WHERE reason IS NOT NULL",
)

_JSON_TYPES = {
    "string": "'VARCHAR', 'BIGINT', 'UBIGINT'",
    "double": "'DOUBLE', 'BIGINT', 'UBIGINT'",
    "bigint": "'BIGINT', 'UBIGINT'",
}
_JSON_CAST_EXPRS = ", ".join(
    f"CASE WHEN json_type(item, '$.{name}') IN ({_JSON_TYPES[dtype]})"
    f" THEN try_cast(json_extract_string(item, '$.{name}') AS {dtype}) END AS {name}"
    for name, dtype in TRANSACTION_FIELDS.items()
)

REQUEST_RECORDS_CTE = f"""
requests AS (
    SELECT request_id,
           CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (SELECT DISTINCT request_id, try_cast(payload AS JSON) AS document FROM score_requests)),
records AS (
    SELECT * FROM (
        SELECT request_id, (place - 1)::INT AS row_seq, {_JSON_CAST_EXPRS}
        FROM (SELECT request_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
              FROM requests))
    WHERE acc_num IS NOT NULL)"""

REQUEST_INGEST_SQL = build_statement(
    REQUEST_RECORDS_CTE, "SELECT * RENAME (row_seq AS record_no) FROM records"
)

MODEL_VALIDATION_SQL = build_statement(
    """
expected (tensor, height, width) AS (VALUES
    ('layer1_neighbor', 128, 10), ('layer1_self', 128, 10), ('layer1_bias', 128, 1),
    ('layer2_neighbor', 216, 128), ('layer2_self', 216, 128), ('layer2_bias', 216, 1)),
counted AS (
    SELECT model_name, sum(len(weights))::BIGINT AS parameters,
           1032 - count(width) AS missing_rows, count(*) - count(width) AS unexpected_rows,
           count(*) FILTER (len(weights) != width) AS wrong_width_rows,
           sum(len([w FOR w IN weights IF isfinite(w) IS NOT TRUE]))::BIGINT AS bad_values
    FROM model_weights m
    LEFT JOIN expected e ON m.tensor = e.tensor AND row_no >= 0 AND row_no < height
    GROUP BY model_name)""",
    """SELECT *, missing_rows + unexpected_rows + wrong_width_rows + bad_values = 0 AS is_valid
    FROM counted""",
)


def _build_column_quality_sql(table: str, column: str, dtype: str) -> str:
    value_expr = (
        f"CASE WHEN isfinite({column}) THEN {column} END"
        if dtype == "double"
        else column
    )
    return f"""(
    WITH cells AS (SELECT acc_num, {value_expr} AS value FROM {table})
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count(value) AS missing, count(DISTINCT value) AS distinct_values,
           (SELECT coalesce(max(n), 0) FROM (SELECT count(value) AS n FROM cells GROUP BY value))
               AS top_value_rows,
           count(DISTINCT acc_num) - count(DISTINCT acc_num) FILTER (value IS NOT NULL)
               AS accounts_without
    FROM cells)"""


INPUT_QUALITY_REPORT_SQL = " UNION ALL ".join(
    _build_column_quality_sql(table, column, dtype)
    for table in ("txn_history", "txn_incoming")
    for column, dtype in TRANSACTION_FIELDS.items()
)
