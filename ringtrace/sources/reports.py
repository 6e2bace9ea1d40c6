"""JSON ring reports, written in parallel and replaced atomically.

A report is a JSON array with two-space indentation and one record per ring, in ascending order.
Each record holds ``fraud_ring_id`` and the sorted ``accounts``. Member rows are formatted
independently, so a ring never has to be collected into one partition. Concatenating the part files
in filename order produces the full document.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import to_sql_list, aliased_exprs
from ringtrace.operators.joins import with_totals
from ringtrace.runtime.files import SharedPath
from ringtrace.runtime.scratch import materialize, materialize_with_metrics
from ringtrace.runtime.session import create_small_dataframe
from ringtrace.sources.store import Replace, Store

_EMPTY_REPORT = "[]"
_RECORD_END = "\n  }"
# ASCII characters that are written to JSON literally or with a two-character escape.
_PLAIN_ASCII_CHARS = r"\x20-\x7E\x08\f\n\r\t"


def build_ring_report(
    members: DataFrame, by: Sequence[str] = (), nested: bool = False
) -> Replace:
    """Build a report from (fraud_ring_id, acc_num) rows, ready to commit to a store.

    The integer ``by`` columns become the leading fields of each record. If ``nested`` is set, each
    account is wrapped in an object with an ``acc_num`` field.
    """
    ring_key = f"array({to_sql_list([*by, 'fraud_ring_id'])})"
    range_exprs = {"first": f"min({ring_key})", "last": f"max({ring_key})"}
    rings, key_range = materialize_with_metrics(
        _get_ring_bounds(members, by), **range_exprs
    )
    if key_range["first"] is None:
        report_df = create_small_dataframe(
            members.sparkSession, [(_EMPTY_REPORT,)], "value string"
        ).coalesce(1)
        return Replace(report_df, file_format="text")
    is_first, is_last = (
        F.expr(ring_key) == F.lit(key_range[bound]) for bound in ("first", "last")
    )
    sorted_df = members.join(rings, [*by, "fraud_ring_id"]).orderBy(
        *by, "fraud_ring_id", "acc_num"
    )
    return Replace(
        sorted_df.select(_format_member_lines(by, nested, is_first, is_last)),
        file_format="text",
    )


def write_report_file(store: Store, name: str, path: str) -> None:
    """Stream a committed report to one file, overwriting it and omitting the trailing newline."""
    (folder,) = (SharedPath(store.spark, part) for part in store.paths(name))
    part_files = [folder / file for file in folder.names() if file.startswith("part-")]
    SharedPath(store.spark, path).overwrite_with(part_files, trim=1)


def write_daily_reports(store: Store, members: DataFrame, days: Sequence[date]) -> None:
    """Overwrite the report tables for ``days``, each named by date. Other dates are unchanged."""
    date_key = ["batch_date"]
    ring_id = F.col("fraud_ring_id")
    rings = materialize(_get_ring_bounds(members, date_key))
    id_ranges = rings.groupBy(*date_key).agg(
        F.min(ring_id).alias("first"), F.max(ring_id).alias("last")
    )
    lines = _format_member_lines(
        (), False, ring_id == F.col("first"), ring_id == F.col("last")
    )
    report_df = (
        members.join(rings, [*date_key, "fraud_ring_id"])
        .join(id_ranges, date_key)
        .withColumn("value", lines)
    )
    empty_days = create_small_dataframe(store.spark, zip(days), "batch_date date").join(
        id_ranges, date_key, "left_anti"
    )
    report_df = report_df.unionByName(
        empty_days.withColumn("value", F.lit(_EMPTY_REPORT)), True
    )
    sorted_df = report_df.orderBy(*date_key, ring_id, "acc_num").select(
        *date_key, "value"
    )
    store.replace_each(
        *date_key, map(str, days), Replace(sorted_df, file_format="text")
    )


def read_report(
    store: Store, name: str, by: Sequence[str] = (), nested: bool = False
) -> DataFrame:
    """Read a report as one row per ring. Each ring must be small enough to fit in a single row."""
    key_cols = [*by, "fraud_ring_id"]
    key_template = r"""try_cast(regexp_extract(value, r'"{}": (-?\d+),\n') AS long)"""
    acc_nums_expr = (
        r"""regexp_extract_all(value, r'(?dm)^ {6}(?:  "acc_num": )?(".*"),?$')"""
    )
    fragments = store.spark.read.text(store.paths(name), lineSep=_RECORD_END).select(
        *aliased_exprs(
            file="_metadata.file_name",
            ring=f"array({to_sql_list(map(key_template.format, key_cols))})",
            accounts=f"from_json(concat('[', array_join({acc_nums_expr}, ','), ']'), 'array<string>')",
        )
    )
    if len(fragments.inputFiles()) > 1:
        fragments = _forward_fill_rings(fragments)
    accounts_expr = "flatten(sort_array(collect_list(struct(file, accounts))).accounts)"
    if nested:
        accounts_expr = (
            f"transform({accounts_expr}, name -> named_struct('acc_num', name))"
        )
    return (
        fragments.where("size(accounts) > 0")
        .groupBy("ring")
        .agg(*aliased_exprs(accounts=accounts_expr))
        .select(
            *aliased_exprs(**{field: f"ring[{i}]" for i, field in enumerate(key_cols)}),
            "accounts",
        )
    )


def _forward_fill_rings(fragments: DataFrame) -> DataFrame:
    """Forward-fill ``ring`` from the preceding files when a file starts mid-record."""
    per_file = fragments.groupBy("file").agg(*aliased_exprs(ring="max(ring)"))
    last_rings = per_file.agg(
        *aliased_exprs(last_rings="collect_list(struct(file, ring))")
    )
    previous_ring = "array_max(filter(last_rings, last -> last.file < file).ring)"
    ring_expr = f"IF(ring[0] IS NULL, {previous_ring}, ring) AS ring"
    return with_totals(fragments, last_rings).selectExpr("file", ring_expr, "accounts")


def _get_ring_bounds(members: DataFrame, by: Sequence[str]) -> DataFrame:
    bounds = aliased_exprs(first_member="min(acc_num)", last_member="max(acc_num)")
    return members.groupBy(*by, "fraud_ring_id").agg(*bounds)


def _format_member_lines(
    by: Sequence[str], nested: bool, in_first_ring: Column, in_last_ring: Column
) -> Column:
    """Format a member as a JSON fragment, opening or closing the record and array as needed."""
    account = F.col("acc_num")
    fields = [*by, "fraud_ring_id"]
    fields_template = "".join(f'    "{field}": %d,\n' for field in fields)
    opening = F.concat(
        F.when(in_first_ring, "[\n").otherwise(""),
        F.format_string(f'  {{\n{fields_template}    "accounts": [\n', *fields),
    )
    closing = F.concat(
        F.lit(f"\n    ]{_RECORD_END}"), F.when(in_last_ring, "\n]").otherwise(",")
    )
    prefix, suffix = (
        ('      {\n        "acc_num": ', "\n      }") if nested else ("      ", "")
    )
    return F.concat(
        F.when(account == F.col("first_member"), opening).otherwise(""),
        F.lit(prefix),
        _to_json_string(account),
        F.lit(suffix),
        F.when(account == F.col("last_member"), closing).otherwise(","),
    ).alias("value")


def _to_json_string(text: Column) -> Column:
    """Encode a column as an ASCII-only JSON string literal."""

    def escape_segment(segment: Column) -> Column:
        json_array = F.to_json(F.array(segment))
        unicode_escaped = F.regexp_replace(
            F.lower(F.hex(F.encode(segment, "UTF-16BE"))), "....", r"\\u$0"
        )
        ascii_escaped = F.substring(json_array, 3, F.length(json_array) - 4)
        return F.when(
            segment.rlike(f"[{_PLAIN_ASCII_CHARS}]"), ascii_escaped
        ).otherwise(unicode_escaped)

    segments = F.regexp_extract_all(
        text, F.lit(f"[{_PLAIN_ASCII_CHARS}]+|[^{_PLAIN_ASCII_CHARS}]+"), 0
    )
    return F.concat_ws(
        "", F.lit('"'), F.transform(segments, escape_segment), F.lit('"')
    )
