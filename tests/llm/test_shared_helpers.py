from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F

from ringtrace.llm.expressions import extract_spans, find_match_spans, array_cumsum
from ringtrace.llm.tables import row_key, with_prefix_sums
from ringtrace.runtime.session import create_small_dataframe
from tests.support import rows

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def test_array_cumsum_handles_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(35)]
    df = create_small_dataframe(spark, zip(arrays), "numbers array<int>")
    for numbers, sums in rows(df.select("numbers", array_cumsum(F.col("numbers")))):
        assert sums == list(accumulate(numbers))


def test_extract_spans_returns_matched_substrings(spark):
    df = create_small_dataframe(
        spark, [("😀 \ufeffab é😀😀  z",), ("",), (" ",)], "text string"
    )
    substrings_col = extract_spans(
        F.col("text"), find_match_spans(F.col("text"), "[^ ]+")
    )
    for text, actual in rows(df.select("text", substrings_col)):
        assert actual == text.split()


def test_prefix_sums_carry_across_range_partitions(spark):
    group_keys = ["hot"] * 300 + [None] * 40 + ["rare"]
    df = create_small_dataframe(
        spark, enumerate(group_keys), "amount long, name string"
    ).repartition(5)
    spark.conf.set(COALESCE_PARTITIONS_KEY, False)
    try:
        actual_rows = rows(
            with_prefix_sums(df, ["amount"], ["name"], before=F.col("amount"))
        )
        tied_rows = rows(with_prefix_sums(df.select("name"), ["name"], place=F.lit(1)))
    finally:
        spark.conf.unset(COALESCE_PARTITIONS_KEY)
    assert len(actual_rows) == len(group_keys)
    for amount, name, prefix_sum in actual_rows:
        assert prefix_sum == sum(
            n for n, key in enumerate(group_keys[:amount]) if key == name
        )
    assert sorted(position for _, position in tied_rows) == list(range(len(group_keys)))


def test_row_key_distinguishes_null_from_empty_string_in_every_column(spark):
    values = [(a, b) for a in (None, "", "x") for b in (None, "", "x")]
    df = create_small_dataframe(spark, values * 2, "text string, source string")
    assert df.select(row_key()).distinct().count() == len(values)
