"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.runtime.session import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = """
    before bit block bucket count counts document failing first good kept lane lot n_shingles
    n_tokens node quality range_no row_key shard size slot spans stratum taken token verdict
""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic text from random lowercase words that rarely repeat."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices("ghilmnoru", k=6)) for _ in range(n_words))


def document(doc_id: int | None, text: str | None, lang="en", source="web") -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts, start_id)]


EDGE_CASE_DOCUMENTS = [
    document(9001, None, None, None),
    document(9002, ""),
    document(9003, " \t\n\x0b\x0c\r "),
    document(9004, "one"),
    document(9005, "ONE\n"),
    document(
        9006,
        "Ünï\u00a0cödé 😀 İ ΟΔΟΣ e\u0301 \0 \1 \x1c \ufeff it's\u2028<|endoftext|> 12",
    ),
    document(9007, generate_text("long", 30_000), "de", "books"),
    *[document(9008, generate_text("repeated", 40), "fr", None)] * 3,
    document(9009, generate_text("one of two", 30)),
    document(9009, generate_text("two of two", 30), None),
    document(None, generate_text("nameless", 25)),
    document(None, None),
    document(-(2**63), generate_text("lowest", 12)),
    document(2**63 - 1, generate_text("lowest", 12), source="é"),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.dotted name"]}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
