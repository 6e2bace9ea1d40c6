"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the standard tables' directory.
All but the last return the columns of ``docs``. See the operators' docstrings for how null, empty
and duplicate rows are handled; an empty input produces an empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.llm import mixing, near_duplicates, packing, quality, secret_scans
from ringtrace.llm.queries import MIX, read_documents
from ringtrace.llm.vocabulary import load_word_vocabulary
from ringtrace.queries.tables import Tables
from ringtrace.runtime.scratch import materialize_scoped


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the label-calibrated per-language thresholds."""
    calibration = quality.calibrate(docs, Tables(spark, sf_dir).read("labels"))
    return quality.drop_low_quality(docs, calibration)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return _recompute_n_chars(secret_scans.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget. A document sampled twice produces two rows."""
    return _recompute_n_chars(mixing.apply_mix_plan(docs, mixing.plan_mix(docs, **MIX)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences; return a row per chunk with its position and IDs."""
    chunks = packing.explode_chunks(
        packing.pack_documents(docs, load_word_vocabulary())
    )
    return chunks.selectExpr(
        "doc_id", "start", "length", "* EXCEPT (doc_id, start, length)"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after ``text`` has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
