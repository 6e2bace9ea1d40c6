"""Build fixed-length training sequences with sum-of-squares online bin packing.

Documents are hash-partitioned by id into lanes. Each lane is processed as a stream: texts are
tokenized as they arrive and placed so that the counts of partially filled windows stay as even as
possible across fill levels. Text is shuffled once; token ids are never shuffled.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringtrace.llm.kernels.packing import pack_lanes
from ringtrace.llm.kernels.tokens import ID_TYPE
from ringtrace.llm.tables import null_safe_lookup
from ringtrace.llm.vocabulary import Vocabulary
from ringtrace.runtime.scratch import materialize

SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens long, ids binary,
    pieces array<struct<
        doc_id: long, row_id: long, doc_tokens: long, start: long, length: long, offset: long>>
"""
LANE_BYTES = 64 << 20


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    max_padding: float = 0.01,
    lane_documents: int = 16_384,
) -> DataFrame:
    """Pack (doc_id, text) rows into sequences (``SEQUENCE_SCHEMA``) of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only
    ``end_id``. Every row is packed, including duplicates and rows with a null id, and ``row_id``
    distinguishes them. ``ids`` holds little-endian uint32 values, padded to ``capacity`` unless
    ``n_tokens`` is a power of two. ``pieces`` lists each document chunk and its ``offset``.

    A document is split only if it exceeds a window, or at the end of a lane, where the least filled
    windows are redistributed until padding is at most ``max_padding`` of the lane's tokens or less
    than one window. Sequence ids are unique but not consecutive. The result doesn't depend on the
    partitioning of ``docs``, unless a single id has more than ``lane_documents`` rows.
    """
    kernel = partial(
        pack_lanes,
        encoder=vocabulary.encoder(docs.sparkSession),
        schema=to_arrow_schema(StructType.fromDDL(SEQUENCE_SCHEMA)),
        capacity=capacity,
        end_id=end_id,
        pad_id=pad_id,
        max_padding=max_padding,
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return _partition_by_lane(texts, lane_documents).mapInArrow(kernel, SEQUENCE_SCHEMA)


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Return one row per document chunk, with its ``sequence_id`` and its slice of ``ids``."""
    id_bytes = ID_TYPE.itemsize
    chunk_ids = F.substring(
        "ids", (id_bytes * F.col("offset") + 1), id_bytes * F.col("length")
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).withColumn(
        "ids", chunk_ids
    )


def _partition_by_lane(texts: DataFrame, lane_documents: int) -> DataFrame:
    """Create one sorted partition per lane, salting skewed ids that would overflow a lane."""
    n_docs, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    n_lanes = math.ceil(max(n_docs / lane_documents, n_bytes / LANE_BYTES, 1))
    skewed_ids = materialize(
        texts.groupBy("doc_id").count().where(f"count > {lane_documents}")
    )
    salt = F.when(F.col("count").isNotNull(), F.xxhash64("text", "origin_no"))
    lane_id = F.pmod(F.xxhash64("doc_id", salt), F.lit(n_lanes)).cast("int")
    return (
        null_safe_lookup(
            texts.withColumn("origin_no", F.spark_partition_id()),
            skewed_ids,
            ["doc_id"],
        )
        .select(lane_id.alias("lane"), "doc_id", "text")
        .repartitionById(n_lanes, "lane")
        .sortWithinPartitions("lane", F.xxhash64("doc_id"), "doc_id", "text")
    )
