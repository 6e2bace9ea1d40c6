"""Queries that run the operators with production parameters on a data folder's standard tables.

Each query takes ``(spark, folder)`` and processes its entire input table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtrace.llm import (
    chat,
    mixing,
    packing,
    quality,
    search,
    secret_scans,
    url_filters,
)
from ringtrace.llm.near_duplicates import find_near_duplicates
from ringtrace.llm.sharding import assign_shards
from ringtrace.llm.token_counts import count_tokens, length_histogram
from ringtrace.llm.url_filters import ALLOW, BLOCK
from ringtrace.llm.vocabulary import load_word_vocabulary
from ringtrace.queries.tables import Tables
from ringtrace.runtime.session import get_parallelism, create_small_dataframe

# Site-specific crawl rules. These take precedence over the topic rules.
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
# Hostname keywords that indicate gambling, adult or piracy sites.
BLOCKED_TOPICS = ("betting", "casino", "poker", "porn", "warez", "xxx")
SITE_PRIORITY, TOPIC_PRIORITY = 1, 0

N_SHARDS = 8
QUERY_ID_STEP = 50
MIX = {"weights": (3, 1, 2), "volume": 1.5, "max_epochs": 2}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``documents``, repartitioning single-file input since it may have only one row group."""
    docs = Tables(spark, folder).read("documents")
    return (
        docs.repartition(get_parallelism(spark))
        if len(docs.inputFiles()) == 1
        else docs
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow or block verdict for each page.

    ``pattern`` is the deciding rule of any type; ``rule`` is set only if that is a site rule.
    """
    site_rules = [
        (pattern, verdict, SITE_PRIORITY) for pattern, verdict in SITE_RULES.items()
    ]
    topic_rules = [(f"*^{word}^*", BLOCK, TOPIC_PRIORITY) for word in BLOCKED_TOPICS]
    rules = create_small_dataframe(
        spark, site_rules + topic_rules, url_filters.RULES_SCHEMA
    )
    evaluated = url_filters.evaluate_urls(Tables(spark, folder).read("pages"), rules)
    rule = F.when(F.col("priority") == SITE_PRIORITY, F.col("pattern")).alias("rule")
    return evaluated.select("page_id", "host", "path", rule, "verdict", "pattern")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs = read_documents(spark, folder)
    labels = Tables(spark, folder).read("labels")
    evaluated = quality.evaluate_quality(docs, quality.calibrate(docs, labels))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicates(read_documents(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in secret_scans.BASE_RULES]
    return secret_scans.find_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the 2048-token training sequences."""
    docs = read_documents(spark, folder)
    chunks = packing.explode_chunks(
        packing.pack_documents(docs, load_word_vocabulary())
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    )


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token length's document count, quantile and retention when used as a limit."""
    docs = read_documents(spark, folder)
    return length_histogram(count_tokens(docs, load_word_vocabulary()))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the reparsed turns and the text selected by the loss mask."""
    formatted = F.col("formatted")
    mask = F.col("loss_mask")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_cols = {
        "turns": chat.parse_conversation(formatted),
        "loss": chat.extract_loss_text(formatted, mask),
    }
    return (
        chat.format_conversations(turns)
        .withColumns(parsed_cols)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length(formatted).cast("long").alias("formatted_chars"),
            "n_escaped",
        )
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal byte size."""
    assignment = assign_shards(read_documents(spark, folder), N_SHARDS)
    size_metric = "'bytes' AS law"
    grown_shard = "int(NULL) AS grown_shard"
    return assignment.selectExpr(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for the full text of every 50th document."""
    docs = read_documents(spark, folder)
    queries = docs.where(f"doc_id % {QUERY_ID_STEP} = 0").selectExpr(
        "doc_id AS query_id", "text"
    )
    return search.search(search.build_index(docs), queries)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    plan = mixing.plan_mix(read_documents(spark, folder), **MIX)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")
