"""Near-duplicate detection using one-permutation MinHash and star-shaped candidate graphs.

1. All documents with the same shingle set are collapsed into a single node.
2. Each band of a node's signature maps to an LSH bucket. Members are compared only with the
   bucket's hub, so there are at most ``bands`` candidate pairs per node.
3. Candidates are verified against their full shingle sets, and the resulting edges are grouped into
   connected components.
4. Two members may be similar to each other but not to their hub. Members of buckets that still span
   several components are therefore rebucketed by their rarest shingles (prefix filtering). This
   loses no edges and separates nodes that share only boilerplate. Further hubs are then selected in
   the new buckets until every pair is resolved.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtrace.functions.columns import aliased_exprs
from ringtrace.llm.kernels import minhash
from ringtrace.llm.tables import row_key, with_documents
from ringtrace.operators.components import with_root
from ringtrace.operators.ordering import top_per_group
from ringtrace.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_scoped,
)

HUB_GROWTH = 16


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash signature parameters.

    With the defaults, the probability that a pair shares no bucket is about 1 in 50,000 at the
    threshold and 1 in 8 million at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 5

    def could_link(self, shared: str, size: str, other_size: str) -> str:
        """Build a SQL predicate for whether sets overlapping by ``shared`` meet the threshold."""
        return f"{100 + self.percent} * {shared} >= {self.percent} * ({size} + {other_size})"


def find_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each (doc_id, text) row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than one shingle
    forms a single shingle; null or blank text has no shingles and matches nothing. Two texts are
    connected if their Jaccard similarity is at least ``settings.percent``. ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true if it equals the row's id.

    Rows that share an id are evaluated independently by their text. Null ids sort last, so a row
    with a null id is kept only if every id in its component is null.
    """
    return _assign_components(docs, settings).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one copy of the row with the smallest id in each component."""
    canonical_rows = _assign_components(docs, settings).where("row_key = first.row_key")
    return with_documents(canonical_rows.select("row_key").distinct(), docs).select(
        "document.*"
    )


def _assign_components(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Map each row to the canonical row (``first``) of its connected component."""
    sketch_fn = partial(
        minhash.sketch,
        width=settings.shingle_words,
        bands=settings.bands,
        band_rows=settings.band_rows,
    )
    sketch_schema = "doc_id long, row_key binary, n_shingles long, set_key binary, buckets array<long>"

    def compute() -> DataFrame:
        sketches = materialize(
            docs.select(F.col("doc_id").cast("long"), row_key(), "text")
            .mapInArrow(sketch_fn, sketch_schema)
            .withColumn("set_key", F.expr("if(n_shingles > 0, set_key, row_key)"))
        )
        min_row_sql = "min(struct(doc_id IS NULL AS lacks_id, doc_id, row_key))"
        nodes = materialize(
            sketches.groupBy("set_key")
            .agg(
                *aliased_exprs(
                    first=min_row_sql,
                    buckets="any_value(if(n_shingles > 0, buckets, NULL))",
                )
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        components = _link_candidates(nodes, docs, settings)
        canonical_by_node = components.join(
            components.groupBy("root").agg(*aliased_exprs(leader="min(first)")), "root"
        )
        canonical_by_set = nodes.join(
            canonical_by_node.select("node", "leader"), "node", "left"
        )
        return sketches.join(
            canonical_by_set.select("set_key", "leader", "first"), "set_key"
        ).select(
            "doc_id",
            "row_key",
            "n_shingles",
            F.coalesce("leader", "first").alias("first"),
        )

    return materialize_scoped(docs.sparkSession, compute)


def _link_candidates(
    nodes: DataFrame, docs: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return (node, first, root) for every node that shares a bucket with another node."""
    star_edges = materialize(_stars(nodes))
    pairs = materialize(star_edges.select("src", "dst").distinct())
    endpoints = pairs.select(F.explode(F.array("src", "dst")).alias("node"))
    candidate_nodes = nodes.join(endpoints, "node", "left_semi").select(
        "node", "first", "first.row_key"
    )
    texts = materialize(
        docs.select(row_key(), "text")
        .join(candidate_nodes, "row_key")
        .dropDuplicates(["node"])
    )

    def compute_components(edges: DataFrame) -> DataFrame:
        return materialize(with_root(texts.select("node", "first"), edges, "node"))

    edges = materialize(_confirm(pairs, texts, settings))
    components = compute_components(edges)
    unresolved_texts = texts.join(
        _find_unresolved_nodes(star_edges, components), "node", "left_semi"
    )
    members = materialize(_bucket_by_rare_shingles(unresolved_texts, settings))
    hubs_per_bucket = HUB_GROWTH
    while True:
        members, n_unresolved = materialize_with_count(
            _unresolved_bucket_members(members, components)
        )
        if not n_unresolved:
            return components
        hubs = materialize(_select_next_hubs(members, hubs_per_bucket))
        new_edges, n_new_edges = materialize_with_count(
            _confirm(_hub_candidate_pairs(hubs, members, settings), texts, settings)
        )
        if n_new_edges:
            edges = edges.unionByName(new_edges)
            components = compute_components(edges)
        members = members.where(f"outsiders > {hubs_per_bucket}")
        if members.isEmpty():
            return components
        members = members.join(hubs, ["bucket", "node"], "left_anti")
        hubs_per_bucket *= HUB_GROWTH


def _stars(nodes: DataFrame) -> DataFrame:
    """Return (bucket, src, dst) edges from each bucket's hub to its other members."""
    members = nodes.select(
        F.col("node").alias("dst"), F.explode("buckets").alias("bucket")
    )
    hubs = (
        members.groupBy("bucket")
        .agg(*aliased_exprs(src="min(dst)", size="count(*)"))
        .where("size > 1")
    )
    return members.join(materialize(hubs.drop("size")), "bucket").where("src != dst")


def _confirm(pairs: DataFrame, texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    confirm_fn = partial(
        minhash.confirm, width=settings.shingle_words, percent=settings.percent
    )
    return (
        pairs.join(texts.selectExpr("node AS dst", "text"), "dst")
        .join(texts.selectExpr("node AS src", "text AS src_text"), "src")
        .mapInArrow(confirm_fn, "src long, dst long")
    )


def _find_unresolved_nodes(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes that share a bucket with another component but haven't been compared with it."""
    members = star_edges.selectExpr("bucket", "dst AS node").join(
        components.select("node", "root"), "node"
    )
    bucket_flags = members.groupBy("bucket").agg(
        *aliased_exprs(divided="min(root) != max(root)")
    )
    return (
        members.join(bucket_flags.where("divided"), "bucket", "left_semi")
        .select("node")
        .distinct()
    )


def _bucket_by_rare_shingles(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Bucket each node by its rarest shingles (prefix filtering; Xiao et al., 2008).

    With shingles sorted by frequency, the overlap of two sets is bounded by ``rest``, the length of
    the suffix starting at their first common shingle. A node is added to a bucket if that suffix is
    long enough to match some set, and ``leads`` is true if it is long enough to match a set of the
    same size. Every similar pair therefore shares a bucket in which the smaller set has ``leads``.
    """
    shingle_fn = partial(minhash.list_shingles, width=settings.shingle_words)
    members = (
        texts.select("node", "text")
        .mapInArrow(shingle_fn, "node long, shingles array<long>")
        .selectExpr(
            "node", "bigint(size(shingles)) AS size", "explode(shingles) AS bucket"
        )
    )
    shared_shingles = (
        members.groupBy("bucket")
        .agg(*aliased_exprs(frequency="count(*)"))
        .where("frequency > 1")
    )
    return (
        members.join(materialize(shared_shingles), "bucket")
        .groupBy("node", "size")
        .agg(
            *aliased_exprs(
                shared="sort_array(collect_list(struct(frequency, bucket))).bucket"
            )
        )
        .selectExpr(
            "node",
            "size",
            "size(shared) AS n_shared",
            "posexplode(shared) AS (n, bucket)",
        )
        .selectExpr("bucket", "node", "size", "bigint(n_shared - n) AS rest")
        .where(f"100 * rest >= {settings.percent} * size")
        .withColumn("leads", F.expr(settings.could_link("rest", "size", "size")))
    )


def _unresolved_bucket_members(seats: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that have a hub candidate and span multiple components.

    ``seats`` has one row per (bucket, node). ``outsiders`` counts the members outside the bucket's
    largest component.
    """
    seats = seats.select("bucket", "node", "size", "rest", "leads")
    seats = seats.join(components.select("node", "root"), "node")
    unresolved_buckets = (
        seats.groupBy("bucket", "root")
        .agg(*aliased_exprs(seats="count(*)", led="any(leads)"))
        .groupBy("bucket")
        .agg(
            *aliased_exprs(
                largest="max(struct(seats, root))", seats="sum(seats)", led="any(led)"
            )
        )
        .where("led AND seats > largest.seats")
        .selectExpr(
            "bucket", "largest.root AS main_root", "seats - largest.seats AS outsiders"
        )
    )
    return seats.join(materialize(unresolved_buckets), "bucket")


def _select_next_hubs(seats: DataFrame, limit: int) -> DataFrame:
    """Select the top ``limit`` hub candidates per bucket, ranked by ``rest / size``.

    Buckets with at most ``limit`` ``outsiders`` are cheap to resolve, so all candidates are used.
    """
    candidates = seats.where("leads")
    within_limit = F.col("outsiders") <= limit
    top_candidates = top_per_group(
        candidates.where(~within_limit), ["bucket"], "rest / size DESC, node", limit
    )
    return candidates.where(within_limit).unionByName(top_candidates.drop("place"))


def _hub_candidate_pairs(
    hubs: DataFrame, seats: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Pair each hub with bucket members from other components that could meet the threshold."""
    join_key_sql = (
        "explode(if(root = main_root, array(false), array(false, true))) AS in_main"
    )
    hubs = hubs.selectExpr(
        "bucket", "struct(node, size, rest, root) AS hub", join_key_sql
    )
    return (
        seats.withColumn("in_main", F.expr("root = main_root"))
        .join(hubs, ["bucket", "in_main"])
        .where("root != hub.root")
        .where(settings.could_link("least(rest, hub.rest)", "size", "hub.size"))
        .selectExpr("least(node, hub.node) AS src", "greatest(node, hub.node) AS dst")
        .distinct()
    )
