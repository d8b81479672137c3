"""Cluster near-duplicate texts using ProbMinHash signatures, LSH banding and exact verification.

Two texts match if the probability Jaccard similarity of their frequency-weighted word shingles meets a threshold. A
cluster is a connected component of the match graph. Texts are split on whitespace, and A-Z is lowercased. Identical
texts always share a cluster; null is treated as empty, and all texts with no words form one cluster.

Buckets are never expanded into all pairs, and never truncated:

1. Identical texts are deduplicated into one node, and nodes with an identical signature band share a bucket.
2. Each bucket member is verified against the bucket's first member, its leader. This resolves buckets that contain
   only close duplicates.
3. A bucket may still contain several clusters, for example when many texts share a long passage. Its members are
   re-bucketed by their rarest shingles (prefix filtering), which preserves every pair that could match. They are then
   verified against a few leaders at a time until no more clusters can merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trivane.functions.vectors import from_matrix
from trivane.llm.components import merge_labels
from trivane.llm.probminhash import (
    Shingles,
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
)
from trivane.llm.rows import digest, pack_rows, row_hash, unpack_rows
from trivane.llm.words import as_bytes, chunk_slices, chunks
from trivane.operators.relational import lookup_join, top_k
from trivane.session import materialize

_MEMBER_COLUMNS = ["bucket", "node", "total", "shareable", "repeats", "slack"]
_ROUNDING_TOLERANCE = 1e-9
_FIRST_LEADERS, _LATER_LEADERS = 2, 512


@dataclass(frozen=True)
class SimilaritySettings:
    """Matching and LSH banding settings. By default, banding misses 1 in 8 million pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    registers_per_band: int = 5
    seed: int = 0

    def shingles(self, texts: list[bytes]) -> Shingles:
        return Shingles.of(texts, self.shingle_words)

    def buckets(self, text_column: str) -> Column:
        def compute_buckets(texts: pa.Array) -> pa.Array:
            num_registers = self.bands * self.registers_per_band
            signatures = (
                compute_signatures(self.shingles(chunk), num_registers, self.seed)
                for chunk in chunks(texts)
            )
            return from_matrix(
                np.vstack(
                    [compute_band_keys(block, self.bands) for block in signatures]
                )
            )

        return F.arrow_udf(compute_buckets, "array<bigint>")(text_column)

    def links(self, left: str, right: str) -> Column:
        def score_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            scores = []
            for rows in chunk_slices(left_texts, right_texts):
                xs, ys = self.shingles(as_bytes(left_texts[rows])), self.shingles(
                    as_bytes(right_texts[rows])
                )
                both_empty = (np.diff(xs.bounds) + np.diff(ys.bounds) == 0).tolist()
                scores += [
                    1.0 if empty else probability_jaccard(xs[i], ys[i])
                    for i, empty in enumerate(both_empty)
                ]
            return pa.array(scores, pa.float64())

        # Mark the UDF nondeterministic so the optimizer evaluates it after the joins that fetch the texts.
        return (
            F.arrow_udf(score_pairs, "double").asNondeterministic()(left, right)
            >= self.threshold - _ROUNDING_TOLERANCE
        )

    @property
    def max_slack(self) -> float:
        """Upper bound on the sum of the slacks of two matching texts.

        A text's slack is the ratio of its unshared shingle weight to its shared shingle weight. The bound holds
        because a pair's similarity is at most ``1 / (1 + slack + slack')``.
        """
        return 1 / self.threshold - 1 + _ROUNDING_TOLERANCE


def cluster_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the minimum ID in its cluster (null if all are null).

    The cluster depends only on the text, so duplicate rows share a cluster but rows with the same ID might not.
    """
    texts = _cluster_distinct_texts(docs, settings)
    clusters = lookup_join(
        texts, texts.groupBy("label").agg(F.min("doc_id").alias("class_id")), ["label"]
    )
    doc_digests = docs.select("doc_id", digest(F.col("text")).alias("digest"))
    return lookup_join(
        doc_digests, clusters.select("digest", "class_id"), ["digest"]
    ).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one unchanged row per cluster: the one with the lowest ID, nulls last. A hash breaks ties."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first")
    canonical_keys = _cluster_distinct_texts(docs, settings).groupBy("label").agg(first)
    canonical_keys = materialize(
        canonical_keys.select(F.struct("first.doc_id", "first.digest").alias("key"))
    )
    rows = pack_rows(
        docs,
        key=F.struct("doc_id", digest(F.col("text")).alias("digest")),
        tie=row_hash(docs),
    )
    return unpack_rows(
        top_k(rows, ["key"], [F.col("tie")], 1).join(canonical_keys, "key")
    )


def _cluster_distinct_texts(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return the ``digest``, minimum ``doc_id`` and cluster ``label`` of each distinct text."""
    docs = docs.select("doc_id", digest(F.col("text")).alias("digest"), "text")
    with_buckets = docs.select(
        "doc_id", "digest", settings.buckets("text").alias("buckets")
    )
    texts = with_buckets.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    texts = materialize(texts.withColumn("node", F.monotonically_increasing_id()))

    members = texts.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    members = materialize(
        lookup_join(
            members, bucket_stats.filter(F.col("size") > 1), ["bucket"], "inner"
        )
    )
    candidates = materialize(
        texts.join(members, "node", "left_semi").select("node", "digest", "doc_id")
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting all texts.
    node_texts = lookup_join(
        docs, candidates.hint("shuffle_hash"), ["digest", "doc_id"], "inner"
    ).select("node", "text")
    node_texts = materialize(node_texts.distinct())

    labels = candidates.select("node", F.col("node").alias("label"))
    non_leaders = members.filter(F.col("node") != F.col("leader"))
    pairs = non_leaders.select(
        "node", "leader", F.col("node").alias("left"), F.col("leader").alias("right")
    )
    labels = merge_labels(labels, _verify_candidate_pairs(pairs, node_texts, settings))

    unresolved = materialize(
        _find_nodes_in_mixed_buckets(non_leaders.filter(F.col("size") > 2), labels)
    )
    if not unresolved.isEmpty():
        labels = _merge_bucket_clusters(
            _build_prefix_filter_buckets(node_texts.join(unresolved, "node"), settings),
            labels,
            node_texts,
            settings,
        )
    return texts.join(labels, "node", "left").select(
        "digest", "doc_id", F.coalesce("label", "node").alias("label")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, node_texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the ``left`` and ``right`` labels of the pairs whose ``node`` and ``leader`` texts match."""
    with_text = lookup_join(pairs.distinct(), node_texts, ["node"], "inner")
    with_both_texts = lookup_join(
        with_text, node_texts.toDF("leader", "leader_text"), ["leader"], "inner"
    )
    return with_both_texts.filter(settings.links("text", "leader_text")).select(
        "left", "right"
    )


def _find_nodes_in_mixed_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = members.select("bucket", "node").join(labels, "node")
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg((F.min("label") != F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(members, mixed_buckets, ["bucket"], "inner")
        .select("node")
        .distinct()
    )


def _build_prefix_filter_buckets(
    node_texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Assign each node to one ``bucket`` per shingle that could be the rarest it shares with a matching node.

    In that case, only that shingle and the more frequent ones can be shared. ``shareable`` counts these shingles,
    ``repeats`` is their weight minus that count, and ``total`` is the text's total weight. Together they give
    ``slack``, a lower bound on the node's slack in such a pair.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["text"]):
                shingled = settings.shingles(as_bytes(batch["text"][rows]))
                nodes = batch["node"][rows].take(shingled.texts)
                totals = shingled.totals()[shingled.texts]
                yield pa.record_batch(
                    {
                        "node": nodes,
                        "bucket": shingled.hashes,
                        "weight": shingled.counts,
                        "total": totals,
                    }
                )

    shingles = materialize(
        node_texts.mapInArrow(
            explode_shingles, "node bigint, bucket bigint, weight bigint, total double"
        )
    )
    shared_shingles = shingles.groupBy("bucket").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "bucket")
    shareable = F.row_number().over(frequency_window)
    running_weight = F.sum("weight").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bounds = {
        "shareable": shareable,
        "repeats": running_weight - shareable,
        "slack": F.col("total") / running_weight - 1,
    }
    members = (
        lookup_join(shingles, shared_shingles, ["bucket"], "inner")
        .withColumns(bounds)
        .select(*_MEMBER_COLUMNS)
    )
    return materialize(members.filter(F.col("slack") <= settings.max_slack))


def _merge_bucket_clusters(
    members: DataFrame,
    labels: DataFrame,
    node_texts: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Merge the clusters of all matching nodes that share a bucket.

    Each iteration selects the members with the lowest slack as leaders, verifies them against every member of another
    cluster within the slack bound, and removes them from the bucket. Nearly all merges happen in the first iteration,
    so later iterations use more leaders.
    """
    num_leaders = _FIRST_LEADERS
    while not (
        members := materialize(_filter_candidate_members(members, labels, settings))
    ).isEmpty():
        leaders = materialize(
            top_k(
                members,
                ["bucket", "at_home"],
                [F.col("slack"), F.col("node")],
                num_leaders,
            )
        )
        packed_leaders = pack_rows(leaders, bucket=F.col("bucket")).withColumnRenamed(
            "row", "other"
        )
        max_overlap = F.least("shareable", "other.shareable")
        pair_slack = sum(
            F.col(f"{side}total") / (max_overlap + F.col(f"{side}repeats")) - 1
            for side in ("", "other.")
        )
        is_candidate = (F.col("label") != F.col("other.label")) & (
            pair_slack <= settings.max_slack
        )
        pairs = members.join(packed_leaders, "bucket").filter(is_candidate)
        pairs = pairs.selectExpr(
            "node", "other.node AS leader", "label AS left", "other.label AS right"
        )
        labels = merge_labels(
            labels, _verify_candidate_pairs(pairs, node_texts, settings)
        )
        # A bucket is done once all members outside its primary cluster have been leaders, as only one cluster remains.
        pending_buckets = leaders.filter(
            ~F.col("at_home") & (F.col("rank_no") == num_leaders)
        ).select("bucket")
        if pending_buckets.isEmpty():
            break
        members = members.join(pending_buckets, "bucket").join(
            leaders, ["bucket", "node"], "left_anti"
        )
        num_leaders = _LATER_LEADERS
    return labels


def _filter_candidate_members(
    members: DataFrame, labels: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the members of multi-cluster buckets, pruning those whose slack rules out any match in the bucket.

    The other node's slack has two lower bounds. One is the bucket's minimum slack. The other limits the overlap to the
    member's shareable shingles and assumes the other text is the bucket's shortest and most repetitive; this prunes
    copies with too many edits.

    ``at_home`` flags the bucket's primary cluster, the one with the lowest slack. Leaders are selected both from that
    cluster and from the remaining members, so a few outliers among many duplicates are resolved in one iteration.
    """
    labelled = members.select(*_MEMBER_COLUMNS).join(labels, "node")
    bucket_stats = labelled.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed"),
        F.min(F.struct("slack", "label")).alias("home"),
        F.min("total").alias("least_total"),
        F.max(F.col("repeats") / F.col("total")).alias("most_repeated"),
    )
    max_shared_fraction = F.col("most_repeated") + F.col("shareable") / F.col(
        "least_total"
    )
    return (
        lookup_join(labelled, bucket_stats.filter("mixed"), ["bucket"], "inner")
        .filter(
            F.col("slack") + F.greatest("home.slack", 1 / max_shared_fraction - 1)
            <= settings.max_slack
        )
        .select(
            *_MEMBER_COLUMNS,
            "label",
            (F.col("label") == F.col("home.label")).alias("at_home"),
        )
    )
