"""Exact near-duplicate grouping using a Jaccard self-join on word shingles with adaptive prefix filtering.

With shingles sorted by ascending frequency, two similar sets must share a prefix shingle, and each one-shingle
extension of the prefix requires one more match (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Each
text's prefix length balances verification cost against the cost of extra postings. Pairs with too few common prefix
shingles are pruned without joining their shingle sets, and only the remaining candidates are verified.

Duplicate groups are never expanded into all pairs. Identical texts are deduplicated before the join. Texts sharing a
hot shingle are first compared with a few leaders, and the full join then skips pairs that are already connected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.numbers import or_zero
from pagetide.llm.expressions import null_to_empty, integer_divide, record
from pagetide.llm.shingles import profile_shingles
from pagetide.llm.tables import read_corpus
from pagetide.operators.graph import connected_components
from pagetide.operators.meetings import unconnected_pairs
from pagetide.sources.storage import materialize

# Upper bound on the number of common prefix shingles required of a candidate pair.
MAX_MATCHES = 8

# A shingle that occurs in more texts than this is treated as a hot key.
HOT_SHINGLE_THRESHOLD = 8

# Maximum number of heavily duplicated texts to pre-filter with a broadcast join before the shuffle.
MOST_COPIED_TEXTS = 100_000

PROFILE_FIELDS = (
    "size bigint, shared array<bigint>, prefix int, uncrowded int, matches int"
)


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their ``width``-word shingle sets is at least ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of common shingles for sets of these sizes to meet the threshold."""
        numerator = self.threshold.numerator
        denominator = self.threshold.numerator + self.threshold.denominator
        return integer_divide(
            (size + other_size) * numerator + denominator - 1, denominator
        )

    def profile(self, shingles: np.ndarray, frequencies: np.ndarray) -> dict:
        """Return a shingle set's ``size`` and, if it can match another set, its prefix filter fields.

        ``shared`` lists the shingles that may occur in other texts, rarest first; the first ``uncrowded`` of them
        are not hot. A matching set must contain at least ``matches`` of the first ``prefix`` shingles.

        The cost of a prefix is the number of postings it probes, plus one scan of the set per candidate. Hot shingles
        are resolved through their leaders, and the rest yield at most one candidate per ``matches`` postings.
        """
        size, is_shared = len(shingles), frequencies > 1
        min_overlap = math.ceil(self.threshold * size)
        slack = np.count_nonzero(is_shared) - min_overlap
        if not size or slack < 0:
            return {"size": size}
        order = np.argsort(frequencies[is_shared], kind="stable")
        shared = shingles[is_shared][order]
        other_counts = frequencies[is_shared][order] - 1.0
        match_options = np.arange(1, min(MAX_MATCHES, min_overlap) + 1)
        postings, rare_postings = np.cumsum(
            [other_counts, other_counts * (other_counts < HOT_SHINGLE_THRESHOLD)],
            axis=1,
        )[:, slack + match_options - 1]
        matches = match_options[
            np.argmin(postings + rare_postings / match_options * size)
        ]
        rare_count = np.count_nonzero(other_counts < HOT_SHINGLE_THRESHOLD)
        return {
            "size": size,
            "shared": shared,
            "prefix": slack + matches,
            "uncrowded": rare_count,
            "matches": matches,
        }


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(null_to_empty("text"), 256)), 1, 16)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than the shingle width forms one
    shingle, and long texts are not truncated. Null texts and texts without words never match. The similarity
    threshold is inclusive.

    The output has one row per input row. Rows with the same id are each evaluated on their own text. Rows with a null
    id are matched normally, and ``component_id`` is null only if all ids in the group are. Other columns are ignored.
    """
    return _assign_duplicate_groups(docs, similarity).select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``, preserving all columns.

    Ties on id and text are broken by the other columns. Texts without words are deduplicated only on id and text.
    """
    dedup_key = F.struct("doc_id", "digest").alias("identity")
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("digest") == F.col("first.digest")
    )
    canonical_keys = (
        _assign_duplicate_groups(docs, similarity)
        .filter(is_canonical)
        .select(dedup_key)
    )
    keyed_docs = docs.select(
        "doc_id", _text_digest().alias("digest"), F.struct("*").alias("doc")
    ).select(dedup_key, "doc")
    deduplicated = (
        keyed_docs.join(canonical_keys, "identity", "semi")
        .groupBy("identity")
        .agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
    )
    return deduplicated.select("doc.*")


def _assign_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``doc_id``, ``digest``, ``n_shingles`` and its group's canonical id and digest (``first``)."""
    doc_digests = materialize(
        docs.select(
            "doc_id",
            _text_digest().alias("digest"),
            F.octet_length("text").alias("bytes"),
        )
    )
    row_count, text_bytes = doc_digests.agg(
        F.count("*"), or_zero(F.sum("bytes"))
    ).first()
    digest_stats = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )

    hot_digests = F.broadcast(
        digest_stats.filter(F.col("copies") > max(1, row_count / MOST_COPIED_TEXTS))
    )
    prefiltered = (
        docs.select(
            "doc_id",
            _text_digest().alias("digest"),
            F.make_valid_utf8(null_to_empty("text")).alias("text"),
        )
        .join(hot_digests, "digest", "left")
        .filter(
            F.col("copies").isNull() | F.col("doc_id").eqNullSafe(F.col("first_id"))
        )
    )
    profiles = materialize(
        profile_shingles(
            prefiltered,
            text_bytes,
            similarity.width,
            similarity.profile,
            PROFILE_FIELDS,
        )
    )
    components = _find_components(
        profiles.filter(F.col("prefix") > 0).drop("digest"), similarity
    )

    def sort_key(id_col: str) -> Column:
        return record(
            unnamed=F.col(id_col).isNull(), doc_id=F.col(id_col), digest=F.col("digest")
        )

    labelled = _with_component(
        profiles.select("digest", "node", "size"), components
    ).join(digest_stats, "digest")
    # Materialize both sides of the last two joins so that Spark's skew join handling can split very large groups.
    labelled = materialize(labelled.select("digest", "size", "component", "first_id"))
    canonical_keys = labelled.groupBy("component").agg(
        F.min(sort_key("first_id")).alias("first"), F.count("*").alias("texts")
    )
    canonical_keys = materialize(canonical_keys.filter(F.col("texts") > 1))
    canonical = F.when(F.col("size") == 0, sort_key("doc_id")).otherwise(
        F.coalesce("first", sort_key("first_id"))
    )
    joined = doc_digests.join(labelled, "digest").join(
        canonical_keys, "component", "left"
    )
    return joined.select(
        "doc_id", "digest", F.col("size").alias("n_shingles"), canonical.alias("first")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _find_components(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``component`` of each connected ``node``, excluding the minimum node of each component."""
    prefixes = profiles.select(
        "node",
        "size",
        "matches",
        "uncrowded",
        (F.col("size") - F.size("shared")).alias("unshared"),
        F.slice("shared", 1, F.col("prefix")).alias("prefix"),
    )
    hot_profiles = profiles.filter(F.col("prefix") > F.col("uncrowded"))
    leader_pairs = _generate_leader_pairs(
        _build_postings(prefixes.withColumn("component", F.col("node"))).filter(
            "crowded"
        )
    )
    leader_components = connected_components(
        _verified(_candidates(leader_pairs, similarity), hot_profiles, similarity)
    )

    remaining_pairs = _generate_remaining_pairs(
        _build_postings(materialize(_with_component(prefixes, leader_components))),
        similarity,
    )
    return connected_components(
        _verified(_candidates(remaining_pairs, similarity), profiles, similarity).union(
            leader_components
        )
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle``; ``entry`` has the node and the position (``place``) in its full set."""
    position = (F.col("unshared") + F.col("at")).alias("place")
    return prefixes.select("*", F.posexplode("prefix").alias("at", "shingle")).select(
        "shingle",
        (F.col("at") >= F.col("uncrowded")).alias("crowded"),
        F.struct("size", "node", "unshared", "matches", "component", position).alias(
            "entry"
        ),
    )


def _generate_leader_pairs(postings: DataFrame) -> DataFrame:
    """Pair each posting with its shingle's leaders, in time linear in the number of postings.

    One leader is the text in which the shingle has the earliest relative position, most likely the original of a
    group of duplicates. A second is chosen by hash as a fallback.
    """
    entry = F.col("entry")
    sort_keys = (entry["place"] / entry["size"], F.xxhash64(entry["node"]))
    leaders = F.array_distinct(
        F.array(*(F.min(record(order=key, entry=entry))["entry"] for key in sort_keys))
    )
    shingle_groups = postings.groupBy("shingle").agg(
        leaders.alias("leaders"), F.count("*").alias("members")
    )
    with_leaders = postings.join(
        materialize(shingle_groups.filter(F.col("members") > HOT_SHINGLE_THRESHOLD)),
        "shingle",
    )
    return with_leaders.select(entry.alias("a"), F.explode("leaders").alias("b"))


def _generate_remaining_pairs(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair postings that share a shingle, skipping already connected pairs for hot shingles.

    ``a`` is the smaller set. It can probe with a shorter prefix because it is only paired with sets at least as large.
    """
    entry = F.col("entry")
    is_probe = _passes_position_filter(
        entry, similarity.least_overlap(entry["size"], entry["size"]), entry["matches"]
    )
    rare = postings.filter("not crowded").select("shingle", entry)
    rare_pairs = (
        rare.filter(is_probe)
        .toDF("shingle", "a")
        .join(rare.toDF("shingle", "b"), "shingle")
        .filter("a < b")
    )
    hot_pairs = unconnected_pairs(
        postings.filter("crowded").withColumnRenamed("shingle", "bucket"), is_probe
    )
    return rare_pairs.select("a", "b").union(hot_pairs)


def _passes_position_filter(entry: Column, overlap: Column, matches: Column) -> Column:
    """Check whether the set can share ``overlap`` shingles with another, with this one among the first ``matches``."""
    slack = entry["size"] - overlap
    return (entry["unshared"] <= slack) & (entry["place"] < slack + matches)


def _candidates(meetings: DataFrame, similarity: Similarity) -> DataFrame:
    """Return unconnected pairs (``a``, ``b``) with enough common shingles for the shorter prefix extension."""
    a, b = F.col("a"), F.col("b")
    overlap = similarity.least_overlap(a["size"], b["size"])
    matches = F.least(a["matches"], b["matches"])
    return (
        meetings.filter(
            (a["component"] != b["component"])
            & (overlap <= F.least(a["size"], b["size"]))
        )
        .filter(
            _passes_position_filter(a, overlap, matches)
            & _passes_position_filter(b, overlap, matches)
        )
        .groupBy(a["node"].alias("a"), b["node"].alias("b"), matches.alias("matches"))
        .count()
        .filter(F.col("count") >= F.col("matches"))
        .select("a", "b")
    )


def _verified(
    candidates: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    def alias_profiles(name: str) -> DataFrame:
        return profiles.select("node", "size", "shared").toDF(
            name, f"{name}_size", f"{name}_shared"
        )

    overlap = F.size(F.array_intersect("a_shared", "b_shared"))
    pairs = candidates.join(alias_profiles("a"), "a").join(alias_profiles("b"), "b")
    return pairs.filter(
        overlap >= similarity.least_overlap(F.col("a_size"), F.col("b_size"))
    ).select("a", "b")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 5-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir))
