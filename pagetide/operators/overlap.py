"""Set similarity join that links similar sets without enumerating every similar pair.

The returned edges are a subset of the similar pairs with exactly the same connected components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.graph import connected_components
from pagetide.operators.meetings import unconnected_pairs
from pagetide.sources.storage import materialize

# Sets up to this size are matched by enumerating their subsets, fewer than 2 ** MAX_SMALL_SET_SIZE per set.
MAX_SMALL_SET_SIZE = 10


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for similar sets: at least ``min_shared`` common items and ``min_jaccard`` Jaccard similarity."""

    min_shared: int
    min_jaccard: Fraction

    def accepts(self, shared: Column, size_a: Column, size_b: Column) -> Column:
        """Return whether sets of these sizes with ``shared`` common items are similar, using integer arithmetic."""
        union_size = size_a + size_b - shared
        threshold = self.min_jaccard
        return (shared >= self.min_shared) & (
            shared * threshold.denominator >= union_size * threshold.numerator
        )

    def accepts_sets(self, a: Column, b: Column) -> Column:
        """Return whether two arrays of distinct items are similar."""
        return self.accepts(F.size(F.array_intersect(a, b)), F.size(a), F.size(b))

    def least_shared(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        min_overlap = F.ceil(
            size * self.min_jaccard.numerator / self.min_jaccard.denominator
        )
        return F.greatest(min_overlap, F.lit(self.min_shared)).cast("int")


def link_similar_sets(sets: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """Return edges ``a``-``b`` between the ``id`` values of similar sets, given as distinct, sorted ``items`` arrays."""
    if thresholds.min_shared < 2:
        raise ValueError("Similar sets must share at least two items")
    size = F.size("items")
    edges = _link_through_subsets(sets.filter(size <= MAX_SMALL_SET_SIZE), thresholds)
    if sets.filter(size > MAX_SMALL_SET_SIZE).isEmpty():
        return edges
    min_candidate_size = math.ceil((MAX_SMALL_SET_SIZE + 1) * thresholds.min_jaccard)
    return edges.union(
        _link_through_prefixes(sets.filter(size >= min_candidate_size), thresholds)
    )


def _link_through_subsets(sets: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """For each sufficiently large subset of a set, link the set to the smallest set containing that subset.

    If two sets are similar through a common subset, both are similar to the smallest set containing it.
    One edge per set and subset is therefore enough, and the cost stays linear however many sets share a subset.
    """
    size, mask = F.size("items"), F.col("mask")
    subsets = (
        sets.withColumn(
            "mask", F.explode(F.sequence(F.lit(0), F.pow(2, size).cast("int") - 1))
        )
        .filter(F.bit_count(mask) >= thresholds.least_shared(size))
        .select(
            "id",
            size.alias("size"),
            F.filter("items", lambda _, i: F.getbit(mask, i) == 1).alias("subset"),
        )
    )
    hubs = subsets.groupBy("subset").agg(
        F.min(F.struct("size", "id")).alias("hub"), F.count("*").alias("members")
    )
    return (
        subsets.join(materialize(hubs.filter(F.col("members") > 1)), "subset")
        .filter(thresholds.accepts(F.size("subset"), F.col("size"), F.col("hub.size")))
        .select(F.col("id").alias("a"), F.col("hub.id").alias("b"))
    )


def _prefix_buckets(sets: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """Assign each set to one bucket per pair of its rarest items, so that similar sets share at least one bucket.

    ``reach`` is an upper bound on the overlap with another set if that pair is their first two common items.
    """
    entries = sets.select("id", F.explode("items").alias("item"))
    frequencies = materialize(entries.groupBy("item").count())
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    size = F.size("items")
    return (
        entries.join(frequencies, "item")
        .groupBy("id")
        .agg(rarest_first.alias("items"))
        .withColumn(
            "prefix",
            F.slice(
                "items",
                1,
                F.greatest(size - thresholds.least_shared(size) + 2, F.lit(0)),
            ),
        )
        .select("*", F.posexplode("prefix").alias("earlier_items", "second"))
        .withColumn("first", F.explode(F.slice("prefix", 1, F.col("earlier_items"))))
        .withColumns(
            {
                "bucket": F.struct("first", "second"),
                "reach": size - F.col("earlier_items") + 1,
            }
        )
        .select("id", "items", "bucket", "reach")
    )


def _link_through_prefixes(sets: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """Link sets by prefix filtering when they have too many subsets to enumerate.

    Each set is first compared with a representative of its bucket, the hub. Matches are connected through it,
    which handles large groups of near-duplicates in linear time. Pairs that remain unconnected are compared
    once each, and only if they pass the size and positional filters.
    """
    buckets = materialize(_prefix_buckets(sets, thresholds))
    hubs = buckets.groupBy("bucket").agg(
        F.min(F.struct(F.xxhash64("id", "bucket"), "id", "items")).alias("hub"),
        F.count("*").alias("members"),
    )
    bucket_members = buckets.join(
        materialize(hubs.filter(F.col("members") > 1)), "bucket"
    )
    hub_edges = bucket_members.filter(
        thresholds.accepts_sets(F.col("items"), F.col("hub.items"))
    ).select("id", "hub.id")
    components = connected_components(hub_edges.toDF("a", "b").distinct()).toDF(
        "id", "component"
    )

    candidates = (
        _candidate_pairs(bucket_members.join(components, "id", "left"), thresholds)
        .join(sets.select("id", "items").toDF("a", "a_items"), "a")
        .join(sets.select("id", "items").toDF("b", "b_items"), "b")
    )
    return (
        candidates.filter(thresholds.accepts_sets(F.col("a_items"), F.col("b_items")))
        .select("a", "b")
        .union(components)
    )


def _candidate_pairs(members: DataFrame, thresholds: OverlapThresholds) -> DataFrame:
    """Return candidate id pairs ``a``, ``b``. A set probes only buckets where it could match a set at least as large."""
    size = F.size("items").alias("size")
    component = F.coalesce("component", "id").alias("component")
    entries = members.select(
        "bucket", F.struct(size, "id", "reach", component).alias("entry")
    )
    entry, a, b = map(F.col, ("entry", "a", "b"))
    pairs = unconnected_pairs(
        materialize(entries),
        thresholds.accepts(entry["reach"], entry["size"], entry["size"]),
    )
    candidates = pairs.filter(
        thresholds.accepts(F.least(a["reach"], b["reach"]), a["size"], b["size"])
    )
    return candidates.select(a["id"].alias("a"), b["id"].alias("b")).distinct()
