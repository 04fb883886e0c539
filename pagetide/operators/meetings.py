"""Candidate pair generation within buckets, for similarity joins that feed connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.sources.storage import materialize

# Target number of bucket members per tile, which one task pairs with each probe entry.
TILE_MEMBERS = 512


def unconnected_pairs(members: DataFrame, is_seeker: Column) -> DataFrame:
    """Return entry pairs ``a`` < ``b`` in the same ``bucket`` but different components, where ``a`` satisfies ``is_seeker``.

    Each ``entry`` is a struct with a ``component`` field. A bucket's largest component is never paired with itself,
    even inside the join: its members probe a second list containing only the other components' entries, so a large,
    already connected group costs linear time. Long lists are salted into tiles to spread them across tasks.
    """
    entry = F.col("entry")
    bucket_size = F.col("members")
    largest_size = F.col("largest.count")
    mixed_buckets = materialize(
        members.groupBy("bucket", entry["component"].alias("component"))
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("members"),
        )
        .filter(bucket_size > largest_size)
    )
    # Tile ids count up from 0 for the full list, and down from -1 for the list that excludes the largest component.
    num_tiles = F.ceil(bucket_size / TILE_MEMBERS)
    num_other_tiles = F.ceil((bucket_size - largest_size) / TILE_MEMBERS)
    in_largest = entry["component"] == F.col("largest.component")
    entry_hash = F.xxhash64(entry)
    probe_tiles = F.when(in_largest, F.sequence(-num_other_tiles, F.lit(-1))).otherwise(
        F.sequence(F.lit(0), num_tiles - 1)
    )
    main_tile = F.pmod(entry_hash, num_tiles)
    other_tile = -1 - F.pmod(entry_hash, num_other_tiles)
    index_tiles = F.when(in_largest, F.array(main_tile)).otherwise(
        F.array(main_tile, other_tile)
    )

    mixed_members = members.join(mixed_buckets, "bucket")
    probes = mixed_members.filter(is_seeker).select(
        "bucket", entry.alias("a"), F.explode(probe_tiles).alias("tile")
    )
    candidates = mixed_members.select(
        "bucket", entry.alias("b"), F.explode(index_tiles).alias("tile")
    )
    pairs = probes.join(candidates, ["bucket", "tile"]).select("a", "b")
    return pairs.filter(
        (F.col("a") < F.col("b")) & (F.col("a.component") != F.col("b.component"))
    )
