"""Allocate exact block quotas to shards as a full shuffle would, without reading any blocks.

The root of a binary tree holds every source's quota. Each node splits its blocks evenly between its children, with
the left child's per-source counts sampled from a multivariate hypergeometric distribution. The leaves are the
shards. Their sizes differ by at most one block, their quotas add up exactly, and their source mix varies as it
would in a global shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.expressions import let, integer_divide, record, total, uniform

# Each node is one row with an entry per source. Above this limit, sources are partitioned across multiple trees.
SOURCES_PER_TREE = 1024

# Number of tree levels expanded within a task before the nodes are repartitioned.
LEVELS_PER_STAGE = 7


def sample_hypergeometric(
    population: Column, successes: Column, drawn: Column, key: Column
) -> Column:
    """Sample the number of ``successes`` among ``drawn`` items taken without replacement, seeded by ``key``.

    Uses the Gumbel-max trick: add Gumbel noise to each possible count's log probability and take the argmax.
    By Hoeffding's bound, counts more than ``radius`` from the mean have a total probability below 1e-21.
    """
    max_count = F.least(successes, drawn)
    mean = successes / population * drawn
    radius = 5 * F.sqrt(max_count)
    min_count = F.greatest(
        F.floor(mean - radius), successes + drawn - population, F.lit(0)
    )

    def update_argmax(acc: Column, count: Column) -> Column:
        candidate = record(
            height=acc["log_mass"] - F.log(-F.log(uniform(key, count))), count=count
        )
        pmf_ratio = (
            (successes - count)
            / (count + 1)
            * (drawn - count)
            / (population - successes - drawn + count + 1)
        )
        return record(
            log_mass=acc["log_mass"] + F.log(pmf_ratio),
            best=F.greatest(acc["best"], candidate),
        )

    initial = record(
        log_mass=F.lit(0.0), best=record(height=F.lit(-math.inf), count=min_count)
    )
    return F.aggregate(
        F.sequence(min_count, F.least(F.ceil(mean + radius), max_count)),
        initial,
        update_argmax,
    )["best"]["count"]


def _sample_left_counts(quotas: Column, key: Column) -> Column:
    """Sample per-source counts for a random half of the blocks, one source at a time from the remaining blocks."""

    def sample_source_count(acc: Column, quota: Column) -> Column:
        source_blocks = quota["blocks"]
        return let(
            sample_hypergeometric(
                acc["remaining"],
                source_blocks,
                acc["wanted"],
                F.xxhash64(key, F.size(acc["counts"])),
            ),
            lambda count: record(
                remaining=acc["remaining"] - source_blocks,
                wanted=acc["wanted"] - count,
                counts=F.concat(acc["counts"], F.array(count)),
            ),
        )

    total_blocks = total(quotas["blocks"])
    left_blocks = integer_divide(total_blocks + key.bitwiseAND(1), 2)
    initial = record(
        remaining=total_blocks,
        wanted=left_blocks,
        counts=F.array().cast("array<bigint>"),
    )
    return F.aggregate(quotas, initial, sample_source_count)["counts"]


def _split_node(seed: int) -> Column:
    node, quotas = F.col("node"), F.col("quotas")

    def build_left_quota(quota: Column, count: Column) -> Column:
        return record(source=quota["source"], first=quota["first"], blocks=count)

    def build_right_quota(quota: Column, count: Column) -> Column:
        return record(
            source=quota["source"],
            first=quota["first"] + count,
            blocks=quota["blocks"] - count,
        )

    def build_child(node_id: Column, child_quotas: Column) -> Column:
        return record(
            node=node_id,
            quotas=F.filter(child_quotas, lambda quota: quota["blocks"] > 0),
        )

    return let(
        _sample_left_counts(quotas, F.xxhash64(F.lit(seed), "tree", node)),
        lambda counts: F.array(
            build_child(2 * node, F.zip_with(quotas, counts, build_left_quota)),
            build_child(2 * node + 1, F.zip_with(quotas, counts, build_right_quota)),
        ),
    )


def split_quotas(
    sources: DataFrame, source_count: int, levels: int, seed: int = 0
) -> DataFrame:
    """Split each ``source``'s ``blocks`` across ``2 ** levels`` shards.

    Each output row assigns a ``shard`` a contiguous range of ``blocks`` draws from a ``source``, starting at index
    ``first``. A source's ranges are disjoint and together cover ``[0, quota)``.
    """
    tree_id = F.pmod(F.xxhash64("source"), F.lit(source_count // SOURCES_PER_TREE + 1))
    quota = record(
        source=F.col("source"), first=F.lit(0).cast("long"), blocks=F.col("blocks")
    )
    nodes = (
        sources.filter(F.col("blocks") > 0)
        .groupBy(tree_id.alias("tree"))
        .agg(
            F.lit(1).alias("node"), F.sort_array(F.collect_list(quota)).alias("quotas")
        )
    )
    children = _split_node(seed)
    for level in range(1, levels + 1):
        nodes = nodes.select("tree", F.inline(children))
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                "tree",
                "node",
            )
    return nodes.select(
        (F.col("node") - 2**levels).alias("shard"), F.inline_outer("quotas")
    ).filter("blocks > 0")
