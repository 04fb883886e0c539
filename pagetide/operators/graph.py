"""Graph algorithms that converge in a number of iterations logarithmic in the graph size.

Each iteration is materialized to shared scratch storage. This truncates the lineage and makes both sides
of each join plain scans, the plan shape Spark needs to split partitions skewed by high-degree nodes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.sources.storage import materialize, materialize_with_metric

# Number of edges a task holds in memory for local star contraction.
EDGES_PER_TASK = 500_000


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve ``node`` to ``target`` pointers, at most one per node, to the end of each chain.

    Returns ``node``, the ``end`` of its chain and the ``hops`` to it; both are null if the chain enters a cycle.
    Uses pointer jumping: each iteration doubles the distance covered and writes only the chains that were still
    unresolved. It is safe to stop once an iteration resolves nothing, because any remaining acyclic chain would
    have had a suffix short enough to resolve.
    """
    ended = F.col("ended")
    chains = latest = materialize(
        pointers.select(
            "node",
            "target",
            F.lit(1).cast("long").alias("hops"),
            F.lit(False).alias("ended"),
        )
    )
    resolved: list[DataFrame] = []
    while True:
        next_hops = chains.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "ended").alias("onward"),
        )
        advanced = (
            latest.filter(~ended)
            .join(next_hops, "target", "left")
            .select(
                "node",
                F.coalesce("onward.target", "target").alias("target"),
                (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
                F.coalesce("onward.ended", F.lit(True)).alias("ended"),
            )
        )
        latest, should_continue = materialize_with_metric(
            advanced, F.max(ended) & ~F.min(ended)
        )
        chains = reduce(DataFrame.union, resolved, latest)
        resolved.append(latest.filter(ended))
        if not should_continue:
            break
    end, hops = (F.when(ended, F.col(name)) for name in ("target", "hops"))
    return chains.select("node", end.alias("end"), hops.alias("hops"))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with the minimum node of its ``component``.

    The minimum node itself is omitted. Implements the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Before each iteration, every task
    contracts its own bounded partition of the edges into stars, which is enough to solve a small graph.
    """
    links = edges.select(F.col("a").alias("node"), F.col("b").alias("neighbour"))
    while True:
        links, edge_count = materialize_with_metric(links, F.count("*"))
        num_tasks = max(1, math.ceil(edge_count / edges_per_task))
        contracted = links.repartition(num_tasks).mapInArrow(
            lambda batches: map(
                _contract_to_stars, _coalesce_batches(batches, edges_per_task)
            ),
            links.schema,
        )
        links = materialize(contracted.distinct() if num_tasks > 1 else contracted)
        if num_tasks == 1 or _is_star_forest(links):
            return links.withColumnRenamed("neighbour", "component")
        links = _small_star(materialize(_large_star(links)))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield a table whenever they reach ``min_rows`` rows. The last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_to_stars(links: pa.Table) -> pa.RecordBatch:
    """Contract each component into a star around its minimum node. This is the algorithm's map-side combine.

    Nodes are indexed in sorted order. Each step hooks every tree to its minimum neighbouring root and compresses paths.
    """
    nodes = pc.unique(
        pa.chunked_array(links["node"].chunks + links["neighbour"].chunks)
    ).sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in links.columns]
    )
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(roots[leaves])], schema=links.schema
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("neighbour", "node"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return materialize(
        links.groupBy("node").agg(
            F.least(F.min("neighbour"), F.col("node")).alias("least")
        )
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(_symmetrize_edges(links)).withColumnRenamed(
        "node", "neighbour"
    )
    return (
        links.join(min_neighbours, "neighbour")
        .select("node", F.col("least").alias("neighbour"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    min_neighbours = _min_neighbours(links)
    return min_neighbours.union(
        links.join(min_neighbours, "node").select("neighbour", "least")
    ).toDF("node", "neighbour")
