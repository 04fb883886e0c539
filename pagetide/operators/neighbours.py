"""Approximate nearest neighbours by Pearson correlation, using an inverted file (IVF) index.

Rows are clustered into regions around centroids fitted on a sample, and each row probes only its nearest
regions. The number of probes needed depends on the data, so it is calibrated: an exact search over a few
hundred sampled rows finds the smallest probe count that reaches the target recall.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.matrix import standardize_rows, to_dense
from pagetide.operators.ordering import Desc, top_n_per_group
from pagetide.sources.storage import materialize, empty_dataframe

log = logging.getLogger(__name__)

SAMPLE_ROWS_PER_REGION = 24
CENTRE_STEPS = 8
CALIBRATION_ROWS = 300
CALIBRATION_MATCHES_PER_NEIGHBOUR = 8

# A task multiplies about TILE_ROWS query rows by TILE_ROWS indexed rows. It processes at most BLOCK_ROWS at a time,
# or fewer if the product would exceed BLOCK_CELLS elements.
TILE_ROWS = 20_000
BLOCK_ROWS = 512
BLOCK_CELLS = 2**18

PAIR_SCHEMA = "key string, neighbour string, correlation double"


@dataclass(frozen=True)
class SearchConfig:
    """Search targets: ``count`` neighbours, a ``recall`` fraction of them at most ``slack`` below the last exact one."""

    count: int = 5
    recall: float = 0.93
    slack: float = 0.02


def nearest_neighbours(
    rows: DataFrame, width: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``key``, ``place``, ``neighbour`` and exact ``correlation`` for non-constant sparse rows (``key``, ``cells``)."""
    spark = rows.sparkSession
    queries = materialize(rows.select("key", F.sort_array("cells").alias("cells")))
    row_count = queries.count()
    if row_count < 2:
        return empty_dataframe(spark, f"{PAIR_SCHEMA}, place int")

    centres = _fit_centres(queries, row_count, width)
    # Index at most count + 1 duplicates of a row. No query can use more, so the rest would only add work.
    indexed = materialize(
        _assign_regions(
            top_n_per_group(queries, ["cells"], ["key"], config.count + 1).drop(
                "place"
            ),
            centres,
        )
    )
    num_probes = _estimate_probe_count(
        indexed, _sample_calibration_rows(queries, row_count), centres, config
    )
    log.info(
        "Searching %d of %d regions for each of %d rows",
        num_probes,
        len(centres),
        row_count,
    )
    index = _RegionIndex(
        centres, _region_sizes(indexed, len(centres)), num_probes, config.count + 1
    )
    candidates = _search_tiles(
        _explode_probe_regions(queries, index), indexed, index, config.count
    )
    return top_n_per_group(
        candidates, ["key"], [Desc("correlation"), "neighbour"], config.count
    )


@dataclass(frozen=True)
class _RegionIndex:
    """IVF index metadata: region centroids, region sizes and probe settings."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: int
    min_rows: int

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and region indices to probe: the nearest regions, extended until they cover ``min_rows``."""
        order = np.argsort(-vectors @ self.centres.T, axis=1, kind="stable")
        sizes = self.sizes[order]
        probe_mask = (np.arange(len(self.centres)) < self.probes) | (
            sizes.cumsum(axis=1) - sizes < self.min_rows
        )
        row, rank = np.nonzero(probe_mask & (sizes > 0))
        return row, order[row, rank]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks small enough to compute ``cells_per_row`` values for each row."""
    block_size = max(1, min(BLOCK_ROWS, BLOCK_CELLS // cells_per_row))
    return (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, len(batch), block_size)
    )


def _to_standardized_vectors(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return standardize_rows(to_dense(rows["cells"], width))


def _sample(rows: DataFrame, row_count: int, size: int) -> DataFrame:
    """Sample about ``size`` rows by key hash, so the result is independent of partitioning."""
    return rows.where(F.pmod(F.xxhash64("key"), F.lit(row_count)) < size)


def _sample_calibration_rows(rows: DataFrame, row_count: int) -> pa.Table:
    return (
        _sample(rows, row_count, 2 * CALIBRATION_ROWS)
        .orderBy(F.hash("key"), "key")
        .limit(CALIBRATION_ROWS)
        .toArrow()
    )


def _region_sizes(rows: DataFrame, num_regions: int) -> np.ndarray:
    counts = dict(rows.groupBy("region").count().collect())
    return np.array([counts.get(region, 0) for region in range(num_regions)])


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T).argmax(axis=1)


def _fit_centres(rows: DataFrame, row_count: int, width: int) -> np.ndarray:
    """Fit unit-length k-means centroids. Random initialization places more of them where the data is dense."""

    def to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_blocks(batches, width):
            yield pa.record_batch(
                {"vector": list(_to_standardized_vectors(batch, width))}
            )

    num_regions = math.isqrt(row_count) + 1
    sample = _sample(rows, row_count, num_regions * SAMPLE_ROWS_PER_REGION).mapInArrow(
        to_vectors, "vector array<double>"
    )
    kmeans = KMeans(k=num_regions, initMode="random", maxIter=CENTRE_STEPS, seed=1)
    model = kmeans.fit(
        materialize(sample).select(array_to_vector("vector").alias("features"))
    )
    centres = np.array(model.clusterCenters())
    norms = np.linalg.norm(centres, axis=1, keepdims=True)
    return centres / np.where(norms > 0, norms, 1)


def _assign_regions(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add a ``region`` column with the index of each row's nearest centroid."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_blocks(batches, max(centres.shape)):
            yield batch.append_column(
                "region",
                pa.array(
                    _nearest_centre(
                        _to_standardized_vectors(batch, centres.shape[1]), centres
                    )
                ),
            )

    return rows.mapInArrow(
        assign, rows.withColumn("region", F.lit(0).cast("long")).schema
    )


def _explode_probe_regions(rows: DataFrame, index: _RegionIndex) -> DataFrame:
    """Explode each query into one row per ``region`` that it probes."""

    def add_probe_regions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _iter_blocks(batches, max(index.centres.shape)):
            row, region = index.visits(
                _to_standardized_vectors(batch, index.centres.shape[1])
            )
            offsets = np.searchsorted(row, np.arange(len(batch) + 1))
            yield batch.append_column(
                "regions", pa.ListArray.from_arrays(offsets, region)
            )

    with_regions = rows.mapInArrow(
        add_probe_regions,
        rows.withColumn("regions", F.lit(None).cast("array<bigint>")).schema,
    )
    return materialize(with_regions).select(
        "key", "cells", F.explode("regions").alias("region")
    )


def _top_k_matches(
    queries: Iterable[pa.RecordBatch], indexed: pa.Table, width: int, count: int
) -> pa.Table:
    """Return each query's top matches, excluding itself, as ``key``, ``neighbour``, ``correlation`` and ``region``."""
    indexed_vectors = np.vstack(
        [
            _to_standardized_vectors(block, width)
            for block in _iter_blocks(indexed.to_batches(), width)
        ]
    ).T
    indexed = indexed.select(["key", "region"]).combine_chunks()
    k = min(count + 1, len(indexed))
    blocks = []
    for block in _iter_blocks(queries, max(indexed_vectors.shape)):
        correlations = _to_standardized_vectors(block, width) @ indexed_vectors
        top_indices = np.argpartition(-correlations, k - 1, axis=1)[:, :k]
        columns = {
            "key": block["key"].take(np.repeat(np.arange(len(block)), k)),
            "neighbour": indexed["key"].take(top_indices.ravel()),
            "correlation": np.take_along_axis(correlations, top_indices, axis=1)
            .clip(-1, 1)
            .ravel(),
            "region": indexed["region"].take(top_indices.ravel()),
        }
        blocks.append(pa.table(columns))
    matches = pa.concat_tables(blocks)
    return matches.filter(pc.not_equal(matches["key"], matches["neighbour"]))


def _estimate_probe_count(
    indexed: DataFrame, queries: pa.Table, centres: np.ndarray, config: SearchConfig
) -> int:
    """Estimate the probe count needed for the target recall from an exact search of the calibration queries."""
    width = centres.shape[1]
    max_matches = config.count * CALIBRATION_MATCHES_PER_NEIGHBOUR
    queries = queries.take(np.arange(len(queries)))

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_matches(
                queries.to_batches(), pa.table(batch), width, max_matches
            ).to_batches()

    candidates = indexed.mapInArrow(exact_search, f"{PAIR_SCHEMA}, region bigint")
    matches = (
        top_n_per_group(
            candidates, ["key"], [Desc("correlation"), "neighbour"], max_matches
        )
        .toArrow()
        .to_pandas()
    )
    region_ranks = np.argsort(
        -_to_standardized_vectors(queries, width) @ centres.T, axis=1, kind="stable"
    ).argsort(axis=1)
    ranks_by_key = dict(zip(queries["key"].to_pylist(), region_ranks))
    probe_depths = []
    for key, neighbours in matches.groupby("key"):
        threshold = (
            neighbours["correlation"].nlargest(config.count).min() - config.slack
        )
        probe_depths.extend(
            np.sort(
                ranks_by_key[key][
                    neighbours.loc[neighbours["correlation"] >= threshold, "region"]
                ]
            )[: config.count]
        )
    return int(np.quantile(probe_depths, config.recall, method="higher")) + 1


def _search_tiles(
    queries: DataFrame, indexed: DataFrame, index: _RegionIndex, count: int
) -> DataFrame:
    """Compare each region's queries with all its indexed rows, splitting skewed regions into tiles of bounded size."""
    width = index.centres.shape[1]
    shards = pa.table(
        {
            "region": np.arange(len(index.centres)),
            "visitor_shards": _region_sizes(queries, len(index.centres)) // TILE_ROWS
            + 1,
            "indexed_shards": index.sizes // TILE_ROWS + 1,
        }
    )
    # One row per region, so this is small enough to broadcast.
    shard_counts = F.broadcast(indexed.sparkSession.createDataFrame(shards))

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.join(shard_counts, "region").select(
            "key",
            "cells",
            "region",
            F.lit(side == "visitor").alias("is_visitor"),
            F.pmod(F.xxhash64("key"), F.col(f"{side}_shards")).alias(f"{side}_shard"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_shards") - 1)).alias(
                f"{other_side}_shard"
            ),
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        query_batches = (
            batch.filter(batch["is_visitor"])
            for batch in _iter_blocks(tile.to_batches(), width)
        )
        indexed_rows = tile.filter(pc.invert(tile["is_visitor"]))
        if len(indexed_rows) in (0, len(tile)):
            return pa.schema(
                {
                    "key": pa.string(),
                    "neighbour": pa.string(),
                    "correlation": pa.float64(),
                }
            ).empty_table()
        return _top_k_matches(query_batches, indexed_rows, width, count).drop_columns(
            "region"
        )

    tiles = assign_tiles(queries, "visitor", "indexed").unionByName(
        assign_tiles(indexed, "indexed", "visitor")
    )
    return tiles.groupBy("region", "visitor_shard", "indexed_shard").applyInArrow(
        search_tile, PAIR_SCHEMA
    )
