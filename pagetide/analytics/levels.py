"""Exponential smoothing and change point detection for article traffic levels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.sources.silver import load_active_days, title_series

LEVEL_WEIGHT = 0.5
TREND_WEIGHT = 0.25

MIN_SEGMENT_DAYS = 7
MIN_SPLIT_GAIN = 5.0

SEGMENT_SCHEMA = "page_title string, start_date date, end_date date, days_used int, typical_views double"


def apply_holt_smoothing(
    daily_df: DataFrame,
    level_weight: float = LEVEL_WEIGHT,
    trend_weight: float = TREND_WEIGHT,
) -> DataFrame:
    """Apply Holt's linear smoothing to each title's series and return the final level and one-step forecast."""

    def build_state(level: Column, trend: Column) -> Column:
        return F.struct(level.alias("level"), trend.alias("trend"))

    def update_state(state: Column, views: Column) -> Column:
        level = level_weight * views + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        return build_state(
            level,
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"],
        )

    views = F.col("series.daily_views")
    final_state = F.aggregate(
        F.slice(views, 2, F.size(views)),
        build_state(views[0].cast("double"), F.lit(0.0)),
        update_state,
    )
    return (
        title_series(daily_df)
        .withColumn("final", final_state)
        .select(
            "page_title",
            F.array_max("series.date").alias("last_date"),
            F.size("series").alias("days_used"),
            F.col("final.level").alias("smoothed_views"),
            (F.col("final.level") + F.col("final.trend")).alias("next_views"),
        )
    )


def _find_segment_starts(
    values: np.ndarray, lengths: np.ndarray, min_length: int, min_gain: float
) -> np.ndarray:
    """Run binary segmentation on concatenated series and return the start index of each final segment.

    Each iteration uses prefix sums to score all candidate splits of all splittable segments in one vectorized pass.
    """
    ends = lengths.cumsum()
    starts = ends - lengths
    # Mean-centring each series keeps the prefix sums small, which avoids precision loss in subsequent series.
    centred = values - np.repeat(np.add.reduceat(values, starts) / lengths, lengths)
    prefix_sums = np.concatenate([[0.0], centred.cumsum()])
    segment_starts = [starts]
    while (is_splittable := ends - starts >= 2 * min_length).any():
        starts = starts[is_splittable]
        ends = ends[is_splittable]
        candidate_counts = ends - starts - 2 * min_length + 1
        candidate_offsets = candidate_counts.cumsum() - candidate_counts
        start = np.repeat(starts, candidate_counts)
        end = np.repeat(ends, candidate_counts)
        split = (
            start
            + min_length
            + np.arange(candidate_counts.sum())
            - np.repeat(candidate_offsets, candidate_counts)
        )
        mean_diff = (prefix_sums[split] - prefix_sums[start]) / (split - start) - (
            prefix_sums[end] - prefix_sums[split]
        ) / (end - split)
        gain = np.round(
            mean_diff**2 * (split - start) * (end - split) / (end - start), 6
        )
        best = np.lexsort((split, -gain, start))[candidate_offsets]
        accepted = best[gain[best] > min_gain]
        segment_starts.append(split[accepted])
        starts = np.c_[start[accepted], split[accepted]].ravel()
        ends = np.c_[split[accepted], end[accepted]].ravel()
    return np.sort(np.concatenate(segment_starts))


def segment(
    daily_df: DataFrame,
    min_days: int = MIN_SEGMENT_DAYS,
    min_gain: float = MIN_SPLIT_GAIN,
) -> DataFrame:
    """Split each title's series wherever that reduces the squared error of ``ln(views)`` by more than ``min_gain``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["series"].flatten()
            lengths = batch["series"].value_lengths().to_numpy()
            log_views = np.log(rows.field("daily_views").to_numpy())
            starts = _find_segment_starts(log_views, lengths, min_days, min_gain)
            segment_lengths = np.diff(starts, append=len(log_views))
            yield pa.record_batch(
                {
                    "page_title": batch["page_title"].take(
                        np.searchsorted(lengths.cumsum(), starts, side="right")
                    ),
                    "start_date": rows.field("date").take(starts),
                    "end_date": rows.field("date").take(starts + segment_lengths - 1),
                    "days_used": segment_lengths.astype(np.int32),
                    "typical_views": np.exp(
                        np.add.reduceat(log_views, starts) / segment_lengths
                    ),
                }
            )

    return title_series(daily_df).mapInArrow(segment_batches, SEGMENT_SCHEMA)


def smoothed_level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's exponentially smoothed level, a less noisy trend signal than day-over-day change."""
    return apply_holt_smoothing(load_active_days(spark, data_dir))


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each article's traffic history at sustained level shifts."""
    return segment(load_active_days(spark, data_dir))
