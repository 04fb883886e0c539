"""News spike analytics: detection, decay times, baseline estimation and clustering."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.numbers import sorted_median
from pagetide.operators.calendar import Calendar
from pagetide.operators.evaluation import computed_once
from pagetide.operators.graph import connected_components
from pagetide.operators.overlap import OverlapThresholds, link_similar_sets
from pagetide.sources.silver import (
    load_active_days,
    title_history_window,
    title_series,
    with_previous_views,
)
from pagetide.sources.storage import materialize

# Minimum daily views for a spike, regardless of how low the article's baseline is.
MIN_SPIKE_VIEWS = 500

CLIP_DEVIATIONS = 3
JUMP_FACTOR = 5
STORY_OVERLAP_THRESHOLDS = OverlapThresholds(min_shared=3, min_jaccard=Fraction(3, 5))

EXACT_DECIMAL_TYPE = "decimal(38,0)"


@dataclass(frozen=True)
class SpikeRules:
    """Spike detection thresholds.

    A spike is at least ``factor`` times the rolling median and exceeds it by more than ``deviations``
    median absolute deviations (MAD).
    """

    lookback_days: int = 14
    min_history_days: int = 7
    min_views: int = MIN_SPIKE_VIEWS
    factor: float = 3
    deviations: float = 6


def find_spikes(daily_df: DataFrame, rules: SpikeRules = SpikeRules()) -> DataFrame:
    """Return the days on which a title's views spike above its rolling median.

    The median keeps earlier spikes from inflating the baseline. It is expensive to compute, so rows are
    first filtered against the minimum of the lookback window.
    """
    views = F.col("daily_views")
    baseline = F.col("baseline")
    recent_views = F.collect_list(views).over(
        title_history_window().rangeBetween(-rules.lookback_days, -1)
    )
    return (
        daily_df.withColumn("recent", recent_views)
        .withColumn("history_days", F.size("recent"))
        .filter(
            (views >= rules.min_views)
            & (F.col("history_days") >= rules.min_history_days)
        )
        .filter(views >= rules.factor * F.array_min("recent").cast("double"))
        .transform(computed_once, history=F.sort_array("recent"))
        .withColumn("baseline", sorted_median(F.col("history")))
        .filter(views >= rules.factor * baseline)
        .transform(
            computed_once,
            distances=F.sort_array(
                F.transform("history", lambda x: F.abs(x - baseline))
            ),
        )
        .withColumn("deviation", sorted_median(F.col("distances")))
        .filter(views > baseline + rules.deviations * F.col("deviation"))
        .drop("recent", "history", "distances")
    )


def compute_decay_times(
    daily_df: DataFrame, min_peak_views: int = MIN_SPIKE_VIEWS
) -> DataFrame:
    """Compute the days from each title's peak to the first loaded dates at or below 50% and 10% of peak views."""
    calendar = Calendar.of(daily_df)
    views = F.col("series.daily_views")

    def days_to_decay(divisor: int) -> Column:
        peak_position = calendar.position(F.col("peak_date"))
        threshold = F.expr(f"peak_views div {divisor}")
        days_above = F.filter(
            "series",
            lambda day: (day["date"] > F.col("peak_date"))
            & (day["daily_views"] > threshold),
        )
        consecutive_days = F.filter(
            days_above,
            lambda day, i: calendar.position(day["date"]) == peak_position + i + 1,
        )
        return F.datediff(
            calendar.date_at(peak_position + F.size(consecutive_days) + 1), "peak_date"
        )

    return (
        title_series(daily_df)
        .withColumn("peak_views", F.array_max(views))
        .filter(F.col("peak_views") >= min_peak_views)
        .withColumn(
            "peak_date",
            F.get(
                "series.date",
                F.array_position(views, F.col("peak_views")).cast("int") - 1,
            ),
        )
        .select(
            "page_title",
            "peak_date",
            "peak_views",
            days_to_decay(2).alias("half_life_days"),
            days_to_decay(10).alias("tenth_life_days"),
            (
                F.col("peak_views")
                / F.aggregate(views, F.lit(0.0), lambda acc, x: acc + x)
            ).alias("peak_share"),
        )
    )


def clip_outliers(daily_df: DataFrame, deviations: int = CLIP_DEVIATIONS) -> DataFrame:
    """Estimate each title's baseline views by iterative sigma clipping of high outliers.

    Outliers are always the largest remaining values, so one pass over the views in descending order covers
    every round. A value is clipped in the current round if it was an outlier when that round began;
    otherwise it starts a new round if it is an outlier now. The comparison is squared and uses integer
    arithmetic, so borderline cases are exact.
    """

    def build_moments(count: Column, total: Column, sum_squares: Column) -> Column:
        return F.struct(
            count.alias("days"),
            total.cast(EXACT_DECIMAL_TYPE).alias("total"),
            sum_squares.cast(EXACT_DECIMAL_TYPE).alias("squares"),
        )

    def is_outlier(views: Column, moments: Column) -> Column:
        scaled_excess = moments["days"] * views - moments["total"]
        scaled_variance = (
            moments["days"] * moments["squares"] - moments["total"] * moments["total"]
        )
        return (scaled_excess > 0) & (
            scaled_excess * scaled_excess > deviations**2 * scaled_variance
        )

    def build_state(
        round_start: Column, remaining: Column, rounds: Column, converged: bool = False
    ) -> Column:
        fields = {
            "at_sweep_start": round_start,
            "left": remaining,
            "sweeps": rounds,
            "settled": F.lit(converged),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def update_state(acc: Column, x: Column) -> Column:
        views = x.cast(EXACT_DECIMAL_TYPE)
        round_start = acc["at_sweep_start"]
        remaining = acc["left"]
        after_clip = build_moments(
            remaining["days"] - 1,
            remaining["total"] - views,
            remaining["squares"] - views * views,
        )
        return (
            F.when(acc["settled"], acc)
            .when(
                (acc["sweeps"] > 0) & is_outlier(views, round_start),
                build_state(round_start, after_clip, acc["sweeps"]),
            )
            .when(
                is_outlier(views, remaining),
                build_state(remaining, after_clip, acc["sweeps"] + 1),
            )
            .otherwise(
                build_state(round_start, remaining, acc["sweeps"], converged=True)
            )
        )

    exact_views = F.col("daily_views").cast(EXACT_DECIMAL_TYPE)
    overall = F.col("whole")
    remaining = F.col("walk.left")
    title_stats_df = (
        daily_df.repartition("page_title")
        .groupBy("page_title")
        .agg(
            F.sort_array(F.collect_list("daily_views"), asc=False).alias(
                "largest_first"
            ),
            build_moments(
                F.count("*"), F.sum(exact_views), F.sum(exact_views * exact_views)
            ).alias("whole"),
        )
    )
    baseline = remaining["total"].cast("double") / remaining["days"]
    spike_days = overall["days"] - remaining["days"]
    return title_stats_df.withColumn(
        "walk",
        F.aggregate(
            "largest_first", build_state(overall, overall, F.lit(0)), update_state
        ),
    ).select(
        "page_title",
        baseline.alias("baseline_views"),
        remaining["days"].cast("int").alias("normal_days"),
        spike_days.cast("int").alias("spike_days"),
        (
            (overall["total"] - remaining["total"]).cast("double")
            - spike_days * baseline
        ).alias("excess_views"),
        F.col("walk.sweeps").alias("rounds"),
    )


def cluster_by_spike_dates(
    daily_df: DataFrame,
    thresholds: OverlapThresholds = STORY_OVERLAP_THRESHOLDS,
    jump_factor: int = JUMP_FACTOR,
) -> DataFrame:
    """Cluster titles into connected components by spike date similarity.

    Each cluster is labelled with its lexicographically smallest title. Identical date sets are deduplicated
    first, so titles that share one add no pairwise comparisons.
    """
    views = F.col("daily_views")
    spike_dates_df = materialize(
        with_previous_views(daily_df)
        .filter(
            (views >= MIN_SPIKE_VIEWS)
            & (views >= jump_factor * F.col("prev_day_views"))
        )
        .groupBy("page_title")
        .agg(F.sort_array(F.collect_list(F.unix_date("date"))).alias("items"))
        .filter(F.size("items") >= thresholds.min_shared)
    )
    date_sets_df = materialize(
        spike_dates_df.groupBy("items").agg(
            F.min("page_title").alias("id"), F.count("*").alias("titles")
        )
    )
    components_df = connected_components(
        link_similar_sets(date_sets_df, thresholds)
    ).withColumnRenamed("node", "id")
    cluster_title = F.coalesce("component", "id")
    labelled_df = materialize(
        date_sets_df.join(components_df, "id", "left").withColumn(
            "cluster_title", cluster_title
        )
    )
    sizes_df = materialize(
        labelled_df.groupBy("cluster_title").agg(F.sum("titles").alias("cluster_size"))
    )
    clustered_df = spike_dates_df.join(labelled_df, "items").join(
        sizes_df, "cluster_title"
    )
    return clustered_df.select(
        "page_title",
        F.size("items").alias("spike_days"),
        "cluster_title",
        "cluster_size",
    )


def article_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an article's views spiked above its recent baseline."""
    return find_spikes(load_active_days(spark, data_dir))


def spike_half_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each article's views decay after their peak."""
    return compute_decay_times(load_active_days(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article's traffic into a baseline and excess views from spikes."""
    return clip_outliers(load_active_days(spark, data_dir))


def co_spiking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles into news stories by their shared spike dates."""
    return cluster_by_spike_dates(load_active_days(spark, data_dir))
