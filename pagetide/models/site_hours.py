"""Forecast hourly traffic per site as a baseline for validating incoming dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import to_epoch_hour, from_epoch_hour
from pagetide.functions.numbers import or_zero
from pagetide.models.training import ModelResult, report_errors, views_from_log
from pagetide.sources.bronze import filter_valid_file_time, with_positive_views
from pagetide.sources.storage import materialize
from pagetide.sources.tables import read_table

HOURS_PER_WEEK = 168
TEST_HOURS = 48


def aggregate_site_hours(hourly_df: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum ``views`` per site in ``sites`` and epoch ``hour``. Pre-aggregating by file reduces path parsing."""
    per_file = (
        with_positive_views(hourly_df)
        .groupBy("domain_code", "file_path")
        .agg(F.sum("views").alias("views"))
    )
    valid_df = filter_valid_file_time(per_file.join(sites, "domain_code", "left_semi"))
    hour = to_epoch_hour(F.col("hour_start")).alias("hour")
    return valid_df.groupBy("domain_code", hour).agg(F.sum("views").alias("views"))


def forecast_hourly_views(
    hourly_df: DataFrame, sites: DataFrame, test_hours: int = TEST_HOURS
) -> ModelResult:
    """Forecast each site's last ``test_hours``, training on all of its earlier hours.

    Log views are modelled per site as an hour-of-day effect plus a weekday effect. Both are medians,
    which makes them robust to missing dumps and news spikes in the training data. A date with no rows
    for any site is treated as never loaded rather than as a day with zero traffic.
    """
    hour, day_start = F.col("hour"), F.col("day") * 24
    observed = materialize(aggregate_site_hours(hourly_df, sites))
    last_hour, loaded_days = observed.agg(
        or_zero(F.max(hour)), F.collect_set(F.floor(hour / 24))
    ).first()
    test_start = last_hour - test_hours + 1
    days = sorted({*loaded_days, *range(test_start // 24, last_hour // 24 + 1)})
    grid = (
        observed.groupBy("domain_code")
        .agg(F.min(hour).alias("first"))
        .filter(F.col("first") < test_start)
        .withColumn("day", F.explode(F.lit(days)))
        .withColumn("hour", F.explode(F.sequence(day_start, day_start + 23)))
        .filter(hour.between(F.col("first"), last_hour))
        .join(observed, ["domain_code", "hour"], "left")
        .withColumn("actual_views", or_zero(F.col("views")))
    )
    site_window = Window.partitionBy("domain_code")
    week_lag_window = site_window.orderBy(hour).rangeBetween(
        -HOURS_PER_WEEK, -HOURS_PER_WEEK
    )
    hour_window = Window.partitionBy("domain_code", F.pmod(hour, 24))
    weekday_window = Window.partitionBy(
        "domain_code", F.floor(F.pmod(hour, HOURS_PER_WEEK) / 24)
    )
    target = F.when(hour < test_start, F.log1p("actual_views"))
    test_df = materialize(
        grid.repartition("domain_code")
        .withColumn(
            "week_earlier", or_zero(F.max("actual_views").over(week_lag_window))
        )
        .withColumn(
            "hour_effect",
            F.coalesce(
                F.median(target).over(hour_window), F.median(target).over(site_window)
            ),
        )
        .withColumn(
            "weekday_effect",
            or_zero(F.median(target - F.col("hour_effect")).over(weekday_window)),
        )
        .filter(hour >= test_start)
        .withColumn(
            "predicted_views",
            views_from_log(F.col("hour_effect") + F.col("weekday_effect")),
        )
        .withColumn("hour_start", from_epoch_hour(hour))
        .select(
            "hour_start",
            "domain_code",
            "actual_views",
            "predicted_views",
            "week_earlier",
        )
    )
    metrics = report_errors(
        "Hourly site forecast", test_df, "predicted_views", "week_earlier"
    )
    return ModelResult(test_df.drop("week_earlier"), metrics)


def forecast_site_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly views for each site over the last two days."""
    hourly_df = read_table(spark, data_dir, "hourly_views")
    sites = read_table(spark, data_dir, "site_codes")
    return forecast_hourly_views(hourly_df, sites).predictions
