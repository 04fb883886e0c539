"""Impute daily totals that are missing because their counts could not be parsed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pagetide.functions.numbers import or_zero
from pagetide.models.training import (
    ModelResult,
    fit_regression,
    prediction,
    report_errors,
    views_from_log,
)
from pagetide.sources.silver import filter_valid_dates, title_history_window
from pagetide.sources.storage import materialize
from pagetide.sources.tables import read_table

# Hold out roughly one in this many observed values for evaluation.
HOLDOUT_INTERVAL = 20


def _leave_one_out_mean(value: Column, window: WindowSpec) -> Column:
    """Return the window mean excluding the current row, so observed and missing rows get comparable features."""
    other_count = F.count(value).over(window) - value.isNotNull().cast("int")
    return F.try_divide(F.sum(value).over(window) - or_zero(value), other_count)


def impute_views(
    daily_df: DataFrame, holdout_interval: int = HOLDOUT_INTERVAL
) -> ModelResult:
    """Impute null view counts, along with a holdout set of observed counts for evaluation.

    A regression adjusts the title's mean log views using neighbouring days and its weekday effect.
    """
    views = F.col("daily_views")
    observed = F.col("known")
    title_mean = F.col("title_mean")
    is_holdout = (views > 0) & (
        (F.dayofmonth("date") + F.length("page_title")) % holdout_interval == 0
    )
    masked_df = daily_df.filter(views.isNull() | (views > 0)).withColumn(
        "known", F.when(~is_holdout, F.log1p(views))
    )
    global_mean = masked_df.agg(or_zero(F.avg(observed))).first()[0]

    history_window = title_history_window()
    title_window = Window.partitionBy("page_title")
    weekday_window = Window.partitionBy("page_title", F.weekday("date"))
    residual = observed - title_mean - F.col("weekday_offset")
    weekday_count = F.count(observed).over(weekday_window) - observed.isNotNull().cast(
        "int"
    )
    weekday_offset = (
        (_leave_one_out_mean(observed, weekday_window) - title_mean)
        * weekday_count
        / (weekday_count + 1)
    )
    features = {
        f"unusual_within_{radius}": or_zero(
            _leave_one_out_mean(residual, history_window.rangeBetween(-radius, radius))
        )
        for radius in (1, 3, 10)
    }
    examples = materialize(
        masked_df.repartition("page_title")
        .withColumn(
            "title_mean",
            F.coalesce(_leave_one_out_mean(observed, title_window), F.lit(global_mean)),
        )
        .withColumn("weekday_offset", or_zero(weekday_offset))
        .withColumns({**features, "offset": observed - title_mean})
        .select(
            "date",
            "page_title",
            views.alias("actual_views"),
            title_mean,
            "offset",
            "weekday_offset",
            *features,
        )
    )
    is_train = F.col("offset").isNotNull()
    model = fit_regression(
        examples.filter(is_train), ["weekday_offset", *features], "offset"
    )
    imputed_df = examples.filter(~is_train).withColumns(
        {
            "estimated_views": views_from_log(title_mean + prediction(model)),
            "mean_views": views_from_log(title_mean),
        }
    )
    metrics = report_errors(
        "Filled-in views", imputed_df, "estimated_views", "mean_views"
    )
    return ModelResult(
        imputed_df.select("date", "page_title", "actual_views", "estimated_views"),
        metrics,
    )


def impute_missing_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed views for the null totals in ``daily_totals`` and for a holdout set of observed totals."""
    return impute_views(
        filter_valid_dates(read_table(spark, data_dir, "daily_totals"))
    ).predictions
