"""Predict an article's next-day views and whether a jump in its traffic will persist.

Both models use ``ln(1 + views)`` relative to the title's recent level, so one set of coefficients
works for both low- and high-traffic articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pagetide.functions.numbers import or_zero, sorted_median
from pagetide.models.training import (
    ModelResult,
    fit_classifier,
    fit_regression,
    prediction,
    probability,
    report_auc,
    report_errors,
    views_from_log,
)
from pagetide.operators.calendar import Calendar
from pagetide.sources.silver import (
    load_active_days,
    title_history_window,
    with_previous_views,
)
from pagetide.sources.storage import (
    materialize,
    materialize_with_metric,
    create_scratch_folder,
)

FORECAST_TEST_DAYS = 7
JUMP_TEST_DAYS = 14
MIN_JUMP_VIEWS = 500

# Clip residuals to this magnitude to limit the effect of news spikes on the weekday offset.
MAX_WEEKDAY_RESIDUAL = 1.2


def _with_level(daily_df: DataFrame, trailing_window: WindowSpec) -> DataFrame:
    """Add ``log_views`` and ``level``, the rolling median of log views over the trailing window."""
    return (
        daily_df.withColumn("log_views", F.log1p("daily_views"))
        .withColumn(
            "level", F.sort_array(F.collect_list("log_views").over(trailing_window))
        )
        .withColumn("level", sorted_median(F.col("level")))
    )


def _is_test_day(last_date: Column, test_days: int) -> Column:
    return F.datediff(last_date, "date") < test_days


def build_forecast_examples(daily_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return forecast examples with the target ``surprise`` (log views minus level), and the feature names.

    Features use only preceding rows, so the level is null for a title's first row.
    """
    history_window = title_history_window()
    weekday_window = (
        Window.partitionBy("page_title", F.weekday("date"))
        .orderBy("date")
        .rowsBetween(-8, -1)
    )
    level = F.col("level")
    deviation = F.col("surprise")
    clipped = F.signum(deviation) * F.least(
        F.abs(deviation), F.lit(MAX_WEEKDAY_RESIDUAL)
    )
    weekday_offset = F.sum(clipped).over(weekday_window) / (
        F.count(clipped).over(weekday_window) + 0.5
    )
    residual = deviation - F.col("weekday_offset")
    is_consecutive_day = (
        F.datediff("date", F.lag("date").over(history_window)) == 1
    ).cast("int")
    features = {
        "last_offset": F.lag("log_views").over(history_window) - level,
        "week_offset": F.avg("log_views").over(history_window.rowsBetween(-7, -1))
        - level,
        "month_offset": F.avg("log_views").over(history_window.rowsBetween(-28, -1))
        - level,
        "last_unexplained": or_zero(F.lag(residual).over(history_window)),
        "yesterday_unexplained": or_zero(
            F.lag(residual).over(history_window) * is_consecutive_day
        ),
        "earlier_unexplained": or_zero(F.lag(residual, 2).over(history_window)),
        "last_spike": F.greatest(
            F.lag(residual).over(history_window) - 0.5, F.lit(0.0)
        ),
    }
    examples = (
        _with_level(with_previous_views(daily_df), history_window.rowsBetween(-7, -1))
        .withColumn("surprise", F.col("log_views") - level)
        .withColumn("weekday_offset", or_zero(weekday_offset))
        .withColumns(features)
    )
    return examples, ["weekday_offset", *features]


def forecast_views(
    daily_df: DataFrame, model_path: str, test_days: int = FORECAST_TEST_DAYS
) -> ModelResult:
    """Train on all but the last ``test_days``, save the model to a new path, and forecast each test day."""
    examples, feature_cols = build_forecast_examples(daily_df)
    columns = [
        "date",
        "page_title",
        F.col("daily_views").alias("actual_views"),
        "prev_day_views",
        "level",
        "surprise",
    ]
    materialized_df, last_date = materialize_with_metric(
        examples.select(*columns, *feature_cols), F.max("date")
    )
    examples = materialized_df.filter(F.col("level").isNotNull())
    is_test = _is_test_day(F.lit(last_date), test_days)
    model = fit_regression(examples.filter(~is_test), feature_cols, "surprise")
    model.save(model_path)
    predicted = views_from_log(F.col("level") + prediction(model)).alias(
        "predicted_views"
    )
    test_df = examples.filter(is_test).select(
        "date", "page_title", "actual_views", "prev_day_views", predicted
    )
    return ModelResult(
        test_df,
        report_errors(
            "Next-day forecast", test_df, "predicted_views", "prev_day_views"
        ),
    )


def build_jump_examples(
    daily_df: DataFrame, calendar: Calendar
) -> tuple[DataFrame, list[str]]:
    """Return examples for days on which a title's views at least doubled, and the feature names.

    The ``held`` label is 1 if the next day has at least half as many views. Features use no data after the jump day.
    """
    history_window = title_history_window()
    date = F.col("date")
    views = F.col("daily_views")

    def value_at(column: str, day_offset: int) -> Column:
        return F.max(column).over(history_window.rangeBetween(day_offset, day_offset))

    def weekday_baseline(day_offset: int) -> Column:
        """Average log views on that day's weekday over the previous three weeks, falling back to the level."""
        lags = [value_at("log_views", day_offset - 7 * weeks) for weeks in (1, 2, 3)]
        mean = F.try_divide(
            sum(map(or_zero, lags)),
            sum(value.isNotNull().cast("int") for value in lags),
        )
        return F.coalesce(mean, "level")

    next_day_baseline_diff = F.col("log_views") - weekday_baseline(1)
    features = {
        "rise": F.col("log_views") - value_at("log_views", -1),
        "above_level": F.col("log_views") - F.col("level"),
        "above_weekday": F.col("log_views") - weekday_baseline(0),
        "above_tomorrow": next_day_baseline_diff,
        "tomorrow_is_usually_high": (next_day_baseline_diff < F.log(F.lit(2))).cast(
            "int"
        ),
        "usual_step": weekday_baseline(1) - weekday_baseline(0),
    }
    jumps = (
        _with_level(daily_df, history_window.rowsBetween(-14, -1))
        .withColumns(
            {
                "day_before": value_at("daily_views", -1),
                "day_after": value_at("daily_views", 1),
                **features,
            }
        )
        .filter(
            (views >= MIN_JUMP_VIEWS)
            & (views >= 2 * F.col("day_before"))
            & calendar.contains(date + 1)
        )
    )
    label = (2 * or_zero(F.col("day_after")) >= views).cast("int").alias("held")
    return jumps.select("date", "page_title", views, label, *features), list(features)


def predict_jump_persistence(
    daily_df: DataFrame, model_path: str, test_days: int = JUMP_TEST_DAYS
) -> ModelResult:
    """Train on jumps before the last ``test_days``, save the model, and score the jumps in the test period."""
    calendar = Calendar.of(daily_df)
    jumps, feature_cols = build_jump_examples(daily_df, calendar)
    jumps = materialize(jumps)
    is_test = _is_test_day(F.lit(max(calendar.dates, default=None)), test_days)
    model = fit_classifier(jumps.filter(~is_test), feature_cols, "held")
    model.save(model_path)
    test_df = jumps.filter(is_test).select(
        "date",
        "page_title",
        "daily_views",
        "held",
        probability(model).alias("hold_probability"),
    )
    return ModelResult(
        test_df, report_auc("Trend persistence", test_df, "hold_probability", "held")
    )


def forecast_next_day_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-day-ahead forecasts and actual views for each article over the last week."""
    model_path = f"{create_scratch_folder(spark, 'models')}/next_day"
    return forecast_views(load_active_days(spark, data_dir), model_path).predictions


def predict_trend_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each traffic jump in the last two weeks persists to the next day."""
    model_path = f"{create_scratch_folder(spark, 'models')}/holding"
    return predict_jump_persistence(
        load_active_days(spark, data_dir), model_path
    ).predictions
