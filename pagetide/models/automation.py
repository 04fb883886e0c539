"""Classify traffic as automated or human with a model trained on manual labels.

Human traffic has daily seasonality, a high mobile share and variable volume; automated traffic usually does
not. The features capture only these signals and never use the title text.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.numbers import or_zero, parse_count
from pagetide.models.training import (
    ModelResult,
    fit_classifier,
    probability,
    report_auc,
)
from pagetide.sources.bronze import file_hour_of_day
from pagetide.sources.storage import materialize, create_scratch_folder
from pagetide.sources.tables import read_table

TEST_LABELS_FROM = datetime.datetime(2026, 4, 11, tzinfo=datetime.timezone.utc)

# Pseudo-count that shrinks per-title statistics towards 0, so small samples carry little weight.
SMOOTHING_ROWS = 5


def get_latest_labels(labels: DataFrame, test_start: datetime.datetime) -> DataFrame:
    """Return each title's latest 0/1 ``label`` (1 on ties) and ``fold``: train before ``test_start``, else test."""
    valid_labels = labels.filter(F.col("is_automated").isin(0, 1))
    latest = valid_labels.groupBy("page_title").agg(
        F.max(F.struct("labelled_at", "is_automated")).alias("latest")
    )
    fold = F.when(
        F.unix_seconds("latest.labelled_at") < int(test_start.timestamp()), "train"
    ).otherwise("test")
    return latest.select(
        "page_title", fold.alias("fold"), F.col("latest.is_automated").alias("label")
    )


def build_traffic_features(hourly_df: DataFrame) -> DataFrame:
    """Build one row of non-null features per title. All features support partial aggregation before the shuffle."""
    angle = F.col("angle")
    log_views = F.col("size")
    is_mobile = F.col("mobile")

    def smooth(statistic: Column, source_col: Column) -> Column:
        return or_zero(
            statistic * F.count(source_col) / (F.count(source_col) + SMOOTHING_ROWS)
        )

    features = {
        "log_rows": F.log1p(F.count("*")),
        "mobile_lean": smooth(F.avg(is_mobile) - 0.5, is_mobile),
        "one_sidedness": smooth(F.abs(F.avg(is_mobile) - 0.5), is_mobile),
        "typical_size": or_zero(F.avg(log_views)),
        "size_spread": smooth(F.stddev_pop(log_views), log_views),
        "evidence": smooth(F.lit(1), log_views),
    }
    for name, hour_encoding in (("sine", F.sin(angle)), ("cosine", F.cos(angle))):
        features[f"hour_{name}"] = smooth(F.avg(hour_encoding), angle)
        features[f"size_by_hour_{name}"] = smooth(
            F.covar_pop(log_views, hour_encoding), log_views
        )
    encoded_df = hourly_df.filter(F.col("page_title").isNotNull()).select(
        "page_title",
        (file_hour_of_day() * (math.tau / 24)).alias("angle"),
        F.log(parse_count(F.col("count_views"))).alias("size"),
        F.concat("domain_code", F.lit(".")).contains(".m.").cast("int").alias("mobile"),
    )
    return encoded_df.groupBy("page_title").agg(
        *(feature.alias(name) for name, feature in features.items())
    )


def score_automation(
    hourly_df: DataFrame,
    labels: DataFrame,
    model_path: str,
    test_start: datetime.datetime = TEST_LABELS_FROM,
) -> ModelResult:
    """Train on labels assigned before ``test_start``, save the model to a new path, and score every title."""
    features_df = build_traffic_features(hourly_df)
    labelled_df = features_df.join(
        get_latest_labels(labels, test_start), "page_title", "left"
    )
    examples = materialize(labelled_df.fillna({"fold": "unlabelled"}))
    model = fit_classifier(
        examples.filter(F.col("fold") == "train"),
        features_df.drop("page_title").columns,
        "label",
    )
    model.save(model_path)
    scored = examples.select(
        "page_title", "fold", "label", probability(model).alias("automated_probability")
    )
    metrics = report_auc(
        "Automated traffic",
        scored.filter(F.col("fold") == "test"),
        "automated_probability",
        "label",
    )
    return ModelResult(scored, metrics)


def classify_automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that traffic is automated for every title in ``hourly_views``."""
    hourly_df = read_table(spark, data_dir, "hourly_views")
    labels = read_table(spark, data_dir, "traffic_labels")
    return score_automation(
        hourly_df, labels, f"{create_scratch_folder(spark, 'models')}/automation"
    ).predictions
