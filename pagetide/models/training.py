"""Shared Spark ML helpers for training, scoring and evaluating forecast models and classifiers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# ln(1 + views) for the maximum signed 64-bit count.
MAX_LOG_VIEWS = 43.7


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: dict[str, float | None]


def _fit_pipeline(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    prior_labels: list[float],
    estimator: Estimator,
) -> PipelineModel:
    """Fit a pipeline, adding a pseudo-observation at the origin per prior label so empty input still yields a model."""
    columns = [F.col(name).cast("double") for name in feature_cols]
    prior_df = examples.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(0.0) for _ in feature_cols), F.explode(F.lit(prior_labels))
    )
    train_df = examples.select(
        *columns, F.col(label_col).cast("double").alias("target")
    ).union(prior_df)
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return Pipeline(stages=[assembler, estimator.setLabelCol("target")]).fit(train_df)


def fit_regression(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a ridge regression in a single pass over the examples. Use ``prediction`` for scoring."""
    return _fit_pipeline(
        examples,
        feature_cols,
        label_col,
        [0.0],
        LinearRegression(regParam=0.001, solver="normal"),
    )


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression on a 0/1 label. Use ``probability`` for scoring."""
    return _fit_pipeline(
        examples,
        feature_cols,
        label_col,
        [0.0, 1.0],
        LogisticRegression(regParam=0.02, tol=1e-4, maxIter=40),
    )


def prediction(model: PipelineModel) -> Column:
    """Return a linear model's output as a native column expression, so scoring stays in whole-stage codegen."""
    assembler, linear_model = model.stages
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(assembler.getInputCols(), linear_model.coefficients)
    )
    return sum(terms, F.lit(linear_model.intercept))


def probability(model: PipelineModel) -> Column:
    """Return the classifier's predicted probability of class 1."""
    return 1 / (1 + F.exp(-prediction(model)))


def views_from_log(log_views: Column) -> Column:
    """Invert ``ln(1 + views)``, clipping so the result is always finite and non-negative."""
    return F.expm1(F.least(F.greatest(log_views, F.lit(0.0)), F.lit(MAX_LOG_VIEWS)))


def report_errors(
    model_name: str, df: DataFrame, prediction_col: str, baseline_col: str
) -> dict[str, float | None]:
    """Log and return the model and baseline mean absolute errors against ``actual_views``, in ``ln(1 + views)``."""
    errors = (
        F.avg(F.abs(F.log1p(column) - F.log1p("actual_views"))).alias(name)
        for name, column in (
            ("model_error", prediction_col),
            ("baseline_error", baseline_col),
        )
    )
    metrics = df.agg(*errors).first().asDict()
    log.info("%s: %s", model_name, metrics)
    return metrics


def report_auc(
    model_name: str, df: DataFrame, score_col: str, label_col: str
) -> dict[str, float | None]:
    """Log and return the class counts and ROC AUC. The AUC is ``None`` unless both classes are present."""
    label = F.col(label_col)
    class_counts = df.agg(
        F.count_if(label == 1).alias("positives"),
        F.count_if(label == 0).alias("negatives"),
    )
    metrics = class_counts.first().asDict()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col
    )
    metrics["auc"] = evaluator.evaluate(df) if all(metrics.values()) else None
    log.info("%s: %s", model_name, metrics)
    return metrics
