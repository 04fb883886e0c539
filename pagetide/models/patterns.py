"""Traffic patterns shared across articles: weekly seasonality, site-wide day effects and principal components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics.similarity import MIN_ACTIVE_DAYS, build_log_series
from pagetide.functions.numbers import sorted_median
from pagetide.operators.calendar import Calendar
from pagetide.operators.matrix import (
    SparseEntries,
    column_sums,
    conjugate_gradients,
    leading_eigenvectors,
    to_sparse_rows,
    is_non_constant,
)
from pagetide.sources.silver import load_active_days, title_series
from pagetide.sources.storage import (
    materialize,
    materialize_with_metric,
    empty_dataframe,
    save,
    create_scratch_folder,
)

NUM_CLUSTERS = 4
NUM_COMPONENTS = 3


def compute_weekly_shapes(
    daily_df: DataFrame, min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Compute each title's ``shape``: its median views per weekday, normalized to sum to 1.

    Only titles with at least ``min_days`` active days, covering all seven weekdays, are included.
    """
    medians = F.col("medians")
    views_by_weekday = F.transform(
        F.sequence(F.lit(0), F.lit(6)),
        lambda weekday: F.sort_array(
            F.filter("series", lambda day: F.weekday(day["date"]) == weekday)[
                "daily_views"
            ]
        ),
    )
    return (
        title_series(daily_df)
        .filter(F.size("series") >= min_days)
        .filter(F.size(F.array_distinct(F.transform("series.date", F.weekday))) == 7)
        .withColumn("medians", F.transform(views_by_weekday, sorted_median))
        .withColumn(
            "week",
            F.aggregate(medians, F.lit(0.0), lambda total, median: total + median),
        )
        .select(
            "page_title",
            F.transform(medians, lambda median: median / F.col("week")).alias("shape"),
        )
    )


def cluster_shapes(
    shapes: DataFrame, centroids_path: str, k: int = NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Assign a k-means ``cluster_id`` to each row from ``compute_weekly_shapes`` and save the centroids."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        clustered = shapes.withColumn("cluster_id", F.lit(0))
    else:
        features_df = shapes.withColumn("features", array_to_vector("shape"))
        kmeans = KMeans(
            predictionCol="cluster_id",
            k=k,
            initSteps=k,
            tol=1e-6,
            maxIter=100,
            seed=seed,
        )
        clustered = kmeans.fit(features_df).transform(features_df).drop("features")
    centroid = F.array(*(F.avg(F.col("shape")[weekday]) for weekday in range(7)))
    save(
        clustered.groupBy("cluster_id").agg(
            centroid.alias("centre"), F.count("*").alias("titles")
        ),
        centroids_path,
    )
    return clustered


def fit_day_effects(daily_df: DataFrame) -> DataFrame:
    """Estimate a site-wide ``day_factor`` per date by regressing log views on title and date fixed effects.

    Eliminating the title effects leaves one least-squares equation per date, solved by conjugate gradients with one
    pass over the titles per iteration. Effects of dates connected by shared titles are identified only up to a
    constant; as in iterative demeaning, they are normalized to a row-weighted mean of 0.
    """
    calendar = Calendar.of(daily_df)
    n_dates = len(calendar)
    if not n_dates:
        return empty_dataframe(
            daily_df.sparkSession, "date date, articles bigint, day_factor double"
        )
    matrix = materialize(
        to_sparse_rows(
            daily_df,
            "page_title",
            calendar.position(F.col("date")),
            F.log("daily_views"),
        )
    )

    def demean_by_title(entries: SparseEntries, values: np.ndarray) -> np.ndarray:
        return values - entries.row_sums(values) / entries.row_sums()

    def apply_normal_matrix(effects: np.ndarray) -> np.ndarray:
        sums = column_sums(
            matrix,
            (1, n_dates),
            lambda entries: [demean_by_title(entries, effects[entries.position])],
        )
        return sums[0]

    article_counts, demeaned_sums = column_sums(
        matrix,
        (2, n_dates),
        lambda entries: [
            np.ones_like(entries.value),
            demean_by_title(entries, entries.value),
        ],
    )
    effects = conjugate_gradients(apply_normal_matrix, demeaned_sums, article_counts)
    factors = np.exp(effects - effects.mean())
    columns = {
        "date": calendar.dates,
        "articles": article_counts.astype(np.int64),
        "day_factor": factors,
    }
    return daily_df.sparkSession.createDataFrame(pa.table(columns))


def compute_principal_components(
    daily_df: DataFrame,
    n_components: int = NUM_COMPONENTS,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Compute the top right singular vectors of regularly viewed titles' centred log series, one loading per date.

    Each pass over the titles multiplies a few date-indexed vectors by the Gram matrix without materializing it.
    Centring those vectors instead of the series preserves sparsity.
    """
    calendar = Calendar.of(daily_df)
    n_dates = len(calendar)
    series_df, title_count = materialize_with_metric(
        build_log_series(daily_df, calendar, min_days), F.count("*")
    )
    if not title_count:
        return empty_dataframe(
            daily_df.sparkSession,
            "component int, date date, loading double, variance_share double",
        )
    non_constant_df = series_df.filter(is_non_constant(F.col("cells"), n_dates))

    def demean(vectors: np.ndarray) -> np.ndarray:
        return vectors - vectors.mean(axis=1, keepdims=True)

    def apply_gram_matrix(vectors: np.ndarray) -> np.ndarray:
        def compute_products(entries: SparseEntries) -> Iterator[np.ndarray]:
            return (
                entries.value * entries.row_sums(entries.value * v[entries.position])
                for v in demean(vectors)
            )

        return demean(column_sums(non_constant_df, vectors.shape, compute_products))

    def compute_variance_terms(entries: SparseEntries) -> list[np.ndarray]:
        return [
            entries.value * (entries.value - entries.row_sums(entries.value) / n_dates)
        ]

    variances, vectors = leading_eigenvectors(apply_gram_matrix, n_dates, n_components)
    total_variance = column_sums(
        non_constant_df, (1, n_dates), compute_variance_terms
    ).sum()
    rows = []
    for component, (variance, vector) in enumerate(zip(variances, vectors), start=1):
        variance_share = (
            max(variance, 0.0) / total_variance if total_variance > 0 else None
        )
        loadings = vector * np.sign(max(vector, key=abs))
        rows += [
            (component, date, loading, variance_share)
            for date, loading in zip(calendar.dates, loadings)
        ]
    schema = {
        "component": pa.int32(),
        "date": pa.date32(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
    }
    return daily_df.sparkSession.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema=pa.schema(schema))
    )


def cluster_weekly_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster articles by weekly seasonality, such as workday versus weekend topics."""
    centroids_path = f"{create_scratch_folder(spark, 'models')}/centres"
    return cluster_shapes(
        compute_weekly_shapes(load_active_days(spark, data_dir)), centroids_path
    )


def article_day_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily traffic index that is robust to single-article spikes and missing rows."""
    return fit_day_effects(load_active_days(spark, data_dir))


def attention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three principal components of article traffic over time and their explained variance ratios."""
    return compute_principal_components(load_active_days(spark, data_dir))
