"""Test models against brute-force references where an exact answer exists, and on holdout data otherwise."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pagetide.analytics.levels import level_shift_segments
from pagetide.models import automation, imputation, next_day, patterns, site_hours
from pagetide.operators.matrix import leading_eigenvectors
from pagetide.sources.silver import active_days, filter_valid_dates, load_active_days
from pagetide.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    run_sql_definition,
    create_dataframe,
    march,
    silver_rows,
    read_table_rows,
)


def load_views_matrix(data_dir: str) -> pd.DataFrame:
    daily_pdf = run_sql_definition(data_dir, "active_days").to_pandas()
    return daily_pdf.pivot(index="page_title", columns="date", values="daily_views")


def mean_absolute_log_error(predicted, actual) -> float:
    return np.abs(np.log1p(predicted) - np.log1p(actual)).mean()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (
        np.sign(
            scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
        ).mean()
        + 1
    ) / 2


def test_level_shifts_match_binary_segmentation(spark, data_dir):
    def cost(values):
        return values.var() * len(values)

    def split_segments(dates, log_views):
        gains = {
            split: round(
                cost(log_views) - cost(log_views[:split]) - cost(log_views[split:]), 6
            )
            for split in range(7, len(log_views) - 6)
        }
        split = max(gains, key=gains.get, default=None)
        if split and gains[split] > 5:
            return split_segments(dates[:split], log_views[:split]) + split_segments(
                dates[split:], log_views[split:]
            )
        return [(dates[0], dates[-1], len(log_views), math.exp(log_views.mean()))]

    series_by_title = {
        title: row.dropna() for title, row in load_views_matrix(data_dir).iterrows()
    }
    expected = [
        (title, *segment)
        for title, row in series_by_title.items()
        for segment in split_segments(row.index, np.log(row.to_numpy()))
    ]
    assert_rows_equal(level_shift_segments(spark, data_dir), expected)


def reference_day_factors(views: pd.DataFrame) -> list[tuple]:
    log_views = np.log(views.to_numpy(dtype=float))
    effects = np.zeros(views.shape[1])
    for _ in range(300):
        effects = np.nanmean(
            log_views - np.nanmean(log_views - effects, axis=1, keepdims=True), axis=0
        )
    return list(
        zip(views.columns, views.count().tolist(), np.exp(effects - effects.mean()))
    )


def test_day_effects_match_alternating_means(spark, data_dir):
    assert_rows_equal(
        patterns.article_day_effects(spark, data_dir),
        reference_day_factors(load_views_matrix(data_dir)),
    )


def test_day_effects_handle_dates_with_no_shared_titles(spark):
    series = {
        "A": {1: 10, 2: 40},
        "B": {1: 7},
        "C": {3: 5, 4: 6, 5: 90},
        "D": {4: 8, 5: 3},
        "E": {6: 1},
    }
    result_df = patterns.fit_day_effects(
        active_days(create_dataframe(spark, silver_rows(series), "daily_totals"))
    )
    assert_rows_equal(
        result_df, reference_day_factors(pd.DataFrame(series).T.rename(columns=march))
    )


def test_principal_components_match_svd(spark, data_dir):
    log_views = np.log1p(
        load_views_matrix(data_dir).dropna(thresh=28).fillna(0).to_numpy()
    )
    _, singular_values, vectors = np.linalg.svd(
        log_views - log_views.mean(axis=1, keepdims=True), full_matrices=False
    )
    result_pdf = patterns.attention_components(spark, data_dir).toPandas()
    loadings = result_pdf.pivot(
        index="component", columns="date", values="loading"
    ).to_numpy()
    assert np.allclose(np.abs(loadings @ vectors[:3].T), np.eye(3))
    assert np.allclose(
        result_pdf.groupby("component")["variance_share"].first(),
        singular_values[:3] ** 2 / (singular_values**2).sum(),
    )


def test_day_effects_and_pca_scale_to_five_thousand_dates(spark):
    num_dates, rng = 5000, np.random.default_rng(1)
    factors = rng.integers(1, 50, num_dates)
    views = np.outer([1, 3, 10, 40, 7, 90], factors) * (
        rng.random((6, num_dates)) < 0.6
    )
    views[0] = factors
    series = {
        f"T{n}": {day: int(count) for day, count in enumerate(row) if count}
        for n, row in enumerate(views)
    }
    daily_df = active_days(create_dataframe(spark, silver_rows(series), "daily_totals"))
    result_pdf = patterns.fit_day_effects(daily_df).orderBy("date").toPandas()
    assert np.allclose(
        result_pdf["day_factor"], factors / np.exp(np.log(factors).mean())
    )

    log_views = np.log1p(views)
    _, singular_values, vectors = np.linalg.svd(
        log_views - log_views.mean(axis=1, keepdims=True), full_matrices=False
    )
    result_pdf = patterns.compute_principal_components(daily_df).toPandas()
    loadings = result_pdf.pivot(
        index="component", columns="date", values="loading"
    ).to_numpy()
    assert np.allclose(np.abs(loadings @ vectors[:3].T), np.eye(3))
    assert np.allclose(
        result_pdf.groupby("component")["variance_share"].first(),
        singular_values[:3] ** 2 / (singular_values**2).sum(),
    )


def test_eigensolver_iterates_until_convergence():
    spectrum = np.linspace(1, 2, 600)
    eigenvalues, eigenvectors = leading_eigenvectors(
        lambda vectors: vectors * spectrum, len(spectrum), 3
    )
    assert np.allclose(eigenvalues, spectrum[:-4:-1]) and np.allclose(
        np.abs(eigenvectors[:, :-4:-1]), np.eye(3), atol=1e-4
    )


def test_constant_series_have_null_variance_share(spark):
    daily_df = active_days(
        create_dataframe(
            spark, silver_rows({"Flat": dict.fromkeys(range(1, 30), 7)}), "daily_totals"
        )
    )
    assert [
        row.variance_share
        for row in patterns.compute_principal_components(daily_df).collect()
    ] == [None] * 3 * 29


def test_weekly_shapes_form_compact_clusters(spark, sample):
    views = load_views_matrix(sample).dropna(thresh=28)
    medians = views.T.groupby(lambda date: date.weekday()).median().T.dropna()
    result_pdf = (
        patterns.cluster_weekly_shapes(spark, sample)
        .toPandas()
        .set_index("page_title")
        .sort_index()
    )
    shapes = np.stack(result_pdf["shape"])
    cluster_ids = result_pdf["cluster_id"].to_numpy()
    assert list(result_pdf.index) == list(medians.index) and set(cluster_ids) == {
        0,
        1,
        2,
        3,
    }
    assert np.allclose(shapes, medians.div(medians.sum(axis=1), axis=0))
    distances = np.stack(
        [
            ((shapes - shapes[cluster_ids == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(4)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == cluster_ids) >= 0.98
    assert (
        np.choose(cluster_ids, distances).sum()
        <= ((shapes - shapes.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("distinct", [1, 4])
def test_rare_shapes_form_separate_clusters(spark, tmp_path, distinct):
    shapes = [[0.1] * 7] * 200 + [
        [0.1] * 6 + [0.1 + 10.0**-n] for n in range(1, distinct)
    ]
    shapes_df = create_dataframe(
        spark,
        [(str(n), shape) for n, shape in enumerate(shapes)],
        "page_title string, shape array<double>",
    )
    clustered_df = patterns.cluster_shapes(shapes_df, str(tmp_path / "centres"))
    assert {row.cluster_id for row in clustered_df.collect()} == set(range(distinct))
    assert spark.read.parquet(str(tmp_path / "centres")).count() == distinct


def test_next_day_forecast_beats_naive_baseline(spark, sample, tmp_path):
    result = next_day.forecast_views(
        load_active_days(spark, sample), str(tmp_path / "model")
    )
    predictions_pdf = result.predictions.toPandas()
    daily_pdf = (
        run_sql_definition(sample, "active_days")
        .to_pandas()
        .sort_values("date")
        .drop(columns="date_number")
    )
    daily_pdf["previous"] = daily_pdf.groupby("page_title")["daily_views"].shift(
        fill_value=0
    )
    test_pdf = daily_pdf[
        (daily_pdf["date"] > daily_pdf["date"].max() - datetime.timedelta(days=7))
        & (daily_pdf["previous"] > 0)
    ]
    assert_rows_equal(
        result.predictions.drop("predicted_views"), test_pdf.itertuples(index=False)
    )
    errors = [
        mean_absolute_log_error(predictions_pdf[name], predictions_pdf["actual_views"])
        for name in ("predicted_views", "prev_day_views")
    ]
    assert (
        list(result.quality.values()) == pytest.approx(errors)
        and errors[0] <= 0.8 * errors[1]
    )
    assert len(PipelineModel.load(str(tmp_path / "model")).stages) == 2


def test_forecast_has_no_target_leakage(spark, awkward, tmp_path):
    daily_df = load_active_days(spark, awkward)
    perturbed_df = daily_df.withColumn(
        "daily_views",
        F.when(F.col("date") >= march(29), 77).otherwise(F.col("daily_views")),
    )
    inputs = {"real": daily_df, "changed": perturbed_df}
    forecasts = (
        next_day.forecast_views(df, str(tmp_path / name)).predictions
        for name, df in inputs.items()
    )
    assert_rows_equal(
        *(df.where(F.col("date") == march(29)).drop("actual_views") for df in forecasts)
    )


def test_classifier_separates_persistent_from_transient_jumps(spark, sample, tmp_path):
    views = load_views_matrix(sample).fillna(0).astype(int)
    one_day = datetime.timedelta(days=1)
    expected = [
        (date, title, int(row[date]), int(2 * row[date + one_day] >= row[date]))
        for date in views.columns
        if {date - one_day, date + one_day} <= set(views.columns)
        and (views.columns.max() - date).days < 14
        for title, row in views[views[date] >= 500].iterrows()
        if 0 < 2 * row[date - one_day] <= row[date]
    ]
    result = next_day.predict_jump_persistence(
        load_active_days(spark, sample), str(tmp_path / "model")
    )
    assert_rows_equal(result.predictions.drop("hold_probability"), expected)
    predictions_pdf = result.predictions.toPandas()
    auc = roc_auc(predictions_pdf["hold_probability"], predictions_pdf["held"])
    assert auc >= 0.8 and result.quality["auc"] == pytest.approx(auc, abs=0.01)


def test_site_forecast_beats_seasonal_naive_baseline(spark, sample):
    domain_codes = {
        site["domain_code"] for site in read_table_rows(sample, "site_codes")
    }
    bronze_pdf = run_sql_definition(sample, "bronze_rows").to_pandas()
    bronze_pdf = bronze_pdf[bronze_pdf["domain_code"].isin(domain_codes)]
    hourly_totals = (
        bronze_pdf.groupby(["hour_start", "domain_code"])["positive_views"]
        .sum()
        .to_dict()
    )
    predictions_pdf = (
        site_hours.forecast_site_hourly_traffic(spark, sample).toArrow().to_pandas()
    )
    keys = list(
        zip(
            predictions_pdf["hour_start"].dt.tz_convert(None),
            predictions_pdf["domain_code"],
        )
    )
    test_hours = pd.date_range(end=max(hourly_totals)[0], periods=48, freq="h")
    sites = sorted({site for hour, site in hourly_totals if hour < test_hours[0]})
    assert sorted(keys) == [(hour, site) for hour in test_hours for site in sites]
    assert list(predictions_pdf["actual_views"]) == [
        hourly_totals.get(key, 0) for key in keys
    ]
    previous_week_views = [
        hourly_totals.get((hour - pd.Timedelta(days=7), site), 0) for hour, site in keys
    ]
    actual = predictions_pdf["actual_views"]
    assert mean_absolute_log_error(
        predictions_pdf["predicted_views"], actual
    ) <= 0.9 * mean_absolute_log_error(previous_week_views, actual)


def test_detects_automated_traffic_in_unseen_titles(spark, sample):
    predictions_pdf = automation.classify_automated_traffic(spark, sample).toPandas()
    test_pdf = predictions_pdf[predictions_pdf["fold"] == "test"]
    assert roc_auc(test_pdf["automated_probability"], test_pdf["label"]) >= 0.9


def test_scores_every_title_and_uses_latest_valid_label(spark, awkward):
    predictions = automation.classify_automated_traffic(spark, awkward).collect()
    titles = {row["page_title"] for row in read_table_rows(awkward, "hourly_views")} - {
        None
    }
    assert sorted(row.page_title for row in predictions) == sorted(titles)
    assert all(0 <= row.automated_probability <= 1 for row in predictions)
    labelled = {row[:3] for row in predictions if row.fold != "unlabelled"}
    assert labelled == {("Cat", "train", 0), ("cat", "train", 1), ("Dog", "test", 1)}


def test_imputation_beats_title_mean_baseline(spark, sample):
    daily_pdf = run_sql_definition(sample, "silver_days").to_pandas()
    is_positive = daily_pdf["daily_views"] > 0
    is_holdout = is_positive & (
        (daily_pdf["day"] + daily_pdf["page_title"].str.len()) % 20 == 0
    )
    imputed_pdf = imputation.impute_missing_views(spark, sample).toPandas()
    expected_pdf = daily_pdf[is_holdout | daily_pdf["daily_views"].isna()]
    assert sorted(zip(imputed_pdf["date"], imputed_pdf["page_title"])) == sorted(
        zip(expected_pdf["date"], expected_pdf["page_title"])
    )
    assert (
        np.isfinite(imputed_pdf["estimated_views"]).all()
        and (imputed_pdf["estimated_views"] >= 0).all()
    )
    train_log_views = np.log1p(daily_pdf["daily_views"][is_positive & ~is_holdout])
    test_pdf = imputed_pdf.dropna()
    title_means = np.expm1(
        test_pdf["page_title"]
        .map(train_log_views.groupby(daily_pdf["page_title"]).mean())
        .fillna(train_log_views.mean())
    )
    actual = test_pdf["actual_views"]
    assert mean_absolute_log_error(
        test_pdf["estimated_views"], actual
    ) <= 0.7 * mean_absolute_log_error(title_means, actual)


def test_holdout_views_do_not_leak_into_imputation_model(spark, awkward):
    daily_df = filter_valid_dates(read_table(spark, awkward, "daily_totals"))
    views = F.col("daily_views")
    is_holdout = (views > 0) & ((F.col("day") + F.length("page_title")) % 20 == 0)
    perturbed_df = daily_df.withColumn(
        "daily_views", F.when(is_holdout, 77).otherwise(views)
    )
    assert_rows_equal(
        *(
            imputation.impute_views(df).predictions.drop("actual_views")
            for df in (daily_df, perturbed_df)
        )
    )
