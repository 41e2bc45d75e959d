"""Tests for the route demand train/test split, feature scaling and models."""

from __future__ import annotations

import csv
import re
import threading
import time
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbside.operators import models
from curbside.operators.demand import (
    DEMAND_KEYS,
    FEATURES,
    add_train_test_split,
    standardize,
)
from curbside.plans import demand, demand_sql
from tests import odd_data
from tests.comparison import assert_same_rows, to_sorted_rows, run_sql

KEYS = list(DEMAND_KEYS)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write a dataset in which yellow demand depends nonlinearly on route and rainfall.

    Green has too few rows to fit a model, fhv is empty, and the fhvhv table is missing.
    """
    rng = np.random.default_rng(3)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(60)]
    rain = rng.choice([0.0, 0.0, 12.0], len(days))
    trips = [
        (
            datetime(day.year, day.month, day.day, 9),
            origin,
            destination,
            1.0 + rng.random(),
        )
        for day, rain_mm in zip(days, rain)
        for origin in range(1, 6)
        for destination in range(1, 6)
        for _ in range(
            1 + (origin + destination) % 2 * (6 if rain_mm else 3) + rng.poisson(0.3)
        )
    ]
    columns = ["pickup_datetime", "pulocationid", "dolocationid", "trip_distance"]
    yellow = pa.table(dict(zip(columns, zip(*trips))))
    weather = {
        "avg_temp_c": rng.normal(5, 3, 60),
        "precip_mm": rain,
        "wind_speed_km_h": [0.1] * 60,
    }
    tables = {
        **{name: odd_data.tables()[name] for name in ("poi_sites", "zone_shapes")},
        "daily_weather": pa.table({"pickup_date": days, **weather}),
        "yellow_trips": yellow,
        "green_trips": yellow[:30],
        "fhv_trips": yellow[:0],
    }
    return odd_data.write_tables(tmp_path_factory.mktemp("planted"), tables)


def join_features(result, data_dir: str):
    """Join a result to its features, asserting that every demand row appears exactly once."""
    features = run_sql(demand_sql.DEMAND_FEATURES, data_dir).to_pandas()
    result_pdf = result.toArrow().to_pandas()
    joined = result_pdf.merge(features, on=[*KEYS, "trip_count"], validate="1:1")
    assert len(joined) == len(result_pdf) == len(features)
    return joined


def linear_fit_residuals(pdf, target_col: str) -> np.ndarray:
    design_matrix = np.column_stack(
        [np.ones(len(pdf)), pdf[list(FEATURES)].to_numpy(float)]
    )
    targets = pdf[target_col].to_numpy(float)
    return targets - design_matrix @ np.linalg.lstsq(design_matrix, targets)[0]


def rmse(residuals) -> float:
    return float(np.sqrt(np.mean(residuals**2)))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_split_ratio_is_consistent_across_services_and_months(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = join_features(demand.demand_split(spark, data_dir), data_dir)
    pdf["month"] = [day.month for day in pdf.pickup_date]
    for keys in (["service"], ["service", "month"]):
        for _, group in pdf.groupby(keys):
            assert (
                abs((group.split == "test").sum() - 0.2 * len(group))
                <= 2 * len(group) ** 0.5 + 1
            )


def test_split_is_independent_of_partitioning(spark, odd_dir):
    split = demand.demand_split(spark, odd_dir)
    assert_same_rows(add_train_test_split(split.drop("split").repartition(5)), split)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_scaling_uses_training_set_statistics(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = join_features(demand.demand_standardize(spark, data_dir), data_dir)
    for _, group in pdf.groupby("service"):
        features = np.stack(group.features)
        train_features = features[group.split == "train"]
        stddev = np.where(
            np.ptp(train_features, axis=0) == 0, 1, train_features.std(axis=0)
        )
        np.testing.assert_allclose(features, group[list(FEATURES)].to_numpy(float))
        expected = (features - train_features.mean(axis=0)) / stddev
        np.testing.assert_allclose(np.stack(group.scaled), expected, atol=1e-9)


def test_scaling_centres_constant_features_and_is_null_without_training_rows(spark):
    rows = [*[("a", "train", 0.1)] * 3, ("a", "test", 2.1), ("b", "test", 1.0)]
    df = spark.createDataFrame(rows, "service string, split string, x double")
    scaled = standardize(df, features=["x"]).select("service", "scaled")
    assert to_sorted_rows(scaled) == [*[("a", [0.0])] * 3, ("a", [2.0]), ("b", None)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_linear_model_matches_least_squares_on_training_set(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pdf = join_features(demand.demand_linear(spark, data_dir), data_dir)
    for _, group in pdf.groupby("service"):
        train = group[group.split == "train"]
        test = group[group.split == "test"]
        ols_rmse = rmse(linear_fit_residuals(train, "trip_count"))
        assert rmse(linear_fit_residuals(group, "prediction")) < 1e-9
        assert rmse(train.trip_count - train.prediction) == pytest.approx(
            ols_rmse, rel=1e-4, abs=1e-4
        )
        np.testing.assert_allclose(
            group.holdout_rmse, rmse(test.trip_count - test.prediction)
        )


@pytest.mark.parametrize(
    "job", [demand.demand_boosted_leafwise, demand.demand_boosted_depthwise]
)
def test_boosted_trees_outperform_linear_regression(spark, sample_dir, job):
    for _, group in join_features(job(spark, sample_dir), sample_dir).groupby(
        "service"
    ):
        train_rmse = rmse(group.trip_count - group.prediction)
        np.testing.assert_allclose(group.train_rmse, train_rmse)
        assert group.groupby(list(FEATURES)).prediction.nunique().max() == 1
        assert len(group) < 1000 or train_rmse <= 0.97 * rmse(
            linear_fit_residuals(group, "trip_count")
        )


def test_model_comparison_detects_nonlinear_signal_on_holdout(
    spark, planted_dir, tmp_path, caplog
):
    summary = demand.compare_demand_models(spark, planted_dir, str(tmp_path)).collect()
    assert {(row.scope, row.model) for row in summary} == {
        (scope, model) for scope in ("YELLOW", "GLOBAL") for model in models.MODELS
    }
    for row in summary:
        assert (
            row.row_count == {"YELLOW": 1500, "GLOBAL": 1508}[row.scope]
            and row.fit_seconds > 0
        )
        assert row.baseline_rmse == pytest.approx(row.target_std, rel=0.1)
        r_squared = 1 - (row.holdout_rmse / row.baseline_rmse) ** 2
        assert (r_squared > 0.5) == (row.model != "linear")
    assert "fhvhv is left out" in caplog.text and "GREEN has too few" in caplog.text

    (file,) = (tmp_path / "model_summary").glob("*.csv")
    csv_rows = list(csv.DictReader(file.read_text().splitlines()))
    assert len(csv_rows) == 6 and all(
        re.fullmatch(r"\d+\.\d\d", r["train_rmse"]) for r in csv_rows
    )


def test_fit_failure_does_not_abort_other_datasets(
    spark, planted_dir, monkeypatch, caplog
):
    fit_model = models.fit_model

    def fail_for_yellow(dataset: models.ModelDataset, *args):
        if dataset.name == "YELLOW":
            raise ValueError("made-up failure")
        return fit_model(dataset, *args)

    monkeypatch.setattr(models, "fit_model", fail_for_yellow)
    summary = demand.compare_demand_models(spark, planted_dir, trees=2)
    assert to_sorted_rows(summary.groupBy("scope").count()) == [("GLOBAL", 3)]
    assert "YELLOW is left out: made-up failure" in caplog.text


def test_timed_fits_do_not_overlap(spark, planted_dir, monkeypatch, tmp_path):
    fit_model, timestamps = models.fit_model, []

    def fit_with_timing(*args):
        start_time = time.perf_counter()
        fit = fit_model(*args)
        timestamps.extend([start_time, time.perf_counter()])
        return fit

    monkeypatch.setattr(models, "fit_model", fit_with_timing)
    demand.compare_demand_models(spark, planted_dir, str(tmp_path), trees=1)
    assert len(timestamps) == 12 and timestamps == sorted(timestamps)
    assert spark.read.parquet(str(tmp_path / "left_out")).first().name == "fhvhv"


def test_fit_concurrency_scales_with_cluster_cores(spark, planted_dir, monkeypatch):
    sequential = demand.compare_demand_models(spark, planted_dir, trees=2)
    fit_model = models.fit_model
    barrier = threading.Barrier(2, timeout=30)
    started, running, running_counts = [], [], []

    def fit_in_pairs(dataset: models.ModelDataset, *args):
        started.append(dataset.name)
        running.append(dataset.name)
        barrier.wait()
        fit = fit_model(dataset, *args)
        running_counts.append(len(running))
        running.pop()
        return fit

    monkeypatch.setattr(models, "fit_model", fit_in_pairs)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    parallel = demand.compare_demand_models(spark, planted_dir, trees=2)
    assert (
        len(started) == 6
        and started[:2] == ["GLOBAL", "GLOBAL"]
        and max(running_counts) == 2
    )
    assert_same_rows(parallel.drop("fit_seconds"), sequential.drop("fit_seconds"))


def make_synthetic_demand(spark, num_rows: int, num_partitions: int):
    """Generate demand rows with noisy trip counts that depend on distance and pickup zone."""
    features = {
        name: (F.pmod(F.xxhash64("id", F.lit(name)), 1000) / 100) for name in FEATURES
    }
    features |= {
        "pulocationid": F.col("id") % 250,
        "dolocationid": F.expr("id div 250"),
    }
    trip_count = F.expr(
        "1 + int(trip_distance < 2) * 3 + int(pulocationid < 40) + pmod(hash(id), 3)"
    )
    keys = {"service": F.lit("yellow"), "pickup_date": F.lit(date(2024, 1, 1))}
    df = spark.range(0, num_rows, 1, num_partitions).withColumns(keys | features)
    return df.withColumn("trip_count", trip_count).drop("id")


def test_large_fit_is_independent_of_parallelism_and_outperforms_baseline(
    spark, monkeypatch
):
    fits = []
    for cores in (2, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        dataset = models.prepare_dataset(
            "all", make_synthetic_demand(spark, 90_000, cores)
        )
        fits.append(models.fit_model(dataset, models.LEAFWISE, trees=3))
    assert_same_rows(*(fit.predictions.select(*KEYS, "prediction") for fit in fits))
    for fit in (fits[0], models.fit_model(dataset, models.DEPTHWISE, trees=3)):
        metrics = models.score(fit).first()
        assert metrics.holdout_rmse < metrics.baseline_rmse


def test_small_service_uses_standard_train_test_split(spark, monkeypatch):
    train = (
        add_train_test_split(make_synthetic_demand(spark, 40, 1))
        .where("split = 'train'")
        .drop("split")
    )
    monkeypatch.setattr(demand, "demand_features", lambda *_: train)
    result = demand.demand_linear(spark, "unused").select("split", "holdout_rmse")
    assert to_sorted_rows(result) == [("train", None)] * train.count()


@pytest.mark.parametrize("kind", [models.LINEAR, models.LEAFWISE])
def test_saved_model_forecast_matches_model_fit_before_cutoff(
    spark, planted_dir, tmp_path, kind
):
    cutoff = "2024-02-15"
    forecast = demand.forecast_route_demand(
        spark, planted_dir, str(tmp_path), cutoff, kind, 5
    )
    poi_lookup = demand.zone_poi_lookup(spark, planted_dir)
    df = demand._build_service_features(poi_lookup, planted_dir, 2024, "yellow")
    train = df.where(f"pickup_date < '{cutoff}'")
    test = df.where(f"pickup_date >= '{cutoff}'")
    model = models.fit_model(
        models.prepare_dataset("yellow", train, holdout=False), kind, 5
    ).model
    columns = [*KEYS, "trip_count", "prediction"]
    assert_same_rows(forecast.select(columns), model.predict(test).select(columns))

    pdf = forecast.toPandas()
    train_mean = train.agg(F.avg("trip_count")).first()[0]
    assert set(pdf.train_rows) == {45 * 25}
    np.testing.assert_allclose(pdf.forecast_rmse, rmse(pdf.trip_count - pdf.prediction))
    np.testing.assert_allclose(pdf.baseline_rmse, rmse(pdf.trip_count - train_mean))


@pytest.mark.parametrize("model", models.TREE_SHAPES)
def test_second_tree_is_scaled_by_learning_rate(spark, odd_dir, model):
    dataset = models.prepare_dataset(
        "all", demand.demand_features(spark, odd_dir), holdout=False
    )
    one_tree, two_trees = (
        models.fit_model(dataset, model, trees)
        .predictions.orderBy(KEYS)
        .drop("features")
        .toPandas()
        for trees in (1, 2)
    )
    step = two_trees.prediction - one_tree.prediction
    residual = one_tree.trip_count - one_tree.prediction
    assert (step @ step) / (step @ residual) == pytest.approx(0.1)


@pytest.mark.parametrize("model", models.MODELS)
def test_holdout_rows_do_not_leak_into_training(spark, odd_dir, model):
    dataset = models.prepare_dataset("all", demand.demand_features(spark, odd_dir))
    overrides = {
        name: F.when(F.col("split") == "test", 9999).otherwise(F.col(name))
        for name in ("trip_count", "trip_distance")
    }
    perturbed = models.ModelDataset(
        "all", dataset.rows.withColumns(overrides), dataset.row_count
    )
    before, after = (
        models.fit_model(d, model, trees=3).predictions for d in (dataset, perturbed)
    )
    columns = [*KEYS, "prediction"]
    assert_same_rows(
        *(df.where("split = 'train'").select(columns) for df in (before, after))
    )


@pytest.mark.parametrize(
    "job",
    [
        demand.demand_split,
        demand.demand_standardize,
        demand.demand_linear,
        demand.demand_boosted_depthwise,
        demand.compare_demand_models,
        demand.forecast_route_demand,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
