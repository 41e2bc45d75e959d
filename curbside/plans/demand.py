"""Jobs that predict daily trip counts per route."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.values import lookup_value
from curbside.operators import demand, models
from curbside.operators.demand import DEMAND_KEYS, TARGET, TEST, TRAIN
from curbside.operators.joins import join_lookup
from curbside.operators.lines import fit_linear_models, predict_linear
from curbside.operators.schema import to_ddl, union_all
from curbside.plans.zones import zone_poi_lookup
from curbside.services import ALL_SERVICES, Service
from curbside.sources.csv_tables import write_report
from curbside.sources.parquet_tables import read_table, save_table
from curbside.sources.tables import for_each_service, load_table, load_trips
from curbside.workspace import (
    run_skipping_failures,
    materialize,
    run_as_futures,
    resolve_output_dir,
    run_concurrently,
)

log = logging.getLogger(__name__)

MODEL_YEAR = 2024
FORECAST_FROM = "2024-11-01"
ALL_TOGETHER = "GLOBAL"

_MEASURED = dict.fromkeys(
    ["target_std", "train_rmse", "holdout_rmse", "baseline_rmse", "fit_seconds"],
    "double",
)
_SUMMARY_SCHEMA = f"scope string, model string, row_count bigint, {to_ddl(_MEASURED)}"
_CATALOGUE_SCHEMA = "service string, kind string, cutoff date, train_rows bigint, train_mean double, folder string"
_FORECAST_SCHEMA = (
    "service string, pickup_date date, pulocationid bigint, dolocationid bigint, "
    "trip_count bigint, prediction double, train_rows bigint, "
    "forecast_rmse double, baseline_rmse double"
)


def _load_route_demand(
    spark: SparkSession,
    data_dir: str,
    year: int,
    services: Sequence[str] = ALL_SERVICES,
) -> DataFrame:
    trips_df = load_trips(
        spark, data_dir, services, [year], fill={"trip_distance": 0.0}
    )
    return demand.route_demand(trips_df, load_table(spark, data_dir, "daily_weather"))


def demand_features(
    spark: SparkSession, data_dir: str, year: int = MODEL_YEAR
) -> DataFrame:
    """Build the feature table: daily trips per route, with distance, weather and POI features."""
    demand_df = _load_route_demand(spark, data_dir, year)
    return demand.add_poi_features(demand_df, zone_poi_lookup(spark, data_dir))


def demand_split(
    spark: SparkSession, data_dir: str, year: int = MODEL_YEAR
) -> DataFrame:
    """Assign demand rows to a reproducible random 80/20 train/test split."""
    return demand.add_train_test_split(
        _load_route_demand(spark, data_dir, year).select(*DEMAND_KEYS, TARGET)
    )


def demand_standardize(
    spark: SparkSession, data_dir: str, year: int = MODEL_YEAR
) -> DataFrame:
    """Standardize each service's features to z-scores using only its training set statistics."""
    split_df = demand.add_train_test_split(
        materialize(demand_features(spark, data_dir, year))
    )
    return demand.standardize(split_df).select(
        *DEMAND_KEYS,
        TARGET,
        "split",
        demand.feature_array().alias("features"),
        "scaled",
    )


def demand_linear(
    spark: SparkSession, data_dir: str, year: int = MODEL_YEAR
) -> DataFrame:
    """Predict demand with a linear model per service and compute its holdout RMSE.

    Rows are split as in ``demand_split``. The RMSE is null for a service with no test rows.
    """
    split_df = demand.add_train_test_split(
        materialize(demand_features(spark, data_dir, year))
    )
    linear_models = fit_linear_models(
        split_df.filter(F.col("split") == TRAIN), "service"
    )
    predictions_df = predict_linear(split_df, linear_models, "service")
    metrics_df = (
        predictions_df.groupBy("service")
        .agg(models.rmse(TEST), F.count("*").alias("rows"))
        .filter(F.col("rows") >= models.MIN_ROWS)
    )
    rmse_by_service = {service: rmse for service, rmse, _ in metrics_df.collect()}
    holdout_rmse = lookup_value(
        F.col("service"), dict.fromkeys(ALL_SERVICES) | rmse_by_service
    ).cast("double")
    return predictions_df.filter(F.col("service").isin(list(rmse_by_service))).select(
        *DEMAND_KEYS, TARGET, "split", "prediction", holdout_rmse.alias("holdout_rmse")
    )


def _fit_predict_per_service(
    features: DataFrame, kind: str, trees: int, partitions: int
) -> DataFrame:
    """Fit boosted trees per service and return each row's ``prediction`` and ``train_rmse``."""
    features = materialize(features)
    columns = [*DEMAND_KEYS, TARGET, "prediction"]

    def fit_predict(service: str) -> DataFrame:
        service_df = features.filter(F.col("service") == service)
        dataset = models.prepare_dataset(service, service_df, False, partitions)
        if dataset is None:
            log.warning("service %s has too few demand rows for a model", service)
            predictions_df = service_df.limit(0).withColumn("prediction", F.lit(0.0))
            train_rmse = 0.0
        else:
            fit_result = models.fit_model(dataset, kind, trees)
            predictions_df = materialize(
                fit_result.predictions.select(*columns, "split")
            )
            train_rmse = predictions_df.agg(models.rmse(TRAIN)).first()[0]
        return predictions_df.select(*columns, F.lit(train_rmse).alias("train_rmse"))

    return union_all(run_concurrently(features.sparkSession, fit_predict, ALL_SERVICES))


def demand_boosted_leafwise(
    spark: SparkSession,
    data_dir: str,
    year: int = MODEL_YEAR,
    trees: int = models.TREES,
    partitions: int = models.PARTITIONS,
) -> DataFrame:
    """Predict demand per service with boosted trees (max 32 leaves, min 20 rows per leaf)."""
    features = demand_features(spark, data_dir, year)
    return _fit_predict_per_service(features, models.LEAFWISE, trees, partitions)


def demand_boosted_depthwise(
    spark: SparkSession,
    data_dir: str,
    year: int = MODEL_YEAR,
    trees: int = models.TREES,
    partitions: int = models.PARTITIONS,
) -> DataFrame:
    """Predict demand per service with boosted trees (max depth 6)."""
    features = demand_features(spark, data_dir, year)
    return _fit_predict_per_service(features, models.DEPTHWISE, trees, partitions)


def _build_service_features(
    poi_df: DataFrame, data_dir: str, year: int, service: str
) -> DataFrame:
    demand_df = _load_route_demand(poi_df.sparkSession, data_dir, year, [service])
    return demand.add_poi_features(demand_df, poi_df)


def compare_demand_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = MODEL_YEAR,
    trees: int = models.TREES,
    partitions: int = models.PARTITIONS,
) -> DataFrame:
    """Fit three models per service and on all services combined, and compare their RMSE.

    Fits run concurrently, longest first. Concurrency is capped by the cluster's cores to keep
    training times comparable. Writes ``model_summary``. Services that fail to load are reported in
    ``left_out``, and failed fits in ``unfitted``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    poi_df = zone_poi_lookup(spark, data_dir)

    def load_features(service: Service) -> DataFrame:
        return materialize(
            _build_service_features(poi_df, data_dir, year, service.name)
        )

    def prepare_dataset(scope: str) -> models.ModelDataset | None:
        return models.prepare_dataset(
            scope, features_by_scope[scope], partitions=partitions
        )

    def fit_model(task: tuple[str, str]) -> models.FitResult:
        scope, kind = task
        return models.fit_model(dataset_futures[scope].result(), kind, trees)

    def evaluate_models(scope: str) -> list[DataFrame]:
        if dataset_futures[scope].result() is None:
            log.warning("%s has too few demand rows for a model", scope)
            return []
        metrics_by_kind = {
            kind: models.score(fit_futures[scope, kind].result())
            for kind in models.MODELS
        }
        return [
            metrics_df.select(
                F.lit(scope).alias("scope"), F.lit(kind).alias("model"), "*"
            )
            for kind, metrics_df in metrics_by_kind.items()
        ]

    features_by_service = for_each_service(
        spark, ALL_SERVICES, load_features, output_path
    )
    features_by_scope = {
        service.upper(): df for service, df in features_by_service.items()
    }
    features_by_scope[ALL_TOGETHER] = union_all(features_by_scope.values())
    dataset_futures = dict(
        zip(
            features_by_scope, run_as_futures(spark, prepare_dataset, features_by_scope)
        )
    )
    datasets = filter(
        None,
        (
            future.result()
            for future in dataset_futures.values()
            if not future.exception()
        ),
    )
    scopes_by_size = [
        dataset.name
        for dataset in sorted(datasets, key=lambda dataset: -dataset.row_count)
    ]
    fit_tasks = list(product(scopes_by_size, reversed(models.MODELS)))
    fit_futures = dict(
        zip(
            fit_tasks,
            run_as_futures(
                spark,
                fit_model,
                fit_tasks,
                models.max_concurrent_fits(spark, partitions),
            ),
        )
    )
    metrics_by_scope = run_skipping_failures(
        spark,
        evaluate_models,
        features_by_scope,
        report_to=f"{output_path}/unfitted",
        together=False,
    )
    metrics_dfs = [
        df for scope_metrics in metrics_by_scope.values() for df in scope_metrics
    ]
    summary_df = materialize(
        union_all(metrics_dfs or [spark.createDataFrame([], _SUMMARY_SCHEMA)])
    )
    rounded_df = summary_df.withColumns(
        {name: F.col(name).cast("decimal(38, 2)") for name in _MEASURED}
    )
    write_report(rounded_df, f"{output_path}/model_summary", ["scope", "model"])
    return summary_df


def train_demand_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    cutoff: str = FORECAST_FROM,
    kind: str = models.LEAFWISE,
    year: int = MODEL_YEAR,
    trees: int = models.TREES,
    partitions: int = models.PARTITIONS,
) -> DataFrame:
    """Train and save one model per service on the dates before ``cutoff``.

    Returns the ``catalogue`` table of saved models. It is written after the models, so scoring
    never mixes models from different runs. Services that fail are reported in ``left_out``.
    """
    if kind not in models.MODELS:
        raise ValueError(f"unknown model {kind!r}; choose from {list(models.MODELS)}")
    cutoff_date = date.fromisoformat(cutoff)
    poi_df = zone_poi_lookup(spark, data_dir)
    output_path = resolve_output_dir(spark, model_dir)
    run_id = f"run-{uuid.uuid4().hex}"

    def train_model(service: Service) -> tuple | None:
        features = _build_service_features(poi_df, data_dir, year, service.name)
        train_df = materialize(features.filter(F.col("pickup_date") < cutoff_date))
        dataset = models.prepare_dataset(service.name, train_df, False, partitions)
        if dataset is None:
            log.warning("service %s has too few demand rows for a model", service.name)
            return None
        model_subdir = f"{run_id}/{service.name}"
        models.fit_model(dataset, kind, trees).model.save(
            f"{output_path}/{model_subdir}"
        )
        train_mean = dataset.rows.agg(F.avg(TARGET)).first()[0]
        return (
            service.name,
            kind,
            cutoff_date,
            dataset.row_count,
            train_mean,
            model_subdir,
        )

    entries = list(
        filter(
            None,
            for_each_service(spark, ALL_SERVICES, train_model, output_path).values(),
        )
    )
    catalogue_df = spark.createDataFrame(entries, _CATALOGUE_SCHEMA).coalesce(1)
    return save_table(catalogue_df, f"{output_path}/catalogue")


def score_route_demand(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    year: int = MODEL_YEAR,
) -> DataFrame:
    """Predict demand on and after each saved model's cutoff date, without retraining.

    Includes the forecast RMSE and the RMSE of a baseline that always predicts the training mean.
    Services that fail are reported in ``unscored``.
    """
    catalogue = {
        row.service: row
        for row in read_table(spark, f"{model_dir}/catalogue").collect()
    }
    poi_df = zone_poi_lookup(spark, data_dir)

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((F.col(TARGET) - prediction) ** 2))

    def score_service(service: str) -> DataFrame:
        entry = catalogue[service]
        features = _build_service_features(poi_df, data_dir, year, service)
        model = models.load_model(spark, entry.kind, f"{model_dir}/{entry.folder}")
        forecast_df = model.predict(
            features.filter(F.col("pickup_date") >= entry.cutoff)
        )
        predictions_df = materialize(
            forecast_df.select(*DEMAND_KEYS, TARGET, "prediction")
        )
        metrics_df = predictions_df.groupBy("service").agg(
            F.lit(entry.train_rows).cast("bigint").alias("train_rows"),
            rmse(F.col("prediction")).alias("forecast_rmse"),
            rmse(F.lit(entry.train_mean)).alias("baseline_rmse"),
        )
        return join_lookup(predictions_df, metrics_df, "service")

    report_path = f"{resolve_output_dir(spark, output_dir)}/unscored"
    forecasts = run_skipping_failures(
        spark, score_service, catalogue, report_to=report_path
    )
    return union_all(
        forecasts.values() or [spark.createDataFrame([], _FORECAST_SCHEMA)]
    )


def forecast_route_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = FORECAST_FROM,
    kind: str = models.LEAFWISE,
    trees: int = models.TREES,
) -> DataFrame:
    """Run ``train_demand_models``, then ``score_route_demand`` with the saved models."""
    output_path = resolve_output_dir(spark, output_dir)
    train_demand_models(spark, data_dir, output_path, cutoff, kind, trees=trees)
    return score_route_demand(spark, data_dir, output_path, output_path)
