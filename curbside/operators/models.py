"""Route demand models: linear regression and MLlib gradient-boosted trees."""

from __future__ import annotations

import math
import time
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.demand import (
    SEED,
    TARGET,
    TEST,
    TEST_FRACTION,
    TRAIN,
    feature_array,
    deterministic_random,
    add_train_test_split,
)
from curbside.operators.lines import fit_linear_models, predict_linear
from curbside.sources.parquet_tables import read_table
from curbside.workspace import materialize

LINEAR, LEAFWISE, DEPTHWISE = MODELS = (
    "linear",
    "boosted_leafwise",
    "boosted_depthwise",
)

MIN_ROWS = 20
TREES = 100
LEARNING_RATE = 0.1

# MLlib fits each tree to twice the residual, so halve the step to get an effective LEARNING_RATE.
STEP_SIZE = LEARNING_RATE / 2

# A depth of 5 allows 32 leaves.
TREE_SHAPES = {
    LEAFWISE: {"maxDepth": 5, "minInstancesPerNode": 20},
    DEPTHWISE: {"maxDepth": 6},
}

# Enough bins per feature for a tree to isolate a single zone ID.
BINS = 256

# MLlib samples split thresholds per partition, so the partition count affects the model and must
# not depend on data size or core count. A service has at most 25 million route-day rows per year.
PARTITIONS = 4

# Boosting runs hundreds of short jobs, leaving cores free for other fits in between.
CORES_PER_PARTITION = 0.75


@dataclass(frozen=True)
class ModelDataset:
    """The demand rows for one model, each labelled with its train/test ``split``."""

    name: str
    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class LinearModel:
    """A linear model, stored as a single row of means and weights."""

    table: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return predict_linear(
            rows.withColumn("model", F.lit(LINEAR)), self.table, "model"
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.table.write.parquet(path)


@dataclass(frozen=True)
class BoostedTreesModel:
    """A gradient-boosted trees model."""

    fitted: GBTRegressionModel

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.fitted.transform(_with_feature_vector(rows))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.fitted.save(path)


def load_model(
    spark: SparkSession, kind: str, path: str
) -> LinearModel | BoostedTreesModel:
    """Load a saved model of the given ``kind`` from ``path``."""
    return (
        LinearModel(read_table(spark, path))
        if kind == LINEAR
        else BoostedTreesModel(GBTRegressionModel.load(path))
    )


def _with_feature_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(feature_array()))


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its predictions for the full dataset, and the training time."""

    model: LinearModel | BoostedTreesModel
    predictions: DataFrame
    seconds: float


def prepare_dataset(
    name: str, demand: DataFrame, holdout: bool = True, partitions: int = PARTITIONS
) -> ModelDataset | None:
    """Split and checkpoint demand rows for training, or return None if there are too few.

    With ``holdout``, the train and test splits are both non-empty, so models can always be
    compared on both.
    """
    rand = deterministic_random()
    row_count, min_rand, max_rand = demand.agg(
        F.count("*"), F.min(rand), F.max(rand)
    ).first()
    if row_count < MIN_ROWS:
        return None
    test_fraction = (
        min(max(TEST_FRACTION, math.nextafter(min_rand, 1.0)), max_rand)
        if holdout
        else 0.0
    )
    rows = (
        add_train_test_split(demand, test_fraction)
        .repartition(partitions, rand)
        .sortWithinPartitions(rand)
    )
    return ModelDataset(name, materialize(rows), row_count)


def max_concurrent_fits(spark: SparkSession, partitions: int = PARTITIONS) -> int:
    """Return how many fits the executors can run at once without queueing inflating their timings.

    Local mode is limited to one, because tasks share cores and memory with the driver.
    """
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        return 1
    return max(1, int(sc.defaultParallelism / (partitions * CORES_PER_PARTITION)))


def fit_model(scope: ModelDataset, kind: str, trees: int = TREES) -> FitResult:
    """Fit a trip count model on the training split only, then predict on the full dataset."""
    train_df = scope.rows.filter(F.col("split") == TRAIN)
    start_time = time.perf_counter()
    if kind == LINEAR:
        model = LinearModel(
            fit_linear_models(train_df.withColumn("model", F.lit(LINEAR)), "model")
        )
    else:
        estimator = GBTRegressor(
            labelCol=TARGET,
            maxIter=trees,
            stepSize=STEP_SIZE,
            maxBins=BINS,
            seed=SEED,
            **TREE_SHAPES[kind],
        )
        # Checkpoint to avoid deserializing the feature vector plan in every task at every level.
        features_df = materialize(
            _with_feature_vector(train_df).select("features", TARGET)
        )
        model = BoostedTreesModel(estimator.fit(features_df))
    fit_seconds = time.perf_counter() - start_time
    return FitResult(model, model.predict(scope.rows), fit_seconds)


def _when_split(split: str, value: Column) -> Column:
    return F.when(F.col("split") == split, value)


def rmse(split: str) -> Column:
    """Return an aggregate expression for the root mean squared error on the given split."""
    return F.sqrt(F.avg(_when_split(split, (F.col(TARGET) - F.col("prediction")) ** 2)))


def score(fit_result: FitResult) -> DataFrame:
    """Return one row of error metrics, including the holdout RMSE of a training-mean baseline."""
    target = F.col(TARGET)
    bias = F.avg(_when_split(TEST, target)) - F.avg(_when_split(TRAIN, target))
    return fit_result.predictions.agg(
        F.count("*").alias("row_count"),
        F.stddev_pop(target).alias("target_std"),
        rmse(TRAIN).alias("train_rmse"),
        rmse(TEST).alias("holdout_rmse"),
        F.sqrt(F.var_pop(_when_split(TEST, target)) + bias**2).alias("baseline_rmse"),
        F.lit(fit_result.seconds).alias("fit_seconds"),
    )
