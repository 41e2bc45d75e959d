"""Feature table, train/test split and feature scaling for daily route demand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.enrich import (
    POI_FLAGS,
    WEATHER_COLUMNS,
    add_poi_flags,
    add_weather,
)
from curbside.operators.joins import join_lookup
from curbside.operators.schema import add_date
from curbside.workspace import materialize

DEMAND_KEYS = ("service", "pickup_date", "pulocationid", "dolocationid")

# Input columns for all models, in feature vector order.
FEATURES = (
    "trip_distance",
    "pulocationid",
    "dolocationid",
    *WEATHER_COLUMNS,
    *POI_FLAGS,
)
TARGET = "trip_count"

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
SEED = 42


def route_demand(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate trip count and mean distance by service, day and route.

    Days with incomplete weather data are dropped.
    """
    demand = (
        add_date(trips)
        .na.drop(subset=["pulocationid", "dolocationid", "trip_distance"])
        .groupBy(*DEMAND_KEYS)
        .agg(F.count("*").alias(TARGET), F.avg("trip_distance").alias("trip_distance"))
    )
    return add_weather(demand, weather).na.drop(subset=list(WEATHER_COLUMNS))


def add_poi_features(demand: DataFrame, poi_lookup: DataFrame) -> DataFrame:
    """Add the eight point-of-interest flags as doubles and select the model columns."""
    return (
        add_poi_flags(demand, poi_lookup)
        .withColumns({flag: F.col(flag).cast("double") for flag in POI_FLAGS})
        .select(*dict.fromkeys([*DEMAND_KEYS, TARGET, *FEATURES]))
    )


def feature_array(features: Sequence[str] = FEATURES) -> Column:
    """Assemble the feature columns into an ``array<double>``."""
    return F.array(*(F.col(feature).cast("double") for feature in features))


def deterministic_random(seed: int = SEED) -> Column:
    """Hash the row key to a value in [0, 1), independent of row order, partitioning and retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *DEMAND_KEYS), 11) / float(
        2**53
    )


def add_train_test_split(
    demand: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for a reproducible random fraction of rows, otherwise 'train'."""
    return demand.withColumn(
        "split",
        F.when(deterministic_random(seed) < test_fraction, TEST).otherwise(TRAIN),
    )


def standardize(
    df: DataFrame, group_col: str = "service", features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``scaled``: z-scores using each group's training mean and population standard deviation.

    Features that are constant in training are only centred. Groups without training rows get null.
    """

    def compute_stats(feature: str) -> Column:
        has_variance = F.min(feature) < F.max(feature)
        return F.struct(
            F.when(has_variance, F.avg(feature))
            .otherwise(F.min(feature))
            .alias("mean"),
            F.when(has_variance, F.stddev_pop(feature))
            .otherwise(1.0)
            .alias("deviation"),
        )

    train_df = df.filter(F.col("split") == TRAIN)
    group_stats = materialize(
        train_df.groupBy(group_col).agg(
            F.array(*map(compute_stats, features)).alias("_scales")
        )
    )
    stats = F.col("_scales")
    z_scores = [
        (F.col(feature) - stats[index]["mean"]) / stats[index]["deviation"]
        for index, feature in enumerate(features)
    ]
    return (
        join_lookup(df, group_stats, group_col)
        .withColumn("scaled", F.when(stats.isNotNull(), F.array(*z_scores)))
        .drop("_scales")
    )
