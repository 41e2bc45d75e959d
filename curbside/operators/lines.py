"""Per-group least-squares linear regression of demand, fitted in a single aggregation pass."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.demand import FEATURES, TARGET, feature_array
from curbside.operators.joins import join_lookup

# Keeps the normal equations solvable when indicator features are collinear, with negligible bias.
RIDGE_PENALTY = 1e-6


def fit_linear_models(train_df: DataFrame, group_col: str) -> DataFrame:
    """Fit one model per group, returning feature and target ``means`` and feature ``weights``.

    Spark computes each group's covariance matrix. Only that small matrix is collected and solved
    on the driver, using standardised features. Constant features get a weight of zero.
    """
    columns = (*FEATURES, TARGET)
    moments = (
        train_df.select(
            group_col,
            *columns,
            F.posexplode(feature_array(columns)).alias("index", "x"),
        )
        .groupBy(group_col, "index")
        .agg(
            F.avg("x"),
            F.min("x") < F.max("x"),
            *(F.covar_pop("x", name) for name in columns),
        )
    )
    group_moments = defaultdict(list)
    for group, _, *row in sorted(moments.collect()):
        group_moments[group].append(row)
    models = [
        {group_col: group, **_solve_normal_equations(np.array(rows, float))}
        for group, rows in group_moments.items()
    ]
    array_type = pa.list_(pa.float64())
    schema = pa.schema(
        {group_col: pa.string(), "means": array_type, "weights": array_type}
    )
    return train_df.sparkSession.createDataFrame(pa.Table.from_pylist(models, schema))


def _solve_normal_equations(moments: np.ndarray) -> dict[str, np.ndarray]:
    means, covariances = moments[:, 0], moments[:, 2:]
    varying_idx = np.flatnonzero(moments[:-1, 1])
    stddevs = np.sqrt(covariances[varying_idx, varying_idx])
    correlations = covariances[np.ix_(varying_idx, varying_idx)] / np.outer(
        stddevs, stddevs
    )
    system = correlations + RIDGE_PENALTY * np.eye(len(varying_idx))
    weights = np.zeros(len(FEATURES))
    weights[varying_idx] = (
        np.linalg.solve(system, covariances[varying_idx, -1] / stddevs) / stddevs
    )
    return {"means": means, "weights": weights}


def predict_linear(df: DataFrame, models: DataFrame, group_col: str) -> DataFrame:
    """Add a ``prediction`` column, which is null for groups without a fitted model."""
    terms = " + ".join(
        f"weights[{i}] * ({name} - means[{i}])" for i, name in enumerate(FEATURES)
    )
    prediction = F.expr(f"means[{len(FEATURES)}] + {terms}")
    return (
        join_lookup(df, models, group_col)
        .withColumn("prediction", prediction)
        .drop("means", "weights")
    )
