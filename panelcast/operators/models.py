"""Model-side operators: time-ordered folds, standardisation, class weights,
least squares from aggregated normal equations, and MLlib classifiers.

Only model-sized results (moments, coefficient vectors, fitted models) reach
the driver; rows stay in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark import SparkContext
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered_by_time(df: DataFrame, time_col: str, tie_col: str) -> DataFrame:
    """Add ``_row``: 0-based position in ``(time_col, tie_col)`` order.

    Rows are counted per time value, the counts are accumulated over the
    (short) list of time values, and each row adds its rank within its time
    value. No step sorts all rows in one partition."""
    per_time = df.groupBy(time_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_time.select(time_col, F.coalesce(F.sum("_n").over(
        Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(time_col).orderBy(tie_col)) - 1
    return (df.withColumn("_within", within).join(offsets, on=time_col)
            .withColumn("_row", F.col("_offset") + F.col("_within")).drop("_within", "_offset"))


def fold_bounds(n: int, k: int = 3) -> list[tuple[int, int]]:
    """Expanding-window folds: fold i tests rows [n - (k - i) t, n - (k - i - 1) t)
    with t = n div (k + 1), and trains on every row before its test rows."""
    t = n // (k + 1)
    return [(n - (k - i) * t, n - (k - i - 1) * t) for i in range(k)]


def moments(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (a deviation of 0 becomes 1)."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = {}
    for c in columns:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], sd if sd else 1.0)
    return out


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], prefix: str = "z_") -> DataFrame:
    return df.select("*", *[((F.col(c) - m) / s).alias(f"{prefix}{c}") for c, (m, s) in stats.items()])


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Per label value: rows and weight n / (classes x rows)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = df.select(F.count(F.lit(1))).scalar()
    c = counts.select(F.count(F.lit(1))).scalar()
    return counts.select(label, "rows", (n / (c * F.col("rows"))).alias("weight"))


def least_squares(df: DataFrame, features: list[str], label: str) -> tuple[float, np.ndarray]:
    """Unregularised least squares with intercept from one aggregation of
    X'X and X'y; the minimum-norm solution when features are collinear."""
    cols = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    p = len(cols)
    aggs = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(cols[i] * F.col(label)).alias(f"xy_{i}") for i in range(p)]
    row = df.agg(*aggs).first()
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(p)])
    beta = np.linalg.pinv(xtx, rcond=1e-12) @ xty
    return float(beta[0]), beta[1:]


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(df)


def positive_probability(df: DataFrame, col: str = "probability", out: str = "score") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col(col))[1])


def logistic(weight_col: str | None, reg: float, max_iter: int = 2000, tol: float = 1e-10) -> LogisticRegression:
    """L2 logistic regression whose objective is ``reg`` x ||b||^2 / 2 plus the
    weighted mean log loss; the intercept is not penalised."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol)
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr


# Reference hyper-parameters of the classifiers, mapped to their MLlib settings.
FOREST_PRESET = {"numTrees": 100, "maxDepth": 10, "minInstancesPerNode": 3, "featureSubsetStrategy": "sqrt"}
BOOSTED_PRESET = {"stepSize": 0.01, "maxIter": 400, "maxDepth": 6, "minInstancesPerNode": 40, "maxBins": 255}
PATIENCE = 30
#: Each task of a boosting round counts all bins of all features for each tree node, and these counts are merged.
#: That costs as much as some ten thousand rows, so fewer rows are not worth a task.
BOOSTING_TASK_ROWS = 30_000
# MLlib's perceptron has no L2 penalty or validation-based stopping; a short
# iteration budget stands in for early stopping.
MLP_PRESET = {"hidden": 100, "maxIter": 40, "stepSize": 0.03}


def forest(weight_col: str | None, seed: int = 42, **params) -> RandomForestClassifier:
    settings = {**FOREST_PRESET, **params}
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", seed=seed, **settings)
    return rf.setWeightCol(weight_col) if weight_col else rf


def best_round(losses: list[float], patience: int = PATIENCE) -> int:
    """The round (from 1) with the least loss before ``patience`` rounds in a
    row brought no lower one. Without any loss to compare, the last round."""
    best, least = len(losses), float("inf")
    for number, loss in enumerate(losses, start=1):
        if loss < least:
            best, least = number, loss
        elif number - best >= patience:
            break
    return best


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The boosted model as it stood after its first ``n`` rounds."""
    java, fitted, fitted_weights = model._java_obj, model._java_obj.trees(), model.treeWeights
    gateway = SparkContext._active_spark_context._gateway
    trees = gateway.new_array(gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    weights = gateway.new_array(gateway.jvm.double, n)
    for i in range(n):
        trees[i], weights[i] = fitted[i], fitted_weights[i]
    cut = gateway.jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        java.uid(), trees, weights, model.numFeatures, model.numClasses)
    return model._copyValues(GBTClassificationModel(cut))


class HeldOutBoosting(Estimator):
    """Boosted trees fitted on the rows where ``held_out`` is false and cut back
    to the round that did best on the others. MLlib's own validation stops at
    the first round without improvement, which a noisy loss reaches early."""

    def __init__(self, trees: GBTClassifier, held_out: str, patience: int = PATIENCE):
        super().__init__()
        self.trees, self.held_out, self.patience = trees, held_out, patience

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        rows = dataset.where(~F.col(self.held_out))
        model = self.trees.fit(rows.coalesce(max(1, -(-rows.count() // BOOSTING_TASK_ROWS))))
        losses = model.evaluateEachIteration(dataset.where(self.held_out))
        return first_trees(model, best_round(losses, self.patience))


def boosted(weight_col: str | None, validation_col: str | None, seed: int = 42, patience: int = PATIENCE,
            **params) -> Estimator:
    gbt = GBTClassifier(featuresCol="features", labelCol="label", seed=seed, **{**BOOSTED_PRESET, **params})
    if weight_col:
        gbt = gbt.setWeightCol(weight_col)
    return HeldOutBoosting(gbt, validation_col, patience) if validation_col else gbt


def perceptron(n_features: int, seed: int = 42, **params) -> MultilayerPerceptronClassifier:
    settings = {**MLP_PRESET, **params}
    return MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="label", seed=seed,
        layers=[n_features, settings["hidden"], 2], maxIter=settings["maxIter"], stepSize=settings["stepSize"])
