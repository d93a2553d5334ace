"""Classification metrics over (label, prediction, score) rows, per group.

Zero denominators give 0 for precision, recall and F1. ROC AUC and the PR
curve are exact: they count, per distinct score, positives and negatives with
a lower score through ``cumulative_below``; ties count one half in AUC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.aggregates import cumulative_below
from panelcast.operators.relational import join_keys


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, by: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 from tn, fp, fn, tp."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return (counts
            .withColumn("accuracy", _ratio(tp + tn, tp + tn + fp + fn))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                     F.col("precision") + F.col("recall"))))


def classification_metrics(df: DataFrame, by: list[str], label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    return with_rates(confusion_counts(df, by, label, prediction))


def score_counts(df: DataFrame, by: list[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per group and distinct score, with the counts
    of each below that score."""
    counts = df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    return cumulative_below(counts, by, score, ["pos", "neg"])


def roc_auc(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group: positives, negatives and the exact ROC AUC (probability that
    a random positive outscores a random negative, ties one half); null when a
    class is absent. Summed as integers and divided once."""
    counts = score_counts(df, by, score, label)
    twice_wins = F.sum(F.col("pos") * (2 * F.col("neg_below") + F.col("neg")))
    agg = counts.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                  twice_wins.alias("_w2"))
    den = 2 * F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*by, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_w2").cast("double") / den).alias("auc"))


def pr_curve(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per group and distinct score s (predict positive when score >= s): tp,
    fp, precision, recall (0 without positives) and F1 (0 when both are 0)."""
    counts = score_counts(df, by, score, label)
    keys = by or []
    if not keys:
        counts, keys = counts.withColumn("_all", F.lit(0)), ["_all"]
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    cur = join_keys(counts, totals, keys)
    tp = F.col("_P") - F.col("pos_below")
    fp = F.col("_N") - F.col("neg_below")
    out = cur.select(*by, F.col(score).alias("threshold"), tp.alias("tp"), fp.alias("fp"), "_P")
    out = (out.withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp")))
           .withColumn("recall", _ratio(F.col("tp"), F.col("_P"))))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall"))).drop("_P")


def best_f1_threshold(curve: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the curve row with the greatest F1; ties to the lowest threshold."""
    best = F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                    F.struct(F.col("f1"), -F.col("threshold"))).alias("b")
    return curve.groupBy(*by).agg(best).select(*by, "b.*")


def precision_floor_threshold(curve: DataFrame, by: list[str], floor: float = 0.4) -> DataFrame:
    """Per group, the row with the highest recall among rows with precision at
    or above ``floor``; ties to the lowest threshold; no row if none qualifies."""
    best = F.max_by(F.struct("threshold", "precision", "recall"),
                    F.struct(F.col("recall"), -F.col("threshold"))).alias("b")
    return curve.filter(F.col("precision") >= floor).groupBy(*by).agg(best).select(*by, "b.*")


def mean_squared_error(df: DataFrame, by: list[str], label: str = "label", score: str = "score") -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                               F.avg(F.pow(F.col(label) - F.col(score), 2)).alias("mse"))
