"""Evaluation jobs on a scored set built from the application table.

Without a model, the scored set is the stand-in of :mod:`creditlens.plans.model_input`
(score = 1 - EXT_SOURCE_2); ``classifier_results`` fits a real classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators import metrics
from creditlens.operators.calibration import calibrated
from creditlens.operators.model import fit_classifier, score_rows
from creditlens.operators.sampling import holdout_split
from creditlens.plans.model_input import ID, LABEL, model_input, stand_in_scored
from creditlens.sources.tables import read_table


def scored_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return stand_in_scored(read_table(spark, data_dir, "application"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of the scored set."""
    return metrics.confusion_matrix(scored_set(spark, data_dir))


def business_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business cost of the scored set: 0.9 per missed default, 0.1 per false alarm."""
    return metrics.business_cost(scored_set(spark, data_dir))


def decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score from which an application should count as a default, at the lowest business cost."""
    return metrics.cheapest_threshold(scored_set(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the positive class."""
    return metrics.threshold_metrics(scored_set(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve."""
    return metrics.roc_auc(scored_set(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-wise area under the precision-recall curve."""
    return metrics.average_precision(scored_set(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score down to full recall."""
    return metrics.pr_curve(scored_set(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at every distinct score."""
    return metrics.roc_curve(scored_set(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, cost and every metric in one row."""
    return metrics.evaluation_report(scored_set(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from 1,000 score bins, with its error bound."""
    return metrics.roc_auc_binned(scored_set(spark, data_dir), bins=1000)


def classifier_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix, precision-recall and ROC curve of a classifier on held-out clients.

    A logistic regression is fitted on the training split of the labelled
    clients and scored on the test split. One long table: figure
    'confusion' (label = cell, y = count), 'pr' (x = recall, y = precision)
    and 'roc' (x = fpr, y = tpr), each with its threshold.
    """
    rows, feats = model_input(read_table(spark, data_dir, "application"))
    split = holdout_split(rows, ID)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = fit_classifier(train, feats, LABEL)
    scored = score_rows(model, test, keep=[ID, LABEL]).withColumnRenamed(LABEL, "label")
    cm = metrics.confusion_matrix(scored)
    cells = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("double").alias("y")) for c in ("tn", "fp", "fn", "tp")])
    confusion = cm.select(F.explode(cells).alias("c")).select(
        F.lit("confusion").alias("figure"), F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("double").alias("x"), F.col("c.y").alias("y"), F.col("c.label").alias("label"),
    )
    pr = metrics.pr_curve(scored).select(
        F.lit("pr").alias("figure"), "threshold", F.col("recall").alias("x"), F.col("precision").alias("y"),
        F.lit(None).cast("string").alias("label"),
    )
    roc = metrics.roc_curve(scored).select(
        F.lit("roc").alias("figure"), "threshold", F.col("fpr").alias("x"), F.col("tpr").alias("y"),
        F.lit(None).cast("string").alias("label"),
    )
    return confusion.unionByName(pr).unionByName(roc)


def calibrated_default_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probabilities that agree with the defaults observed, for every client with a score, also those awaiting a decision."""
    app = read_table(spark, data_dir, "application").where(F.col("EXT_SOURCE_2").isNotNull() & ~F.isnan("EXT_SOURCE_2"))
    scored = app.select(ID, LABEL, (1 - F.col("EXT_SOURCE_2")).alias("score"))
    return calibrated(scored, "score", LABEL).select(ID, "score", "probability")
