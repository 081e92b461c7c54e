"""Quality of a scored set: confusion counts, business cost, curves and areas.

A scored set is any table with a 0/1 label, a 0/1 prediction and a ranking
score. Counts come from one aggregate. Curves and areas come from the
threshold table: one row per distinct score with the cumulative true and false
positives at or above it, from running totals over score ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.operators.running import running_totals

FN_WEIGHT = 0.9
FP_WEIGHT = 0.1


def _div0(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn and tp in one row, all four even when a class is absent."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def cost_columns(training_rows: Column | None = None, fn_weight: float = FN_WEIGHT, fp_weight: float = FP_WEIGHT) -> list[Column]:
    """cost over the training size (or the scored rows) and cost_per_row, from tn/fp/fn/tp."""
    weighted = F.lit(fn_weight) * F.col("fn") + F.lit(fp_weight) * F.col("fp")
    rows = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    divisor = training_rows if training_rows is not None else rows
    return [(weighted / divisor).alias("cost"), (weighted / rows).alias("cost_per_row")]


def business_cost(
    scored: DataFrame,
    training_rows: int | None = None,
    fn_weight: float = FN_WEIGHT,
    fp_weight: float = FP_WEIGHT,
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """(fn_weight * fn + fp_weight * fp) / N with N the training size, and per scored row."""
    n = F.lit(training_rows).cast("double") if training_rows is not None else None
    return confusion_matrix(scored, label, prediction).select(*cost_columns(n, fn_weight, fp_weight))


def rate_columns() -> list[Column]:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return [
        _div0(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        _div0(tp, tp + fp).alias("precision"),
        _div0(tp, tp + fn).alias("recall"),
        _div0(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def threshold_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy, precision, recall and F1 of the positive class; 0 for a zero denominator."""
    return confusion_matrix(scored, label, prediction).select(*rate_columns())


# ---------------------------------------------------------- threshold table


def threshold_table(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score: pos, neg, and tp, fp = positives, negatives scoring >= it.

    Also carries ``tp_above`` (positives strictly above).
    """
    by_score = (
        scored.where(F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("score"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) == 0).alias("neg"),
        )
    )
    falling = running_totals(by_score.withColumn("falling", -F.col("score")), "falling", ["pos", "neg"])
    tp, fp = F.col("pos_so_far"), F.col("neg_so_far")
    return falling.select("score", "pos", "neg", tp.alias("tp"), fp.alias("fp"), (tp - F.col("pos")).alias("tp_above"))


def cheapest_threshold(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """The score from which predicting a default costs least, in one row with its counts and costs.

    Candidates are every distinct score and null, which predicts no default at
    all. A missed default weighs nine false alarms; costs are compared in these
    whole numbers, so equal ones are equal, and go to the highest threshold, null
    first. ``cost_per_row_at_half`` is the cost of predicting a default above 0.5.
    Without rows the threshold and costs are null.
    """
    misses, alarms = round(FN_WEIGHT * 10), round(FP_WEIGHT * 10)
    table = threshold_table(scored, label, score)
    totals = table.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (("pos", "all_pos"), ("neg", "all_neg"))],
        F.coalesce(F.sum(F.when(F.col("score") <= 0.5, misses * F.col("pos")).otherwise(alarms * F.col("neg"))), F.lit(0)).alias("at_half"),
        # The cost beyond that of predicting no default: each default found saves nine, each false alarm costs one.
        F.min(F.struct((alarms * F.col("fp") - misses * F.col("tp")).alias("more"), (-F.col("score")).alias("falling"), "score", "tp", "fp")).alias("best"),
    )
    better = F.col("best.more") < 0
    tp, fp = (F.when(better, F.col(f"best.{c}")).otherwise(0) for c in ("tp", "fp"))
    rows = F.nullif(F.col("all_pos") + F.col("all_neg"), F.lit(0))
    return totals.select(
        F.when(better, F.col("best.score")).alias("threshold"),
        (F.col("all_neg") - fp).alias("tn"), fp.alias("fp"), (F.col("all_pos") - tp).alias("fn"), tp.alias("tp"),
        ((misses * (F.col("all_pos") - tp) + alarms * fp) / (10 * rows)).alias("cost_per_row"),
        (F.col("at_half") / (10 * rows)).alias("cost_per_row_at_half"),
    )


def ranking_areas(table: DataFrame) -> DataFrame:
    """``auc, average_precision`` of a threshold table, in one pass.

    The ROC area is P(random positive outscores random negative), ties counting
    half; NULL when only one class is present. Average precision is the sum over
    distinct scores of (recall gain) x precision; NULL without positives.
    """
    return table.agg(
        F.sum(F.col("neg") * (F.col("tp_above") + 0.5 * F.col("pos"))).alias("pairs"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("gains"),
        F.sum("pos").cast("double").alias("P"),
        F.sum("neg").alias("N"),
    ).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("pairs") / (F.col("P") * F.col("N"))).alias("auc"),
        F.when(F.col("P") > 0, F.col("gains") / F.col("P")).alias("average_precision"),
    )


def roc_auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC area."""
    return ranking_areas(threshold_table(scored, label, score)).select("auc")


def average_precision(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Step-wise area under the precision-recall curve."""
    return ranking_areas(threshold_table(scored, label, score)).select("average_precision")


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Precision and recall at each distinct score down to full recall, plus (recall 0, precision 1)."""
    t = threshold_table(scored, label, score)
    # Recall is complete from the lowest score of a positive.
    positives, stop = t.agg(F.sum("pos"), F.min(F.when(F.col("pos") > 0, F.col("score")))).first()
    body = t.where(F.col("score") >= F.lit(stop).cast("double")).select(
        F.col("score").alias("threshold"),
        _div0(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        _div0(F.col("tp"), F.lit(positives or 0)).alias("recall"),
    )
    spark = scored.sparkSession
    end = spark.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return body.unionByName(end)


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """False and true positive rates at each distinct score, plus the origin."""
    t = threshold_table(scored, label, score)
    positives, negatives = t.agg(F.sum("pos"), F.sum("neg")).first()
    body = t.select(
        F.col("score").alias("threshold"),
        _div0(F.col("fp"), F.lit(negatives or 0)).alias("fpr"),
        _div0(F.col("tp"), F.lit(positives or 0)).alias("tpr"),
    )
    spark = scored.sparkSession
    origin = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return body.unionByName(origin)


def roc_auc_binned(scored: DataFrame, bins: int = 1000, label: str = "label", score: str = "score") -> DataFrame:
    """Approximate ROC area from ``bins`` equal-width score bins, and its error bound.

    Pairs sharing a bin count one half; ``max_error`` is the share of
    positive-negative pairs that share a bin, which bounds the error. The bin
    table has at most ``bins`` rows, so its ordered sum is cheap.
    """
    s = F.col(score).cast("double")
    scored = scored.where(s.isNotNull())
    lo, hi = scored.agg(F.min(s), F.max(s)).first()
    if lo is None or hi == lo:
        b = F.lit(0)
    else:
        b = F.least(F.floor((s - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int"), F.lit(bins - 1))
    table = (
        scored.groupBy(b.alias("bin"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )
    w = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # At most ``bins`` rows: a bounded single-partition window.
    ranked = table.withColumn("above", F.coalesce(F.sum("pos").over(w), F.lit(0)))
    return ranked.agg(
        F.sum(F.col("neg") * (F.col("above") + 0.5 * F.col("pos"))).alias("pairs"),
        F.sum(F.col("pos") * F.col("neg")).alias("shared"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    ).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("pairs") / (F.col("P").cast("double") * F.col("N"))).alias("auc_approx"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("shared") / (F.col("P").cast("double") * F.col("N"))).alias("max_error"),
    )


def evaluation_report(
    scored: DataFrame,
    training_rows: int | None = None,
    label: str = "label",
    prediction: str = "prediction",
    score: str = "score",
) -> DataFrame:
    """Counts, cost and every metric in one row."""
    n = F.lit(training_rows).cast("double") if training_rows is not None else None
    auc, ap = ranking_areas(threshold_table(scored, label, score)).first()
    return confusion_matrix(scored, label, prediction).select(
        "tn", "fp", "fn", "tp", *cost_columns(n), *rate_columns(),
        F.lit(auc).cast("double").alias("auc"),
        F.lit(ap).cast("double").alias("average_precision"),
    )


def group_outcomes(scored: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """How often each group of clients is turned down or misjudged, one row per value of each attribute.

    ``scored`` holds ``label`` and ``prediction`` (0 or 1) and the text columns
    ``attributes``. A rate without clients to divide by is null.
    """
    groups = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in attributes])).alias("group")
    outcomes = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = [F.count_if((F.col("label") == y) & (F.col("prediction") == p)).alias(name) for name, (y, p) in outcomes.items()]
    found = scored.select("label", "prediction", groups).groupBy("group.attribute", "group.value").agg(*counts)
    tn, fp, fn, tp = map(F.col, outcomes)
    return found.withColumns({
        "turned_down": F.try_divide(fp + tp, tn + fp + fn + tp),
        "false_alarms": F.try_divide(fp, fp + tn),
        "missed": F.try_divide(fn, fn + tp),
        "cost_per_row": F.try_divide(FN_WEIGHT * fn + FP_WEIGHT * fp, tn + fp + fn + tp),
    })
