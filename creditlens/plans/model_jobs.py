"""Model jobs: folds, oversampling, fitting, scoring, tuning and explanations.

The model input is the labelled application rows with complete numeric
features (see :mod:`creditlens.plans.model_input`); the tuning job uses the full
client feature table instead. Fitted models, trial histories and score tables
are published under the session's shared folder.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.columns import col, is_string
from creditlens.operators import explain, metrics
from creditlens.operators import model as ml
from creditlens.operators import sampling
from creditlens.plans.feature_jobs import feature_table
from creditlens.plans.model_input import ID, LABEL, complete_rows, model_input, scoring_input
from creditlens.session import job_dir, run_id
from creditlens.sources import store
from creditlens.sources.tables import read_table

SEED = 42
HOLDOUT_SEED = 7
FOLDS = 5
TRIALS = 10


def _input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    return model_input(read_table(spark, data_dir, "application"))


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled folds of the labelled clients, decided by seed and id alone."""
    rows, _ = _input(spark, data_dir)
    return sampling.kfold_assign(rows, ID, FOLDS, SEED).select(ID, LABEL, "fold")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A train / test split of the labelled clients (20% test), decided by seed and id alone."""
    rows, _ = _input(spark, data_dir)
    return sampling.holdout_split(rows, ID, 0.2, HOLDOUT_SEED).select(ID, "split")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled clients plus synthetic defaulters up to the size of the repaid class."""
    rows, feats = _input(spark, data_dir)
    return sampling.smote(rows, ID, LABEL, feats, seed=SEED)


def smote_oversample_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As smote_oversample, with neighbours searched within random-projection buckets."""
    rows, feats = _input(spark, data_dir)
    return sampling.smote(rows, ID, LABEL, feats, seed=SEED, approximate=True)


def oversampled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five oversampled training sets of cross-validation, as built once for all trials."""
    rows, feats = _input(spark, data_dir)
    sets = ml.build_fold_sets(rows, feats, LABEL, ID, FOLDS, SEED, oversample=True)
    parts = [
        sets.train[f].select(
            F.lit(f).cast("int").alias("fold"), F.col(ID).alias("row_id"), "synthetic", "parent_id", LABEL
        )
        for f in range(FOLDS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _save_model(spark: SparkSession, model: PipelineModel, name: str) -> str:
    path = f"{job_dir(spark, 'models', name)}/v={run_id()}"
    model.write().save(path)
    return path


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the labelled clients, save it and list its coefficients."""
    rows, feats = _input(spark, data_dir)
    model = ml.fit_classifier(rows, feats, LABEL, params={"regParam": 0.01})
    _save_model(spark, model, "fit_classifier")
    return spark.createDataFrame(ml.feature_weights(model, feats), "feature string, weight double")


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction and default probability of every client with complete features."""
    app = read_table(spark, data_dir, "application")
    rows, feats = model_input(app)
    model = ml.fit_classifier(rows, feats, LABEL, params={"regParam": 0.01})
    candidates, _ = scoring_input(app)
    return ml.score_rows(model, candidates, keep=[ID])


def cross_validated_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold held-out cost of one parameter setting, SMOTE on the training parts."""
    rows, feats = _input(spark, data_dir)
    sets = ml.build_fold_sets(rows, feats, LABEL, ID, FOLDS, SEED, oversample=True)
    return ml.cross_validated_cost(sets, feats, LABEL, params={"regParam": 0.01})


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten random settings of a logistic regression, each with its cross-validated cost."""
    rows, feats = _input(spark, data_dir)
    sets = ml.build_fold_sets(rows, feats, LABEL, ID, FOLDS, SEED, oversample=True)
    return ml.hyperparameter_search(sets, feats, ml.default_space(), LABEL, trials=TRIALS, seed=SEED)


# --------------------------------------------------------- tuning on the feature table


def _split_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Training and test rows of the labelled clients with all features in one column, and the features' names."""
    matrix = feature_table(spark, data_dir)
    feats = [f.name for f in matrix.schema.fields if f.name not in (ID, LABEL) and not is_string(f)]
    rows = ml.feature_vectors(matrix.where(col(LABEL).isin(0, 1)), feats, [ID, LABEL])
    split = sampling.holdout_split(rows, ID, 0.2, HOLDOUT_SEED)
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    return train, test, feats


def tune(spark: SparkSession, data_dir: str, estimator=None, space=None, oversample: bool = True) -> ml.TuningResult:
    """Search on the training split, refit on all training rows, score the test split.

    Missing features are filled from each training part (per fold, then all
    training rows for the refit) before oversampling.
    """
    train, test, feats = _split_vectors(spark, data_dir)
    space = space or ml.default_space()
    start = time.perf_counter()
    sets = ml.build_vector_sets(train, test, LABEL, ID, FOLDS, SEED, oversample)
    trials = ml.hyperparameter_search(sets.folds, [ml.VECTOR], space, LABEL, estimator, TRIALS, SEED)
    training_seconds = time.perf_counter() - start
    best = json.loads(trials.where("best").first()["params"])
    model = ml.fit_classifier(sets.train, [ml.VECTOR], LABEL, estimator, best)
    sets.unpersist()
    start = time.perf_counter()
    scored = ml.score_rows(model, sets.test, keep=[ID, LABEL]).withColumnRenamed(LABEL, "label").checkpoint()
    predict_seconds = time.perf_counter() - start
    report = metrics.evaluation_report(scored, training_rows=sets.folds.rows).select(
        F.lit(json.dumps(best, sort_keys=True)).alias("best_params"),
        F.lit(training_seconds).alias("training_seconds"),
        F.lit(predict_seconds).alias("predict_seconds"),
        "cost", "cost_per_row", "tn", "fp", "fn", "tp", "f1", "accuracy", "precision", "recall", "auc",
        "average_precision",
    )
    return ml.TuningResult(model, list(zip(feats, sets.medians, strict=True)), best, trials, report)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which kind of classifier costs the business least on the client features, all tuned under equal conditions.

    Keeps the best one's fitted model and the trials of all.
    """
    train, test, _ = _split_vectors(spark, data_dir)
    found = ml.compare_classifiers(train, test, ml.default_candidates(SEED), LABEL, ID, TRIALS, FOLDS, SEED)
    version = store.new_version(job_dir(spark, "models", "compared"))
    found.trials.coalesce(1).write.parquet(f"{version}/trials")
    found.model.write().save(f"{version}/model")
    found.report.coalesce(1).write.parquet(f"{version}/report")
    return spark.read.parquet(f"{version}/report")


def tuned_model_root(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "models", "tuned", hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])


def tune_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune by cross-validated business cost, refit, report test metrics; keep model and trials."""
    result = tune(spark, data_dir)
    version = store.new_version(tuned_model_root(spark, data_dir))
    result.trials.coalesce(1).write.parquet(f"{version}/trials")
    result.model.write().save(f"{version}/model")
    medians = [(i, name, median) for i, (name, median) in enumerate(result.medians)]
    spark.createDataFrame(medians, "place int, feature string, median double").coalesce(1).write.parquet(f"{version}/features")
    result.report.coalesce(1).write.parquet(f"{version}/report")
    return spark.read.parquet(f"{version}/report")


def _tuned_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, list[str], list[float]]:
    """The tuned model, the features it takes and what stands for each where it is missing."""
    root = tuned_model_root(spark, data_dir)
    version = store.current_version(spark, root, marker=f"report/{store.SUCCESS}")
    if version is None:
        tune_and_evaluate(spark, data_dir)
        version = store.current_version(spark, root, marker=f"report/{store.SUCCESS}")
    features = sorted(map(tuple, spark.read.parquet(f"{version}/features").collect()))  # a row for each feature
    return PipelineModel.load(f"{version}/model"), [name for _, name, _ in features], [median for *_, median in features]


def score_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clients awaiting a decision with the tuned model; list those it cannot take.

    Missing features get the training rows' medians. A client of whom no feature
    is known goes to the 'unscored' table with the reason. Both tables are
    published together.
    """
    model, feats, medians = _tuned_model(spark, data_dir)
    pending = ml.feature_vectors(feature_table(spark, data_dir).where(col(LABEL).isNull()), feats, [ID])
    known = F.exists(ml.VECTOR, lambda v: v.isNotNull())
    version = store.new_version(job_dir(spark, "scores"))
    pending.where(~known).select(ID, F.lit("no feature has a value").alias("reason")).write.parquet(f"{version}/unscored")
    scored = ml.score_rows(model, ml.filled_vectors(pending.where(known), medians), keep=[ID])
    scored.select(ID, "score", "prediction").write.parquet(f"{version}/scores")
    return spark.read.parquet(f"{version}/scores")


def group_decision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the tuned model turns down or misjudges some groups of clients more often than others.

    Judged are the clients held out from tuning, by gender, family status and decade of age.
    """
    model, _, medians = _tuned_model(spark, data_dir)
    _, test, _ = _split_vectors(spark, data_dir)
    scored = ml.score_rows(model, ml.filled_vectors(test, medians), keep=[ID, LABEL]).withColumnRenamed(LABEL, "label")
    decade = F.floor(-F.col("DAYS_BIRTH") / 365.25 / 10) * 10
    clients = read_table(spark, data_dir, "application").select(ID, "CODE_GENDER", "NAME_FAMILY_STATUS", decade.cast("string").alias("age"))
    return metrics.group_outcomes(scored.join(clients, ID), ["CODE_GENDER", "NAME_FAMILY_STATUS", "age"])


# ----------------------------------------------------------------- explanations


def lime_training_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile bins of each feature over the training clients, with their statistics."""
    rows, feats = _input(spark, data_dir)
    return explain.training_stats(rows, feats)


def _explain_setup(spark: SparkSession, data_dir: str, clients: Sequence[int] | None):
    """Model and bin statistics from all training clients, and the rows to explain: ``clients``, or the held-out split."""
    rows, feats = _input(spark, data_dir)
    model = ml.fit_classifier(rows, feats, LABEL, params={"regParam": 0.01})
    stats = explain.training_stats(rows, feats)
    if clients is None:
        chosen = sampling.holdout_split(rows, ID, 0.2, HOLDOUT_SEED).where(F.col("split") == "test")
    else:
        chosen = rows.where(col(ID).isin(list(clients)))
    return chosen, feats, stats, model


def lime_neighbourhood(spark: SparkSession, data_dir: str, clients: Sequence[int] | None = None) -> DataFrame:
    """5,000 scored, weighted perturbations around each of ``clients``, by default every held-out client."""
    chosen, feats, stats, model = _explain_setup(spark, data_dir, clients)
    return explain.neighbourhood(chosen, feats, stats, model, ID, seed=SEED)


def lime_explain(spark: SparkSession, data_dir: str, clients: Sequence[int] | None = None) -> DataFrame:
    """The ten locally most important feature conditions for each of ``clients``, by default every held-out client."""
    chosen, feats, stats, model = _explain_setup(spark, data_dir, clients)
    return explain.explain(chosen, feats, stats, model, ID, LABEL, seed=SEED)


def lime_explain_stability(spark: SparkSession, data_dir: str, clients: Sequence[int] | None = None) -> DataFrame:
    """How far the top conditions of each of ``clients`` agree over five seeds, by default of every held-out client.

    If they hardly do, 5,000 neighbours are too few for these clients.
    """
    chosen, feats, stats, model = _explain_setup(spark, data_dir, clients)
    return explain.stability(chosen, feats, stats, model, ID)
