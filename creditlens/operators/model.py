"""Fit, score, cross-validate and tune binary MLlib classifiers against a business cost.

Any binary ``pyspark.ml`` classifier works: it is wrapped in a pipeline after a
``VectorAssembler`` of the feature columns. The loss of a parameter setting is
the mean over five folds of ``(0.9 fn + 0.1 fp) / N`` on each held-out fold, N
being the size of the whole training set.

Oversampling happens on each fold's training part only, and those five
oversampled sets are built once, checkpointed to the shared folder and reused
by every trial: 6 SMOTE runs per tuning (5 folds + the final refit) instead of
one per fit. Fold fits run from a small thread pool so their Spark jobs overlap.
"""

from __future__ import annotations

import json
import time
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import col
from creditlens.operators.metrics import FN_WEIGHT, FP_WEIGHT, confusion_matrix, evaluation_report
from creditlens.operators.sampling import DEFAULT_BLOCK_ROWS, kfold_assign, smote
from creditlens.session import shared_dir

FEATURES = "__features"
VECTOR = "feature_values"
PART_BYTES = 32 << 20
FIT_PART_BYTES = 128 << 20  # of a fold's training rows: other fits use the other cores, and each of their many steps starts a task for each part
MEDIAN_ROWS = 5000  # that tell about where medians lie
FIT_BYTES = 8 << 30  # of training rows that fits running at once hold in the cluster's memory
TRIALS_AT_ONCE = 3  # whose jobs share the cluster
SETS_AT_ONCE = 3  # as building one has many short steps


def _q(name: str) -> str:
    """A column name quoted for a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def default_classifier(label_col: str = "TARGET") -> Estimator:
    return LogisticRegression(featuresCol=FEATURES, labelCol=label_col, maxIter=50)


def default_space() -> dict:
    """A search space for logistic regression: regularisation strength and mix."""
    return {
        "regParam": ("loguniform", 1e-4, 1.0),
        "elasticNetParam": ("uniform", 0.0, 1.0),
        "fitIntercept": ("choice", [True]),
    }


def _pipeline(estimator: Estimator, feature_cols: Sequence[str], label_col: str) -> Pipeline:
    ready = list(feature_cols) == [VECTOR]  # all features are in a vector already
    est = estimator.copy({estimator.getParam("featuresCol"): VECTOR if ready else FEATURES, estimator.getParam("labelCol"): label_col})
    if ready:
        return Pipeline(stages=[est])
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol=FEATURES, handleInvalid="error")
    return Pipeline(stages=[assembler, est])


def fit_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str = "TARGET",
    estimator: Estimator | None = None,
    params: Mapping[str, object] | None = None,
    oversample: bool = False,
    id_col: str = "SK_ID_CURR",
    seed: int = 42,
) -> PipelineModel:
    """Fit a classifier with the given parameters, optionally on SMOTE-oversampled rows."""
    estimator = estimator or default_classifier(label_col)
    train = df
    if oversample:
        train = smote(df, id_col, label_col, feature_cols, seed=seed)
    pipe = _pipeline(estimator, feature_cols, label_col)
    return pipe.fit(train, _stage_params(pipe, params or {}))


def _stage_params(pipe: Pipeline, params: Mapping[str, object]) -> dict:
    est = pipe.getStages()[-1]
    return {est.getParam(k): v for k, v in params.items()}


def feature_weights(model: PipelineModel, feature_cols: Sequence[str]) -> list[tuple[str, float]]:
    """Coefficients of linear models, else feature importances of tree models."""
    fitted = model.stages[-1]
    if hasattr(fitted, "coefficients"):
        values = fitted.coefficients.toArray()
    elif hasattr(fitted, "featureImportances"):
        values = fitted.featureImportances.toArray()
    else:
        raise TypeError(f"{type(fitted).__name__} exposes neither coefficients nor importances")
    return [(c, float(v)) for c, v in zip(feature_cols, values)]


def score_rows(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("SK_ID_CURR",)) -> DataFrame:
    """Prediction (0/1) and score: P(class 1), else the decision margin, else the prediction."""
    fitted = model.stages[-1]
    out = model.transform(df)
    if fitted.hasParam("probabilityCol") and fitted.getOrDefault("probabilityCol") in out.columns:
        score = vector_to_array(F.col(fitted.getOrDefault("probabilityCol")))[1]
    elif fitted.hasParam("rawPredictionCol") and fitted.getOrDefault("rawPredictionCol") in out.columns:
        score = vector_to_array(F.col(fitted.getOrDefault("rawPredictionCol")))[1]
    else:
        score = F.col(fitted.getOrDefault("predictionCol")).cast("double")
    return out.select(
        *[col(c) for c in keep],
        F.col(fitted.getOrDefault("predictionCol")).cast("int").alias("prediction"),
        score.cast("double").alias("score"),
    )


# ------------------------------------------------------------ cross-validation


@dataclass
class FoldSets:
    """Training rows (oversampled or not) and held-out rows of each fold, reusable across trials."""

    folds: int
    train: dict[int, DataFrame] = field(default_factory=dict)
    held_out: dict[int, DataFrame] = field(default_factory=dict)
    rows: int = 0
    fits_at_once: int = 15

    def unpersist(self) -> None:
        for df in [*self.train.values(), *self.held_out.values()]:
            df.unpersist()


def build_fold_sets(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str = "TARGET",
    id_col: str = "SK_ID_CURR",
    folds: int = 5,
    seed: int = 42,
    oversample: bool = True,
) -> FoldSets:
    """Assign folds and build each fold's training set once (oversampling its training part only).

    Each training set is checkpointed to the shared checkpoint folder, which cuts
    its lineage and keeps it readable after the loss of an executor. Wide tables
    with missing values are for :func:`build_vector_sets`.
    """
    shared_dir(df.sparkSession)
    cols = [id_col, label_col, *feature_cols]
    base = df.select(*[col(c) for c in cols])
    assigned = kfold_assign(base, id_col, folds, seed).checkpoint()
    sets = FoldSets(folds, rows=assigned.count())
    largest_id = assigned.agg(F.max(F.col(id_col))).first()[0]
    for f in range(folds):
        part = assigned.where(F.col("fold") != f).drop("fold")
        held = assigned.where(F.col("fold") == f).drop("fold")
        if oversample:
            part = smote(part, id_col, label_col, feature_cols, seed=seed, largest_id=largest_id).withColumnRenamed("row_id", id_col)
        sets.train[f] = part.checkpoint()
        sets.held_out[f] = held
    return sets


# ------------------------------------------------------------ features as one column


def feature_vectors(df: DataFrame, feature_cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Columns ``keep`` and ``VECTOR``, an array of all features with null for whatever is no finite number."""
    values = ", ".join(f"CAST({_q(c)} AS DOUBLE)" for c in feature_cols)
    finite = f"transform(array({values}), v -> IF(isnan(v) OR abs(v) = double('inf'), NULL, v)) AS {VECTOR}"
    return df.selectExpr(*map(_q, keep), finite)


def filled_vectors(rows: DataFrame, medians: Sequence[float], as_vector: bool = True) -> DataFrame:
    """``rows`` with ``VECTOR`` complete, as a classifier takes it or still as an array."""
    fill = F.lit([float(m) for m in medians])
    values = F.transform(VECTOR, lambda v, i: F.coalesce(v, F.get(fill, i)))
    return rows.withColumn(VECTOR, array_to_vector(values) if as_vector else values)


@dataclass
class VectorSets:
    """Fold sets, the whole training set and the test set, with what their missing features were filled with."""

    folds: FoldSets
    train: DataFrame
    test: DataFrame
    medians: list[float]

    def unpersist(self) -> None:
        self.folds.unpersist()
        self.train.unpersist()


def _medians(rows: DataFrame, count: int, width: int, folds: int) -> list[list[float]]:
    """The lower median of each feature outside each fold, then over all rows; 0 where there is no value.

    A few rows tell between which bounds a feature's medians lie. All rows are then
    counted, and only values within the bounds are gathered to find the exact ones.
    """
    if not width:
        return [[] for _ in range(folds + 1)]
    few = rows.select(VECTOR).sample(min(1.0, MEDIAN_ROWS / max(count, 1)), seed=0).limit(2 * MEDIAN_ROWS).toPandas()[VECTOR]
    few = np.array([*few], dtype=float).reshape(-1, width)
    bounds = np.tile([[-np.inf], [np.inf]], width)
    for j in range(width):
        known = few[~np.isnan(few[:, j]), j]
        margin = 3 / np.sqrt(max(len(known), 1))  # six standard errors
        if margin < 0.5:
            bounds[:, j] = np.quantile(known, [0.5 - margin, 0.5 + margin])

    def find(bounds: np.ndarray, places: Sequence[int]) -> dict[int, list[float | None]]:
        low, high = bounds

        def count_values(batches):
            for pdf in batches:
                values, fold = np.array([*pdf[VECTOR]], dtype=float).reshape(-1, width), pdf["fold"].to_numpy()
                out = []
                for f in np.unique(fold):
                    own = values[fold == f]
                    known, below, near = (~np.isnan(own)).sum(axis=0), (own < low).sum(axis=0), (own >= low) & (own <= high)
                    for j in places:
                        if known[j]:
                            out.append((j, f, known[j], below[j], *np.unique(own[near[:, j], j], return_counts=True)))
                yield pd.DataFrame(out, columns=["place", "fold", "known", "below", "near", "times"])

        def pick(pdf: pd.DataFrame) -> pd.DataFrame:
            found = []
            for f in [*range(folds), None]:
                part = pdf[pdf["fold"] != f] if f is not None else pdf
                rank = (part["known"].sum() + 1) // 2 - part["below"].sum()
                near, times = (np.concatenate([[], *part[c]]) for c in ("near", "times"))
                order = np.argsort(near)
                at = np.searchsorted(np.cumsum(times[order]), rank)
                outside = rank < 1 or at == len(near)
                found.append(0.0 if part.empty else None if outside else float(near[order[at]]))
            return pd.DataFrame({"place": [pdf["place"].iloc[0]], "medians": [found]})

        counted = rows.select("fold", VECTOR).mapInPandas(
            count_values, "place int, fold int, known long, below long, near array<double>, times array<long>"
        )
        return {r.place: r.medians for r in counted.groupBy("place").applyInPandas(pick, "place int, medians array<double>").collect()}

    found = find(bounds, range(width))  # a row for each feature
    missed = [j for j, medians in found.items() if None in medians]
    if missed:  # the few rows were unlike the others
        found |= find(np.tile([[-np.inf], [np.inf]], width), missed)
    return [[found[j][s] if j in found else 0.0 for j in range(width)] for s in range(folds + 1)]


def build_vector_sets(
    train: DataFrame, test: DataFrame, label_col: str = "TARGET", id_col: str = "SK_ID_CURR", folds: int = 5, seed: int = 42, oversample: bool = True
) -> VectorSets:
    """Fold sets, whole training set and test set of rows with ``VECTOR``, ready for any number of classifiers.

    Missing features get the median of the training rows of each set, found for
    all sets together, or 0 where these have no value. Oversampling follows, on
    training rows only. All sets are checkpointed to the shared folder.
    """
    shared_dir(train.sparkSession)
    # Read many times, and mostly for a few columns, which a cached table gives faster than a checkpoint.
    assigned = kfold_assign(train.select(id_col, label_col, VECTOR), id_col, folds, seed).checkpoint().persist()
    count, width = assigned.agg(F.count("*"), F.coalesce(F.max(F.size(VECTOR)), F.lit(0))).first()
    *fold_medians, medians = _medians(assigned, count, width, folds)
    largest_id = max(x.agg(F.max(id_col)).first()[0] or 0 for x in (train, test))

    def ready(rows: DataFrame, medians: list[float], part_bytes: int) -> DataFrame:
        rows = filled_vectors(rows.drop("fold"), medians, as_vector=not oversample)
        if oversample:
            rows = smote(rows, id_col, label_col, [VECTOR], seed=seed, block_rows=block_rows, largest_id=largest_id).withColumnRenamed("row_id", id_col)
            rows = rows.withColumn(VECTOR, array_to_vector(VECTOR))
        # A fit passes over its rows many times, so small sets should not lie in many pieces.
        return rows.checkpoint().coalesce(set_bytes // part_bytes + 1).persist(StorageLevel.DISK_ONLY)

    sets = FoldSets(folds, rows=count)
    set_bytes = 2 * sets.rows * width * 8
    sets.fits_at_once = max(1, min(sets.fits_at_once, FIT_BYTES // (set_bytes + 1)))
    # Each block of neighbour search meets all others, so fewer blocks mean fewer copies of wide rows.
    block_rows = max(DEFAULT_BLOCK_ROWS, PART_BYTES // (8 * width)) if width > 64 else DEFAULT_BLOCK_ROWS
    with ThreadPoolExecutor(max_workers=SETS_AT_ONCE) as pool:
        whole = pool.submit(ready, assigned, medians, PART_BYTES)
        parted = [pool.submit(ready, assigned.where(F.col("fold") != f), fold_medians[f], FIT_PART_BYTES) for f in range(folds)]
        for f in range(folds):
            sets.held_out[f] = filled_vectors(assigned.where(F.col("fold") == f).drop("fold"), fold_medians[f]).checkpoint()
            sets.train[f] = parted[f].result()
        found = VectorSets(sets, whole.result(), filled_vectors(test, medians).checkpoint(), medians)
    assigned.unpersist()
    return found


@dataclass
class Candidate:
    """A kind of classifier and the space its parameters are drawn from."""

    name: str
    estimator: Estimator
    space: dict


def default_candidates(seed: int = 42) -> list[Candidate]:
    """A linear model, a margin classifier and a forest."""
    return [
        Candidate("linear_svc", LinearSVC(maxIter=30), {"regParam": ("loguniform", 1e-3, 10.0)}),
        Candidate("logistic_regression", LogisticRegression(maxIter=50), default_space()),
        Candidate("random_forest", RandomForestClassifier(seed=seed), {"numTrees": ("quniform", 10, 40, 5), "maxDepth": ("quniform", 2, 7, 1)}),
    ]


@dataclass
class Comparison:
    """One row for each candidate, the trials of all, and the best one's fitted model."""

    report: DataFrame
    trials: DataFrame
    best: str
    model: PipelineModel


def compare_classifiers(
    train: DataFrame,
    test: DataFrame,
    candidates: Sequence[Candidate],
    label_col: str = "TARGET",
    id_col: str = "SK_ID_CURR",
    trials: int = 10,
    folds: int = 5,
    seed: int = 42,
) -> Comparison:
    """Tune every candidate on the same folds, refit it on all training rows and judge it on the same test rows.

    The best candidate is that with the lowest cross-validated cost, on a tie the
    first by name; test rows play no part in that choice.
    """
    spark = train.sparkSession
    sets = build_vector_sets(train, test, label_col, id_col, folds, seed)
    reports, histories, losses, models = [], [], {}, {}
    for candidate in candidates:
        history = hyperparameter_search(sets.folds, [VECTOR], candidate.space, label_col, candidate.estimator, trials, seed)
        won = history.where("best").first()
        losses[candidate.name] = won["loss"]
        model = fit_classifier(sets.train, [VECTOR], label_col, candidate.estimator, json.loads(won["params"]))
        scored = score_rows(model, sets.test, keep=[label_col]).withColumnRenamed(label_col, "label").checkpoint()
        row = evaluation_report(scored).select("tn", "fp", "fn", "tp", "cost_per_row", "f1", "auc", "average_precision").first()
        reports.append((candidate.name, won["params"], won["loss"], *row))
        histories.append(history.withColumn("classifier", F.lit(candidate.name)))
        models[candidate.name] = model
    sets.unpersist()
    best = min(losses, key=lambda name: (losses[name], name))
    schema = (
        "classifier string, best_params string, loss double, tn bigint, fp bigint, fn bigint, tp bigint, "
        "cost_per_row double, f1 double, auc double, average_precision double, best boolean"
    )
    report = spark.createDataFrame([(*r, r[0] == best) for r in reports], schema)
    return Comparison(report, reduce(DataFrame.unionByName, histories), best, models[best])


def cross_validated_cost(
    sets: FoldSets,
    feature_cols: Sequence[str],
    label_col: str = "TARGET",
    estimator: Estimator | None = None,
    params: Mapping[str, object] | None = None,
    threads: int = 5,
    fn_weight: float = FN_WEIGHT,
    fp_weight: float = FP_WEIGHT,
) -> DataFrame:
    """Per fold: counts on the held-out fold and its cost over all training rows; loss = mean cost."""
    estimator = estimator or default_classifier(label_col)
    spark = next(iter(sets.held_out.values())).sparkSession

    def one(f: int):
        pipe = _pipeline(estimator, feature_cols, label_col)
        model = pipe.fit(sets.train[f], _stage_params(pipe, params or {}))
        scored = model.transform(sets.held_out[f]).select(
            F.col(label_col).alias("label"), F.col("prediction").cast("int").alias("prediction")
        )
        r = confusion_matrix(scored).first()
        cost = (fn_weight * r["fn"] + fp_weight * r["fp"]) / sets.rows
        return (f, r["tn"], r["fp"], r["fn"], r["tp"], float(cost))

    with ThreadPoolExecutor(max_workers=max(1, min(threads, sets.folds, sets.fits_at_once))) as pool:
        rows = list(pool.map(one, range(sets.folds)))
    loss = float(np.mean([r[-1] for r in rows]))
    return spark.createDataFrame(
        [(*r, loss) for r in rows],
        "fold int, tn bigint, fp bigint, fn bigint, tp bigint, fold_cost double, loss double",
    )


# ------------------------------------------------------------------ search


def draw_params(space: Mapping[str, tuple], trials: int, seed: int) -> list[dict]:
    """Random draws from a space of ('choice', values), ('uniform', lo, hi),
    ('loguniform', lo, hi), ('quniform', lo, hi, q) and ('qloguniform', lo, hi, q)."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(trials):
        point = {}
        for name, spec in space.items():
            kind = spec[0]
            if kind == "choice":
                point[name] = spec[1][int(rng.integers(len(spec[1])))]
            elif kind == "uniform":
                point[name] = float(rng.uniform(spec[1], spec[2]))
            elif kind == "loguniform":
                point[name] = float(np.exp(rng.uniform(np.log(spec[1]), np.log(spec[2]))))
            elif kind == "quniform":
                point[name] = _quantise(float(rng.uniform(spec[1], spec[2])), spec[3])
            elif kind == "qloguniform":
                point[name] = _quantise(float(np.exp(rng.uniform(np.log(spec[1]), np.log(spec[2])))), spec[3])
            else:
                raise ValueError(f"unknown distribution {kind!r} for {name!r}")
        out.append(point)
    return out


def _quantise(x: float, q: float):
    v = round(x / q) * q
    return int(v) if float(q).is_integer() else float(v)


def hyperparameter_search(
    sets: FoldSets,
    feature_cols: Sequence[str],
    space: Mapping[str, tuple],
    label_col: str = "TARGET",
    estimator: Estimator | None = None,
    trials: int = 10,
    seed: int = 42,
) -> DataFrame:
    """One row per trial: params as JSON and cross-validated loss; best = lowest loss, ties to the earlier trial."""
    spark = next(iter(sets.held_out.values())).sparkSession
    points = draw_params(space, trials, seed)

    def loss(point: dict) -> float:
        return float(cross_validated_cost(sets, feature_cols, label_col, estimator, point).first()["loss"])

    with ThreadPoolExecutor(max_workers=max(1, min(TRIALS_AT_ONCE, sets.fits_at_once // sets.folds))) as pool:
        losses = list(pool.map(loss, points))
    rows = [(t, json.dumps(point, sort_keys=True), cost) for t, (point, cost) in enumerate(zip(points, losses, strict=True), start=1)]
    best = min(rows, key=lambda r: (r[2], r[0]))[0]
    return spark.createDataFrame(
        [(t, p, loss, t == best) for t, p, loss in rows], "trial int, params string, loss double, best boolean"
    )


@dataclass
class TuningResult:
    model: PipelineModel
    medians: list[tuple[str, float]]
    best_params: dict
    trials: DataFrame
    report: DataFrame


def timed(fn, *args, **kwargs):
    start = time.perf_counter()
    out = fn(*args, **kwargs)
    return out, time.perf_counter() - start
