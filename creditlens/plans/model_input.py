"""The inputs the model, PCA and evaluation jobs share.

* Labelled model input: application rows with TARGET 0 or 1; the features are
  the numeric columns except SK_ID_CURR and TARGET; rows with any missing
  feature are left out (classifiers take no NULL or NaN).
* A stand-in scored set for the evaluation jobs, so metrics can be checked
  without a model: label = TARGET, score = 1 - EXT_SOURCE_2 (a low external
  score means risk), prediction = score above 0.5.
* The PCA input: eight numeric application columns, complete rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import any_true, clean_nan, col, is_missing, is_unusable, numeric_columns

ID = "SK_ID_CURR"
LABEL = "TARGET"

PCA_COLUMNS = [
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "AMT_GOODS_PRICE",
    "DAYS_BIRTH",
    "CNT_CHILDREN",
    "REGION_RATING_CLIENT",
    "EXT_SOURCE_2",
]


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.where(col(label).isin(0, 1))


def feature_columns(df: DataFrame, exclude=(ID, LABEL)) -> list[str]:
    """Numeric columns other than the id and the label, in table order."""
    return numeric_columns(df, exclude)


def complete_rows(df: DataFrame, columns, finite: bool = False) -> DataFrame:
    """Rows where none of ``columns`` is NULL or NaN (nor infinite, with ``finite``)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    check = is_unusable if finite else is_missing
    return df.where(~any_true([check(col(c), types[c]) for c in columns]))


def model_input(application: DataFrame) -> tuple[DataFrame, list[str]]:
    """Labelled application rows with complete numeric features, and the feature names."""
    feats = feature_columns(application)
    rows = complete_rows(labelled(application), feats)
    return clean_nan(rows).select(col(ID), col(LABEL).cast("int").alias(LABEL), *[col(c) for c in feats]), feats


def scoring_input(application: DataFrame) -> tuple[DataFrame, list[str]]:
    """All application rows with complete numeric features (labelled or not)."""
    feats = feature_columns(application)
    return complete_rows(application, feats), feats


def stand_in_scored(application: DataFrame) -> DataFrame:
    """(SK_ID_CURR, label, score, prediction) from the external score, for metric checks."""
    score = F.lit(1.0) - col("EXT_SOURCE_2")
    return (
        labelled(application)
        .where(col("EXT_SOURCE_2").isNotNull() & ~F.isnan(col("EXT_SOURCE_2")))
        .select(
            col(ID),
            col(LABEL).cast("int").alias("label"),
            score.alias("score"),
            F.when(score > 0.5, 1).otherwise(0).alias("prediction"),
        )
    )


def pca_input(application: DataFrame) -> DataFrame:
    return complete_rows(labelled(application), PCA_COLUMNS).select(
        col(ID), col(LABEL).cast("int").alias(LABEL), *[col(c) for c in PCA_COLUMNS]
    )
