"""Feature jobs: read the credit tables of a folder and return one result table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one parquet
file or folder per table (``application.parquet``, ``bureau.parquet``, ...).
Jobs that write (the feature table and its export) publish a new version under
the session's shared folder and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from creditlens.functions.aggregates import all_column_spec
from creditlens.functions.aggregates import grouped_stats as spec_stats
from creditlens.functions.aggregates import segmented_stats as spec_segments
from creditlens.functions.columns import clean_nan, col, is_string, numeric_columns
from creditlens.operators import encode, profile
from creditlens.operators.categories import category_shares as shares_by_key
from creditlens.operators.correlation import correlations
from creditlens.operators.shift import column_shifts
from creditlens.operators.timeline import month_panel, settlements
from creditlens.plans import features as fx
from creditlens.session import job_dir
from creditlens.sources import store
from creditlens.sources.delimited import CSV_READ, CSV_WRITE
from creditlens.sources.tables import read_table, read_tables

# The bureau amounts shown by the generic spec-driven aggregate.
BUREAU_AMOUNT_SPEC = {
    "AMT_CREDIT_SUM": ["min", "max", "mean", "sum", "var"],
    "DAYS_CREDIT": ["min", "max"],
    "SK_ID_BUREAU": ["size"],
}

# The per-segment spec shown on earlier applications.
PREVIOUS_SEGMENT_SPEC = {
    "AMT_CREDIT": ["min", "max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
}


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client: lateness and completeness of its instalment payments."""
    return fx.installment_features(read_table(spark, data_dir, "installments_payments"))


def installment_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment row with PAYMENT_PERC, PAYMENT_DIFF, DPD and DBD added."""
    return fx.installment_row_features(read_table(spark, data_dir, "installments_payments"))


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client from its point-of-sale and cash loan months."""
    return fx.pos_cash_features(read_table(spark, data_dir, "pos_cash_balance"))


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client from its external loans and their monthly history."""
    return fx.bureau_features(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client from its earlier applications, overall, approved and refused."""
    return fx.previous_application_features(read_table(spark, data_dir, "previous_application"))


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per client from its card months: five statistics of every column."""
    return fx.credit_card_features(read_table(spark, data_dir, "credit_card_balance"))


def previous_application_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications with 'no date' sentinels removed and APP_CREDIT_PERC added."""
    return fx.previous_application_clean(read_table(spark, data_dir, "previous_application"))


def bureau_loan_balance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each external loan with the summary of its monthly history."""
    return fx.bureau_loan_balance_stats(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))


def two_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau history rolled from months to loans to clients."""
    return fx.two_level_rollup(read_table(spark, data_dir, "bureau"), read_table(spark, data_dir, "bureau_balance"))


def grouped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spec-driven per-key aggregate, on bureau amounts per client."""
    bureau = clean_nan(read_table(spark, data_dir, "bureau"))
    return spec_stats(bureau, "SK_ID_CURR", BUREAU_AMOUNT_SPEC)


def segmented_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per-client statistics for all, approved and refused earlier applications."""
    prev = clean_nan(read_table(spark, data_dir, "previous_application"))
    status = col("NAME_CONTRACT_STATUS")
    return spec_segments(
        prev, "SK_ID_CURR", PREVIOUS_SEGMENT_SPEC,
        {"PREV_": None, "APPROVED_": status == "Approved", "REFUSED_": status == "Refused"},
    )


def all_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean, sum and variance of every numeric POS/cash column per client."""
    pos = clean_nan(read_table(spark, data_dir, "pos_cash_balance"))
    spec = all_column_spec(pos, ["SK_ID_CURR", "SK_ID_PREV"])
    return spec_stats(pos, "SK_ID_CURR", spec, as_double=True)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, the share of its earlier applications in each contract status and type."""
    prev = read_table(spark, data_dir, "previous_application")
    return shares_by_key(prev, "SK_ID_CURR", ["NAME_CONTRACT_STATUS", "NAME_CONTRACT_TYPE"])


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator columns that encoding earlier applications creates."""
    prev = read_table(spark, data_dir, "previous_application")
    vocab = encode.fit_vocabulary(prev, check_names=[f.name for f in prev.schema.fields if not is_string(f)])
    return encode.vocabulary_frame(spark, vocab)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications with every string column replaced by 0/1 indicators."""
    prev = read_table(spark, data_dir, "previous_application")
    vocab = encode.fit_vocabulary(prev, check_names=[f.name for f in prev.schema.fields if not is_string(f)])
    return encode.one_hot_encode(prev, vocab)


# ------------------------------------------------------------ feature table


def build_client_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client feature matrix as a lazy plan (not written)."""
    return fx.client_feature_matrix(read_tables(spark, data_dir))


def feature_table_root(spark: SparkSession, data_dir: str) -> str:
    """Where the feature table built from ``data_dir`` is published."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return job_dir(spark, "client_feature_matrix", digest)


# Versions published by this process, by input folder: jobs that only read the
# feature table reuse the one built in the same session instead of rebuilding.
_built: dict[tuple[str, str], str] = {}


def client_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-row-per-client feature table, publish it and return it read back."""
    root = feature_table_root(spark, data_dir)
    path = store.publish(build_client_features(spark, data_dir), root)
    _built[(spark.sparkContext.applicationId, data_dir)] = path
    return spark.read.parquet(path)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of ``data_dir`` built in this session, built now when there is none."""
    path = _built.get((spark.sparkContext.applicationId, data_dir))
    if path is None or not store.committed(spark, path):
        return client_feature_matrix(spark, data_dir)
    return spark.read.parquet(path)


def export_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` as delimited text with a header row, as a new version of ``root``."""
    return store.publish(df, root, fmt="csv", options=CSV_WRITE)


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_READ).schema(schema).csv(path)


def feature_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the client feature table as CSV with a header and return the files read back."""
    matrix = feature_table(spark, data_dir)
    path = export_csv(matrix, job_dir(spark, "client_feature_export"))
    return read_export(spark, path, matrix.schema)


def feature_matrix_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the client feature table, worst first."""
    matrix = feature_table(spark, data_dir)
    return profile.missing_report({"client_feature_matrix": matrix}).drop("table_name")


def model_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns of labelled clients holding missing or infinite values."""
    matrix = feature_table(spark, data_dir)
    labelled = matrix.where(col("TARGET").isin(0, 1))
    feats = [f.name for f in matrix.schema.fields if f.name not in ("SK_ID_CURR", "TARGET") and not is_string(f)]
    return profile.model_input_check(labelled, feats)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of all numeric client features with each other and with the label.

    Shows features that say the same, and those that go with default.
    """
    matrix = feature_table(spark, data_dir)
    return correlations(matrix, numeric_columns(matrix, ["SK_ID_CURR"]))


def applicant_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How differently each client feature is distributed among clients awaiting a decision.

    A model knows only the labelled clients; where the others differ, its scores say less.
    """
    matrix = feature_table(spark, data_dir).where(col("TARGET").isNull() | col("TARGET").isin(0, 1))
    columns = [c for c in matrix.columns if c not in ("SK_ID_CURR", "TARGET")]
    shifts = column_shifts(matrix, col("TARGET").isNotNull(), columns)
    return shifts.withColumnsRenamed({"first_missing": "labelled_missing", "second_missing": "waiting_missing"})


def installment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each instalment was paid in full: one settled by several payments looks underpaid in every single row."""
    return settlements(read_table(spark, data_dir, "installments_payments"))


def client_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's card, point-of-sale and external loan records lined up month by month, to show how debts develop."""
    names = ["application", "pos_cash_balance", "credit_card_balance", "bureau", "bureau_balance"]
    return month_panel(*[read_table(spark, data_dir, name) for name in names])
