"""The five per-client feature blocks and the client feature matrix.

Each block rolls one history table up to one row per ``SK_ID_CURR``:

    bureau_features                external loans and their monthly history
    previous_application_features  earlier applications with this lender
    pos_cash_features              point-of-sale and cash loan months
    installment_features           instalment payments
    credit_card_features           card months

Plan shape (the reason for the conditional aggregates): every block is a single
``groupBy(SK_ID_CURR).agg`` - status segments (ACTIVE_/CLOSED_,
APPROVED_/REFUSED_) are ``F.when`` filters inside that aggregate rather than
separate aggregates joined back. The bureau block adds one aggregate per loan and
one join. In all, six aggregates and one join build every block, and each block
comes out hash-partitioned on ``SK_ID_CURR`` so the final left joins onto the
application table reuse that partitioning.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.aggregates import segmented_stats, stat_columns
from creditlens.functions.columns import (
    clean_nan,
    col,
    numeric_columns,
    positive_part,
    ratio,
    sentinel_to_null,
)
from creditlens.operators.encode import Vocabulary, fit_vocabulary, one_hot_encode, share_columns

KEY = "SK_ID_CURR"

BUREAU_NUMERIC_SPEC = {
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["min", "max", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}

PREVIOUS_NUMERIC_SPEC = {
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_APPLICATION": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "APP_CREDIT_PERC": ["min", "max", "mean", "var"],
    "AMT_DOWN_PAYMENT": ["min", "max", "mean"],
    "AMT_GOODS_PRICE": ["min", "max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["min", "max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
}

POS_CASH_SPEC = {
    "MONTHS_BALANCE": ["max", "mean", "size"],
    "SK_DPD": ["max", "mean"],
    "SK_DPD_DEF": ["max", "mean"],
}

INSTALLMENT_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": ["max", "mean", "sum"],
    "DBD": ["max", "mean", "sum"],
    "PAYMENT_PERC": ["max", "mean", "sum", "var"],
    "PAYMENT_DIFF": ["max", "mean", "sum", "var"],
    "AMT_INSTALMENT": ["max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum"],
}

CARD_FUNCTIONS = ["min", "max", "mean", "sum", "var"]

# Day columns of earlier applications where 365243 means "no date".
PREVIOUS_DATE_COLUMNS = [
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
]


def _client_rows(df: DataFrame) -> DataFrame:
    return df.where(col(KEY).isNotNull())


def _rows_by_client(df: DataFrame) -> DataFrame:
    """Rows that name a client, those of each together.

    For histories with few rows a client and a hundred statistics of them: a row is much
    smaller than the state of these, so it is moved before the aggregate, not after.
    """
    return _client_rows(df).repartition(col(KEY))


# ---------------------------------------------------------------- bureau


def bureau_loan_history(bureau_balance: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Per external loan: first and last month, month count and STATUS shares."""
    bb = clean_nan(bureau_balance)
    vocab = vocab or fit_vocabulary(bb, [c for c in ["STATUS"] if c in bb.columns])
    return (
        bb.where(col("SK_ID_BUREAU").isNotNull())
        .groupBy("SK_ID_BUREAU")
        .agg(
            *stat_columns(bb, {"MONTHS_BALANCE": ["min", "max", "size"]}),
            *share_columns(vocab),
        )
    )


def bureau_loan_balance_stats(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Each bureau loan with its monthly history summary; no history gives NULLs."""
    history = bureau_loan_history(bureau_balance)
    return bureau.select(KEY, "SK_ID_BUREAU", "CREDIT_ACTIVE").join(history, "SK_ID_BUREAU", "left").select(
        KEY, "SK_ID_BUREAU", "CREDIT_ACTIVE", *[c for c in history.columns if c != "SK_ID_BUREAU"]
    )


def two_level_rollup(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Month -> loan -> client: extremes of extremes, size mean and sum, plain mean of shares."""
    loans = bureau_loan_balance_stats(bureau, bureau_balance)
    share_cols = [c for c in loans.columns if c.startswith("STATUS_")]
    spec = {
        "MONTHS_BALANCE_MIN": ["min"],
        "MONTHS_BALANCE_MAX": ["max"],
        "MONTHS_BALANCE_SIZE": ["mean", "sum"],
        **{c: ["mean"] for c in share_cols},
    }
    return _client_rows(loans).groupBy(KEY).agg(*stat_columns(loans, spec, as_double=True))


def bureau_features(
    bureau: DataFrame,
    bureau_balance: DataFrame,
    vocab: Vocabulary | None = None,
    balance_vocab: Vocabulary | None = None,
) -> DataFrame:
    """Per client: BURO_ statistics and shares, and ACTIVE_ / CLOSED_ statistics."""
    history = bureau_loan_history(bureau_balance, balance_vocab)
    status_shares = [c for c in history.columns if c.startswith("STATUS_")]
    bureau = clean_nan(bureau)
    vocab = vocab or fit_vocabulary(bureau)
    loans = bureau.join(history, "SK_ID_BUREAU", "left")
    active = col("CREDIT_ACTIVE") == F.lit("Active")
    closed = col("CREDIT_ACTIVE") == F.lit("Closed")
    return _rows_by_client(loans).groupBy(KEY).agg(
        *stat_columns(loans, BUREAU_NUMERIC_SPEC, "BURO_", as_double=True),
        *share_columns(vocab, "BURO_"),
        *stat_columns(loans, {c: ["mean"] for c in status_shares}, "BURO_", as_double=True),
        *stat_columns(loans, BUREAU_NUMERIC_SPEC, "ACTIVE_", as_double=True, where=active),
        *stat_columns(loans, BUREAU_NUMERIC_SPEC, "CLOSED_", as_double=True, where=closed),
    )


# ------------------------------------------------------ previous applications


def previous_application_clean(prev: DataFrame) -> DataFrame:
    """Sentinel day values become NULL; APP_CREDIT_PERC = asked / granted is added."""
    prev = clean_nan(prev)
    fixes = {c: sentinel_to_null(col(c)) for c in PREVIOUS_DATE_COLUMNS if c in prev.columns}
    fixes["APP_CREDIT_PERC"] = ratio(col("AMT_APPLICATION"), col("AMT_CREDIT"))
    return prev.withColumns(fixes)


def previous_application_features(prev: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Per client: PREV_ statistics and shares, APPROVED_ and REFUSED_ statistics."""
    prev = previous_application_clean(prev)
    vocab = vocab or fit_vocabulary(prev)
    status = col("NAME_CONTRACT_STATUS")
    return _rows_by_client(prev).groupBy(KEY).agg(
        *stat_columns(prev, PREVIOUS_NUMERIC_SPEC, "PREV_", as_double=True),
        *share_columns(vocab, "PREV_"),
        *stat_columns(prev, PREVIOUS_NUMERIC_SPEC, "APPROVED_", as_double=True, where=status == "Approved"),
        *stat_columns(prev, PREVIOUS_NUMERIC_SPEC, "REFUSED_", as_double=True, where=status == "Refused"),
    )


def segmented_previous_stats(prev: DataFrame, spec: dict) -> DataFrame:
    """The spec for all earlier applications, the approved and the refused ones."""
    prev = clean_nan(prev)
    status = col("NAME_CONTRACT_STATUS")
    return segmented_stats(
        prev, KEY, spec,
        {"PREV_": None, "APPROVED_": status == "Approved", "REFUSED_": status == "Refused"},
    )


# ---------------------------------------------------------------- POS / cash


def pos_cash_features(pos: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Per client: month and days-past-due statistics, status shares and POS_COUNT."""
    pos = clean_nan(pos)
    vocab = vocab or fit_vocabulary(pos)
    return _client_rows(pos).groupBy(KEY).agg(
        *stat_columns(pos, POS_CASH_SPEC, "POS_", as_double=True),
        *share_columns(vocab, "POS_"),
        F.count(F.lit(1)).alias("POS_COUNT"),
    )


# -------------------------------------------------------------- instalments


def installment_row_features(ins: DataFrame) -> DataFrame:
    """Per payment row: PAYMENT_PERC, PAYMENT_DIFF, DPD (days late) and DBD (days early)."""
    ins = clean_nan(ins)
    late = col("DAYS_ENTRY_PAYMENT") - col("DAYS_INSTALMENT")
    early = col("DAYS_INSTALMENT") - col("DAYS_ENTRY_PAYMENT")
    return ins.withColumns({
        "PAYMENT_PERC": ratio(col("AMT_PAYMENT"), col("AMT_INSTALMENT")),
        "PAYMENT_DIFF": col("AMT_INSTALMENT") - col("AMT_PAYMENT"),
        "DPD": positive_part(late),
        "DBD": positive_part(early),
    })


def installment_features(ins: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Per client: how late and how completely the client pays, and INSTAL_COUNT."""
    rows = installment_row_features(ins)
    vocab = vocab or fit_vocabulary(rows)
    return _client_rows(rows).groupBy(KEY).agg(
        *stat_columns(rows, INSTALLMENT_SPEC, "INSTAL_", as_double=True),
        *share_columns(vocab, "INSTAL_"),
        F.count(F.lit(1)).alias("INSTAL_COUNT"),
    )


# --------------------------------------------------------------- credit cards


def credit_card_features(cc: DataFrame, vocab: Vocabulary | None = None) -> DataFrame:
    """Per client: min, max, mean, sum and variance of every card column, and CC_COUNT.

    String columns are one-hot encoded first and their indicators aggregated
    like any other column; the card id is dropped.
    """
    cc = clean_nan(cc)
    vocab = vocab or fit_vocabulary(cc)
    encoded = one_hot_encode(cc, vocab).drop("SK_ID_PREV")
    spec = {c: CARD_FUNCTIONS for c in numeric_columns(encoded, [KEY])}
    return _rows_by_client(encoded).groupBy(KEY).agg(
        *stat_columns(encoded, spec, "CC_", as_double=True),
        F.count(F.lit(1)).alias("CC_COUNT"),
    )


# ------------------------------------------------------------ feature matrix


# Per history table, the vocabularies its block encodes (fitted on the whole table).
def fit_vocabularies(tables: dict[str, DataFrame]) -> dict[str, Vocabulary]:
    """Vocabularies of every history table, so a partial rebuild encodes like a full one."""
    return {
        "bureau": fit_vocabulary(clean_nan(tables["bureau"])),
        "bureau_balance": fit_vocabulary(tables["bureau_balance"], ["STATUS"]),
        "previous_application": fit_vocabulary(tables["previous_application"]),
        "pos_cash_balance": fit_vocabulary(tables["pos_cash_balance"]),
        "installments_payments": fit_vocabulary(tables["installments_payments"]),
        "credit_card_balance": fit_vocabulary(tables["credit_card_balance"]),
    }


def feature_blocks(tables: dict[str, DataFrame], vocabularies: dict[str, Vocabulary] | None = None) -> list[DataFrame]:
    """The five blocks. Each looks for the levels of its text columns first, so all are prepared side by side."""
    v = vocabularies or {}
    with ThreadPoolExecutor() as pool:
        blocks = [
            pool.submit(bureau_features, tables["bureau"], tables["bureau_balance"], v.get("bureau"), v.get("bureau_balance")),
            pool.submit(previous_application_features, tables["previous_application"], v.get("previous_application")),
            pool.submit(pos_cash_features, tables["pos_cash_balance"], v.get("pos_cash_balance")),
            pool.submit(installment_features, tables["installments_payments"], v.get("installments_payments")),
            pool.submit(credit_card_features, tables["credit_card_balance"], v.get("credit_card_balance")),
        ]
    return [block.result() for block in blocks]


def client_feature_matrix(tables: dict[str, DataFrame], vocabularies: dict[str, Vocabulary] | None = None) -> DataFrame:
    """The application table with the five blocks left-joined on SK_ID_CURR.

    Every application row is kept as read; a client absent from a block has
    NULLs in that block's columns, and block rows of unknown clients drop out.
    The blocks are client-sized, so no side is broadcast: each is a
    shuffle-partitioned aggregate on the join key and the joins reuse it.
    """
    out = tables["application"]
    for block in feature_blocks(tables, vocabularies):
        out = out.join(block, KEY, "left")
    return out
