"""The seven consumer-credit tables: names, declared schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Root table first, then the history tables in the order the features use them.
CREDIT_TABLES = [
    "application",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
]

# Declared column types of each source table, in stored order.
DECLARED_SCHEMAS = {
    "application": (
        "SK_ID_CURR BIGINT, TARGET INT, NAME_CONTRACT_TYPE STRING, CODE_GENDER STRING, "
        "FLAG_OWN_CAR STRING, CNT_CHILDREN BIGINT, AMT_INCOME_TOTAL DOUBLE, AMT_CREDIT DOUBLE, "
        "AMT_ANNUITY DOUBLE, AMT_GOODS_PRICE DOUBLE, NAME_INCOME_TYPE STRING, "
        "NAME_EDUCATION_TYPE STRING, NAME_FAMILY_STATUS STRING, DAYS_BIRTH BIGINT, "
        "DAYS_EMPLOYED BIGINT, OCCUPATION_TYPE STRING, ORGANIZATION_TYPE STRING, "
        "REGION_RATING_CLIENT BIGINT, EXT_SOURCE_1 DOUBLE, EXT_SOURCE_2 DOUBLE, EXT_SOURCE_3 DOUBLE"
    ),
    "bureau": (
        "SK_ID_CURR BIGINT, SK_ID_BUREAU BIGINT, CREDIT_ACTIVE STRING, CREDIT_CURRENCY STRING, "
        "DAYS_CREDIT BIGINT, CREDIT_DAY_OVERDUE BIGINT, DAYS_CREDIT_ENDDATE BIGINT, "
        "DAYS_ENDDATE_FACT BIGINT, AMT_CREDIT_MAX_OVERDUE DOUBLE, CNT_CREDIT_PROLONG BIGINT, "
        "AMT_CREDIT_SUM DOUBLE, AMT_CREDIT_SUM_DEBT DOUBLE, AMT_CREDIT_SUM_LIMIT DOUBLE, "
        "AMT_CREDIT_SUM_OVERDUE DOUBLE, CREDIT_TYPE STRING, DAYS_CREDIT_UPDATE BIGINT, "
        "AMT_ANNUITY DOUBLE"
    ),
    "bureau_balance": "SK_ID_BUREAU BIGINT, MONTHS_BALANCE BIGINT, STATUS STRING",
    "previous_application": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NAME_CONTRACT_TYPE STRING, AMT_ANNUITY DOUBLE, "
        "AMT_APPLICATION DOUBLE, AMT_CREDIT DOUBLE, AMT_DOWN_PAYMENT DOUBLE, AMT_GOODS_PRICE DOUBLE, "
        "WEEKDAY_APPR_PROCESS_START STRING, HOUR_APPR_PROCESS_START BIGINT, "
        "RATE_DOWN_PAYMENT DOUBLE, NAME_CONTRACT_STATUS STRING, DAYS_DECISION BIGINT, "
        "NAME_PAYMENT_TYPE STRING, CODE_REJECT_REASON STRING, NAME_CLIENT_TYPE STRING, "
        "NAME_GOODS_CATEGORY STRING, NAME_PORTFOLIO STRING, CHANNEL_TYPE STRING, "
        "SELLERPLACE_AREA BIGINT, CNT_PAYMENT DOUBLE, NAME_YIELD_GROUP STRING, "
        "PRODUCT_COMBINATION STRING, DAYS_FIRST_DRAWING BIGINT, DAYS_FIRST_DUE BIGINT, "
        "DAYS_LAST_DUE_1ST_VERSION BIGINT, DAYS_LAST_DUE BIGINT, DAYS_TERMINATION BIGINT, "
        "NFLAG_INSURED_ON_APPROVAL DOUBLE"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, CNT_INSTALMENT DOUBLE, "
        "CNT_INSTALMENT_FUTURE DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT, SK_DPD_DEF BIGINT"
    ),
    "installments_payments": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, NUM_INSTALMENT_VERSION DOUBLE, "
        "NUM_INSTALMENT_NUMBER BIGINT, DAYS_INSTALMENT BIGINT, DAYS_ENTRY_PAYMENT BIGINT, "
        "AMT_INSTALMENT DOUBLE, AMT_PAYMENT DOUBLE"
    ),
    "credit_card_balance": (
        "SK_ID_PREV BIGINT, SK_ID_CURR BIGINT, MONTHS_BALANCE BIGINT, AMT_BALANCE DOUBLE, "
        "AMT_CREDIT_LIMIT_ACTUAL BIGINT, AMT_DRAWINGS_ATM_CURRENT DOUBLE, "
        "AMT_DRAWINGS_CURRENT DOUBLE, AMT_INST_MIN_REGULARITY DOUBLE, AMT_PAYMENT_CURRENT DOUBLE, "
        "AMT_PAYMENT_TOTAL_CURRENT DOUBLE, AMT_TOTAL_RECEIVABLE DOUBLE, "
        "CNT_DRAWINGS_ATM_CURRENT DOUBLE, CNT_DRAWINGS_CURRENT BIGINT, "
        "CNT_INSTALMENT_MATURE_CUM DOUBLE, NAME_CONTRACT_STATUS STRING, SK_DPD BIGINT, "
        "SK_DPD_DEF BIGINT"
    ),
}

# Keys a row of each table cannot do without when it is loaded.
REQUIRED_KEYS = {
    "application": ["SK_ID_CURR"],
    "bureau": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_PREV"],
}

# Tables that arrive as monthly files, and the key their rows must carry.
MONTHLY_TABLES = ["pos_cash_balance", "installments_payments", "credit_card_balance"]
MONTHLY_KEY = "SK_ID_PREV"


def declared_schema(name: str) -> T.StructType:
    """The declared schema of a credit table as a StructType."""
    return T._parse_datatype_string(DECLARED_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """Read several tables of one folder, keyed by name."""
    return {n: read_table(spark, data_dir, n) for n in (names or CREDIT_TABLES)}
