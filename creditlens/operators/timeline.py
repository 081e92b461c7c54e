"""When instalments were settled, and what a client owed month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.columns import nan_to_null

INSTALMENT = ["SK_ID_PREV", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT"]
HALF_CENT = 0.005
CLIENT, MONTH = "SK_ID_CURR", "MONTHS_BALANCE"
# Months overdue as the external loans' history states them.
LATE_STATUS = ["1", "2", "3", "4", "5"]
TASK_ROWS = 500_000


def settlements(payments: DataFrame) -> DataFrame:
    """One row per instalment: what was due, what was paid in how many payments, and when it was paid in full.

    Equal rows are one payment delivered twice. A row without amount or day is no
    payment, but its instalment is listed. Payments are added up by day first, so an
    instalment has no more rows to sort than days on which it was paid.
    """
    amount = F.when(F.col("DAYS_ENTRY_PAYMENT").isNotNull(), nan_to_null(F.col("AMT_PAYMENT")))
    rows = payments.distinct().withColumn("amount", amount)
    days = rows.groupBy(*INSTALMENT, F.when(F.col("amount").isNotNull(), F.col("DAYS_ENTRY_PAYMENT")).alias("day")).agg(
        F.max(nan_to_null(F.col("AMT_INSTALMENT"))).alias("due"), F.count("amount").alias("payments"), F.sum("amount").alias("paid")
    )
    instalment = Window.partitionBy(*INSTALMENT)
    missing = F.max("due").over(instalment) - F.sum("paid").over(instalment.orderBy("day"))
    found = days.withColumn("settled", F.when(missing < HALF_CENT, F.col("day"))).groupBy(*INSTALMENT).agg(
        F.max("due").alias("amount_due"),
        F.sum("payments").alias("payments"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("amount_paid"),
        F.min("settled").alias("settled_day"),
    )
    late = F.when(F.col("settled_day").isNotNull(), F.greatest(F.col("settled_day") - F.col("DAYS_INSTALMENT"), F.lit(0)))
    return found.withColumn("days_late", late.cast("long"))


def _records(df: DataFrame, kind: str, loan: str, **measures: Column) -> DataFrame:
    columns = {"late": F.lit(False), "dpd": F.lit(None).cast("long"), "balance": F.lit(0.0), "limit": F.lit(0.0)} | measures
    return df.select(CLIENT, MONTH, F.lit(kind).alias("kind"), F.col(loan).alias("loan"), *[c.alias(name) for name, c in columns.items()])


def month_panel(clients: DataFrame, pos: DataFrame, cards: DataFrame, loans: DataFrame, loan_months: DataFrame) -> DataFrame:
    """One row per client and month, from the client's first to last record of any kind, without gaps.

    Records of ``pos`` and ``cards`` name their client; those of ``loan_months`` through
    their loan in ``loans``. Records of others than ``clients`` are left out, and equal
    rows count once. Clients without records have no row.

    Monthly records take a few bytes each in files but many times that when they are
    grouped, so they are first dealt out by client to as many tasks as their number asks for.
    """
    tasks = max(clients.sparkSession.sparkContext.defaultParallelism, sum(df.count() for df in (pos, cards, loan_months)) // TASK_ROWS + 1)

    def amount(name: str) -> Column:
        return F.coalesce(nan_to_null(F.col(name).cast("double")), F.lit(0.0))

    owned = loan_months.repartition(tasks, "SK_ID_BUREAU").join(loans.select(CLIENT, "SK_ID_BUREAU").distinct(), "SK_ID_BUREAU")
    records = [
        _records(pos, "pos", "SK_ID_PREV", dpd=F.col("SK_DPD")),
        _records(cards.repartition(tasks, CLIENT).distinct(), "card", "SK_ID_PREV", dpd=F.col("SK_DPD"), balance=amount("AMT_BALANCE"), limit=amount("AMT_CREDIT_LIMIT_ACTUAL")),
        _records(owned, "bureau", "SK_ID_BUREAU", late=F.coalesce(F.col("STATUS").isin(LATE_STATUS), F.lit(False))),
    ]
    # One row for each loan and month first: distinct loans are then a plain count.
    by_loan = reduce(DataFrame.union, records).repartition(tasks, CLIENT).groupBy(CLIENT, MONTH, "kind", "loan").agg(
        F.max("late").alias("late"), F.max("dpd").alias("dpd"), F.sum("balance").alias("balance"), F.sum("limit").alias("limit")
    )
    counts = {"pos_loans": F.col("kind") == "pos", "cards": F.col("kind") == "card", "bureau_loans": F.col("kind") == "bureau", "late_bureau_loans": F.col("late")}
    recorded = by_loan.groupBy(CLIENT, MONTH).agg(
        *[F.count_if(c).alias(name) for name, c in counts.items()],
        F.max("dpd").alias("dpd_max"),
        F.sum("balance").alias("card_balance"),
        F.sum("limit").alias("card_limit"),
    ).join(clients.select(CLIENT), CLIENT, "left_semi")
    following = F.lead(MONTH).over(Window.partitionBy(CLIENT).orderBy(MONTH))
    until = recorded.withColumn("until", F.coalesce(following - 1, F.col(MONTH)))
    months = until.withColumn("month", F.explode(F.sequence(MONTH, "until")))
    own = F.col("month") == F.col(MONTH)
    zeros = [F.when(own, F.col(c)).otherwise(F.lit(0)).alias(c) for c in [*counts, "card_balance", "card_limit"]]
    return months.select(CLIENT, F.col("month").alias(MONTH), *zeros[:4], F.when(own, F.col("dpd_max")).alias("dpd_max"), *zeros[4:])
