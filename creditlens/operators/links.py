"""Whether the rows of child tables find their parent.

All tables that share a key are reconciled together: their rows are counted by
key before they are shuffled, so a key with very many rows costs no more than
others, and each key's counts from all tables meet in one place.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import col

REPORT = ["child_rows", "null_rows", "orphan_rows", "orphan_keys", "childless_parents", "client_conflicts"]


def link_report(parent: DataFrame, children: Mapping[str, DataFrame], key: str, owner: str | None = None) -> DataFrame:
    """One row for each of ``children``: how many of its rows name no row, or the wrong one, of ``parent``.

    ``orphan_rows`` have a key that the parent lacks, ``childless_parents`` are
    distinct keys that no row of the child names. With ``owner``, a column of both
    tables, ``client_conflicts`` counts child rows whose owner is known and differs
    from the parent's; where a parent's key repeats, any of its owners will do.
    Null keys link with nothing. A table without rows is listed with zeros.
    """
    names = list(children)
    n = range(len(names))

    def tagged(df: DataFrame, place: int) -> DataFrame:
        owned = col(owner).cast("long") if owner else F.lit(None).cast("long")
        return df.select(col(key).cast("long").alias("key"), owned.alias("owner"), F.lit(place).alias("place"))

    rows = reduce(DataFrame.union, [tagged(parent, -1), *[tagged(df, i) for i, df in enumerate(children.values())]])
    counts = [F.count_if(F.col("place") == i).alias(f"c{i}") for i in n]
    pairs = rows.groupBy("key", "owner").agg(F.count_if(F.col("place") == -1).alias("parents"), *counts)
    owned, agreed = F.col("owner").isNotNull(), F.col("parents") > 0
    keys = pairs.groupBy("key").agg(
        F.sum("parents").alias("parents"),
        F.max(F.coalesce(agreed & owned, F.lit(False))).alias("has_owner"),
        *[F.sum(f"c{i}").alias(f"c{i}") for i in n],
        *[F.sum(F.when(owned & ~agreed, F.col(f"c{i}")).otherwise(0)).alias(f"w{i}") for i in n],
    )
    known, orphan = F.col("key").isNotNull(), F.col("key").isNotNull() & (F.col("parents") == 0)
    totals = []
    for i in n:
        c = F.col(f"c{i}")
        found = [
            F.sum(c),
            F.sum(F.when(~known, c).otherwise(0)),
            F.sum(F.when(orphan, c).otherwise(0)),
            F.count_if(orphan & (c > 0)),
            F.count_if(known & (F.col("parents") > 0) & (c == 0)),
            F.sum(F.when(known & F.col("has_owner"), F.col(f"w{i}")).otherwise(0)) if owner else F.lit(None).cast("long"),
        ]
        found = [x.alias(name) if name == "client_conflicts" and not owner else F.coalesce(x, F.lit(0)).alias(name) for x, name in zip(found, REPORT, strict=True)]
        totals.append(F.struct(F.lit(names[i]).alias("child_table"), F.lit(key).alias("key_column"), *found))
    return keys.agg(F.array(*totals).alias("links")).select(F.inline("links"))
