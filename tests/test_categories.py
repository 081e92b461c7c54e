"""Category counts, ranks and frequent values, against plain Python."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from creditlens.operators.categories import category_distribution, lump_rare_categories, top_categories, value_counts
from creditlens.operators.running import ranked


def _ordered(values):
    return sorted(Counter(v for v in values if v is not None).items(), key=lambda item: (-item[1], item[0]))


def test_ranks_and_top_values(spark):
    letters = [chr(97 + i % 26) for i in range(400)] + ["a"] * 50 + ["A ", "é", "", None]
    mostly = ["x"] * 390 + [f"only {i}" for i in range(60)] + [None] * 4
    df = spark.createDataFrame(list(zip(letters, mostly, strict=True)), "`letter.s` string, mostly string").repartition(5)
    counts = {(r.column_name, r.value): (r["count"], r["rank"]) for r in value_counts(df).collect()}
    top = {(r.column_name, r.value): (r["count"], r.share, r["rank"]) for r in top_categories(df).collect()}
    want, frequent = {}, {}
    for name, values in {"letter.s": letters, "mostly": mostly}.items():
        ordered = _ordered(values)
        rows = sum(n for _, n in ordered)
        want |= {(name, v): (n, i) for i, (v, n) in enumerate(ordered, 1)}
        frequent |= {(name, v): (n, n / rows, i) for i, (v, n) in enumerate(ordered[:30], 1) if n * 1000 >= 15 * rows}
    assert counts == want and top == frequent
    lumped = Counter(r.mostly for r in lump_rare_categories(df).collect())
    assert lumped == {"x": 390, "other": 60, None: 4}
    shares = {r.value: r.percent for r in category_distribution(df, ["mostly"]).collect()}
    assert shares == {"x": 390 * 100 / 450, "other": 60 * 100 / 450}


def test_ranks_of_one_key_over_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(5000).select(F.lit("k").alias("k"), (F.col("id") * 7919 % 5000).alias("v"))
        found = ranked(df, ["k"], F.col("v").desc()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 5000 and all(r["rank"] == 5000 - r.v for r in found)
