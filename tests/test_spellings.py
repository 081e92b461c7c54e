"""One spelling per category, on small tables with odd values and on whole tables."""

from __future__ import annotations

import os
from collections import Counter

from creditlens.operators.spellings import respelled, spellings
from creditlens.plans import load_jobs
from creditlens.session import job_dir
from creditlens.sources import store
from creditlens.sources.tables import read_tables


def test_spellings_of_odd_values(spark):
    values = ["Cash", "cash ", "CASH", "\tCash", "é", "É", "E", "", "  ", None, "a  b", "a b", " Straße", "straße", "b", "B"]
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(values)], "`a.id` int, `the kind` string, spelling string")
    found = spellings({"t": df, "numbers": spark.range(3)})
    want = {"Cash": "Cash", "cash ": "Cash", "CASH": "Cash", "\tCash": "Cash", "é": "É", "É": "É", "E": "E", "": "", "  ": "", "a  b": "a  b",
            "a b": "a b", " Straße": "Straße", "straße": "Straße", "b": "B", "B": "B"}
    assert {r.value: r.spelling for r in found.collect()} == want
    clean = respelled(df, "t", found)
    assert clean.columns == df.columns
    assert [r[1] for r in clean.orderBy("`a.id`").collect()] == [want.get(v) for v in values]
    assert spellings({"t": clean}).where("value != spelling").count() == 0


def test_tables_keep_their_rows(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    found = load_jobs.merge_category_spellings(spark, data_dir)
    version = store.current_version(spark, job_dir(spark, "respelled_tables"), marker="credit_card_balance.parquet/_SUCCESS")
    given, clean = read_tables(spark, data_dir), read_tables(spark, version)
    new = {(r.table_name, r.column_name, r.value): r.spelling for r in found.collect()}
    for name, df in given.items():
        assert clean[name].schema == df.schema
        texts = [c for c, kind in df.dtypes if kind == "string"]
        want = Counter(tuple(new.get((name, c, r[c])) for c in texts) for r in df.select(*texts).collect())
        assert Counter(map(tuple, clean[name].select(*texts).collect())) == want
