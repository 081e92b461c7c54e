"""Stages of the corpus pipeline on small made-up inputs."""

from __future__ import annotations

import corpus_pipeline


def test_documents_without_id_are_judged_too(spark, tmp_path):
    item, other, third = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item), (None, other), (None, other), (5, other), (None, third), (None, third + " end"), (7, item), (8, "short text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.remove_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in rows if t != item)
    single = [(r.doc_id, r.text) for r in corpus_pipeline.remove_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert len(single) == 4 and {(5, other), (7, item), (8, "short text")} < set(single)
