"""Source mixing against a loop that shares out the excess, hard negatives against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from creditlens.llm import hard_negatives as hn
from creditlens.llm import source_mixing as sm

DOCS = "doc_id long, text string, source string, target int"


def _targets(sizes: dict, weights: tuple) -> dict:
    """Share by weight, cut at twice a source's size, and share what is left again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, out, still = 1.5 * sum(sizes.values()), {}, set(order)
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if 2 * sizes[s] <= level * weight[s]}
        if not full:
            return out | {s: level * weight[s] for s in still}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        still -= full
    return out


def test_mix_meets_the_targets(spark):
    rows = [(i, "w " * (1 + i % 7), f"s{i % 9}" if i % 10 else None, 0) for i in range(3000)]
    rows += [(i, "long " * 400, "s1", 0) for i in range(3000, 3003)] + [(None, None, "s1", 0), (7, "", None, 0), (8, "\x0b a\u00a0b c\n", "empty", 0), (9, None, "none", 0)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    mix = sm.document_copies(docs).collect()
    assert len(mix) == len(rows)
    sizes: dict = {}
    taken: dict = {}
    for r in mix:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        assert 0 <= r.copies <= 2
    assert sizes["empty"] == 2 and sizes["none"] == 0
    wanted = _targets(sizes, sm.WEIGHTS)
    for r in mix:
        assert math.isclose(r.target, wanted[r.source], rel_tol=1e-9, abs_tol=1e-9) and r.source_size == sizes[r.source]
    for source, target in wanted.items():
        assert abs(taken[source] - target) <= max(3, 0.02 * target), source
    again = sm.document_copies(docs.repartition(3)).collect()
    assert sorted(map(repr, mix)) == sorted(map(repr, again))


def test_mix_repeats_whole_rows(spark):
    docs = spark.createDataFrame([(i, f"a b {i}", "big" if i % 3 else "small", i) for i in range(600)], DOCS)
    copies = {r.doc_id: r.copies for r in sm.document_copies(docs).collect()}
    mixed = sm.mixed_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id", "text", "target").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}


def test_mix_of_an_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert sm.document_copies(empty).count() == 0 and sm.mixed_documents(empty).count() == 0


def _by_all_pairs(rows, every):
    rows = {i: (label, np.floor(np.array(v, dtype=float) * 256).astype(int)) for i, v, label in rows}
    out = []
    for i in [i for i in rows if i % every == 0]:
        label, own = rows[i]
        scores = {j: int(own @ v) for j, (_, v) in rows.items() if j != i and len(v) == len(own)}
        order = sorted(scores, key=lambda j: (-scores[j], j))
        for p in [j for j in order if rows[j][0] == label][:5]:
            near = [j for j in order if rows[j][0] != label and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]]
            out += [(i, p, k + 1, j, scores[p], scores[j]) for k, j in enumerate(near[:5])]
    return sorted(out)


@pytest.mark.parametrize("size", [3, 20, 64])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hn, "BLOCK", 150)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 20)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, size))
    rows = [(i, (centres[i % 6] + rng.standard_normal(size)).tolist(), int(i % 6 if i % 5 else (i + 1) % 6)) for i in range(500)]
    rows += [(i, rows[i - 500][1], 3) for i in range(500, 520)]  # ties
    rows += [(520, [0.0] * size, 1), (530, [-1.0] * size, 2), (540, [1.0, 2.0], 2), (541, [2.0, 1.0], 2), (542, [1.9, 1.0], 1)]
    odd = [(600, None, 1), (610, [1.0] * size, None), (620, [math.nan] * size, 1), (630, [None] * size, 1), (None, [1.0] * size, 1), rows[0]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, rank string")
    found = sorted(map(tuple, hn.hard_negatives(table, "vec_id % 10 = 0").collect()))
    assert found == _by_all_pairs(rows, 10) and found


def test_segment_bounds_hold():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-300, 300, (200, 37))
    block = hn.Block(np.arange(200), np.zeros(200), vectors, hn.segment_summary(vectors))
    everyone = np.arange(200)
    for i in range(20):
        for level, summary in enumerate(block.levels):
            low, high = block.bounds(level, everyone, summary[i], block.norms[i])
            assert (low <= vectors @ vectors[i]).all() and (vectors @ vectors[i] <= high).all()


def test_hard_negatives_of_an_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
