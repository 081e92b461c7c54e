"""Near-duplicates, repeated passages and similar vectors against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from creditlens.llm.components import connected_components
from creditlens.llm.near_duplicates import near_duplicate_groups
from creditlens.llm.repeated_passages import without_repeated_passages
from creditlens.llm.similar_vectors import similar_vector_groups


def _reachable(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != least or root[b] != least
            root[a] = root[b] = least
    return root


def _texts():
    """Made-up documents: near and exact copies of a few bases, short, empty and null ones."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for base in range(6):
        text = [rng.choice(words) for _ in range(120)]
        for _ in range(9):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 2, 4, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    rows += ["", " \n", None, "One two", "one TWO", "one two three", "é x y\tz a b", "a " * 200, "a " * 90]
    return [(i * 7 % 101, t) for i, t in enumerate(rows)]


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40, 60)] + [(7, x) for x in range(8, 20)] + [(30, 30)]
    found = {r.node: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _reachable({x for l in links for x in l}, links)
    assert found == {k: v for k, v in want.items() if k != 30}


def test_near_duplicates_equal_all_pairs(spark):
    rows = _texts()
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    root = _reachable(sets, links)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_near_duplicates_without_ids_or_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicate_groups(docs).collect()), key=str)
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (None, 2, None, True)]
    assert near_duplicate_groups(docs.where("false")).count() == 0


def test_repeated_passages_equal_all_windows(spark):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(50)]
    passages = [[rng.choice(words) for _ in range(n)] for n in (34, 35, 36, 55, 80)]
    rows = [(0, None), (1, ""), (2, "x " * 36), (3, "y " * 35), (4, " ".join(passages[4])), (4, " ".join(passages[4]))]
    for i in range(5, 60):
        text = []
        for _ in range(rng.randrange(4)):
            text += [rng.choice(words) for _ in range(rng.randrange(40))] + rng.choice(passages)
        rows.append((i, rng.choice([" ", "\n"]).join(text)))
    split = [(i, (t or "").split()) for i, t in rows]
    seen = {}
    for _, w in split:
        for k in range(len(w) - 34):
            seen[tuple(w[k : k + 35])] = seen.get(tuple(w[k : k + 35]), 0) + 1
    want = []
    for i, w in split:
        gone = {x for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for x in range(k, k + 35)}
        want.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash")).repartition(5)
    assert sorted(map(tuple, without_repeated_passages(docs).collect())) == sorted(want)


def test_similar_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for base in rng.normal(size=(8, 16)):
        rows += [(base + rng.normal(size=16) * rng.choice([0, 0.1, 0.3, 0.5])).astype(np.float32).tolist() for _ in range(12)]
    rows = [(i, v, i % 2) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, rows[0][1], None)]
    sound = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in rows[:96]}
    links = [(a, b) for a in sound for b in sound if a < b and a % 2 == b % 2 and sound[a] @ sound[b] >= 0.93]
    root = _reachable([r[0] for r in rows], links)
    want = {i: (sum(i in l for l in links), root[i], root[i] == i) for i, _, _ in rows}
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vector_groups(data).collect()} == want
    assert similar_vector_groups(data.where("false")).count() == 0
