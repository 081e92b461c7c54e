"""Long, repeated and empty texts, unusual pages, and the whole pipeline on odd rows."""

from __future__ import annotations

import random
import re
import time

import pytest

import corpus_pipeline
from creditlens.llm import decontamination as dc
from creditlens.llm.language import learned_languages
from creditlens.llm.main_text import extracted_texts, main_text
from creditlens.llm.personal_data import known_spans
from creditlens.llm.secrets import secret_spans, secrets_in
from creditlens.llm.spans import outside

STORY = "<h1>Title</h1><p>" + "Some long text here. " * 20 + "</p>"


@pytest.mark.parametrize("around", ["<div id='page-with-sidebar'>%s</div>", "<div class='content has-comments'>%s</div>", "<form><nav>Menu</nav>%s</form>", "<div class='modal'>%s</div>"])
@pytest.mark.parametrize("story", [STORY, f"<article>{STORY}</article>"])
def test_what_holds_the_page_is_kept(around, story):
    assert main_text(f"<body>{around % story}<div class='ad'>Buy!</div></body>") == "Title\n" + "Some long text here. " * 19 + "Some long text here."


def test_names_in_an_article():
    page = "<article><p>" + "Words. " * 30 + "</p>%s<p>End</p></article>"
    kept = ["<h2 id='social-history'>Kept</h2>", "<section id='related-work'>Kept</section>", "<div class='share-price'>Kept</div>", "<p class='notice'>Note<p>Kept</p>"]
    left = ["<div class='share-buttons'>x</div>", "<section class='comments'><article class='comment'>x</article></section>", "<div hidden>x</div>", "<div class='ad-slot-3'>x</div>"]
    assert [main_text(page % x).split("\n")[1:] for x in kept] == [["Kept", "End"]] * len(kept)
    assert [main_text(page % x).split("\n")[1:] for x in left] == [["End"]] * len(left)


def test_long_runs_take_little_time():
    start = time.perf_counter()
    for text in ("a" * 1_000_000 + "@", "1" * 1_000_000 + "@", "a1B2c3D4e5F6g7H8i9J0k " * 40_000, "token=abcdefgh1234 " * 20_000):
        known_spans(text)
        secret_spans(text)
    assert time.perf_counter() - start < 10


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choices("ab1@.-% ", k=30))
        assert [(a, b) for a, kind, b in known_spans(text) if kind == 0] == [m.span() for m in plain.finditer(text)], text


def test_outside_equals_comparing_all():
    rng = random.Random(5)
    for _ in range(300):
        spans = [(a, 0, a + rng.randrange(1, 9)) for a in (rng.randrange(60) for _ in range(rng.randrange(6)))]
        free = outside(spans)
        for start in range(60):
            assert free(start, start + 4) == all(start + 4 <= a or b <= start for a, _, b in spans)


def test_languages_from_repeated_and_empty_texts(spark):
    def model(rows):
        return learned_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))

    once = [(i, "ein Satz mit Worten", "de") for i in range(1000)]
    assert model(once).languages == ["de"]
    assert model([*once, (1, "", "en"), (2, None, "fr"), (3, "123", "es")]).languages == ["de"]
    assert model([(1, "", "en")]) is None and model([(1, "text", None)]) is None


def _edited(words, rng, rate):
    out = []
    for word in words:
        pick = rng.random()
        if pick > rate * 0.3:
            out.append(word if pick > rate else f"new{rng.randrange(999)}")
        elif pick > rate * 0.15:
            out += [word, "added"]
    return out


def test_edited_copies_are_found(spark):
    """Every copy whose alignment with the whole document is similar enough, beside exact copies of the same items."""
    rng = random.Random(6)
    common = [f"c{i}" for i in range(40)]
    items = [[rng.choice(common) if rng.random() < 0.5 else f"r{rng.randrange(3000)}" for _ in range(rng.randrange(14, 60))] for _ in range(20)]
    docs = [(k, x) for k, x in enumerate(items)] + [(k, [w if i % n else "new" for i, w in enumerate(x)]) for k, x in enumerate(items) for n in (3, 4)]
    docs += [(k, _edited(items[k], rng, rng.choice([0.2, 0.3, 0.4, 0.5]))) for k in range(20) for _ in range(20)]
    docs = [(k, rng.choices(common, k=60) + x + rng.choices(common, k=90)) for k, x in docs]
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    table = spark.createDataFrame([(i, " ".join(x)) for i, (_, x) in enumerate(docs)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.contaminated_documents(table, benchmark).collect()}
    number = {w: i + 1 for i, w in enumerate({w for _, x in docs for w in x} | {w for x in items for w in x})}
    wanted = 0
    missed = []
    for i, (k, words) in enumerate(docs):
        item, text = (dc.np.array([number[w] for w in x], dtype=dc.np.uint64) for x in (items[k], words))
        if dc.alignment_scores(item, text[None, :])[0] >= dc.LEAST_SIMILARITY * dc.MATCH * len(item):
            wanted += 1
            missed += [(i, k)] * ((i, k) not in found)
    assert wanted > 200 and len(missed) <= 0.02 * wanted, missed


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    assert dc.contaminated_documents(docs, items).count() == 0
    assert dc.contaminated_documents(items.toDF("doc_id", "text"), items.limit(0)).count() == 0
    assert secrets_in(docs).count() == 0
    assert extracted_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pipeline_on_odd_rows(spark, tmp_path, tokenizer_path):
    """All stages, with columns named like those the stages add. The personal data is made up for the test."""
    rng = random.Random(8)
    parts = {"en": ["the", "ing", "and", "tion"], "de": ["sch", "ung", "der", "keit"]}
    texts = {i: (" ".join("".join(rng.choices(parts[x], k=3)) for _ in range(40)), x) for i, x in enumerate(["en", "de"] * 20)}
    item = " ".join(f"question{i}" for i in range(20))
    rows = [(i, text, lang) for i, (text, lang) in texts.items()]
    rows += [(100, texts[0][0] + " end", None), (None, texts[1][0], "de"), (101, None, "en"), (102, "", "en"), (103, "12 34", None)]
    rows += [(104, f"{texts[2][0]} {item}", "en"), (105, "write to ann.lee@example.org about the andtion ingthe", None), (106, "theand " * 30_000, "en")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, lang_pred int, doc_key string, document string, spans int"
    table = spark.createDataFrame([(i, t, x, "s", len(t or ""), 7, "k", "d", None) for i, t, x in rows], schema)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, stages = table, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
        stages[name] = {r.doc_id: r for r in docs.collect()}
    assert set(stages["language"]) == {*texts, None, 100, 104, 105, 106} and stages["language"][100].lang == "en"
    assert set(stages["near-duplicates"]) == {*texts, 104, 105, 106}
    assert set(stages["benchmark"]) == {*texts, 105, 106}
    masked = stages["personal-data"][105]
    assert "[EMAIL]" in masked.text and masked.n_chars == len(masked.text) and masked.lang_pred == 7
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {*texts, 105, 106} and max(r.length for r in pieces) == 1024
