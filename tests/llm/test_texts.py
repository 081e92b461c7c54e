"""Languages, spans, page texts, URLs, benchmark items and packing on small made-up inputs."""

from __future__ import annotations

import random
import re

import numpy as np
from tokenizers import Tokenizer

from creditlens.llm import personal_data, tagger
from creditlens.llm.decontamination import contaminated_documents
from creditlens.llm.language import identified_languages, learned_languages
from creditlens.llm.main_text import main_text
from creditlens.llm.packing import packed_sequences
from creditlens.llm.secrets import secret_spans, secrets_in
from creditlens.llm.url_filter import judged_urls


def test_packing_round_trip(spark, tokenizer_path):
    texts = ["", None, "a  b\n\n c", "It's 3 o'clock\nnow é x .", " lead", "tail ", "word " * 1500, "x  y"] * 2
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    pieces = sorted(packed_sequences(docs, tokenizer_path).collect(), key=lambda r: (r.sequence_id, r.offset))
    got, filled = {i: [] for i in want}, {}
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0) and p.start == len(got[p.doc_id]) and p.doc_tokens == len(want[p.doc_id])
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        filled[p.sequence_id] = p.offset + p.length
    assert got == want
    assert [filled[i] for i in range(len(filled) - 1)] == [1024] * (len(filled) - 1)
    assert packed_sequences(docs.where("false"), tokenizer_path).count() == 0


def test_language_held_out(spark):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "and", "tion"], "bb": ["sch", "ung", "der", "keit"]}
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=2)) for _ in range(30)), x) for i, x in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*rows, (98, None, "aa"), (99, "12 ?!", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identified_languages(docs, learned_languages(docs.where("doc_id < 40")), ["doc_id"]).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert found[98].lang_pred == found[99].lang_pred == "und"
    assert learned_languages(docs.where("false")) is None


def test_secrets(spark):
    # All credentials below are made up for this test.
    text = 'ſ Token = "abc.DEF1" apikey:short1, passwd=abc; AKIA' + "A1B2" * 4 + " " + "0a" * 12 + " " + "0a" * 11
    got = [(kind, text[a:b]) for kind, a, b, _ in secret_spans(text)]
    assert got == [("assign", 'Token = "abc.DEF1'), ("assign", "apikey:short1"), ("access", "AKIA" + "A1B2" * 4), ("hex", "0a" * 12)]
    random_key = "q7Zt2LmX9vBn4KsD8wRy3HfJ"
    assert [s[0] for s in secret_spans(f"see {random_key} here")] == ["entropy"]
    assert secret_spans("see 123e4567-e89b-12d3-a456-426614174000 and internationalisationally") == []
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "secret: hunter22")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in secrets_in(docs).collect()) == [0, 0, 1]


def test_tagger_gradients():
    rng = np.random.default_rng(0)
    p = tagger.new_parameters(3, 4, 5, rng)
    codes, tags = rng.integers(0, tagger.SYMBOLS, (2, 6)), rng.integers(0, 3, (2, 6))
    _, gradients = tagger.loss_gradients(p, codes, tags)
    for name, values in p.items():
        at = (codes[0, 0], 1) if name == "embed" else tuple(rng.integers(0, n) for n in values.shape)
        was, losses = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = was + step
            losses.append(tagger.loss_gradients(p, codes, tags)[0])
        values[at] = was
        assert np.isclose((losses[0] - losses[1]) / 2e-5, gradients[name][at], atol=1e-5)


def test_personal_data_held_out():
    texts = ["the report was sent to all members of the board before noon"]
    model = tagger.trained(*personal_data.training_windows(texts, 2500, 1), 5)
    codes, tags = personal_data.training_windows(texts, 300, 2)
    found = tagger.decoded(model, codes)
    assert (found == tags)[tags > 0].mean() > 0.85 and (found > 0)[tags == 0].mean() < 0.03
    # Numbers and addresses are made up for this test.
    text = "a.b@c.example.org, 10.0.0.1 300.1.1.1 4111 1111 1111 1111; 4111111111111112 +1 (200) 555-0100"
    base = [(k, text[a:b]) for k, a, b, known in personal_data.personal_spans([text], model)[0] if known]
    assert base == [("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (200) 555-0100")]


def test_national_phone_numbers():
    texts = ["the report was sent to all members of the board before noon"]
    model = tagger.trained(*personal_data.training_windows(texts, personal_data.TRAINING_WINDOWS, 11), 5)
    # Phone numbers are made up for this test.
    phones = ["020 7946 0958", "06 12 34 56 78", "(212) 555-0142", "0161 496 0123"]
    found = personal_data.personal_spans([f"the members sent {x} to the board" for x in phones], model)
    assert [[(kind, a, b) for kind, a, b, _ in spans] for spans in found] == [[("phone", 17, 17 + len(x))] for x in phones]
    assert personal_data.personal_spans(["the report of 2024-01-15 was sent to 1250 members"], model) == [[]]


def test_main_text():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav>"
        "<div class='ad'>Buy</div><article><h1>Head &amp; line</h1><p><b>First\n part<br>goes</b> on.<p>Next.</p>"
        "<div class='comments'><p>Nice!</p></div></article><footer>&copy; me</footer>"
    )
    assert main_text(page) == "Head & line\nFirst part goes on.\nNext."
    assert main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain text") == "plain text"


def test_names_of_an_articles_holders_drop_nothing():
    for tag, name in (("html", "with-ads"), ("body", "no-sidebar"), ("main", "with-sidebar"), ("article", "has-comments")):
        page = "<html><body><main><article><p>Some text.</p><div class='has-comments'>Nice!</div></article></main></body></html>"
        assert main_text(page.replace(f"<{tag}>", f"<{tag} class='{name}'>")) == "Some text."


def test_short_parts_of_an_article_stay():
    long, short = ["word " * 99 + "end."] * 10, [f"Short line {i}." for i in range(5)]
    cells = [f"cell {i}" for i in range(12)]
    parts = [
        *(f"<p>{x}</p>" for x in long),
        "<section>" + "".join(f"<p>{x}</p>" for x in short) + "</section>",
        "<div><table>" + "".join(f"<tr><td>{x}</td></tr>" for x in cells) + "</table></div>",
        f"<p>{long[0]}</p>",
    ]
    for tag in ("article", "main"):
        page = f"<body><div><a href=x>Link</a></div><{tag}>{''.join(parts)}</{tag}></body>"
        assert main_text(page).split("\n") == [*long, *short, *cells, long[0]]


def test_url_rules_and_models(spark):
    urls = [f"https://{w}.example.com/en/{i}" for i, w in enumerate(["garden", "kitchen", "library", "museum"] * 5)]
    urls += [f"http://www.casino-{w}.example.com/{w}" for w in ("win", "bonus", "slots")]
    odd = [None, "no address", "HTTP://A.NET/x?y", "https://www.Example.net/en/1#a", "http://example.net", "http://xexample.com/de/", "http://casino-bonuses.example.com/win"]
    rows = [(i, u) for i, u in enumerate(odd + urls)]
    found = {r.page_id: r for r in judged_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(6)] == [
        ("", "", None), ("", "", None), ("a.net", "/x", "net/"), ("www.example.net", "/en/1", "example.net/en/"), ("example.net", "", None), ("xexample.com", "/de/", None)
    ]
    assert (found[2].verdict, found[3].verdict, found[6].verdict) == ("block", "allow", "block")
    assert all(found[i].verdict == ("block" if "casino" in u else "allow") for i, u in rows[7:])


def test_url_models_learn_from_given_examples(spark):
    good, bad = ["garden", "kitchen", "library", "museum"], ["luckyspin", "spinwheel", "jackpot", "megaspin"]  # made-up sites
    examples = [(f"https://{w}.example.com/{i}", w in bad) for w in good + bad for i in range(6)] + [("https://unknown.example.com/", None), (None, True)]
    urls = ["https://luckywheel.example.com/77", "https://jackspin.example.com/3", "https://gardens.example.com/99", "https://casino-museum.example.com/4", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judged_urls(pages, {}, spark.createDataFrame(examples, "url string, rejected boolean"))
    assert [r.verdict for r in found.orderBy("page_id").collect()] == ["block", "block", "allow", "allow", "allow"]
    assert judged_urls(pages.where("false")).count() == 0


def test_benchmark_items_are_found_when_edited(spark):
    rng = random.Random(6)
    words = [f"t{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=40))) for i in range(5)] + [(9, None), (8, "too short")]
    edited = re.sub(r"(\w+) (\w+)", r"\1, \2", items[1][1]).upper().split()
    del edited[10]
    edited[25] = "replaced"
    filler = " ".join(rng.choices(words, k=60))
    rows = [(0, f"{filler} {items[0][1]} {filler}"), (1, " ".join(edited)), (2, filler), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found.keys() == {(0, 0), (1, 1)} and found[0, 0] == 1.0 and found[1, 1] < 1.0


def test_edited_copy_is_found_beside_exact_ones(spark):
    rng = random.Random(7)
    item = [f"w{i}" for i in rng.sample(range(900), 37)]
    edited = [f"new{i}" if i % 6 == 5 else w for i, w in enumerate(item)]
    short = item[:6] + [f"other{i}" for i in range(31)]
    rows = [(i, " ".join(x)) for i, x in enumerate([item, edited, item, short])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.similarity for r in contaminated_documents(docs, benchmark).collect()}
    assert found.keys() == {0, 1, 2} and found[0] == found[2] == 1.0 and 0.7 < found[1] < 0.8
