"""Personal data in text: known formats, and others that a character tagger has learned.

The tagger is trained on labelled spans: personal data made up at random in many
ways of writing, set into text of the corpus, beside dates, amounts and versions
that are none. Every kind of data it knows holds a digit or an at sign, so only
windows around these are decoded. Windows overlap; each character takes its tag
from the window in whose middle it lies closest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import tagger
from creditlens.llm.spans import Span, marked, outside, span_report
from creditlens.llm.workers import tidy
from creditlens.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_FORMATS = [
    re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
]
#: Phone numbers the tagger finds may be grouped in any way; 9 digits are the fewest told apart from dates.
_ANY_PHONE = re.compile(r"\+?\(?[0-9](?:[\x20()./-]{0,2}[0-9])+")
LEAST_PHONE_DIGITS, MOST_PHONE_DIGITS = 9, 15
_SEED = re.compile(r"[0-9@]")
WINDOW, STRIDE = 64, 32
WINDOWS_AT_ONCE = 2048
#: Texts of the corpus that training data is set into, and characters of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 200, 400
TRAINING_WINDOWS = 6000


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _valid(kind: int, text: str) -> bool:
    digits = re.sub(r"[^0-9]", "", text)
    if kind == 1:
        return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in text.split("."))
    if kind == 2:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == 0 or 10 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """What the email format matches, sought from each at sign to the left, as long runs without one match nothing."""
    last = 0
    at = text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at), at
        if domain:
            while start > last and text[start - 1] in _MAILBOX:
                start -= 1
        if domain and start < at:
            yield start, domain.end()
            last = domain.end()
        at = text.find("@", max(at + 1, last))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the spans in the known formats."""
    out = []
    for kind, (needs, shape) in enumerate(zip("@.0+", _FORMATS, strict=True)):
        if kind == 0:
            out += [(start, kind, end) for start, end in _emails(text)]
        elif needs == "0" or needs in text:
            out += [(m.start(), kind, m.end()) for m in shape.finditer(text) if _valid(kind, m[0])]
    return sorted(out)


def _national_phone(rng: np.random.Generator) -> str:
    """An invented phone number as written within its country, in groups of two to four digits."""
    if rng.random() < 0.2:
        sizes, first = [[3, 3, 3], [3, 2, 2, 2]][rng.integers(0, 2)], str(rng.integers(6, 10))
    else:
        sizes, first = [[2, 2, 2, 2, 2], [3, 4, 4], [4, 3, 4], [4, 3, 3], [5, 6], [5, 3, 3], [2, 4, 4], [3, 8], [4, 7], [3, 3, 4], [10], [11]][rng.integers(0, 12)], "0"
    digits = first + "".join(map(str, rng.integers(0, 10, sum(sizes) - 1)))
    ends = np.cumsum(sizes)
    mark = str(rng.choice([" ", " ", " ", "-", ".", "/"] if len(sizes) == 2 else [" ", " ", " ", "-", "."]))
    return mark.join(digits[end - size : end] for size, end in zip(sizes, ends, strict=True))


def _made_up(rng: np.random.Generator) -> tuple[str, int]:
    """An invented piece of text, and its kind plus one, or 0 if it is no personal data."""

    def digits(n):
        return "".join(map(str, rng.integers(0, 10, n)))

    def word(n=8):
        return "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, n)))

    pick = rng.integers(0, 16)
    a, b, c = str(rng.integers(200, 999)), digits(3), digits(4)
    if pick <= 2:
        name = [word(), f"{word()}.{digits(2)}", f"{word()}_{word()}"][pick]
        return f"{name}@{word()}{rng.choice(['', digits(1)])}.{rng.choice(['com', 'org', 'example.com', 'net'])}", 1
    if pick == 3:
        return ".".join(map(str, rng.integers(0, 256, 4))), 2
    if pick <= 5:
        body = "4" + digits(14)
        card = next(body + str(d) for d in range(10) if passes_luhn(body + str(d)))
        return (card if pick == 4 else rng.choice([" ", "-"]).join(card[i : i + 4] for i in range(0, 16, 4))), 3
    if pick <= 8:
        return str(rng.choice([f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{rng.integers(1, 99)} {a} {b} {c}", f"{a}.{b}.{c}"])), 4
    if pick <= 10:
        return _national_phone(rng), 4
    return str(
        rng.choice(
            [digits(rng.integers(1, 9)), f"20{digits(2)}-0{rng.integers(1, 9)}-1{digits(1)}", f"{digits(1)}.{digits(1)}", f"{digits(1)}.{digits(2)}.{digits(1)}",
             f"{digits(2)}:{digits(2)}", f"${digits(2)},{digits(3)}.{digits(2)}", f"{a}/{b}/{c}", f"{rng.integers(1, 10)}{digits(rng.integers(9, 13))}", "".join(rng.choice(list("0123456789abcdef"), 32)), f"@{word()}"]
        )
    ), 0


def training_windows(texts: list[str], n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and tags of n windows of corpus text with invented pieces set in."""
    rng = np.random.default_rng(seed)
    plain = [w for t in texts for w in t.split() if not _SEED.search(w)] or ["text"]
    codes, tags = np.empty((n, WINDOW), dtype=np.int16), np.zeros((n, WINDOW), dtype=np.int64)
    for i in range(n):
        at = rng.integers(0, len(plain))
        text, labels = "", []
        for word in plain[at : at + 12] + plain[:12]:
            kind = 0
            if rng.random() < 0.25:
                word, kind = _made_up(rng)
            labels += [kind] * len(word) + [0]
            text += word + " "
        shift = rng.integers(0, 12)
        text, labels = text[shift : shift + WINDOW], labels[shift : shift + WINDOW]
        codes[i] = tagger.symbols(text, WINDOW)
        tags[i, : len(labels)] = labels
    return codes, tags


def learned_tagger(documents: DataFrame, seed: int = 11) -> dict[str, np.ndarray]:
    """A tagger trained with up to SAMPLE_TEXTS texts of ``documents``, drawn by a hash, as surroundings."""
    rows = documents.where("text is not null").select(F.xxhash64("text").alias("drawn"), F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    texts = [r.text for r in rows.orderBy("drawn", "text").limit(SAMPLE_TEXTS).collect()]
    return tagger.trained(*training_windows(texts, TRAINING_WINDOWS, seed), len(KINDS) + 1)


def _window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at sign, or lie beside one that does."""
    cells = sorted({m.start() // STRIDE + d for m in _SEED.finditer(text) for d in (-2, -1, 0, 1)})
    return [c * STRIDE for c in cells if 0 <= c * STRIDE < len(text)]


def _tagged_spans(text: str, tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Whole, valid spans from the tags of a text."""
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    out = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        kind = int(tags[start]) - 1
        if kind < 0:
            continue
        while start < end and text[start].isspace():
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        inner = text[start:end]
        whole = not (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
        if kind == 3:
            fits = _ANY_PHONE.fullmatch(inner) and LEAST_PHONE_DIGITS <= sum(c.isdigit() for c in inner) <= MOST_PHONE_DIGITS
        else:
            fits = _FORMATS[kind].fullmatch(inner) and _valid(kind, inner)
        if whole and fits:
            out.append((start, kind, end))
    return out


def personal_spans(texts: list[str], model: dict[str, np.ndarray]) -> list[list[Span]]:
    """All spans of each text: the known formats, and what the tagger finds outside them."""
    known = [known_spans(t) if _SEED.search(t) else [] for t in texts]
    places = ((i, start) for i, t in enumerate(texts) for start in _window_starts(t))
    tags: dict[int, np.ndarray] = {}
    distance: dict[int, np.ndarray] = {}
    from_middle = np.abs(np.arange(WINDOW) - (WINDOW - 1) / 2).astype(np.float32)
    while some := [x for x, _ in zip(places, range(WINDOWS_AT_ONCE), strict=False)]:
        codes = np.stack([tagger.symbols(texts[i][start : start + WINDOW], WINDOW) for i, start in some])
        for (i, start), own in zip(some, tagger.decoded(model, codes), strict=True):
            if i not in tags:
                tags[i], distance[i] = np.zeros(len(texts[i]), np.int8), np.full(len(texts[i]), np.inf, np.float32)
            n = min(WINDOW, len(texts[i]) - start)
            nearer = from_middle[:n] < distance[i][start : start + n]
            tags[i][start : start + n][nearer] = own[:n][nearer]
            distance[i][start : start + n][nearer] = from_middle[:n][nearer]
    out = []
    for i, text in enumerate(texts):
        spans = [(*s, True) for s in known[i]]
        free = outside(known[i])
        for start, kind, end in _tagged_spans(text, tags[i]) if i in tags else ():
            if free(start, end):
                spans.append((start, kind, end, False))
        out.append([(KINDS[kind], start, end, base) for start, kind, end, base in sorted(spans)])
    return out


def personal_data_in(documents: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, spans`` for each row of ``documents`` (doc_id, text).

    Spans in the known formats are marked ``base`` and may overlap each other;
    those of the tagger lie outside them. A null or empty text has none;
    repeated rows are read each; null ids are kept; an empty table gives an empty
    one; other columns are ignored. Long texts are read whole.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)
    return marked(documents, lambda: lambda texts: personal_spans(texts, sent.value))


def without_personal_data(documents: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` with each span of its ``text`` replaced by its kind, like `[EMAIL]`; all other columns stay.

    Spans that overlap are replaced together, by the kind of the first. A null text stays null.
    """
    sent, place = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index("text")

    def mapper(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                texts = some.column(place).to_pylist()
                for i, spans in enumerate(personal_spans([t or "" for t in texts], sent.value)):
                    if spans:
                        texts[i] = _replaced(texts[i], spans)
                columns = some.columns
                columns[place] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(columns, names=some.schema.names)

    return documents.mapInArrow(tidy(mapper), documents.schema)


def _replaced(text: str, spans: list[Span]) -> str:
    out, to = [], 0
    for kind, start, end, _ in spans:
        if start >= to:
            out += [text[to:start], f"[{kind.upper()}]"]
        to = max(to, end)
    return "".join([*out, text[to:]])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in the documents table."""
    documents = read_table(spark, data_dir, "documents")
    return span_report(personal_data_in(documents, learned_tagger(documents)), KINDS)
