"""Secrets in text: known formats, and strings too random to be words.

Candidates for the second are unbroken strings of the characters that keys are
written in. A window slides over each; the counts of its characters are kept as
one enters and one leaves, and with them its Shannon entropy. Stretches at or
above the threshold of the string's character class are reported, unless the
string is on the allow-list of random-looking but public formats.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

from creditlens.llm.spans import Span, marked, outside, span_report
from creditlens.sources.tables import read_table

KINDS = ["assign", "access", "hex"]
_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Character classes, the narrowest first, and the bits a character that a random string of the class exceeds.
_CLASSES = [(re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0), (re.compile(r"[A-Za-z0-9]+"), 3.7), (re.compile(r".+"), 3.8)]
#: Public by nature: UUIDs, and digests that follow the name of their algorithm.
_ALLOWED = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|sha(1|256|384|512)[-=].+|md5[-=].+")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
_TERM = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def random_stretches(text: str, least_bits: float) -> list[tuple[int, int]]:
    """The stretches covered by windows whose entropy reaches ``least_bits`` a character."""
    counts: dict[str, int] = {}
    total, out = 0.0, []  # total: the sum of n log n over the window's characters
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += _TERM[n + 1] - _TERM[n]
        counts[c] = n + 1
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= least_bits:
                start = i - WINDOW + 1
                if out and start <= out[-1][1]:
                    out[-1] = (out[-1][0], i + 1)
                else:
                    out.append((start, i + 1))
            gone = text[i - WINDOW + 1]
            n = counts[gone]
            total += _TERM[n - 1] - _TERM[n]
            counts[gone] = n - 1
    return out


def secret_spans(text: str) -> list[Span]:
    """All spans of a text: the known formats, and random stretches outside them."""
    known = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    known += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    known += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found = [(start, kind, end, True) for start, kind, end in known]
    free = outside(known)
    for m in _CANDIDATE.finditer(text):
        if not _MIXED.match(m[0]) or _ALLOWED.fullmatch(m[0]):
            continue
        bits = next(bits for shape, bits in _CLASSES if shape.fullmatch(m[0]))
        for start, end in random_stretches(m[0], bits):
            start, end = start + m.start(), end + m.start()
            if free(start, end):
                found.append((start, len(KINDS), end, False))
    names = [*KINDS, "entropy"]
    return [(names[kind], start, end, base) for start, kind, end, base in sorted(found)]


def secrets_in(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row of ``documents`` (doc_id, text).

    Spans of the known formats (assign, access, hex) may overlap each other and
    are marked ``base``; random stretches (entropy) lie outside them. A null or
    empty text has none; repeated rows are scanned each; null ids are kept; an
    empty table gives an empty one; other columns are ignored. Long texts are
    scanned whole, in time that grows with their length.
    """
    return marked(documents, lambda: lambda texts: map(secret_spans, texts))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in the documents table."""
    return span_report(secrets_in(read_table(spark, data_dir, "documents")), KINDS)
