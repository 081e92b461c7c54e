"""Token alignment against the tokenizers' own results on whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from creditlens.llm import token_alignment as ta


@pytest.fixture(scope="module")
def paths(tokenizer_path):
    return tokenizer_path, os.path.join(os.path.dirname(tokenizer_path), ta.PIECE_TOKENIZER)


def _expected(texts: dict, paths) -> tuple[dict, Counter]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters, names = ta._byte_level_alphabet(), {i: t for t, i in first.get_vocab().items()}
    found, counts = {}, Counter()
    for key, text in texts.items():
        found[key] = (0, 0, 0, [], "")
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_bytes = [bytes(letters[c] for c in names[i]) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        groups, at, links = [], (0, 0), []
        for end in sorted(set(a_ends) & set(b_ends)):
            to = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append("|".join(",".join(map(str, ids[i:j])) for ids, i, j in zip((a, b), at, to, strict=True)))
            links.append((a[to[0] - 1], b[to[1] - 1]))
            at = to
        counts.update(links)
        found[key] = (len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest())
    return found, counts


TEXTS = [
    "Plain words, then some more words; it's done.",
    "  two spaces  in front\n\n and   within \t tabs\r\nand ends ",
    "Ünïcödé naïve café à la carte — 東京 と 大阪  hard space 　 wide  em",
    "<|endoftext|> and <s> </s> <unk> are text",
    "has the mark ▁ itself",
    "emoji 👩‍👩‍👧 \x00 \x7f\x01 control",
    "\n", " ", "a", "words " * 3000, "x" * 20000, "", None, "{\r\n  return;\r\n}\r\n", "12345 6789 0.5",
]


def test_equals_the_tokenizers_on_whole_texts(spark, paths, monkeypatch):
    monkeypatch.setattr(ta, "CHUNK_BYTES", 5000)
    rows = [(i, text, i) for i, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, chunk int").coalesce(2)
    found, counts = _expected({i: text for i, text, _ in rows}, paths)
    highest: dict = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    result = {r.doc_id: r for r in ta.aligned_documents(docs, *paths).collect()}
    assert len(result) == len(rows)
    for i, (n_a, n_b, n_groups, links, digest) in found.items():
        best, total = sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)
        assert tuple(result[i])[1:] == (n_a, n_b, n_groups, len(links), best, total, digest), TEXTS[i % len(TEXTS)]
    assert result[4].n_a == 0 and result[3].n_a > 0

    pairs = {(r.a, r.b): (r["count"], r.n_documents) for r in ta.linked_pairs(docs, *paths).collect()}
    documents = Counter(pair for _, _, _, links, _ in found.values() for pair in set(links))
    assert pairs == {pair: (n, documents[pair]) for pair, n in counts.items()}


def test_null_ids_and_an_empty_table(spark, paths):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [(r.doc_id, r.n_a, r.count_sum) for r in ta.aligned_documents(docs, *paths).collect()] == [(None, 2, 4)] * 2
    assert ta.aligned_documents(docs.limit(0), *paths).count() == 0


def test_bitmaps_count_links_and_documents():
    rng = np.random.default_rng(2)
    pairs, docs = rng.integers(0, 9, 5000), rng.integers(0, 200, 5000)
    maps = ta.pair_bitmaps(pairs, docs)
    assert maps.column("n_links").to_pylist() == np.bincount(pairs).tolist()
    assert maps.column("n_documents").to_pylist() == [len(set(docs[pairs == p])) for p in range(9)]
