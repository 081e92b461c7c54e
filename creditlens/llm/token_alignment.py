"""Alignment of two tokenizers over a corpus, counted with inverted bitmaps.

A token of the first tokenizer is linked with a token of the second wherever
both end at the same byte. For each pair of ids the documents that hold it are
kept as bitmaps: bit k of a document's number of links lies in plane k. All
planes joined with OR tell the documents, and counting the planes' bits tells
the links. Read the other way round, the bitmaps take each pair's count back to
its documents, so no link becomes a row of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.storage import stored
from creditlens.llm.workers import tidy
from creditlens.sources.tables import read_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Texts whose bitmaps are made together: so many bytes and rows. A longer text is handled on its own, whole.
CHUNK_BYTES, CHUNK_TEXTS = 1 << 22, 4096
#: Distinct words whose tokens are kept for later chunks of a task; beyond, the memory starts anew.
REMEMBERED_WORDS = 400_000
JOINED_WORDS = 200  # encoded as one text
ID_BITS = 24  # an id pair is one number: the first id, then the second one in so many bits
_SPACE = "▁"
_FIELDS = [
    *[("nth", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())],
    *[("pair", pa.int64()), ("n_documents", pa.int64()), ("places", pa.list_(pa.int16())), ("words", pa.list_(pa.int64()))],
]


def _byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordAligner:
    """Tokens, groups and links of words by both tokenizers.

    Neither tokenizer has a token that reaches across a point where white space
    begins, so a text's tokens are those of its stretches between such points,
    and each distinct stretch is encoded once.
    """

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.first.encode_special_tokens = True
        letters = _byte_level_alphabet()
        special = {t["id"] for t in json.loads(definition)["added_tokens"]}
        vocabulary = self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = token.encode() if i in special else bytes(letters[c] for c in token)
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else b"" if self.second.is_control(i) else piece.replace(_SPACE, " ").encode()
            for i, piece in enumerate(self.second.id_to_piece(list(range(self.second.get_piece_size()))))
        ]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.first_bytes, self.second_bytes)]
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.sound = np.zeros(0, dtype=bool)
        self.counts = np.zeros((0, 2), dtype=np.int64)
        self.groups = pa.array([], pa.string())
        self.links = pa.array([], pa.list_(pa.int64()))

    def _encoded(self, texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """The ids of each text by both tokenizers, joined, and which texts both give back byte for byte."""
        first = [x.ids for x in self.first.encode_batch_fast(texts, add_special_tokens=False)]
        # A line feed in front keeps the second tokenizer from adding a space to the text; it makes two tokens of its own.
        second = [ids[2:] for ids in self.second.encode(["\n" + t for t in texts], num_threads=1)]
        sound = np.array(
            [
                b"".join([self.first_bytes[i] for i in a]) == (raw := t.encode()) == b"".join([self.second_bytes[i] for i in b])
                for t, a, b in zip(texts, first, second, strict=True)
            ],
            dtype=bool,
        )
        ids = [np.array([i for x, ok in zip(side, sound, strict=True) if ok for i in x], dtype=np.int64) for side in (first, second)]
        return ids, sound

    def _learn(self, words: list[str]) -> None:
        """Encode new words, joined where they can be, and remember what was found."""
        joined = [i for i, w in enumerate(words) if not (w[-1].isspace() or _SPACE in w)]
        runs = [joined[i : i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
        ids, sound = self._encoded(["".join([words[i] for i in run]) for run in runs])
        order = [i for run, ok in zip(runs, sound, strict=True) if ok for i in run]
        alone = sorted(set(range(len(words))) - set(order))
        more, sound = self._encoded([words[i] for i in alone])
        order = np.array(order + [i for i, ok in zip(alone, sound, strict=True) if ok], dtype=np.int64)
        ids = [np.concatenate(x) for x in zip(ids, more, strict=True)]
        reached = np.cumsum([len(words[i].encode()) for i in order], dtype=np.int64)
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, ids, strict=True)]
        common = np.intersect1d(*ends)
        sides, owners = [], []
        for x, end in zip(ids, ends, strict=True):
            bounds = np.append(0, np.searchsorted(end, common, side="right"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x).cast(pa.string()))
            sides.append(pc.binary_join(lists, ","))
            owners.append(np.searchsorted(reached, end, side="left"))
        groups = pc.binary_join_element_wise(*sides, "|")
        bounds = np.append(0, np.searchsorted(common, reached, side="right"))
        groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), groups), ";")
        # Tokens that end at a common place; two of one tokenizer end together only if the later one is empty.
        at = [np.searchsorted(end, common, side="left") for end in ends]
        pairs = (ids[0][at[0]] << ID_BITS) | ids[1][at[1]]
        links = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pairs))
        place = np.full(len(words), len(order))
        place[order] = np.arange(len(order))
        counts = np.stack([np.bincount(owner, minlength=len(order) + 1)[: len(order) + 1] for owner in owners], axis=1)
        self.words = pa.concat_arrays([self.words, pa.array(words, pa.string())])
        self.sound = np.append(self.sound, place < len(order))
        self.counts = np.concatenate([self.counts, counts[place]])
        none = place == len(order)
        self.groups = pa.concat_arrays([self.groups, groups.take(pa.array(place, mask=none)).fill_null("")])
        self.links = pa.concat_arrays([self.links, links.take(pa.array(place, mask=none)).fill_null(pa.scalar([], links.type))])

    def places(self, words: pa.StringArray) -> np.ndarray:
        """The place of each of some distinct words in the memory, which takes in the new ones."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        place = pc.index_in(words, value_set=self.words)
        missing = place.is_null().to_numpy(zero_copy_only=False)
        place = place.fill_null(0).to_numpy().copy()
        if missing.any():
            place[missing] = len(self.words) + np.arange(missing.sum())
            self._learn(words.filter(pa.array(missing)).to_pylist())
        return place


def stretches(texts: pa.LargeStringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The texts cut where white space begins after other characters, and each text's bounds in the pieces."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = pa.py_buffer(data or b"").slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
    text, offsets = np.frombuffer(data, dtype=np.uint8), offsets - offsets[0]
    cut = np.zeros(len(text), dtype=bool)
    before = text[:-1]
    cut[1:] = ((text[1:] == 0x20) | (text[1:] == 0x0A)) & (before > 0x20) & (before != 0x7F)
    # White space beyond ASCII begins with C2 or with E1 to E3; after such characters no cut is made.
    cut[2:] &= ~((text[:-2] == 0xC2) & (text[1:-1] >= 0x80))
    cut[3:] &= ~((text[:-3] >= 0xE1) & (text[:-3] <= 0xE3))
    cut[offsets[:-1][offsets[:-1] < len(text)]] = True
    starts = np.flatnonzero(cut)
    ends = pa.py_buffer(np.append(starts, len(text)).astype(np.int32))
    return pa.StringArray.from_buffers(len(starts), ends, data), np.searchsorted(starts, offsets)


def pair_bitmaps(pairs: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """The bitmaps of each distinct pair over documents below CHUNK_TEXTS, from one pair and document a link.

    ``words`` holds the 64-bit words of the planes that are not zero, ``places``
    the plane and the word's place in it.
    """
    key, times = np.unique(pairs * CHUNK_TEXTS + docs, return_counts=True)
    pair, doc = key // CHUNK_TEXTS, key % CHUNK_TEXTS
    bit = np.uint64(1) << (doc % 64).astype(np.uint64)
    owner, place, word = [], [], []
    for plane in range(int(times.max(initial=0)).bit_length()):
        some = np.flatnonzero(times >> plane & 1)
        slot = pair[some] * (CHUNK_TEXTS // 64) + doc[some] // 64
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        owner.append(pair[some][first])
        place.append(plane * (CHUNK_TEXTS // 64) + doc[some][first] // 64)
        word.append(np.bitwise_or.reduceat(bit[some], first) if len(first) else bit[:0])
    owner, place, word = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (owner, place, word))
    order = np.lexsort((place, place % (CHUNK_TEXTS // 64), owner))  # the planes' words of the same documents together
    owner, place, word = owner[order], place[order], word[order].astype(np.uint64)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    links = np.bitwise_count(word).astype(np.int64) << (place // (CHUNK_TEXTS // 64))
    slot = owner * (CHUNK_TEXTS // 64) + place % (CHUNK_TEXTS // 64)
    same = np.flatnonzero(np.diff(slot, prepend=-1))
    merged = np.bitwise_count(np.bitwise_or.reduceat(word, same)).astype(np.int64) if len(same) else links
    bounds = pa.array(np.append(first, len(owner)), pa.int32())
    return pa.record_batch(
        {
            "pair": pa.array(owner[first]),
            "n_links": pa.array(np.add.reduceat(links, first) if len(first) else links),
            "n_documents": pa.array(np.add.reduceat(merged, np.searchsorted(same, first)) if len(first) else links),
            "places": pa.ListArray.from_arrays(bounds, pa.array(place, pa.int16())),
            "words": pa.ListArray.from_arrays(bounds, pa.array(word.view(np.int64))),
        }
    )


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def _aligned(definition, model):
    """Rows of two kinds: one for each text, and one for each pair in a chunk of texts."""

    def mapper(batches):
        align = WordAligner(definition.value, model.value)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            fields = pa.schema([("chunk", pa.int64()), ("doc_id", batch.column(0).type), *_FIELDS])
            texts = batch.column(1).cast(pa.large_string())
            filled = pc.greater(pc.binary_length(texts), 0).fill_null(False)
            nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
            texts = pc.if_else(filled, pc.binary_join_element_wise(nothing, texts.fill_null(""), space), nothing)
            reached = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
            row = 0
            while row < len(texts):
                to = max(row + 1, int(np.searchsorted(reached, reached[row] + CHUNK_BYTES, side="right")) - 1)
                to = min(to, row + CHUNK_TEXTS, len(texts))
                pieces, bounds = stretches(texts.slice(row, to - row))
                pieces = pieces.dictionary_encode()
                place = align.places(pieces.dictionary)[pieces.indices.to_numpy()]
                good = _sums(~align.sound[place], bounds) == 0
                links = align.links.take(pa.array(place))
                ends = links.offsets.to_numpy()[bounds]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), align.groups.take(pa.array(place)))
                groups = pc.binary_join(lists, ";")
                digests = [hashlib.sha256(g.as_buffer()).hexdigest() if ok and a < b else "" for g, ok, (a, b) in zip(groups, good, pairwise(bounds), strict=True)]
                n_links = np.diff(ends) * good
                yield _rows(
                    fields,
                    to - row,
                    chunk=np.full(to - row, chunk),
                    doc_id=batch.column(0).slice(row, to - row),
                    nth=np.arange(to - row),
                    n_a=_sums(align.counts[place, 0], bounds) * good,
                    n_b=_sums(align.counts[place, 1], bounds) * good,
                    n_links=n_links,
                    groups_sha256=pa.array(digests, pa.string()),
                )
                docs = np.repeat(np.arange(to - row), np.diff(ends))
                maps = pair_bitmaps(links.values.to_numpy()[ends[0] : ends[-1]][good[docs]], docs[good[docs]])
                yield _rows(fields, len(maps), chunk=np.full(len(maps), chunk), **dict(zip(maps.schema.names, maps.columns, strict=True)))
                chunk, row = chunk + 1, to

    return mapper


def _rows(fields: pa.Schema, n: int, **columns) -> pa.RecordBatch:
    """A batch of these columns; all others are null."""
    given = {name: x if isinstance(x, pa.Array) else pa.array(x) for name, x in columns.items()}
    return pa.RecordBatch.from_arrays([given[f.name].cast(f.type) if f.name in given else pa.nulls(n, f.type) for f in fields], schema=fields)


def _scored(key, texts, postings):
    """The counts of the pairs in each text of a chunk, from the pairs' bitmaps."""
    n = len(texts)
    total, best = np.zeros((2, CHUNK_TEXTS), dtype=np.int64)
    if len(postings):
        postings = postings.combine_chunks()
        lists = postings["words"].chunk(0)
        row = np.repeat(np.arange(len(postings)), np.diff(lists.offsets.to_numpy()))
        words, place = lists.flatten().to_numpy(), postings["places"].chunk(0).flatten().to_numpy().astype(np.int64)
        links = np.left_shift(1, place // (CHUNK_TEXTS // 64))
        counted = postings["count"].to_numpy()[row] * links
        highest = postings["best"].to_numpy()[row] * links
        slot = place % (CHUNK_TEXTS // 64)
        order = np.argsort(slot, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(slot[order])) + 1):
            docs = slice(int(slot[some[0]]) * 64, int(slot[some[0]]) * 64 + 64)
            for part in np.split(some, range(1 << 15, len(some), 1 << 15)):
                bits = np.unpackbits(np.ascontiguousarray(words[part]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int64)
                total[docs] += counted[part] @ bits
                best[docs] += highest[part] @ bits
    nth = texts["nth"].to_numpy()
    kept = [texts[c] for c in ("doc_id", "n_a", "n_b", "n_links", "groups_sha256")]
    return pa.table([*kept, pa.array(best[nth]), pa.array(total[nth])], names=["doc_id", "n_a", "n_b", "n_links", "groups_sha256", "n_best", "count_sum"])


def _alignment(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    context = documents.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_tokenizer, "rb") as g:
        sent = context.broadcast(f.read()), context.broadcast(g.read())
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = (
        f"chunk long, doc_id {kind}, nth int, n_a long, n_b long, n_links long, groups_sha256 string, "
        "pair long, n_documents long, places array<short>, words array<long>"
    )
    return stored(rows.mapInArrow(tidy(_aligned(*sent)), schema), "token-alignment", "zstd")


def _pair_counts(aligned: DataFrame) -> DataFrame:
    counted = aligned.where("pair is not null").groupBy("pair").agg(F.sum("n_links").alias("count"), F.sum("n_documents").alias("n_documents"))
    second = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    return counted.select("pair", F.shiftright("pair", ID_BITS).alias("a"), second.alias("b"), "count", "n_documents")


def linked_pairs(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """``a, b, count, n_documents`` for each pair of ids linked anywhere in ``documents`` (doc_id, text).

    The table a vocabulary is carried over with: the id ``b`` means what the ids
    ``a`` with the highest counts mean.
    """
    return _pair_counts(_alignment(documents, byte_tokenizer, piece_tokenizer)).drop("pair")


def aligned_documents(documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """How well the tokens of two tokenizers agree in each row of ``documents`` (doc_id, text).

    ``n_a, n_b``: tokens of a space and the text by each tokenizer;
    ``n_groups``: stretches between places where tokens of both end, with a
    digest of their ids; ``n_links``: pairs of tokens that end together;
    ``n_best``: links whose pair is the most frequent one of its second id in
    the corpus, ties included; ``count_sum``: the links' corpus-wide counts.

    A null or empty text, and one that a tokenizer does not give back byte for
    byte, has no tokens: zeros and an empty digest, and it adds to no count.
    Repeated rows count and are reported each; null ids are kept; an empty table
    gives an empty one; other columns are ignored. Long texts are aligned whole.
    Both paths are read here and sent to the tasks.
    """
    aligned = _alignment(documents, byte_tokenizer, piece_tokenizer)
    of_second = Window.partitionBy("b")
    best = (F.col("count") == F.max("count").over(of_second)).cast("long").alias("best")
    counts = _pair_counts(aligned).select("pair", "count", best)
    postings = aligned.where("pair is not null").select("chunk", "pair", "places", "words").join(counts, "pair")
    texts = aligned.where("pair is null").select("chunk", "doc_id", "nth", "n_a", "n_b", "n_links", "groups_sha256")
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = texts.toDF(*texts.columns).groupBy("chunk").cogroup(postings.groupBy("chunk"))
    scored = scored.applyInArrow(_scored, f"doc_id {kind}, n_a long, n_b long, n_links long, groups_sha256 string, n_best long, count_sum long")
    # Tokens of at least a byte end together once at most, so each group ends with one link.
    return scored.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Agreement of a byte-level and a piece tokenizer in the documents table.

    The tokenizers lie in ``tokenizer_dir``, or where TOKENIZER_DIR points.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_documents(read_table(spark, data_dir, "documents"), *[os.path.join(folder, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)])
