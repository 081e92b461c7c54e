"""Removal of passages that occur more than once in a corpus.

A window of 35 words is repeated if the same words start anywhere else. Not all
windows are compared: shorter anchors of 15 words are hashed at positions whose
remainder modulo 21 lies in a difference cover. For any two positions there is a
shift below 21 that takes both into the cover, so two equal windows, wherever
they start, share an anchor at such a shift. Anchors that occur once settle the
windows around them; only windows that hold a repeated anchor are extended to
their full 35 words and compared.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.words import Words, word_slices
from creditlens.sources.tables import read_table

WINDOW = 35
#: Texts are told apart by so many bits of a hash, to shuffle less. Two texts that share them also share the list of
#: hashes found elsewhere, which is right for both.
KEY_BITS = 40
PERIOD = 21
COVER = np.isin(np.arange(PERIOD), [0, 1, 4, 14, 16])  # every difference modulo 21 occurs among these
ANCHOR = WINDOW - PERIOD + 1


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of the anchors of all texts with a window."""
    starts, hashes = words.grams(ANCHOR)
    counts = np.diff(words.first)
    position = np.arange(len(words.starts)) - np.repeat(words.first[:-1], counts)
    chosen = COVER[position[starts] % PERIOD] & np.repeat(counts >= WINDOW, counts)[starts]
    return starts[chosen], hashes[chosen]


def _windows_at(words: Words, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of the windows that hold a repeated anchor at a shift below the period."""
    starts, hashes = _anchors(words)
    hits = np.zeros(len(words.starts) + PERIOD + 1, dtype=np.int32)
    hits[starts[np.isin(hashes, repeated)] + 1] = 1
    hits = np.cumsum(hits, dtype=np.int32)
    starts, hashes = words.grams(WINDOW)
    chosen = hits[np.minimum(starts + PERIOD, len(words.starts))] > hits[starts]
    return starts[chosen], hashes[chosen]


def _values(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _grouped(key: np.ndarray, text: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows ``h, key, spread`` for the hashes of one batch of texts, added up beforehand.

    A hash that is repeated within the batch is settled: its texts are told by
    rows spread over all partitions, and a single row tells the other batches.
    So no hash gets more rows in one place than there are batches.
    """
    order = np.lexsort((text, hashes))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    first = np.flatnonzero(new)
    many = np.diff(np.append(first, len(hashes))) > 1
    settled = many[np.cumsum(new) - 1]
    once = new.copy()
    once[1:] |= text[1:] != text[:-1]
    told = settled & once
    keys = key[text]
    return pa.record_batch(
        {
            "h": pa.array(np.concatenate([hashes[first], hashes[told]]).view(np.int64)),
            "key": pa.array(np.concatenate([keys[first], keys[told]]), mask=np.concatenate([many, np.zeros(told.sum(), bool)])),
            "spread": pa.array(np.concatenate([np.zeros(len(first), np.int32), (keys[told] & 0x3FFFFFFF).astype(np.int32) + 1])),
        }
    )


def _hashed(find):
    """A mapper from batches of (key, text[, hashes]) to rows of _grouped."""

    def mapper(batches):
        for batch in batches:
            text, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for row, words in word_slices(batch.column(1)):
                known = [_values(batch.column(2).slice(row, len(words)))] if batch.num_columns > 2 else []  # of the anchors
                starts, found = find(words, *known)
                text.append(row + words.text_of_word()[starts])
                hashes.append(found)
            yield _grouped(batch.column(0).to_numpy(), np.concatenate(text), np.concatenate(hashes))

    return mapper


def _repeated(texts: DataFrame, find) -> DataFrame:
    """``key, hashes``: for each text, those of its hashes that occur more than once."""
    rows = texts.mapInArrow(_hashed(find), "h long, key long, spread int")
    together = Window.partitionBy("h", "spread")
    rows = rows.withColumn("known", F.count("*").over(together) > 1).where("(known or spread > 0) and key is not null")
    return rows.groupBy("key").agg(F.collect_set("h").alias("hashes"))


def _stripped(batches):
    """Each text's words that no repeated window covers."""
    for batch in batches:
        for row, words in word_slices(batch.column(1)):
            starts, hashes = words.grams(WINDOW)
            starts = starts[np.isin(hashes, _values(batch.column(2).slice(row, len(words))))]
            edges = np.zeros(len(words.starts) + 1, dtype=np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + WINDOW, -1)
            keep = np.cumsum(edges)[:-1] == 0
            kept = []
            for i in range(len(words)):
                own = words.data[words.offsets[i] : words.offsets[i + 1]].tobytes().split()
                kept.append(b" ".join(compress(own, keep[words.first[i] : words.first[i + 1]])))
            removed = np.concatenate([[0], np.cumsum(~keep)])
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0).slice(row, len(words)),
                    "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "n_removed": pa.array(removed[words.first[1:]] - removed[words.first[:-1]], pa.int64()),
                    "text": pa.array(kept, pa.binary()).cast(pa.string()),
                }
            )


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` for each row of ``documents`` (doc_id, text).

    Every word that lies in a repeated window of 35 words is removed, wherever
    else the window starts, the same text included; the first occurrence goes
    too. Windows are judged on the input. ``text`` holds the kept words joined
    by one space. A null text is empty; repeated rows repeat each other's
    passages; null ids are kept. Other columns are ignored.
    """
    key = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << KEY_BITS) - 1)).alias("key")
    texts, plain = documents.select(key, "doc_id", "text"), documents.select(key, "text")
    anchors = _repeated(plain, _anchors)
    # Both joins read the same columns of the texts, so these are shuffled once.
    windows = _repeated(texts.join(anchors, "key").select("key", "text", "hashes", "doc_id"), _windows_at)
    marked = texts.join(windows, "key", "left").select("doc_id", "text", "hashes")
    return marked.mapInArrow(_stripped, documents.select("doc_id").schema.add("n_words", "long").add("n_removed", "long").add("text", "string"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each row of the documents table, with a digest of what is kept."""
    kept = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
