"""Training documents that hold test items of a benchmark, also edited or paraphrased.

Three words out of four that a test item shares with a document, in the same
places, are a seed and say where to look. How often each seed occurs in the
corpus is counted first. A document is aligned with an item (Smith-Waterman,
which tolerates replaced, missing and added words) at the rarest of the seeds
that the two share, so each pair keeps some, and where several seeds agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.words import Words, mix, word_slices
from creditlens.llm.workers import tidy
from creditlens.sources.tables import read_table

#: The words of a seed, counted from its first; with gaps, as one of them may have been replaced.
SEEDS = ((0, 1, 2), (0, 1, 3), (0, 2, 3))
LEAST_ITEM_WORDS = 4
MARGIN = 12  # words beside the item's length in which its edited copy may lie
MATCH, MISMATCH, GAP = 2, -1, -1
LEAST_SIMILARITY = 0.5
BLOCK_CHARS = 8_000_000  # text of the test items held by every task; more are searched for in further passes
ALIGNED_AT_ONCE = 4096


def _seeds(hashes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of all seeds of some words, of which ``left`` tells how many follow in the same text, itself included."""
    starts, found = [], []
    for kind, places in enumerate(SEEDS):
        start = np.flatnonzero(left > places[-1])
        value = np.full(len(start), kind + 1, dtype=np.uint64)
        for place in places:
            value = (value ^ hashes[start + place]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(32)
        starts.append(start)
        found.append(value)
    return np.concatenate(starts), np.concatenate(found)


def _left(first: np.ndarray) -> np.ndarray:
    """For each word how many there are from it to the end of its text."""
    return np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each begin up to its end, one range after the other, and the ranges' bounds in them."""
    bounds = np.append(0, np.cumsum(end - begin))
    return np.repeat(begin - bounds[:-1], end - begin) + np.arange(bounds[-1]), bounds


def _of_item(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for each pair of an item's number and a word."""
    return mix(words ^ mix(item.astype(np.uint64) + np.uint64(1)))


class Items:
    """Test items by their words, with an index of their seeds."""

    def __init__(self, rows: list[Row]):
        words = []
        for _, some in word_slices(pa.array([r.text for r in rows], pa.string()), lower=True, letters=True):
            words += np.split(some.hashes, some.first[1:-1])
        usable = [i for i, x in enumerate(words) if len(x) >= LEAST_ITEM_WORDS]
        self.ids = pa.array([rows[i].item_id for i in usable])
        self.words = [words[i] for i in usable]
        if not usable:
            return
        self.sizes = np.array([len(x) for x in self.words])
        first = np.append(0, np.cumsum(self.sizes))
        joined, owner = np.concatenate(self.words), np.repeat(np.arange(len(usable)), self.sizes)
        self.own = np.unique(_of_item(owner, joined))
        start, seed = _seeds(joined, _left(first))
        order = np.argsort(seed, kind="stable")
        start = start[order]
        self.seeds, self.begin = np.unique(seed[order], return_index=True)
        self.begin = np.append(self.begin, len(start))
        self.owner, self.place = owner[start], start - first[owner[start]]
        self.maybe = np.zeros(1 << max(20, (16 * len(self.seeds)).bit_length()), dtype=bool)
        self.maybe[self.seeds & np.uint64(len(self.maybe) - 1)] = True
        self.times = np.zeros(len(self.seeds), dtype=np.int64)  # how often each occurs in the corpus

    @classmethod
    def received(cls, state: dict) -> Items:
        """The items whose ``vars`` were broadcast; a broadcast object would need this package on every machine."""
        items = cls.__new__(cls)
        vars(items).update(state)
        return items

    def shared_seeds(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of each seed of the items in some texts."""
        start, seed = _seeds(words.hashes, _left(words.first))
        some = self.maybe[seed & np.uint64(len(self.maybe) - 1)]
        start, seed = start[some], seed[some]
        number = np.minimum(np.searchsorted(self.seeds, seed), len(self.seeds) - 1)
        known = self.seeds[number] == seed
        return start[known], number[known]

    def windows(self, words: Words) -> tuple[np.ndarray, ...]:
        """Text, item, begin and end of each stretch of words that may hold enough of an item."""
        start, number = self.shared_seeds(words)
        at, bounds = _ranges(self.begin[number], self.begin[number + 1])
        start, times = (np.repeat(x, np.diff(bounds)) for x in (start, self.times[number]))
        item, text = self.owner[at], np.searchsorted(words.first, start, "right") - 1
        diagonal = start - self.place[at]
        # The rarer half of the seeds that a text shares with an item; seeds as rare as the last of these count too.
        order = np.lexsort((times, item, text))
        pair = np.cumsum((np.diff(text[order], prepend=-1) != 0) | (np.diff(item[order], prepend=-1) != 0)) - 1
        size = np.bincount(pair)
        rare = np.empty(len(order), dtype=bool)
        rare[order] = times[order] <= times[order][(np.cumsum(size) - size + (size - 1) // 2)[pair]]
        # Seeds of one copy lie near one diagonal; a new window starts where they no longer do.
        order = np.lexsort((diagonal, item, text))
        text, item, diagonal, rare = text[order], item[order], diagonal[order], rare[order]
        new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0) | (np.diff(diagonal // MARGIN, prepend=-(1 << 40)) != 0))
        if not len(new):
            return text, item, diagonal, diagonal
        kept = np.logical_or.reduceat(rare, new) | (np.diff(new, append=len(text)) > 1)
        text, item, diagonal = text[new][kept], item[new][kept], diagonal[new][kept]
        begin = np.maximum(diagonal - MARGIN, words.first[text])
        end = np.minimum(diagonal + self.sizes[item] + 2 * MARGIN, words.first[text + 1])
        inner, bounds = _ranges(begin, end)
        pairs = _of_item(np.repeat(item, end - begin), words.hashes[inner])
        held = np.append(0, np.cumsum(self.own[np.minimum(np.searchsorted(self.own, pairs), len(self.own) - 1)] == pairs))
        # Only a word of the item can match, so with fewer of them no alignment reaches the least similarity.
        enough = held[bounds[1:]] - held[bounds[:-1]] >= LEAST_SIMILARITY * self.sizes[item]
        return text[enough], item[enough], begin[enough], end[enough]


def alignment_scores(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The best local alignment score of ``item`` with each row of ``windows``."""
    steps = -GAP * np.arange(windows.shape[1] + 1)
    above = np.zeros((len(windows), windows.shape[1] + 1), dtype=np.int64)
    best = np.zeros(len(windows), dtype=np.int64)
    for word in item:
        here = np.maximum(above + GAP, 0)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + np.where(windows == word, MATCH, MISMATCH))
        above = np.maximum.accumulate(here + steps, axis=1) - steps  # gaps within the row
        best = np.maximum(best, above.max(axis=1))
    return best


def _counted(sent):
    """How often the tasks' documents hold each seed."""

    def mapper(batches):
        items = Items.received(sent.value)
        times = np.zeros(len(items.seeds), dtype=np.int64)
        for batch in batches:
            for _, words in word_slices(batch.column(0), lower=True, letters=True):
                times += np.bincount(items.shared_seeds(words)[1], minlength=len(times))
        held = np.flatnonzero(times)
        yield pa.record_batch({"seed": pa.array(held.astype(np.int32)), "times": pa.array(times[held])})

    return mapper


def _aligned(sent, counts):
    """Each document's items with the similarity and place of every alignment that reaches the least similarity."""

    def mapper(batches):
        items = Items.received(sent.value)
        items.times = counts.value
        for batch in batches:
            for row, words in word_slices(batch.column(1), lower=True, letters=True):
                text, item, begin, end = items.windows(words)
                score = np.zeros(len(text))
                for k in np.unique(item):
                    rows = np.flatnonzero(item == k)
                    for some in np.split(rows, range(ALIGNED_AT_ONCE, len(rows), ALIGNED_AT_ONCE)):
                        size = (end - begin)[some]
                        inside = np.arange(size.max()) < size[:, None]
                        windows = np.where(inside, words.hashes[np.where(inside, begin[some][:, None] + np.arange(size.max()), 0)], np.uint64(0))
                        score[some] = alignment_scores(items.words[k], windows) / (MATCH * items.sizes[k])
                close = score >= LEAST_SIMILARITY
                text, item, begin, score = text[close], item[close], begin[close], score[close]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).take(pa.array(row + text)),
                        "item_id": items.ids.take(pa.array(item)),
                        "similarity": pa.array(score),
                        "first_word": pa.array(begin - words.first[text]),
                    }
                )

    return mapper


def _blocks(benchmark: DataFrame) -> Iterator[list[Row]]:
    """The distinct test items in blocks of a bounded number of characters."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(row)
        size += len(row.text)
    if block:
        yield block


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` for each document (doc_id, text) that holds an item (item_id, text).

    ``similarity`` is the alignment's score as a share of the score of an exact
    copy, 0.5 at least; ``first_word`` is where the words begin that the item was
    aligned with. Words are runs of letters and digits, with A-Z in lower case.
    An edited copy is found if three words out of four in a row are unchanged
    somewhere in it. Null texts, and items of fewer than four words, match
    nothing; repeated rows give one result; rows with a null id are judged as one
    document or item. Without documents or items the result is empty. Long texts
    are searched whole. Other columns are ignored.

    The benchmark is read in blocks of bounded size, each of which takes two
    passes over the documents: one counts the seeds, one aligns.
    """
    spark = documents.sparkSession
    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((documents, "doc_id"), (benchmark, "item_id"))]
    found = spark.createDataFrame([], f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, first_word long")
    for block in _blocks(benchmark):
        items = Items(block)
        if not items.words:
            continue
        sent = spark.sparkContext.broadcast(vars(items))
        counted = documents.select("text").mapInArrow(tidy(_counted(sent)), "seed int, times long").groupBy("seed").agg(F.sum("times").alias("times"))
        counted = counted.toArrow()  # a row for each seed of the block at most
        times = items.times.copy()
        times[counted["seed"].to_numpy()] = counted["times"].to_numpy()
        counts = spark.sparkContext.broadcast(times)
        found = found.union(documents.select("doc_id", "text").mapInArrow(tidy(_aligned(sent, counts)), found.schema))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
