"""Language identification by cross-parsing entropy.

For each language a suffix automaton is built from labelled text. It accepts
exactly the substrings of that text, so following a document through it until no
transition fits gives the longest match; the next phrase starts there. The fewer
phrases a document needs, the closer it is to the language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.workers import tidy
from creditlens.sources.tables import read_table

UNDETERMINED = "und"
#: Labelled text taken for each language: so many documents at most, and of each so many characters.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 120, 300
SEGMENT = 256  # symbols parsed side by side; a cut adds a phrase at most, for every language alike
SLICE_BYTES = 1 << 20


def _symbols(data: np.ndarray) -> np.ndarray:
    """0 for ASCII characters other than letters, else the byte, with A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    table[:128][~np.isin(np.arange(128), np.r_[65:91, 97:123])] = 0
    return table[data]


class SuffixAutomaton:
    """Transitions between sets of end positions of the substrings of ``text``; state 0 is the start."""

    def __init__(self, text: bytes):
        self.next: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            state = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = state
                p = link[p]
            if p >= 0:
                q = self.next[p][c]
                if length[q] == length[p] + 1:
                    link[state] = q
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[q]))
                    length.append(length[p] + 1)
                    link.append(link[q])
                    while p >= 0 and self.next[p].get(c) == q:
                        self.next[p][c] = copy
                        p = link[p]
                    link[q] = link[state] = copy
            last = state


class LanguageModel:
    """Transition tables of one automaton a language, over the symbols that labelled text holds."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        texts = [self._compact(_symbols(np.frombuffer(samples[x], dtype=np.uint8))) for x in self.languages]
        seen = np.unique(np.concatenate([*texts, np.zeros(1, np.uint8)]))
        self.code = np.full(256, len(seen), dtype=np.int32)  # the last symbol is one that no language has
        self.code[seen] = np.arange(len(seen))
        self.tables = []
        for text in texts:
            states = SuffixAutomaton(self.code[text].tolist()).next
            table = np.zeros((len(states), len(seen) + 1), dtype=np.int32)
            for i, row in enumerate(states):
                table[i, list(row)] = list(row.values())
            self.tables.append(table)

    @staticmethod
    def _compact(symbols: np.ndarray) -> np.ndarray:
        keep = np.ones(len(symbols), dtype=bool)
        keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
        return symbols[keep]

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text the phrases needed by each language, and its number of symbols."""
        offsets = offsets - offsets[0]
        symbols = _symbols(data)
        keep = np.ones(len(symbols), dtype=bool)
        keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
        keep[offsets[:-1][offsets[:-1] < len(data)]] = True
        bounds = np.append(0, np.cumsum(keep))[offsets]
        codes = self.code[symbols[keep]]
        sizes = np.diff(bounds)
        segments = -(-sizes // SEGMENT)
        text = np.repeat(np.arange(len(sizes)), segments)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(segments) - segments, segments)
        begin = bounds[:-1][text] + nth * SEGMENT
        length = np.minimum(sizes[text] - nth * SEGMENT, SEGMENT)
        order = np.argsort(-length, kind="stable")
        text, begin, length = text[order], begin[order], length[order]
        counts = np.zeros((len(sizes), len(self.tables)))
        active = np.searchsorted(-length, -np.arange(SEGMENT), side="left")  # segments longer than each step
        for k, table in enumerate(self.tables):
            width, flat = table.shape[1], table.ravel()
            state = np.zeros(len(text), dtype=np.int32)
            found = np.ones(len(text), dtype=np.int64)
            for step in range(SEGMENT):
                n = active[step]
                if not n:
                    break
                code = codes[begin[:n] + step]
                to = flat[state[:n] * width + code]
                stuck = to == 0
                found[:n] += stuck
                state[:n] = np.where(stuck, flat[code], to)
            counts[:, k] = np.bincount(text, found, len(sizes))
        return counts, sizes


def learned_languages(labelled: DataFrame) -> LanguageModel | None:
    """A model from a sample of ``labelled`` (text, lang), or None where no row has a language and a letter.

    Each language's distinct texts are drawn by a hash, so that some
    2 * SAMPLE_DOCUMENTS are expected; of these the first SAMPLE_DOCUMENTS count,
    each with SAMPLE_CHARS characters from anywhere in it. Copies count once.
    """
    known = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    known = known.select("lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 34).alias("drawn"))
    counts = dict(known.groupBy("lang").agg(F.approx_count_distinct("drawn")).collect())
    if not counts:
        return None
    share = F.coalesce(*[F.when(F.col("lang") == x, F.lit(min(1.0, 2 * SAMPLE_DOCUMENTS / max(n, 1)))) for x, n in counts.items()])
    places = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    part = F.col("text").substr((F.pmod(F.xxhash64("text", F.lit(1)), places) + 1).cast("int"), F.lit(SAMPLE_CHARS))
    rows = known.where(F.col("drawn") < share * (1 << 30)).select("lang", "drawn", part.alias("part")).distinct()
    rows = sorted(map(tuple, rows.collect()))
    samples = {x: " ".join([part for lang, _, part in rows if lang == x][:SAMPLE_DOCUMENTS]).encode() for x in counts}
    samples = {x: text for x, text in samples.items() if text.strip()}
    return LanguageModel(samples) if samples else None


def _identified(state):
    def mapper(batches):
        model = LanguageModel.__new__(LanguageModel)
        model.__dict__.update(state.value)
        languages = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            column = batch.column("text").cast(pa.large_string()).fill_null("")
            _, offsets, data = column.buffers()
            offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
            data = np.frombuffer(data or b"", dtype=np.uint8)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            row = 0
            while row < len(column):
                to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
                to = min(to, len(column))
                counts, sizes = model.phrases(data[offsets[row] : offsets[to]], offsets[row : to + 1])
                some = lettered[row:to]
                best = np.where(some, counts.argmin(axis=1), len(languages) - 1)
                least = np.sort(counts, axis=1)
                second = least[:, 1] if counts.shape[1] > 1 else sizes
                score = np.where(some, np.clip(1 - least[:, 0] / np.maximum(second, 1), 0, 1), 0.0)
                names = [*batch.schema.names[:-2], "lang_pred", "score", "phrase_length"]
                length = np.where(some, sizes / np.maximum(least[:, 0], 1), 0.0)
                new = [pa.array(languages[best], pa.string()), pa.array(score), pa.array(length)]
                yield pa.RecordBatch.from_arrays([*batch.slice(row, to - row).columns[:-2], *new], names=names)
                row = to

    return mapper


def identified_languages(documents: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``documents`` with ``lang_pred, score, phrase_length`` of each row's ``text``.

    ``lang_pred`` is the language that needs the fewest phrases, on a tie the
    first by name; `und` if the text is null or has no letter, or nothing was
    learned. ``score`` is 0 if a second language needs as few phrases, and
    rises towards 1; ``phrase_length`` is the mean length of a phrase. Only
    ``text`` is judged, however long, as a whole. Repeated rows are judged each;
    an empty table gives an empty one; other columns than ``keep`` are ignored.
    """
    if model is None:
        return documents.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("phrase_length"))
    rows = documents.select(*keep, F.col("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    rows = rows.toDF(*[f"c{i}" for i in range(len(keep))], "text", "lettered")
    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("phrase_length", T.DoubleType())]
    sent = documents.sparkSession.sparkContext.broadcast(vars(model))
    found = rows.mapInArrow(tidy(_identified(sent)), T.StructType([*rows.schema.fields[:-2], *new]))
    return found.toDF(*keep, *[f.name for f in new])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the documents and held out from the rest."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learned_languages(documents.where(~held_out))
    found = identified_languages(documents.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score", "phrase_length")
