"""Packing of tokenized documents into sequences of a fixed length.

All documents are put end to end, each followed by a separator, and the stream
is cut every 1,024 tokens, so only the last sequence is short. Places in the
stream come from prefix sums in two passes: tokenizing adds up the tokens before
each document in its partition, and the totals of the partitions, one number
each, give the partitions' offsets.
"""

from __future__ import annotations

import os
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.storage import stored
from creditlens.llm.workers import tidy
from creditlens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Bytes of text handled at once; a longer text is handled on its own, whole.
SLICE_BYTES = 1 << 22
#: Distinct words and their ids that a task keeps for later slices, in bytes; beyond, the memory starts anew.
REMEMBERED_BYTES = 1 << 25
JOINED_WORDS = 100  # encoded as one text; longer ones take longer a word
JOINED_TEXTS = 100
_ADJACENT_SPACE = r"[\t-\r\x1C-\x20\x{85}\p{Z}]{2}"


class TextEncoder:
    """Ids of whole texts by a byte-level tokenizer that never joins a space to the word before it.

    Such a tokenizer splits a text before every single space and around every
    line feed, so each distinct piece between these is encoded once and its ids
    are put in wherever it occurs. Texts with two white-space characters in a
    row, where that does not hold, are encoded whole.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)  # tokens that begin with a space
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.kind = np.dtype("<u2" if len(self.spaced) <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.kind)))

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        out = []
        for some in batched(texts, JOINED_TEXTS):
            out += [np.array(x.ids, dtype=self.kind) for x in self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)]
        return out

    def _piece_ids(self, pieces: list[str]) -> pa.ListArray:
        """The ids of each piece. Those that begin with a space are joined and told apart by the tokens that do."""
        joined = [i for i, p in enumerate(pieces) if p[0] == " " and not p[-1].isspace()]
        single = [i for i, p in enumerate(pieces) if p[0] != " " or p[-1].isspace()]
        order, ids, sizes = [], [], []
        runs = list(batched(joined, JOINED_WORDS))
        for run, found in zip(runs, self._encoded(["".join([pieces[i] for i in run]) for run in runs]), strict=True):
            begins = np.flatnonzero(self.spaced[found])
            if len(begins) != len(run):
                single += run
                continue
            order += run
            ids.append(found)
            sizes.append(np.diff(begins, append=len(found)))
        alone = self._encoded([pieces[i] for i in single])
        sizes = np.concatenate([*sizes, np.array([len(x) for x in alone], dtype=np.int64)])
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate([*ids, *alone])))
        place = np.empty(len(pieces), dtype=np.int64)
        place[[*order, *single]] = np.arange(len(pieces))
        return lists.take(pa.array(place))

    def _remembered(self, pieces: pa.StringArray) -> np.ndarray:
        """The place of each of some distinct pieces in the memory, which takes in the new ones."""
        if self.known.nbytes + self.known_ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        place = pc.index_in(pieces, value_set=self.known)
        missing = place.is_null()
        new = pieces.filter(missing)
        place, missing = place.fill_null(0).to_numpy().copy(), missing.to_numpy(zero_copy_only=False)
        if len(new):
            place[missing] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.known_ids = pa.concat_arrays([self.known_ids, self._piece_ids(new.to_pylist())])
        return place

    def __call__(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text of a column without nulls."""
        whole = pc.match_substring_regex(texts, _ADJACENT_SPACE)
        plain = pc.if_else(whole, "", texts)
        _, offsets, data = plain.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[plain.offset : plain.offset + len(plain) + 1]
        text = np.frombuffer(data or b"", dtype=np.uint8)[: offsets[-1]]
        cut = (text == ord(" ")) | (text == ord("\n"))
        cut[1:] |= text[:-1] == ord("\n")
        cut[offsets[:-1][offsets[:-1] < len(text)]] = True
        starts = np.flatnonzero(cut)
        ends = pa.py_buffer(np.append(starts, len(text)).astype(np.int32))
        pieces = pa.StringArray.from_buffers(len(starts), ends, data or pa.py_buffer(b"")).dictionary_encode()
        place = self._remembered(pieces.dictionary)[pieces.indices.to_numpy()]
        lists = self.known_ids.take(pa.array(place))
        bounds = lists.offsets.to_numpy()[np.searchsorted(starts, offsets)]
        ids = lists.values.to_numpy()
        out = [ids[a:b] for a, b in pairwise(bounds)]
        for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            out[i] = self._encoded([texts[i].as_py()])[0]
        return out


def _tokenized(definition):
    def mapper(batches):
        encode = TextEncoder(definition.value)
        end = np.array([SEPARATOR], dtype=encode.kind).tobytes()
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).fill_null("")
            reached = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64))
            row = 0
            while row < len(texts):
                to = max(row + 1, int(np.searchsorted(reached, reached[row] + SLICE_BYTES, side="right")) - 1)
                ids = encode(texts.slice(row, to - row))
                counts = np.array([len(x) + 1 for x in ids], dtype=np.int64)
                ends = before + np.cumsum(counts)
                yield pa.record_batch(
                    {
                        "part": pa.array(np.full(len(ids), part, np.int32)),
                        "before": pa.array(ends - counts),
                        "doc_id": batch.column(0).slice(row, to - row),
                        "doc_tokens": pa.array(counts),
                        "ids": pa.array([x.tobytes() + end for x in ids], pa.binary()),
                    }
                )
                before, row = int(ends[-1]), to

    return mapper


def _cut(batches):
    """The pieces of each document, from its place in the stream."""
    for batch in batches:
        first = batch.column(1).to_numpy()
        count = batch.column(2).to_numpy()
        pieces = (first + count - 1) // SEQUENCE_TOKENS - first // SEQUENCE_TOKENS + 1
        row = np.repeat(np.arange(len(first)), pieces)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sequence = first[row] // SEQUENCE_TOKENS + nth
        begin = np.maximum(first[row], sequence * SEQUENCE_TOKENS)
        length = np.minimum((first + count)[row], (sequence + 1) * SEQUENCE_TOKENS) - begin
        start = begin - first[row]
        ids, bounds = [], np.append(0, np.cumsum(pieces))
        for i, packed in enumerate(batch.column(3)):
            packed = packed.as_py()
            wide = np.frombuffer(packed, dtype=f"<u{len(packed) // count[i]}").astype("<u4").tobytes()
            ids += [wide[4 * a : 4 * (a + n)] for a, n in zip(start[bounds[i] : bounds[i + 1]], length[bounds[i] : bounds[i + 1]], strict=True)]
        yield pa.record_batch(
            {
                "doc_id": batch.column(0).take(pa.array(row)),
                "start": pa.array(start),
                "length": pa.array(length),
                "doc_tokens": pa.array(count[row]),
                "sequence_id": pa.array(sequence),
                "offset": pa.array(begin - sequence * SEQUENCE_TOKENS),
                "ids": pa.array(ids, pa.binary()),
            }
        )


def packed_sequences(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` for each piece of ``documents`` (doc_id, text).

    ``ids`` holds the piece's token ids as unsigned little-endian 32-bit numbers;
    it starts ``start`` tokens into its document and ``offset`` tokens into its
    sequence. Every document ends with id 0, so a null or empty text is a single
    token. Repeated rows are packed each; null ids are kept; other columns are
    ignored. ``tokenizer_path`` is read here and sent to the tasks.
    """
    spark = documents.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    kind = documents.schema["doc_id"].dataType.simpleString()
    tokenized = documents.select("doc_id", "text").mapInArrow(
        tidy(_tokenized(definition)), f"part int, before long, doc_id {kind}, doc_tokens long, ids binary"
    )
    tokenized = stored(tokenized, "tokens", "zstd")
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    placed = tokenized.join(F.broadcast(offsets), "part")  # a row for each partition of the input
    return placed.select("doc_id", (F.col("offset") + F.col("before")).alias("first"), "doc_tokens", "ids").mapInArrow(
        tidy(_cut), f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of the packed documents table, with a checksum of each piece's ids.

    The tokenizer lies in ``tokenizer_dir``, or where TOKENIZER_DIR points.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = packed_sequences(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
