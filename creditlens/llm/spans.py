"""Marked stretches of text, shared by the scans for secrets and personal data."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.workers import tidy

#: Places count code points; the end is exclusive.
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"
_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

Span = tuple[str, int, int, bool]


def outside(spans: list[tuple[int, int, int]]) -> Callable[[int, int], bool]:
    """Tells whether a stretch overlaps none of ``spans`` (start, kind, end), which may overlap each other."""
    spans = sorted(spans)
    starts, reached = [a for a, _, _ in spans], list(accumulate((b for _, _, b in spans), max))

    def free(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before == 0 or reached[before - 1] <= start

    return free


def marked(documents: DataFrame, make_finder: Callable[[], Callable[[list[str]], Iterable[list[Span]]]]) -> DataFrame:
    """``doc_id, spans`` for each row of ``documents`` (doc_id, text); a null text is empty.

    ``make_finder`` is called once a task and gives a function from texts to
    their spans, sorted as they are to be reported.
    """

    def mapper(batches):
        find = make_finder()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                some = batch.slice(at, 512)
                texts = [t or "" for t in some.column(1).to_pylist()]
                found = [[dict(zip(("kind", "start", "end", "base"), s, strict=True)) for s in spans] for spans in find(texts)]
                yield pa.record_batch({"doc_id": some.column(0), "spans": pa.array(found, _TYPE)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(tidy(mapper), f"doc_id {kind}, spans {SPANS}")


def span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of each kind of base spans, a digest of these and a list of all spans."""
    base = F.filter("spans", lambda s: s["base"])

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, kinds), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
