"""Hard negatives for contrastive training, searched with segment summaries.

Of each vector the mean and the deviation of equal segments are stored. Two
segments' inner product is their length times the product of the means, give or
take the product of the deviations, which bounds the whole score. Coarse segments
rule out most vectors, finer ones more, and only the rest are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlens.llm.storage import stored

SCALE = 256
ANCHOR_EVERY = 100
POSITIVES, NEGATIVES = 5, 5
LEAST_PERCENT, MOST_PERCENT = 80, 100  # of the positive's score
SEGMENTS = 16  # the finest; each level above joins four
#: Vectors and anchors that meet in one task.
BLOCK, ANCHOR_BLOCK = 16384, 16384


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32()), pa.array(matrix.ravel()))


def segment_summary(vectors: np.ndarray, segments: int = SEGMENTS) -> np.ndarray:
    """Means, then deviations, of equal segments of each row; the last ones are filled up with zeros."""
    length = max(1, -(-vectors.shape[1] // segments))
    filled = np.zeros((len(vectors), segments * length))
    filled[:, : vectors.shape[1]] = vectors
    parts = filled.reshape(len(vectors), segments, length)
    return np.concatenate([parts.mean(axis=2), parts.std(axis=2)], axis=1)


def _coarser(summary: np.ndarray) -> np.ndarray:
    """The summary of segments four times as long."""
    mean, deviation = (x.reshape(len(summary), -1, 4) for x in np.split(summary, 2, axis=1))
    joined = mean.mean(axis=2)
    spread = np.sqrt(np.maximum((deviation**2 + mean**2).mean(axis=2) - joined**2, 0))
    return np.concatenate([joined, spread], axis=1)


class Block:
    """Vectors with their summaries at all levels, the coarsest first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, summary: np.ndarray):
        self.ids, self.labels = ids, labels
        self.largest = np.abs(vectors).sum(axis=1, dtype=np.float64).max(initial=0) * np.abs(vectors).max(initial=0)
        self.vectors, self.exact = vectors, vectors.astype(np.float64)
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.exact, self.exact))
        self.levels = [summary]
        while self.levels[0].shape[1] > 2:
            self.levels.insert(0, _coarser(self.levels[0]))
        self.length = max(1, -(-vectors.shape[1] // SEGMENTS)) * SEGMENTS

    def bounds(self, level: int, rows: np.ndarray, anchor: np.ndarray, norm: float) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that ``rows`` can have with an anchor of this summary."""
        summary, k = self.levels[level][rows], self.levels[level].shape[1] // 2
        middle, reach = summary[:, :k] @ anchor[:k], summary[:, k:] @ anchor[k:]
        slack = 1e-9 * self.norms[rows] * norm + 1e-6  # rounding of the summaries
        return self.length / k * (middle - reach) - slack, self.length / k * (middle + reach) + slack

    def scores(self, rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
        """Exact integer scores; products below 2**53 are exact as doubles too."""
        if self.largest * max(1, np.abs(vector).max(initial=0)) < 2**53:
            return (self.exact[rows] @ vector.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ vector


def best_rows(block: Block, rows: np.ndarray, vector: np.ndarray, levels: list[np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` of ``rows`` with the highest scores, ties by id, and their scores."""
    norm, least = float(np.sqrt(np.dot(vector.astype(np.float64), vector))), -np.inf
    for level, anchor in enumerate(levels):
        if len(rows) <= n:
            break
        low, high = block.bounds(level, rows, anchor, norm)
        # n rows reach the n-th highest lower bound; the exact scores of the most promising ones often say more.
        likely = rows[np.argpartition(-(low + high), n - 1)[:n]]
        least = max(least, np.partition(low, len(rows) - n)[len(rows) - n], block.scores(likely, vector).min())
        rows = rows[high >= least]
    scores = block.scores(rows, vector)
    order = np.lexsort((block.ids[rows], -scores))[:n]
    return rows[order], scores[order]


def rows_within(block: Block, rows: np.ndarray, vector: np.ndarray, levels: list[np.ndarray], least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
    """All of ``rows`` with a score from ``least`` to ``most``, by descending score, ties by id, and their scores."""
    norm = float(np.sqrt(np.dot(vector.astype(np.float64), vector)))
    for level, anchor in enumerate(levels):
        low, high = block.bounds(level, rows, anchor, norm)
        rows = rows[(high >= least) & (low <= most)]
    scores = block.scores(rows, vector)
    fits = (scores >= least) & (scores <= most)
    rows, scores = rows[fits], scores[fits]
    order = np.lexsort((block.ids[rows], -scores))
    return rows[order], scores[order]


def _block(table: pa.Table) -> Block:
    return Block(table["vec_id"].to_numpy(), table["label"].to_numpy(), _matrix(table["vector"]), _matrix(table["summary"]))


def _summarised(batches):
    for batch in batches:
        sizes = np.diff(batch.column("vector").offsets.to_numpy())
        found = np.zeros((batch.num_rows, 2 * SEGMENTS))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            found[rows] = segment_summary(_matrix(batch.column("vector").take(pa.array(rows))) if size else np.zeros((len(rows), 0)))
        yield pa.RecordBatch.from_arrays([*batch.columns, _lists(found)], names=[*batch.schema.names, "summary"])


def _positives(key, anchors, rows):
    """The nearest rows of the anchors' labels in one block."""
    out = [[], [], []]
    if len(anchors) and len(rows):
        block, wanted = _block(rows), _block(anchors)
        by_label = np.argsort(block.labels, kind="stable")
        bounds = [np.searchsorted(block.labels[by_label], wanted.labels, side=side) for side in ("left", "right")]
        for i, anchor in enumerate(wanted.ids):
            same = by_label[bounds[0][i] : bounds[1][i]]
            same = same[block.ids[same] != anchor]
            found, scores = best_rows(block, same, wanted.vectors[i], [x[i] for x in wanted.levels], POSITIVES)
            for column, values in zip(out, (np.full(len(found), anchor), block.ids[found], scores), strict=True):
                column.append(values)
    return _table(out, ["anchor_id", "positive_id", "positive_score"])


def _negatives(key, anchors, rows):
    """For each anchor and positive the first rows of other labels in one block that are near enough, but no nearer."""
    out = [[], [], [], [], []]
    if len(anchors) and len(rows):
        block, wanted = _block(rows), _block(anchors)
        for i, (anchor, positives) in enumerate(zip(wanted.ids, anchors["positives"].to_pylist(), strict=True)):
            goals = [x["positive_score"] for x in positives if x["positive_score"] >= 0]
            if not goals:
                continue  # of a negative score no score is both 80 % at least and 100 % at most
            others = np.flatnonzero(block.labels != wanted.labels[i])
            least, most = min(goals) * LEAST_PERCENT / 100, max(goals) * MOST_PERCENT / 100
            found, scores = rows_within(block, others, wanted.vectors[i], [x[i] for x in wanted.levels], least * (1 - 1e-12), most * (1 + 1e-12))
            for positive in positives:
                goal = positive["positive_score"]
                fits = np.flatnonzero((LEAST_PERCENT * goal <= 100 * scores) & (100 * scores <= MOST_PERCENT * goal))[:NEGATIVES]
                n = len(fits)
                new = (np.full(n, anchor), np.full(n, positive["positive_id"]), block.ids[found[fits]], np.full(n, goal), scores[fits])
                for column, values in zip(out, new, strict=True):
                    column.append(values)
    return _table(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])


def _table(columns: list[list[np.ndarray]], names: list[str]) -> pa.Table:
    return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64)) for c in columns], names=names)


def _ranked(found: DataFrame, group: list[str], score: str, other: str, n: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(embeddings: DataFrame, anchors: str = f"vec_id % {ANCHOR_EVERY} = 0") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``embeddings`` (vec_id, embedding, label).

    For each row that fulfils the condition ``anchors``, and each of its five
    nearest rows of the same label, the nearest five of other labels that score
    80 % to 100 % of that positive. A score is the integer inner product of the
    vectors in steps of 1/256; ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or a null or non-finite component
    take no part. Of rows with the same vec_id the smallest by label and vector
    counts. Vectors of different lengths never meet. An empty table gives an
    empty one; other columns are ignored. Scores must fit in 64 bits.

    Every anchor meets every row, in pairs of blocks of 16,384 of each. With n
    rows and a anchors that shuffles n * a / 16,384 rows and sums up few of them
    exactly; no pair becomes a row unless it is among a block's best.
    """
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    sound &= ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = embeddings.where(sound).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), steps.alias("vector"))
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")
    rows = stored(one.mapInArrow(_summarised, "vec_id long, label long, vector array<long>, summary array<double>"), "vector-summaries")
    wanted = rows.where(anchors).toDF(*rows.columns)
    blocks, anchor_blocks = rows.count() // BLOCK + 1, wanted.count() // ANCHOR_BLOCK + 1

    def dealt(side: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        side = side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")).withColumn("size", F.size("vector"))
        return side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    keys = ["size", "block", "anchor_block"]
    all_rows = dealt(rows, "block", blocks, "anchor_block", anchor_blocks)
    near = dealt(wanted, "anchor_block", anchor_blocks, "block", blocks).groupBy(keys).cogroup(all_rows.groupBy(keys))
    near = near.applyInArrow(_positives, "anchor_id long, positive_id long, positive_score long")
    near = _ranked(near, ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    near = stored(near, "positives")
    with_positives = wanted.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = dealt(with_positives, "anchor_block", anchor_blocks, "block", blocks).groupBy(keys).cogroup(all_rows.groupBy(keys))
    found = found.applyInArrow(_negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    found = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
