"""Default probabilities from scores, by isotonic regression over any number of rows.

The best non-decreasing fit joins neighbouring scores into blocks that share one
probability. Ranges of scores are joined into blocks by tasks of their own; a last
task joins the blocks of all ranges. Where labels are 0 and 1, the blocks of a range are
steps of a convex chain of whole-number points, so n rows leave at most in the order of
n^(2/3) blocks, and in practice far fewer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import col
from creditlens.operators.running import in_ranges


def _joined(rows: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block of each entry, and each block's share of hits; every entry has rows, and shares rise strictly."""
    starts: list[int] = []
    sums: list[tuple[int, int]] = []
    for i, (n, h) in enumerate(zip(rows.tolist(), hits.tolist(), strict=True)):
        start = i
        while sums and sums[-1][1] * n >= h * sums[-1][0]:
            before = sums.pop()
            start, n, h = starts.pop(), n + before[0], h + before[1]
        starts.append(start)
        sums.append((n, h))
    block = np.zeros(len(rows), dtype=np.int64)
    block[starts[1:]] = 1
    return np.cumsum(block), np.array([h / n for n, h in sums])


def _range_blocks(scores: pd.DataFrame) -> pd.DataFrame:
    """Adds ``block``; a score without labelled rows joins the one before it, or block -1 where the range has none."""
    scores = scores.sort_values("score", ignore_index=True)
    labelled = scores["n"].to_numpy() > 0
    block = np.full(len(scores), -1, dtype=np.int64)
    if labelled.any():
        own, _ = _joined(scores["n"].to_numpy()[labelled], scores["hits"].to_numpy()[labelled])
        place = np.cumsum(labelled) - 1
        block = np.where(place >= 0, own[np.maximum(place, 0)], -1)
    return scores.assign(block=block)


def _probabilities(blocks: pd.DataFrame) -> pd.DataFrame:
    blocks = blocks.sort_values(["range", "block"], ignore_index=True)
    labelled = blocks["n"].to_numpy() > 0
    probability = np.full(len(blocks), None, dtype=object)
    if labelled.any():
        own, shares = _joined(blocks["n"].to_numpy()[labelled], blocks["hits"].to_numpy()[labelled])
        probability = shares[own[np.maximum(np.cumsum(labelled) - 1, 0)]]
    return pd.DataFrame({"range": blocks["range"], "block": blocks["block"], "probability": pd.Series(probability, dtype="float64")})


def calibrated(scored: DataFrame, score: str, label: str) -> DataFrame:
    """``scored`` with ``probability``, the non-decreasing function of ``score`` closest to the labels by squares.

    Rows labelled 0 or 1 decide; all get a probability. A score that no labelled row has
    takes that of the next lower one, or of the lowest if none is lower. Without labelled
    rows all are null. Scores are neither null nor NaN.
    """
    counted = scored.groupBy(col(score).cast("double").alias("score")).agg(
        F.count_if(col(label).isin(0, 1)).alias("n"), F.count_if(col(label) == 1).alias("hits")
    )
    placed = in_ranges(counted, "score").groupBy("range").applyInPandas(_range_blocks, "score double, n long, hits long, range int, block long").checkpoint()
    blocks = placed.groupBy("range", "block").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    steps = blocks.groupBy().applyInPandas(_probabilities, "range int, block long, probability double")
    found = placed.join(steps, ["range", "block"]).select(F.col("score").alias("__score"), F.nanvl("probability", F.lit(None).cast("double")).alias("probability"))
    return scored.join(found, col(score).cast("double") == F.col("__score")).drop("__score")
