"""Cross-validation folds, hold-out splits and SMOTE oversampling.

SMOTE (Chawla et al., 2002): each synthetic row is x + u * (y - x) for a
minority row x, one of its k nearest minority neighbours y and a uniform u.

Neighbour search is exact and blocked: minority rows are hashed into blocks of
at most ``block_rows``; every (query block, reference block) pair is one
``applyInPandas`` group that computes its distances in NumPy and emits only
each query row's k best candidates. A per-row window then keeps the k best of
those candidates. The approximate variant does the same within hash buckets,
each cut into as many blocks as its own rows fill. Memory per task is bounded by the block size; the distance
work is m^2 as exact search requires, spread over blocks^2 tasks.

Draws (parent, neighbour, u) are hashes of the seed and the synthetic row
number, and parents are found by a dense index over the minority ids.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from creditlens.functions.columns import col
from creditlens.functions.random import bucket, uniform
from creditlens.operators.running import running_totals
from creditlens.session import shared_dir

DEFAULT_BLOCK_ROWS = 2048


def _q(name: str) -> str:
    """A column name quoted for a SQL expression string."""
    return "`" + name.replace("`", "``") + "`"


def kfold_assign(df: DataFrame, id_col: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1, a function of seed and id alone (not stratified)."""
    return df.withColumn("fold", bucket(seed, col(id_col), k))


def holdout_split(df: DataFrame, id_col: str, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Add ``split`` = 'test' for about ``test_share`` of ids, else 'train'."""
    u = uniform(seed, col(id_col))
    return df.withColumn("split", F.when(u < test_share, F.lit("test")).otherwise(F.lit("train")))


# ------------------------------------------------------------ dense indexing


def dense_index(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``index`` = 0-based position by ``order_col`` (unique values), without a global window."""
    counted = running_totals(df.withColumn("row", F.lit(1)), order_col, ["row"])
    return counted.withColumn("index", F.col("row_so_far") - 1).drop("row", "row_so_far")


# ------------------------------------------------------------ neighbours


def _matrix(columns: pd.DataFrame) -> np.ndarray:
    """The features as numbers, whether they come as one column each or as one column of arrays."""
    if columns.shape[1] == 1 and columns.iloc[:, 0].dtype == object:
        return np.stack(columns.iloc[:, 0].to_numpy()).astype(float)
    return columns.to_numpy(dtype=float)


def _number_type(df: DataFrame, name: str) -> str:
    return "ARRAY<DOUBLE>" if isinstance(df.schema[name].dataType, T.ArrayType) else "DOUBLE"


def _centred(references: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The references' middle, which a few huge numbers don't move, the references less that, and the squared lengths of these."""
    centre = np.median(references, axis=0)
    r = references - centre
    return centre, r, np.einsum("ij,ij->i", r, r)


def _closest(
    queries: np.ndarray, references: np.ndarray, own: np.ndarray, k: int, centred: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each query's k closest references, nearest first and ties in reference order, and their squared distances.

    ``own`` marks pairs to leave out. A matrix product tells distances up to rounding;
    only pairs that may be among the k closest by then are worked out exactly.
    ``centred`` is what :func:`_centred` gives for the references, where many calls share them.
    """
    centre, r, rr = centred or _centred(references)
    q = queries - centre
    qq = np.einsum("ij,ij->i", q, q)
    sizes = qq[:, None] + rr[None, :]
    rough = sizes - 2 * (q @ r.T)
    # Each pair has its own margin of rounding, so a few rows with huge numbers leave the others' narrow.
    error = np.multiply(sizes, 8 * (queries.shape[1] + 8) * np.finfo(float).eps, out=sizes)
    most = rough + error
    most[own] = np.inf
    take = min(k, len(references))
    limit = np.partition(most, take - 1, axis=1)[:, take - 1]
    query, reference = np.nonzero(~(rough - error > limit[:, None]) & ~own)  # where numbers are too large to compare, all pairs
    d2 = np.zeros(len(query))
    for j in range(queries.shape[1]):  # feature by feature, to hold one number a pair however many there are
        d2 += (queries[query, j] - references[reference, j]) ** 2
    order = np.lexsort((reference, d2, query))
    query, reference, d2 = query[order], reference[order], d2[order]
    keep = (np.arange(len(query)) - np.searchsorted(query, query) < take) & np.isfinite(d2)
    return query[keep], reference[keep], d2[keep]


def _local_top(names: list[str], k: int):
    """Per (query block, reference block) group: each query row's k best references."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["role"] == 0]
        r = pdf[pdf["role"] == 1]
        out_q, out_r, out_d = [], [], []
        if not q.empty and not r.empty:
            qx, rx = _matrix(q[names]), _matrix(r[names])
            qid = q["id"].to_numpy(dtype=np.int64)
            rid = r["id"].to_numpy(dtype=np.int64)
            # References in id order, so a stable sort breaks distance ties by smaller id.
            by_id = np.argsort(rid, kind="stable")
            rx, rid = rx[by_id], rid[by_id]
            centred = _centred(rx)
            for lo in range(0, len(qid), 128):
                chunk = slice(lo, lo + 128)
                query, reference, d2 = _closest(qx[chunk], rx, qid[chunk, None] == rid[None, :], k, centred)
                out_q.append(qid[chunk][query])
                out_r.append(rid[reference])
                out_d.append(np.sqrt(d2))
        if not out_q:
            return pd.DataFrame({"id": pd.Series([], dtype="int64"), "neighbour_id": pd.Series([], dtype="int64"),
                                 "distance": pd.Series([], dtype="float64")})
        return pd.DataFrame({"id": np.concatenate(out_q), "neighbour_id": np.concatenate(out_r),
                             "distance": np.concatenate(out_d)})

    return run


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int = 5,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    group_col: str | None = None,
    query_ids: DataFrame | None = None,
) -> DataFrame:
    """Exact k nearest other rows by Euclidean distance, ties by smaller id.

    With ``group_col``, neighbours are searched only among rows of the same
    group (used by the approximate variant); with ``query_ids`` (a one-column
    frame of ids) only those rows get neighbours. Returns (id, neighbour_id,
    rank 1..k, distance).
    """
    feats = list(feature_cols)
    names = [f"f{i}" for i in range(len(feats))]
    # Wide projections are SQL strings: one call however many features there are.
    base = points.withColumn("__grp", col(group_col) if group_col else F.lit(0)).selectExpr(
        f"CAST({_q(id_col)} AS BIGINT) AS id", *[f"CAST({_q(c)} AS {_number_type(points, c)}) AS {n}" for c, n in zip(feats, names)], "__grp AS grp"
    )
    asking = base if query_ids is None else base.join(query_ids.select(F.col(query_ids.columns[0]).alias("id")), "id", "left_semi")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("grp").agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    # Each group has as many blocks as its own rows fill; groups that ask for nothing drop out.
    sizes = blocks(asking, "q_blocks").join(blocks(base, "r_blocks"), "grp")

    def placed(rows: DataFrame, own: str, other: str, role: int) -> DataFrame:
        home = f"CAST(pmod(xxhash64(id), {own}_blocks) AS INT) AS {own}b"
        return rows.join(sizes, "grp").selectExpr("grp", home, f"explode(sequence(0, {other}_blocks - 1)) AS {other}b", f"{role} AS role", "id", *names)

    cands = placed(asking, "q", "r", 0).unionByName(placed(base, "r", "q", 1)).groupBy("grp", "qb", "rb").applyInPandas(
        _local_top(names, k), "id long, neighbour_id long, distance double"
    )
    # At most k candidates per block: a bounded window per row.
    w = Window.partitionBy("id").orderBy(F.col("distance"), F.col("neighbour_id"))
    return cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def approximate_neighbours(
    points: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    k: int = 5,
    bucket_length: float | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    seed: int = 42,
) -> DataFrame:
    """k near neighbours found within random-projection LSH buckets.

    Rows are hashed by a seeded random projection; neighbours are searched only
    among rows sharing the bucket, in blocks. Rows whose bucket gives fewer
    than k neighbours are searched again exactly against all rows, so every
    row gets k neighbours.
    """
    from pyspark.ml.feature import BucketedRandomProjectionLSH, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    feats = list(feature_cols)
    m = points.count()
    # Scale-free bucket width: spread of the features over the wanted bucket count.
    if bucket_length is None:
        spread = points.agg(*[F.stddev_pop(col(c)).alias(c) for c in feats]).first()
        norm = math.sqrt(sum((spread[c] or 0.0) ** 2 for c in feats)) or 1.0
        bucket_length = norm / max(1.0, (m / block_rows))
    vec = VectorAssembler(inputCols=feats, outputCol="__v").transform(points)
    lsh = BucketedRandomProjectionLSH(inputCol="__v", outputCol="__h", bucketLength=bucket_length, numHashTables=1, seed=seed)
    hashed = lsh.fit(vec).transform(vec).select(
        *[col(c) for c in points.columns], vector_to_array(F.col("__h").getItem(0))[0].cast("bigint").alias("__bucket")
    )
    local = nearest_neighbours(hashed, id_col, feats, k, block_rows, group_col="__bucket")
    found = local.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    short = points.select(col(id_col).cast("bigint").alias("id")).join(found, "id", "left").where(
        F.coalesce(F.col("n"), F.lit(0)) < k
    ).select("id")
    exact = nearest_neighbours(points, id_col, feats, k, block_rows, query_ids=short)
    complete = local.join(short, "id", "left_anti")
    return complete.unionByName(exact)


# ------------------------------------------------------------------ SMOTE


def smote(
    df: DataFrame,
    id_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    k: int = 5,
    seed: int = 42,
    minority: int = 1,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    approximate: bool = False,
    largest_id: int | None = None,
) -> DataFrame:
    """All input rows plus synthetic minority rows until both classes are equal in size.

    Output: row_id, synthetic, parent_id, neighbour_id, label, features (double).
    Many features are best given as one column of arrays, which keeps plans short.
    New row ids start above the largest input id, or above ``largest_id`` where
    other rows, such as a held-out fold, have ids of their own. Fewer than k + 1
    minority rows is an error.
    """
    feats = list(feature_cols)
    kinds = {c: _number_type(df, c) for c in feats}

    def between(c: str) -> str:
        x, y = _q("x_" + c), _q("y_" + c)
        if kinds[c] == "DOUBLE":
            return f"{x} + u * ({y} - {x}) AS {_q(c)}"
        return f"zip_with({x}, {y}, (a, b) -> a + u * (b - a)) AS {_q(c)}"

    counts = df.groupBy(col(label_col).alias("y")).count().collect()
    by_class = {r["y"]: r["count"] for r in counts}
    m = int(by_class.get(minority, 0))
    majority = int(max([c for y, c in by_class.items() if y != minority], default=0))
    if m < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} minority rows, got {m}")
    originals = df.selectExpr(
        f"CAST({_q(id_col)} AS BIGINT) AS row_id",
        "false AS synthetic",
        "CAST(NULL AS BIGINT) AS parent_id",
        "CAST(NULL AS BIGINT) AS neighbour_id",
        f"CAST({_q(label_col)} AS INT) AS {_q(label_col)}",
        *[f"CAST({_q(c)} AS {kinds[c]}) AS {_q(c)}" for c in feats],
    )
    new_rows = majority - m
    if new_rows <= 0:
        return originals
    max_id = largest_id if largest_id is not None else df.agg(F.max(col(id_col))).first()[0]
    # The minority rows feed the index, the neighbour search and the interpolation:
    # checkpoint them once to the shared folder instead of recomputing each time.
    pts = df.where(col(label_col) == minority).selectExpr(
        f"CAST({_q(id_col)} AS BIGINT) AS pid", *[f"CAST({_q(c)} AS {kinds[c]}) AS {_q(c)}" for c in feats]
    )
    context, folder = df.sparkSession.sparkContext, shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    pts = pts.checkpoint()
    indexed = dense_index(pts, "pid")
    if approximate:
        found = approximate_neighbours(pts, "pid", feats, k, block_rows=block_rows, seed=seed)
    else:
        found = nearest_neighbours(pts, "pid", feats, k, block_rows)
    nn = found.select(
        F.col("id").alias("pid"), F.col("neighbour_id").alias("nid"), F.col("rank").alias("nrank")
    )
    draws = df.sparkSession.range(new_rows).select(
        F.col("id").alias("r"),
        F.floor(uniform(seed, F.col("id"), draw=1) * m).cast("bigint").alias("index"),
        (F.floor(uniform(seed, F.col("id"), draw=2) * k).cast("int") + 1).alias("nrank"),
        uniform(seed, F.col("id"), draw=3).alias("u"),
    )
    # Features are most of what is shuffled, so they go once to each pair of neighbours, not to each draw.
    draws = draws.groupBy("index", "nrank").agg(F.collect_list(F.struct("r", "u")).alias("drawn"))
    parents = draws.join(indexed.selectExpr("index", "pid", *[f"{_q(c)} AS {_q('x_' + c)}" for c in feats]), "index")
    with_nb = parents.join(nn, ["pid", "nrank"]).join(
        pts.selectExpr("pid AS nid", *[f"{_q(c)} AS {_q('y_' + c)}" for c in feats]), "nid"
    ).select("*", F.inline("drawn"))
    synthetic = with_nb.selectExpr(
        f"CAST({int(max_id)} AS BIGINT) + 1 + r AS row_id",
        "true AS synthetic",
        "pid AS parent_id",
        "nid AS neighbour_id",
        f"CAST({int(minority)} AS INT) AS {_q(label_col)}",
        *map(between, feats),
    )
    return originals.unionByName(synthetic)
