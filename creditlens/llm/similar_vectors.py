"""Near-duplicate embeddings by sign hashing, exact cosines and connected components.

Each of several tables hashes a vector to the signs of its products with random
hyperplanes. Vectors that agree on all signs of a table are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.components import connected_components
from creditlens.llm.storage import stored
from creditlens.sources.tables import read_table

LEAST_COSINE = 0.93
MISSED = 2.2e-5  # the share of pairs of just that cosine that share a bucket in no table
GROUP_PLANES, INNER_PLANES = 4, 4  # planes whose signs form a task's group, at least, and those told apart within it
BLOCK = 2048  # vectors of a group compared with another such block at once


def tables_and_planes(vectors: int) -> tuple[int, int]:
    """Hash tables, and planes of each, for so many vectors of one label.

    More vectors take more planes, so that groups stay as large as a block, and
    these take more tables to miss no more pairs: 25 of 8 planes for up to 30,000
    vectors, 51 of 13 for a million. Each table sends a vector to one group.
    """
    planes = max(GROUP_PLANES, math.ceil(math.log2(max(vectors, 1) / BLOCK))) + INNER_PLANES
    together = (1 - math.acos(LEAST_COSINE) / math.pi) ** planes
    return math.ceil(math.log(MISSED) / math.log(1 - together)), planes


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _signs(tables: int, planes: int):
    """The bucket of each vector in each table."""

    def mapper(batches):
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            codes = np.zeros((batch.num_rows, tables), dtype=np.int32)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                normals = np.random.default_rng(7).standard_normal((size, tables * planes))
                positive = _matrix(batch.column("embedding").take(pa.array(rows))).astype(np.float64) @ normals > 0
                codes[rows] = positive.reshape(len(rows), tables, planes) @ (1 << np.arange(planes))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1) * tables, pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "codes"])

    return mapper


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least index that links a-b connect each of n items with."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, end, least)
            np.minimum.at(new, root[end], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked(key, group):
    """Links between two blocks of a group: each vector's number of partners, and one it is connected with."""
    table, i, j = (key[k].as_py() for k in (2, 4, 5))
    ids, copies, block = (group[c].to_numpy() for c in ("doc", "copies", "block"))
    vectors, codes = _matrix(group["embedding"]).astype(np.float64), _matrix(group["codes"])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    order = np.argsort(codes[:, table], kind="stable")
    pairs = [np.zeros((2, 0), dtype=np.int64)]
    for rows in np.split(order, np.flatnonzero(np.diff(codes[order, table])) + 1):
        left, right = rows[block[rows] == i], rows[block[rows] == j]
        if not len(left) or not len(right):
            continue
        close = vectors[left] @ vectors[right].T / (norms[left][:, None] * norms[right]) >= LEAST_COSINE
        if i == j:
            close = np.triu(close, 1)
        a, b = np.nonzero(close)
        a, b = left[a], right[b]
        # A pair that shares buckets in several tables counts in the first of them.
        new = np.ones(len(a), dtype=bool)
        for earlier in range(table):
            new &= codes[a, earlier] != codes[b, earlier]
        pairs.append(np.stack([a[new], b[new]]))
    a, b = np.concatenate(pairs, axis=1)
    partners = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    some = np.flatnonzero(partners)
    return pa.table({"doc": ids[some], "n_links": partners[some].astype(np.int64), "other": ids[_roots(len(ids), a, b)][some]})


def similar_vector_groups(embeddings: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``embeddings`` (vec_id, embedding, label).

    Vectors of the same label, not null, are linked at a cosine of 0.93 or more.
    A vector that is null, empty, zero or holds a null or non-finite component
    has no link, nor have vectors of different lengths; a row without vec_id is
    kept, with a null group. A repeated row gets the same result again and
    counts once. Other columns are ignored.

    Equal vectors are compared once and counted as often as they occur. Large
    groups are compared in pairs of blocks, which report counts and one
    connection a vector instead of all pairs.
    """
    rows = embeddings.select("vec_id", "embedding", "label")
    sound = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    same = ["label", "embedding"]
    classes = rows.where(sound).distinct().groupBy(same).agg(F.min("vec_id").alias("doc"), F.count("*").alias("copies"))
    classes = stored(classes, "vector-classes")
    size = F.size("embedding").alias("size")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, planes = tables_and_planes(largest)
    with_codes = T.StructType([*classes.schema, T.StructField("codes", T.ArrayType(T.IntegerType()))])
    signed = stored(classes.mapInArrow(_signs(tables, planes), with_codes), "vector-signs")
    placed = signed.select("*", size, F.posexplode("codes").alias("tbl", "code"))
    placed = placed.withColumn("signs", F.shiftright("code", INNER_PLANES)).drop("code")
    group = ["label", "size", "tbl", "signs"]
    blocks = placed.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = placed.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("doc"), "blocks").cast("int"))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    found = placed.select(*group, "low", "high", "doc", "copies", "block", "embedding", "codes")
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    found = found.groupBy(*group, "low", "high").applyInArrow(_linked, f"doc {kind}, n_links long, other {kind}")
    found = stored(found, "vector-links")
    groups = connected_components(found.select(F.col("doc").alias("a"), F.col("other").alias("b")))
    counted = found.groupBy("doc").agg(F.sum("n_links").alias("n_links"))
    classes = classes.join(counted, "doc", "left").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
    classes = classes.select(
        *same,
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "doc").alias("component_id"),
    )
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = rows.where(sound).join(classes, same).select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))
