"""Near-duplicate documents by similarity sketches, banding and exact verification.

Each document is the set of its distinct word 5-grams. A sketch of fixed length
is filled in rounds: a round hashes every element to one coordinate and a value,
and a coordinate keeps the least value of the earliest round that reached it;
final rounds send all elements to one coordinate each, so that every coordinate
is filled. Large sets need two or three rounds instead of one hash per
coordinate. Documents that agree on a whole band of coordinates are candidates;
a link needs 100 * |intersection| >= 75 * |union| on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.components import connected_components
from creditlens.llm.storage import stored
from creditlens.llm.words import Words, mix, word_slices
from creditlens.llm.workers import tidy
from creditlens.sources.tables import read_table

SHINGLE_WORDS = 5
COORDINATES = 512  # of a sketch; a power of two
BANDS, BAND = 32, 4  # two sets of similarity 0.75 share none of 32 bands of 4 coordinates in 5 of a million cases
#: Coordinates whose lowest bits must agree before the full sets are read. Sets of similarity 0.75 agree in 448
#: of 512 on average, with a standard deviation of 7.5, so fewer than 414 occur in 3 of a million cases.
LEAST_AGREEMENT = 414
PIVOT_ROUNDS = 2
#: A longer sketch for the members of crowded buckets: sets of similarity 0.75 agree in 3584 of 4096 lowest bits, with
#: a standard deviation of 21.2. The bound is 4.5 of these below, and lets few pairs of a similarity under 0.7 through.
LONG_COORDINATES, LEAST_LONG_AGREEMENT = 4096, 3489
BLOCK = 1024  # members of a bucket compared with another such block at once


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of each distinct shingle, sorted by both; short texts have one shingle of all words."""
    starts, hashes = words.grams(SHINGLE_WORDS)
    owner = words.text_of_word()[starts]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, words.whole(short)])
    order = np.argsort(owner, kind="stable")
    hashes = hashes[order]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[a:b].sort()
    owner = np.repeat(np.arange(len(words)), np.diff(bounds))
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


def sketches(owner: np.ndarray, hashes: np.ndarray, n: int, t: int = COORDINATES) -> np.ndarray:
    """One row of t values for each of n sets; the row of an empty set stays at the largest value."""
    size = (2 * t).bit_length()  # of a round's number
    empty = np.uint64(2**64 - 1)
    out = np.full(n * t, empty, dtype=np.uint64)
    step = 0
    while len(owner) and step < 2 * t:
        # Values carry their round first, so that rounds beyond the one that fills a sketch change nothing.
        rounds = np.arange(step, min(2 * t, step + max(1, 32768 // len(owner))), dtype=np.uint64)[:, None]
        value = mix(hashes + (rounds + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        at = np.where(rounds < t, value & np.uint64(t - 1), rounds - np.uint64(t)).astype(np.int64)
        np.minimum.at(out, (owner * t + at).ravel(), ((rounds << np.uint64(64 - size)) | (value >> np.uint64(size))).ravel())
        left = np.unique(owner)
        unfilled = np.zeros(n, dtype=bool)
        unfilled[left] = (out.reshape(n, t)[left] == empty).any(axis=1)
        still = unfilled[owner]
        owner, hashes = owner[still], hashes[still]
        step += len(rounds)
    return out.reshape(n, t)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _lowest_bits(sketch: np.ndarray) -> np.ndarray:
    return np.packbits((sketch & np.uint64(1)).astype(np.uint8), axis=1)


def _signatures(batches):
    """Set size, a 128-bit fingerprint of the set, band hashes and lowest sketch bits of each text."""
    for batch in batches:
        for row, words in word_slices(batch.column(1), lower=True):
            owner, hashes = shingle_sets(words)
            n = len(words)
            size = np.bincount(owner, minlength=n)
            bounds = np.concatenate([[0], np.cumsum(size)])
            prints = []
            for salt in (1, 2):
                sums = np.concatenate([[0], np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)]).astype(np.uint64)
                prints.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
            sketch = sketches(owner, hashes, n)
            bits = _lowest_bits(sketch).view(np.int64)
            bands = sketch[:, : BANDS * BAND].reshape(n, BANDS, BAND)
            key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for i in range(BAND):
                key = mix(key + bands[:, :, i])
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0).slice(row, n),
                    "n_shingles": pa.array(size, pa.int64()),
                    "print_1": pa.array(prints[0]),
                    "print_2": pa.array(prints[1]),
                    "bands": _lists(key.view(np.int64)),
                    "bits": _lists(bits),
                }
            )


def _sets(batches):
    """The full shingle set of each text."""
    for batch in batches:
        for row, words in word_slices(batch.column(1), lower=True):
            owner, hashes = shingle_sets(words)
            bounds = np.searchsorted(owner, np.arange(len(words) + 1))
            yield pa.record_batch(
                {
                    "doc": batch.column(0).slice(row, len(words)),
                    "shingles": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64))),
                }
            )


def _long_sketches(batches):
    """The lowest bits of a long sketch of each shingle set."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            some = batch.slice(at, 256)
            sets = some.column(1)
            owner = np.repeat(np.arange(len(sets)), np.diff(sets.offsets.to_numpy()))
            bits = _lowest_bits(sketches(owner, sets.flatten().to_numpy().view(np.uint64), len(sets), LONG_COORDINATES))
            yield pa.record_batch({"doc": some.column(0), "long_bits": pa.array([x.tobytes() for x in bits], pa.binary())})


def _likely_pairs(key, members):
    """Pairs of two blocks of bucket members in different groups whose sketches are close, each in its first shared bucket."""
    low, high = key[1].as_py(), key[2].as_py()
    members = members.combine_chunks()
    doc, grp, bucket, block, size = (members[c].to_numpy() for c in ("doc", "grp", "bucket", "block", "n_shingles"))
    bits = np.frombuffer(b"".join(members["long_bits"].to_pylist()), dtype=np.uint64).reshape(len(doc), -1)
    bands = members["bands"].chunk(0).flatten().to_numpy().reshape(len(doc), -1)
    order = np.argsort(bucket, kind="stable")
    found = [np.zeros((2, 0), dtype=np.int64)]
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        right = rows[block[rows] == high]
        for i in rows[block[rows] == low]:
            # Blocks of their own meet once; within one block, each pair is looked at from its smaller document.
            near = right[(grp[right] != grp[i]) & ((doc[right] > doc[i]) | (low != high))]
            near = near[100 * np.minimum(size[near], size[i]) >= 75 * np.maximum(size[near], size[i])]
            near = near[np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1) <= LONG_COORDINATES - LEAST_LONG_AGREEMENT]
            first = bands[i][(bands[near] == bands[i]).argmax(axis=1)] == bucket[i]
            found.append(np.stack([np.full(first.sum(), i), near[first]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": doc[a], "b": doc[b]})


def _crowded_pairs(mixed: DataFrame, heads: DataFrame, sets: DataFrame) -> DataFrame:
    """All likely pairs ``a, b`` across the groups of the buckets in ``mixed`` (bucket, doc, grp).

    Small buckets share tasks; the members of large ones meet in pairs of blocks.
    No pair becomes a row unless its long sketches are close.
    """
    mixed = stored(mixed.select("bucket", "doc", "grp"), "mixed-buckets")
    docs = mixed.select("doc").distinct()
    wide = sets.join(docs, "doc").mapInArrow(tidy(_long_sketches), "doc long, long_bits binary")
    blocks = mixed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    slots = mixed.count() // BLOCK + 1
    slot = F.when(F.col("blocks") > 1, F.col("bucket")).otherwise(F.pmod("bucket", F.lit(slots)))
    placed = mixed.join(blocks, "bucket").withColumns({"slot": slot, "block": F.pmod(F.xxhash64("doc"), "blocks").cast("int")})
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")})
    known = wide.join(heads.select("doc", "n_shingles", "bands"), "doc")
    full = placed.select("slot", "low", "high", "bucket", "block", "doc", "grp").join(known, "doc")
    return full.groupBy("slot", "low", "high").applyInArrow(_likely_pairs, "a long, b long")


def _verified(pairs: DataFrame, heads: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    bits_a, bits_b = (heads.select(F.col("doc").alias(c), F.struct("n_shingles", "bits").alias(f"of_{c}")) for c in "ab")
    near = pairs.join(bits_a, "a").join(bits_b, "b")
    m, n = F.col("of_a.n_shingles"), F.col("of_b.n_shingles")
    differing = sum(F.bit_count(F.col("of_a.bits")[i].bitwiseXOR(F.col("of_b.bits")[i])) for i in range(COORDINATES // 64))
    near = near.where((100 * F.least(m, n) >= 75 * F.greatest(m, n)) & (differing <= COORDINATES - LEAST_AGREEMENT))
    set_a, set_b = (sets.select(F.col("doc").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = near.select("a", "b", m.alias("m"), n.alias("n")).join(set_a, "a").join(set_b, "b")
    return both.select("a", "b", "m", "n", shared.alias("shared")).where("100 * shared >= 75 * (m + n - shared)").select("a", "b")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents`` (doc_id, text).

    A group is what links connect; its smallest doc_id is kept. Words are
    compared with A-Z in lower case. A text without words, or null, has an
    empty set and no link; a row without doc_id is kept, with a null group.
    Repeated rows each get their result. Other columns are ignored.

    Documents with equal sets count as one. The rest are compared in rounds: in
    each, a document that shares a bucket with a document of another group is
    verified against the bucket's pivot it shares most bands with. As most
    members of a large group join it at once, few pairs are left; then all of
    these are looked at in blocks, and each likely one is verified.
    """
    texts = documents.select("doc_id", "text")
    signed = stored(
        texts.mapInArrow(tidy(_signatures), "doc_id long, n_shingles long, print_1 long, print_2 long, bands array<long>, bits array<long>"),
        "signatures",
    )
    alike = ["n_shingles", "print_1", "print_2"]
    full = signed.where("doc_id is not null and n_shingles > 0")
    classes = stored(full.groupBy(alike).agg(F.min("doc_id").alias("doc")), "set-classes")
    heads = full.join(classes, alike).where("doc_id = doc").dropDuplicates(["doc"])
    heads = stored(heads.select("doc", "n_shingles", "bands", "bits"), "set-heads")
    placed = heads.select("doc", F.explode("bands").alias("bucket"))
    buckets = stored(placed.join(placed.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket"), "buckets")
    wanted = buckets.select(F.col("doc").alias("doc_id")).distinct()
    sets = stored(texts.join(wanted, "doc_id").mapInArrow(tidy(_sets), "doc long, shingles array<long>").dropDuplicates(["doc"]), "shingle-sets")

    links = groups = None
    for step in range(PIVOT_ROUNDS + 1):
        if groups is None:
            placed = buckets.withColumn("grp", F.col("doc"))
        else:
            own = groups.select(F.col("node").alias("doc"), "component_id")
            placed = buckets.join(own, "doc", "left").select("bucket", "doc", F.coalesce("component_id", "doc").alias("grp"))
        order = F.col("doc") if step == 0 else F.xxhash64("doc", F.lit(step))
        pivots = placed.groupBy("bucket").agg(
            F.min(F.struct(order.alias("rank"), "doc", "grp")).alias("pivot"), F.min("grp").alias("least"), F.max("grp").alias("most")
        )
        mixed = placed.join(pivots.where("least < most").select("bucket", "pivot"), "bucket")
        if step < PIVOT_ROUNDS:
            pairs = (
                mixed.where("grp <> pivot.grp")
                .groupBy(F.col("doc").alias("a"), F.col("pivot.doc").alias("b"))
                .count()
                .groupBy("a")
                .agg(F.max_by("b", F.struct("count", "b")).alias("b"))
            )
        else:
            pairs = _crowded_pairs(mixed, heads, sets)
        found = stored(_verified(pairs, heads, sets), "similar-pairs")
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        groups = connected_components(links if groups is None else found.union(groups.select("node", "component_id")))

    members = full.select("doc_id", *alike).join(classes, alike).select("doc_id", "doc").distinct()
    if groups is not None:
        members = members.join(groups.withColumnRenamed("node", "doc"), "doc", "left")
        members = members.select("doc_id", F.coalesce("component_id", "doc").alias("component_id"))
    else:
        members = members.select("doc_id", F.col("doc").alias("component_id"))
    members = members.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles").join(members, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
