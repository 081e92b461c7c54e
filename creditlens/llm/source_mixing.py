"""Mixing of sources to target shares by repeating and thinning out documents.

A source that is to give r times its words gives each document floor(r) times,
and once more with the remaining probability. That draw compares a hash of the
document with the probability, so reruns agree. Of a few seeds for the hash each
source takes the one that brings it closest to its target, which matters where
few long documents hold most words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.storage import stored
from creditlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
GROWTH, MOST_REPEATS = 1.5, 2.0
SEEDS = 32
SALTS = 64  # rows of a source are spread over so many join keys
_WORD = r"[^\x20\x09-\x0D]+"


def _drawn(seed: Column | int) -> Column:
    """A number from 0 up to 1, the same for equal ids and texts."""
    return F.pmod(F.xxhash64("draw", F.lit(seed) if isinstance(seed, int) else seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _sized(documents: DataFrame, *columns: str) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    return documents.select(*columns, F.col("source").alias("source"), size.alias("size"), F.xxhash64("doc_id", "text").alias("draw"))


def repeating_weights(totals: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``totals`` with a ``weight``: the given ones in turn, over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(totals: DataFrame, growth: float = GROWTH, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``totals`` (source, source_size, weight) with each source's ``target``.

    The targets add up to ``growth`` times all sizes and are shared by weight. A
    source gives its size ``most_repeats`` times at most; what is left over goes
    to the others by weight. So all sources below that limit get the same amount
    per weight, found where the sources, ordered by the amount at which they
    reach their limit, stop reaching it. There is one row for each source.
    """
    limit = F.col("source_size") * most_repeats
    totals = totals.withColumns({"limit": limit, "reached_at": limit / F.col("weight")})
    order = Window.orderBy("reached_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * growth - full_before) / weight_left
    found = totals.withColumn("level", level)
    # The level rises from source to source up to the first that does not reach its limit, where it is right, and then falls.
    level = F.max(F.when(F.col("reached_at") > F.col("level"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return found.withColumn("target", target).select("source", "source_size", "target")


def _with_copies(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """``sized`` with its source's numbers and the ``copies`` of each row; a hot source is spread over several keys."""
    salted = rates.withColumnRenamed("source", "of_source").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    sized = sized.withColumn("its_salt", F.pmod("draw", F.lit(SALTS)).cast("int"))
    joined = sized.join(salted, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("its_salt") == F.col("salt")))
    whole = F.floor("rate")
    again = (_drawn(F.col("seed")) < F.col("rate") - whole).cast("long")
    return joined.withColumn("copies", whole + again).drop("of_source", "salt", "its_salt")


def source_rates(documents: DataFrame, weights: Sequence[float] = WEIGHTS, growth: float = GROWTH, most_repeats: float = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The sizes of ``documents`` (doc_id, source, size, draw) and each source's ``source_size, target, rate, seed``."""
    sized = stored(_sized(documents, "doc_id"), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(repeating_weights(totals, weights), growth, most_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.withColumn("rate", rate), "source-targets")
    extra = _with_copies(sized, targets.withColumn("seed", F.lit(0))).select("source", "size", "draw", "target", "rate")
    whole = F.floor("rate")
    taken = [F.sum(F.col("size") * (whole + (_drawn(k) < F.col("rate") - whole).cast("long"))).alias(f"t{k}") for k in range(SEEDS)]
    tried = extra.groupBy("source", "target").agg(*taken)
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"t{k}") - F.col("target")), F.lit(k).alias("seed")) for k in range(SEEDS)]))["seed"]
    seeds = tried.select(F.col("source").alias("s"), best.alias("seed"))
    return sized, stored(targets.join(seeds, F.col("source").eqNullSafe(F.col("s"))).drop("s"), "source-rates")


def document_copies(documents: DataFrame, weights: Sequence[float] = WEIGHTS, growth: float = GROWTH, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each row of ``documents`` (doc_id, text, source).

    Returns ``doc_id, size, source, source_size, target, copies``. A size is a
    number of words; a null or empty text has none and is taken like its source.
    A null source is a source of its own. Rows with equal id and text share their
    draw; an empty table gives an empty one; other columns are ignored.
    """
    sized, rates = source_rates(documents, weights, growth, most_repeats)
    return _with_copies(sized, rates).select("doc_id", "size", "source", "source_size", "target", "copies")


def mixed_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, growth: float = GROWTH, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The mix itself: each row of ``documents`` as often as :func:`document_copies` says, with all its columns."""
    _, rates = source_rates(documents, weights, growth, most_repeats)
    packed = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"), "doc_id", "text", "source")
    mix = _with_copies(_sized(packed, "document"), rates).where("copies > 0")
    return mix.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("document.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the documents table's words takes of each document."""
    mix = document_copies(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
