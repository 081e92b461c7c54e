"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.decontamination import contaminated_documents
from creditlens.llm.language import UNDETERMINED, identified_languages, learned_languages
from creditlens.llm.near_duplicates import near_duplicate_groups
from creditlens.llm.packing import TOKENIZER_FILE, packed_sequences
from creditlens.llm.personal_data import learned_tagger, without_personal_data
from creditlens.llm.storage import stored
from creditlens.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``document`` (all columns of ``docs``) and a ``doc_id`` that is never null.

    Where there is none, a hash of the text takes its place. The hashes lie above
    2**62, so of equal documents one with an id is the smallest.
    """
    of_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(2**62)
    return docs.select(_document(docs), F.coalesce("doc_id", of_text).alias("doc_id"))


def _document(docs: DataFrame) -> Column:
    """All columns as one, so that none clashes with those a stage adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; a missing ``lang`` is filled in.

    Texts that are null or have no letter go. Without any labelled document
    nothing can be learned, and all stay.
    """
    model = learned_languages(docs)
    if model is None:
        return docs
    found = identified_languages(docs.select(_document(docs), "text"), model, ["document"]).where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return found.select(*[lang if c == "lang" else F.col(f"document.`{c}`") for c in docs.columns])


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; of repeated rows one."""
    keyed = _keyed(docs)
    kept = near_duplicate_groups(keyed.select("doc_id", "document.text")).where("kept").select("doc_id").distinct()
    same = keyed.withColumn("print", F.xxhash64("document.text"))
    return same.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "print"]).select("document.*")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    keyed = _keyed(docs)
    leaks = contaminated_documents(keyed.select("doc_id", "document.text"), read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return keyed.join(leaks, "doc_id", "left_anti").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    masked = without_personal_data(docs, learned_tagger(docs))
    return masked.selectExpr(*["cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 tokens, with their ids."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", identify_language),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark", remove_benchmark_leaks),
    ("personal-data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
