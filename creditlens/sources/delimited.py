"""Delimited text with a header row, read and written without changing a value.

A null is an empty field and an empty text a quoted one. Quoted fields may hold
delimiters, quotes (written twice) and line breaks, which is why a file is read
as a whole, by one task: deliver large tables in many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE = {**_OPTIONS, "nullValue": "", "emptyValue": '""'}
# The reader compares each value with nullValue after telling quoted from empty fields, so it must be no real value.
CSV_READ = {**_OPTIONS, "nullValue": "\x00", "emptyValue": "", "multiLine": "true", "maxCharsPerColumn": "-1"}
#: Holds the text of a line with more or fewer fields than the header, else null.
UNPARSED = "__unparsed_line"


def read_text_fields(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every field as text, under the header's names, and ``UNPARSED``. All files have the same header."""
    names = spark.read.options(**CSV_READ).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, UNPARSED]])
    # Without pruning, lines are checked for their fields whichever columns a query needs.
    return spark.read.options(**CSV_READ, columnNameOfCorruptRecord=UNPARSED, columnPruning="false").schema(schema).csv(path)
