"""Comma-separated text at the edges: loading landed extracts and exporting
results.

Quoting follows RFC 4180: fields holding commas, quotes or line breaks are
quoted with inner quotes doubled, and a NULL is an empty field (an empty text
is written as ``""`` so it stays distinct).  Spark's writer trims white space
by default, which would change owner names and addresses, so trimming is
turned off both ways.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Spark maps a field equal to ``nullValue`` to NULL after parsing, and by
# default a quoted empty field ``""`` would match it too.  A value no field
# holds keeps the two apart: an unquoted empty field is NULL, ``""`` is an
# empty text.
_NO_NULL_TEXT = "\u0000"


def load_csv(spark: SparkSession, path: str,
             schema: T.StructType | str | None = None, multi_line: bool = True) -> DataFrame:
    """Read comma-separated text with one header row.

    With ``schema`` (a struct or DDL text) the columns are typed exactly as
    given (ids stay exact integers, zip codes stay text); without it types are
    inferred, which is only safe for exploration.  With ``multi_line`` quoted
    fields may span lines, but each file is then read by one task; landed
    extracts known to hold no line breaks can pass ``False`` so large files
    split across tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option(
        "multiLine", "true" if multi_line else "false"
    ).option("nullValue", _NO_NULL_TEXT)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as comma-separated text with a header row into the folder
    ``path`` (replaced if present); one part file per task.  Returns ``path``."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return path
