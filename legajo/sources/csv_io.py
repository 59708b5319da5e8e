"""Headed UTF-8 CSV export that reads back to the same rows.

Null and empty strings stay distinguishable: empty strings are written as
``""`` and nulls as ``\\N``; a text that starts with a backslash gets a second
one in front, which the reader takes off again. Every field is quoted with
double quotes and embedded quotes are doubled, so commas, quotes, tabs and
line breaks survive; the reader parses records across lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shared by writer and reader. White space at the edges of a value is kept.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
WRITE_OPTIONS = {"quoteAll": "true", "emptyValue": '""'}
READ_OPTIONS = {"multiLine": "true", "mode": "FAILFAST", "emptyValue": ""}

# Records may span lines, so Spark reads each file in one task. This many keep a file small.
ROWS_PER_FILE = 100_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write headed UTF-8 CSV, replacing any earlier folder at ``path``.

    No file has more than ``rows_per_file`` rows.
    """
    marked = df.select(*[F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)).alias(c)
                         if isinstance(df.schema[c].dataType, T.StringType) else c for c in df.columns])
    marked.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).options(**CSV_OPTIONS).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` with an explicit schema."""
    marked = spark.read.schema(schema).options(**CSV_OPTIONS).options(**READ_OPTIONS).csv(path)
    return marked.select(*[F.when(F.col(c).startswith("\\"), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)).alias(c)
                           if isinstance(schema[c].dataType, T.StringType) else c for c in schema.names])
