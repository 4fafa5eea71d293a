"""Delivered CSV files, read under a declared all-text schema.

Fields may hold commas, doubled quotes and line breaks, so the reader runs in
multi-line mode.  A multi-line CSV file cannot be split, so one file is one
task: deliver many files (the result does not depend on the split) or convert
once to Parquet with :func:`cinelake.plans.jobs.ingest_raw`.  No inference
pass runs: every column is text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.sources.schemas import CREDITS_SCHEMA, MOVIES_SCHEMA, all_text

#: Bytes of text that one written file holds, about: a reading task gets whole files.
FILE_BYTES = 64 << 20

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, needed: Sequence[str] | None = None) -> DataFrame:
    """Read delivered CSV file(s) at ``path`` by their header names, all as text.

    Columns may come in any order; those beyond ``schema`` are kept after the
    declared ones.  A missing column of ``needed``, by default of all declared
    ones, raises ValueError.  All files of one call must have the same header,
    else the read fails.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    missing = [name for name in (schema.names if needed is None else needed) if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    found = spark.read.options(**CSV_OPTIONS, enforceSchema="false").schema(all_text(header)).csv(path)
    return found.select(*(name for name in schema.names if name in header), *(name for name in header if name not in schema.names))


def scan_movies_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The movies delivery: 24 text columns."""
    return scan_csv(spark, path, MOVIES_SCHEMA)


def scan_credits_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The credits delivery: id, cast and crew as text."""
    return scan_csv(spark, path, CREDITS_SCHEMA)


def write_delivery_csv(df: DataFrame, path: str, files: int = 1, file_bytes: int = FILE_BYTES) -> str:
    """Write rows as delivery-style CSV: header, doubled quotes, nulls as empty
    unquoted fields, values kept with their edge spaces.

    There are at least ``files`` files, and as many more as keep each at about
    ``file_bytes``, so that no task has to read a large one.
    """
    row_bytes = sum((F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0)).cast("long") + 1 for name in df.columns), F.lit(0))
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    out = df.repartition(max(files, -(-size // file_bytes)))
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path
