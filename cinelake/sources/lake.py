"""The zoned Parquet lake: ``root/zone/name`` tables, replaced whole on write.

Zones: ``raw`` (deliveries as received plus an ingestion stamp), ``refined``
(the master table), ``curated`` (products) and ``report`` (report tables).
Writes go through Spark's file commit protocol: a reader sees a table only
after its job committed, and an overwrite removes every earlier file, whatever
its schema.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ZONES = ("raw", "refined", "curated", "report")


def zone_path(root: str, zone: str, name: str) -> str:
    if zone not in ZONES:
        raise ValueError(f"unknown zone {zone!r}; expected one of {ZONES}")
    return f"{root.rstrip('/')}/{zone}/{name}"


def write_table(df: DataFrame, root: str, zone: str, name: str) -> str:
    """Replace table ``root/zone/name`` whole with ``df`` (Snappy Parquet)."""
    path = zone_path(root, zone, name)
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return path


def append_rows(df: DataFrame, root: str, zone: str, name: str) -> None:
    """Add the rows of ``df`` to table ``root/zone/name``; its earlier files stay untouched."""
    df.write.mode("append").option("compression", "snappy").parquet(zone_path(root, zone, name))


def scan_table(spark: SparkSession, root: str, zone: str, name: str) -> DataFrame:
    return spark.read.parquet(zone_path(root, zone, name))


def existing_table(spark: SparkSession, root: str, zone: str, name: str) -> DataFrame:
    """A stored table; ValueError with its name if the lake has none."""
    try:
        return scan_table(spark, root, zone, name)
    except AnalysisException as error:
        raise ValueError(f"the lake at {root} has no table {zone}/{name}") from error


def load_time(at: _dt.datetime | None = None) -> _dt.datetime:
    """The one timestamp of a load: ``at``, or the current time taken once."""
    return at if at is not None else _dt.datetime.now()


def stamp_ingestion(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Every row plus ``ingestion_date``: ``at``, or one current time for the whole load."""
    stamp: Column = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("ingestion_date", stamp)


def table_rows(spark: SparkSession, root: str, zone: str, name: str) -> DataFrame:
    """One-row ``rows`` count of a written table, read back from storage."""
    return scan_table(spark, root, zone, name).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
