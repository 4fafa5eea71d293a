"""Streaming raw load: append every arriving delivery row to the raw zone once.

Each delivery directory is a file stream.  The Parquet file sink records every
committed micro-batch in its ``_spark_metadata`` log and the checkpoint records
which input files each batch consumed, so after a stop (clean or not) a restart
from the same checkpoint neither skips nor repeats a file: every row lands
exactly once.  Rows are stamped with the time of the micro-batch that loaded
them; input duplicates are kept and no lateness rule drops anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelake.sources import csv as delivered_csv
from cinelake.sources import lake
from cinelake.sources.schemas import CREDITS_SCHEMA, MOVIES_SCHEMA

DELIVERY_SCHEMAS = {"movies_metadata": MOVIES_SCHEMA, "credits": CREDITS_SCHEMA}


def delivery_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of delivered files under ``source`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_format == "csv":
        reader = reader.options(**delivered_csv.CSV_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(file_format).load(source)


def _require_streamed_table(spark: SparkSession, path: str) -> None:
    """Refuse a table that a batch load wrote: once a stream has a log there, readers see only the log's files."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    if "_spark_metadata" not in names and any(not n.startswith(("_", ".")) for n in names):
        raise ValueError(f"{path} holds rows of a batch load, which a stream would hide; stream into a lake of its own")


def start_ingest(
    spark: SparkSession,
    sources: Mapping[str, str],
    root: str,
    checkpoint_root: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: Mapping[str, object] | None = None,
) -> list[StreamingQuery]:
    """Start one append stream per delivery into ``root/raw/<name>``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "1 minute"}`` for a long-running load); each stream
    keeps its progress under ``checkpoint_root/<name>``.
    """
    for name in sources:
        _require_streamed_table(spark, lake.zone_path(root, "raw", name))
    queries = []
    for name, source in sources.items():
        stream = delivery_stream(spark, source, DELIVERY_SCHEMAS[name], file_format, max_files_per_trigger)
        writer = (
            stream.withColumn("ingestion_date", F.current_timestamp())
            .writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
            .trigger(**(trigger or {"availableNow": True}))
        )
        queries.append(writer.start(lake.zone_path(root, "raw", name)))
    return queries


def drain_deliveries(
    spark: SparkSession,
    sources: Mapping[str, str],
    root: str,
    checkpoint_root: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> None:
    """Load every file that has arrived so far into ``root/raw/<name>``, then stop.

    Both deliveries stream at once.  Call again after more files arrive, or
    after a crash: each table resumes from its checkpoint under
    ``checkpoint_root``.
    """
    queries = start_ingest(spark, sources, root, checkpoint_root, file_format, max_files_per_trigger)
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def raw_table_counts(spark: SparkSession, root: str, names=("movies_metadata", "credits")) -> DataFrame:
    """``(table_name, rows)`` of the streamed raw tables, read through the sink log."""
    out = None
    for name in names:
        part = lake.table_rows(spark, root, "raw", name).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
