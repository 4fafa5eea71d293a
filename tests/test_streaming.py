"""Exactly-once streaming load of arriving deliveries."""

import collections

import pytest
from pyspark.sql import functions as F

from cinelake.sources import lake
from cinelake.streaming import ingest
from tests.fixtures import edge_tables


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_arrivals_load_once_across_restarts(spark, scratch):
    movies, credits = edge_tables(spark)
    tables = {"movies_metadata": movies, "credits": credits.union(credits.where(F.col("id").isin("1", "5")))}
    sources = {name: f"{scratch}/arrivals/{name}" for name in tables}
    checkpoints = f"{scratch}/checkpoints"
    for batch in range(3):
        for name, df in tables.items():
            part = df.where(F.abs(F.xxhash64(*df.columns)) % 3 == batch)
            part.coalesce(1).write.mode("append").parquet(f"{sources[name]}/b{batch}")
        ingest.drain_deliveries(spark, {n: f"{s}/*" for n, s in sources.items()}, scratch, checkpoints)
    ingest.drain_deliveries(spark, {n: f"{s}/*" for n, s in sources.items()}, scratch, checkpoints)
    for name, df in tables.items():
        raw = lake.scan_table(spark, scratch, "raw", name)
        assert raw.where(F.col("ingestion_date").isNull()).count() == 0
        assert _bag(raw.drop("ingestion_date")) == _bag(df)
    counts = {r.table_name: r.rows for r in ingest.raw_table_counts(spark, scratch).collect()}
    assert counts == {name: df.count() for name, df in tables.items()}


def test_stream_refuses_a_batch_loaded_table(spark, scratch):
    """Rows of a batch load must not vanish behind a stream's log."""
    lake.write_table(spark.range(3), scratch, "raw", "credits")
    with pytest.raises(ValueError, match="batch load"):
        ingest.start_ingest(spark, {"credits": f"{scratch}/arrivals"}, scratch, f"{scratch}/progress")
