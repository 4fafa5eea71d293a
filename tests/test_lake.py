"""Zone tables, raw ingest, publishing and whole-lake builds."""

import datetime as dt
import os

from pyspark.sql import functions as F

from cinelake.operators import audit, refine
from cinelake.plans import jobs
from cinelake.sources import csv as delivered_csv
from cinelake.sources import lake
from tests.fixtures import edge_tables

AT = dt.datetime(2024, 5, 6, 7, 8, 9)


def test_write_table_replaces_other_schema(spark, scratch):
    lake.write_table(spark.range(5).withColumnRenamed("id", "old"), scratch, "raw", "credits")
    movies, credits = edge_tables(spark)
    lake.write_table(credits, scratch, "raw", "credits")
    lake.write_table(credits, scratch, "raw", "credits")
    back = lake.scan_table(spark, scratch, "raw", "credits")
    assert back.columns == ["id", "cast", "crew"]
    assert sorted(back.collect()) == sorted(credits.collect())


def test_ingest_raw_stamps_one_time(spark, scratch):
    movies, credits = edge_tables(spark)
    counts = {r.table_name: (r.rows, r.ingestion_date) for r in jobs.ingest_raw(spark, movies, credits, scratch, AT).collect()}
    assert counts == {"movies_metadata": (15, AT), "credits": (11, AT)}
    raw = lake.scan_table(spark, scratch, "raw", "movies_metadata")
    assert raw.select("ingestion_date").distinct().collect()[0][0] == AT
    assert sorted(raw.drop("ingestion_date").collect(), key=str) == sorted(movies.collect(), key=str)


def test_build_lake_twice_gives_same_counts(spark, scratch):
    movies, credits = edge_tables(spark)
    first = sorted(jobs.build_lake(spark, movies, credits, scratch, AT).collect())
    second = sorted(jobs.build_lake(spark, movies, credits, scratch, AT).collect())
    assert first == second
    counts = {(r.stage, r.name): r.rows for r in first}
    assert counts[("funnel", "dated")] == counts[("product", "movies_master")] == 8
    assert counts[("product", "director_performance")] == 2


def test_build_lake_repairs_a_stopped_run(spark, scratch):
    movies, credits = edge_tables(spark)
    lake.write_table(spark.range(3), scratch, "refined", "movies_master")
    lake.write_table(spark.range(3).withColumnRenamed("id", "junk"), scratch, "curated", "genre_performance")
    counts = {(r.stage, r.name): r.rows for r in jobs.build_lake(spark, movies, credits, scratch, AT).collect()}
    assert counts[("product", "movies_master")] == 8
    gp = lake.scan_table(spark, scratch, "curated", "genre_performance")
    assert "junk" not in gp.columns and gp.count() == counts[("product", "genre_performance")]


def test_genre_analysis_leaves_leading_genre_table(spark, scratch):
    movies, credits = edge_tables(spark)
    master = refine.movies_master(movies, credits)
    jobs.publish_curated(spark, master, scratch)
    before = lake.scan_table(spark, scratch, "curated", "genre_performance").collect()
    counts = {r.product: r.rows for r in jobs.run_genre_analysis(spark, master, scratch).collect()}
    assert set(counts) == {"genre_performance_all", "genre_decade_analysis", "genre_budget_analysis"}
    assert lake.scan_table(spark, scratch, "curated", "genre_performance").collect() == before
    published = {r.product: r.rows for r in audit.product_row_counts(master).collect()}
    assert all(published[k] == v for k, v in counts.items())


def test_empty_master_publishes_empty_tables(spark, scratch):
    movies, credits = edge_tables(spark)
    empty = refine.movies_master(movies, credits).where(F.lit(False))
    counts = {r.product: r.rows for r in jobs.publish_curated(spark, empty, scratch).collect()}
    assert set(counts.values()) == {0} and len(counts) == 9


def test_large_csv_deliveries_are_many_files(spark, scratch):
    people = spark.range(2000).selectExpr("string(id) AS id", "repeat('[\"a\", ', 20) AS cast", "if(id % 2 = 0, NULL, 'x\ny') AS crew")
    path = delivered_csv.write_delivery_csv(people, f"{scratch}/credits", files=2, file_bytes=20_000)
    sizes = [os.path.getsize(f"{path}/{name}") for name in os.listdir(path) if name.endswith(".csv")]
    assert len(sizes) >= 10 and max(sizes) < 40_000
    assert sorted(delivered_csv.scan_credits_csv(spark, path).collect(), key=str) == sorted(people.collect(), key=str)


def test_csv_round_trip(spark, scratch):
    movies, credits = edge_tables(spark)
    path = delivered_csv.write_delivery_csv(movies, f"{scratch}/movies", files=3)
    back = delivered_csv.scan_movies_csv(spark, path)
    assert sorted(back.collect(), key=str) == sorted(movies.collect(), key=str)
