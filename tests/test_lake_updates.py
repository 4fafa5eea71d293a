"""Jobs on lakes that exist: refresh, analysis and CSV deliveries of other shapes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinelake.operators import refine
from cinelake.plans import checks, jobs, updates
from cinelake.sources import csv as delivered_csv
from cinelake.sources import lake
from tests.fixtures import edge_tables

FIRST, SECOND = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 2)


def bag(df):
    return sorted(map(str, df.collect()))


def tables(spark, root):
    names = [("refined", "movies_master")] + [("curated", n) for n in jobs.CURATED_TABLES]
    return {name: bag(lake.scan_table(spark, root, zone, name)) for zone, name in names}


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("whole"))
    counts = bag(jobs.build_lake(spark, *edge_tables(spark), root, FIRST))
    return counts, tables(spark, root)


@pytest.mark.parametrize("films, credits", [("id < '2'", "id > '3'"), ("false", "true"), ("true", "true")])
def test_refreshed_lake_equals_one_build(spark, scratch, whole, films, credits):
    movies, people = edge_tables(spark)
    split = lambda df, rule: (df.where(F.coalesce(F.expr(rule), F.lit(False))), df.where(~F.coalesce(F.expr(rule), F.lit(False))))
    (m1, m2), (c1, c2) = split(movies, films), split(people, credits)
    jobs.build_lake(spark, m1, c1, scratch, FIRST)
    counts = bag(updates.refresh_lake(spark, m2, c2, scratch, SECOND))
    assert (counts, tables(spark, scratch)) == whole
    loads = lake.scan_table(spark, scratch, "raw", "movies_metadata").groupBy("ingestion_date").count().collect()
    assert {r.ingestion_date: r["count"] for r in loads} == {t: n for t, n in ((FIRST, m1.count()), (SECOND, m2.count())) if n}


def test_refresh_completes_a_load_that_stopped(spark, scratch, whole):
    movies, people = edge_tables(spark)
    jobs.build_lake(spark, movies.where("id < '2'"), people.limit(0), scratch, FIRST)
    rest = movies.where("id IS NULL OR id >= '2'")
    # The stopped run got as far as the raw films.
    lake.append_rows(lake.stamp_ingestion(rest, SECOND), scratch, "raw", "movies_metadata")
    counts = bag(updates.refresh_lake(spark, rest, people, scratch, SECOND))
    assert (counts, tables(spark, scratch)) == whole


def test_analysis_needs_only_the_stored_tables(spark, scratch):
    with pytest.raises(ValueError, match="refined/movies_master"):
        jobs.analyze_lake(spark, scratch)
    movies, people = edge_tables(spark)
    jobs.publish_curated(spark, jobs.write_master(spark, movies, people.select(F.lit(1).cast("long").alias("id"), F.lit("Ann").alias("director")).limit(1), scratch), scratch)
    kept = bag(lake.scan_table(spark, scratch, "curated", "director_performance"))
    rows = {r["product"]: r["rows"] for r in jobs.analyze_lake(spark, scratch).collect()}
    assert set(rows) == {*jobs.GENRE_ANALYSIS_TABLES, *jobs.REPORT_TABLES} and rows["market_series"] == 1
    assert bag(lake.scan_table(spark, scratch, "curated", "director_performance")) == kept


def test_csv_columns_go_by_name(spark, scratch):
    movies, people = edge_tables(spark)
    paths = [delivered_csv.write_delivery_csv(df, f"{scratch}/{n}") for n, df in (
        ("m", movies.select("release_date", F.lit("x").alias("director"), "revenue", "budget", "id")), ("c", people.select("crew", "id")))]
    master = jobs.refine_csv_delivery(spark, *paths, f"{scratch}/lake", FIRST)
    assert master.columns == ["id", "budget", "revenue", "release_date", "director", "profit", "roi", "release_year", "delivered_director"]
    assert master.count() == 8 and {r.delivered_director for r in master.collect()} == {"x"}
    raw = lake.scan_table(spark, f"{scratch}/lake", "raw", "movies_metadata")
    assert "delivered_director" in raw.columns


def test_a_csv_delivery_of_many_small_files_is_refined_whole(spark, scratch):
    delivered = edge_tables(spark)
    paths = [delivered_csv.write_delivery_csv(df.select(*reversed(df.columns)), f"{scratch}/{i}", files=3, file_bytes=200) for i, df in enumerate(delivered)]
    assert all(len(spark.read.text(path).inputFiles()) > 3 for path in paths)
    assert bag(jobs.refine_csv_delivery(spark, *paths, f"{scratch}/lake", FIRST)) == bag(refine.movies_master(*delivered))


def test_missing_csv_column_stops_the_load(spark, scratch):
    movies, people = edge_tables(spark)
    paths = [delivered_csv.write_delivery_csv(df, f"{scratch}/{n}") for n, df in (("m", movies), ("c", people.drop("crew")))]
    with pytest.raises(ValueError, match="crew"):
        jobs.refine_csv_delivery(spark, *paths, f"{scratch}/lake", FIRST)
    with pytest.raises(ValueError, match="raw/movies_metadata"):
        lake.existing_table(spark, f"{scratch}/lake", "raw", "movies_metadata")


@pytest.mark.parametrize("load, left", [(FIRST, SECOND), (SECOND, FIRST)])
def test_a_withdrawn_load_leaves_no_trace(spark, scratch, whole, load, left):
    delivered = edge_tables(spark)
    jobs.build_lake(spark, *delivered, scratch, FIRST)
    updates.refresh_lake(spark, *delivered, scratch, SECOND)
    assert (bag(updates.withdraw_load(spark, scratch, load)), tables(spark, scratch)) == whole
    for name, df in zip(jobs.RAW_TABLES, delivered):
        assert bag(lake.scan_table(spark, scratch, "raw", name)) == bag(lake.stamp_ingestion(df, left))


def test_withdrawing_none_or_all(spark, scratch, whole):
    jobs.build_lake(spark, *edge_tables(spark), scratch, FIRST)
    assert (bag(updates.withdraw_load(spark, scratch, SECOND)), tables(spark, scratch)) == whole
    assert {r["rows"] for r in updates.withdraw_load(spark, scratch, FIRST).collect()} == {0}
    assert not any(tables(spark, scratch).values())


def test_audit_finds_stale_tables(spark, scratch):
    jobs.build_lake(spark, *edge_tables(spark), scratch, FIRST)
    found = {r["product"]: r for r in checks.audit_lake(spark, scratch).collect()}
    assert set(found) == {"movies_master", *jobs.CURATED_TABLES} and all(r.current for r in found.values())

    trends = lake.scan_table(spark, scratch, "curated", "yearly_trends").collect()
    lake.write_table(spark.createDataFrame(trends[1:] + trends[-1:] * 2, lake.scan_table(spark, scratch, "curated", "yearly_trends").schema), scratch, "curated", "yearly_trends")
    lake.write_table(spark.range(3), scratch, "curated", "genre_decade_analysis")
    rows = {r["product"]: tuple(r)[1:] for r in checks.audit_lake(spark, scratch).collect()}
    n, decades = len(trends), found["genre_decade_analysis"].expected_rows
    assert rows["yearly_trends"] == (n + 1, n, 1, 2, False)
    assert rows["genre_decade_analysis"] == (3, decades, decades, 3, False)
    assert sum(r[-1] for r in rows.values()) == 8


def test_audit_of_an_unfinished_lake(spark, scratch):
    delivered = edge_tables(spark)
    with pytest.raises(ValueError, match="raw/movies_metadata"):
        checks.audit_lake(spark, scratch)
    jobs.ingest_raw(spark, *delivered, scratch, FIRST)
    jobs.refine_master(spark, scratch)
    rows = {r["product"]: r for r in checks.audit_lake(spark, scratch).collect()}
    assert rows.pop("movies_master").current
    assert all(r.stored_rows == r.surplus_rows == 0 and not r.current for r in rows.values())
