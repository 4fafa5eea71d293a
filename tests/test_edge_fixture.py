"""Known answers on the hand-made edge deliveries."""

import pytest
from pyspark.sql import functions as F

from cinelake.operators import audit, genres, products, refine
from tests.fixtures import edge_tables, genres_text


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


@pytest.fixture(scope="module")
def master(tables):
    return refine.movies_master(*tables)


def test_quality_funnel(tables):
    got = {r.step: r.rows for r in audit.quality_funnel(*tables).collect()}
    assert got == {
        "raw_movies": 15, "raw_credits": 11, "valid_ids": 13, "valid_financials": 10,
        "directors_found": 10, "joined": 9, "dated": 8,
    }


def test_master_profile(master):
    row = audit.master_profile(master).collect()[0]
    assert (row.films, row.directors, row.first_year, row.last_year) == (8, 3, 1999, 2010)
    assert row.mean_roi == pytest.approx(1.0625)


def test_first_director_wins_and_apostrophes_survive(master):
    by_id = {}
    for r in master.select("id", "director").collect():
        by_id.setdefault(r.id, []).append(r.director)
    assert by_id[5] == ["Bo Kim"]
    assert by_id[6] == ["Bo Kim", "Bo Kim"]
    assert by_id[13] == ["Pat O'Hara"]
    assert 10 not in by_id and 11 not in by_id and 12 not in by_id


def test_genre_row_counts(master):
    assert genres.leading_genres(master, 1).count() == 5
    assert genres.leading_genres(master, 3).count() == 9
    assert genres.all_genres(master).count() == 10


def test_budget_range_analysis_in_order(master):
    rows = [
        (r.budget_range, r.numero_peliculas, r.profitable_movies, r.roi_mediano)
        for r in products.budget_range_analysis(master).collect()
    ]
    assert sorted(rows, key=lambda x: x[0]) == sorted(
        [
            ("Bajo: <$1M", 4, 4, 1.0),
            ("Medio: $1M-$10M", 1, 1, 1.0),
            ("Alto: $10M-$50M", 1, 0, 0.0),
            ("Blockbuster: >$50M", 2, 1, -0.5),
        ]
    )
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)


def test_director_performance(master):
    rows = [tuple(r) for r in products.director_performance(master).collect()]
    assert rows == [
        ("Bo Kim", 3, 1.333, 1.0, 0.577, 200002002.0, 33334000.67, 100001334.67),
        ("Ann Lee", 4, 0.875, 0.0, 1.548, -22500000.0, 15375000.0, 9750000.0),
    ]


def test_min_films_boundary(master):
    assert products.director_performance(master, min_films=4).select("director").collect()[0].director == "Ann Lee"
    assert products.director_performance(master, min_films=5).count() == 0


def test_rejected_reasons_reconcile(tables):
    movies, credits = tables
    rejected = audit.rejected_movies(movies, credits)
    reasons = {r.title: r.reason for r in rejected.collect()}
    assert reasons["Film 7"] == "bad_financials"
    assert reasons["Film 9"] == "bad_financials"
    assert reasons["Film 10"] == "bad_date"
    assert reasons["Film 11"] == "no_director"
    assert reasons["Film 12"] == "no_director"
    assert reasons["Film 1997-08-20"] == "bad_id"
    kept = refine.movies_master(movies, credits).select("title").distinct().count()
    assert kept + rejected.count() == movies.count()


def test_year_columns(master):
    years = {r.release_year for r in master.select("release_year").collect()}
    assert years == {1999, 2000, 2009, 2010, 2001}
    assert master.where(F.col("release_year").isNull()).count() == 0


def test_one_row_audits_on_empty_master(master):
    empty = master.where(F.lit(False))
    head = audit.headline_metrics(empty).collect()[0]
    assert (head.records, head.directors, head.years, head.median_roi) == (0, 0, 0, None)
    prof = audit.master_profile(empty).collect()[0]
    assert (prof.films, prof.directors, prof.first_year, prof.last_year, prof.mean_roi) == (0, 0, None, None, None)
    cov = audit.genre_coverage(genres.all_genres(empty)).collect()[0]
    assert (cov.genre_rows, cov.genres) == (0, 0)


def test_release_month_performance_against_brute_force(master):
    by_month = {}
    for r in master.select("release_date", "roi").collect():
        by_month.setdefault(r.release_date.month, []).append(r.roi)
    expected = []
    for month in sorted(by_month):
        values = sorted(by_month[month])
        n = len(values)
        wins = sum(v > 0 for v in values)
        expected.append((month, n, round(sum(values) / n, 3), round(values[(n + 1) // 2 - 1], 3), wins, round(wins / n, 3)))
    got = [tuple(r) for r in products.release_month_performance(master).collect()]
    assert got == expected


def test_genre_pairs_count_each_film_once(spark):
    lists = [["Drama", "War", "Drama"]] * 9 + [["War", "Drama"], ["War", "Noir"]]
    rows = [(genres_text(*names), float(i)) for i, names in enumerate(lists)]
    others = [F.lit(None).alias(name) for name in genres.GENRE_ROW_COLUMNS if name != "roi"]
    master = spark.createDataFrame(rows, "genres string, roi double").select("*", *others)
    found = products.genre_pair_performance(master).collect()
    assert [tuple(r) for r in found] == [("Drama", "War", 10, 4.5, 4.0, 3.028, 4.263, 5.0, False)]


def test_quoted_genre_ids_are_no_integers(spark):
    master = spark.createDataFrame([("[{'id': '101', 'name': 'Drama'}, {'id': 101, 'name': 'Drama'}]",)], "genres string")
    catalog = spark.createDataFrame([(101, "Drama")], "genre_id long, name string")
    found = {tuple(r) for r in audit.genre_name_audit(master, catalog).collect()}
    assert found == {(None, "Drama", 1, False), (101, "Drama", 1, True)}
