"""The film register and what follows from it, on a few made-up films with answers worked out by hand."""

import pytest
from pyspark.sql import functions as F

from cinelake.operators import backtest, cast, films, forecast, order_stats, outlook
from cinelake.sources.schemas import CREDITS_SCHEMA, MOVIES_COLUMNS, MOVIES_SCHEMA
from tests.fixtures import crew_text, genres_text


def movie(id_, budget, revenue, date="2001-01-01", genre="Drama", **more):
    row = dict.fromkeys(MOVIES_COLUMNS) | {
        "id": id_, "title": f"Film {id_}", "budget": budget, "revenue": revenue, "release_date": date, "genres": genres_text(genre), "status": "Released",
    } | more
    return tuple(row[c] for c in MOVIES_COLUMNS)


def cast_text(*people):
    return "[" + ", ".join(f"{{'cast_id': 1, 'id': {i}, 'name': {n!r}, 'order': 0}}" for i, n in people) + "]"


MOVIES = [
    movie("1", "2000", "4000", vote_count="9"),
    movie("01", "2000", "8000", vote_count="10.0"),  # the same film, later
    movie("1", "2000", "6000", vote_count="many"),
    movie("2", "2000", "2000", title="B"),
    movie("2", "2000", "3000", title="A"),  # no votes: the greater title stays
    movie("3", "2000", "5000"),
    movie("0", "2000", "4000", title="X"),
    movie("0", "2000", "4000", title="X"),
    movie("0", "2000", "4000", title="Y"),
    movie("4", "2000", "4000"),  # no director
    movie("5", "3000", None, status="Planned"),
    movie("5", "3000", None, status="Planned"),
    movie("6", "3000", "0", None, "War", status="Rumored"),
    movie("7", "900", "0", status="Planned"),  # too small a budget
    movie("0", "5000", "0", status="In Production"),
]
CREDITS = [
    ("1", cast_text((7, "Ann"), (8, None), (8, "Zed")), crew_text(("Director", "Bo"))),
    ("1", cast_text((7, "Ann"), (8, None), (8, "Zed")), crew_text(("Director", "Bo"))),
    ("1", cast_text((7, "Al")), crew_text(("Director", "Cy"))),
    ("+1", cast_text((7, "Ann")), crew_text(("Director", "Cy"))),
    ("2", cast_text((7, "Ann"), (8, "Zed"), (7, "Ann")), crew_text(("Director", "Cy"))),
    ("2", "[{'id': '8', 'name': 'Text'}]", crew_text(("Director", "Bo"))),
    ("3", cast_text((7, "Ann")), crew_text(("Director", "Cy"))),
    ("3", "[{'id': 8", crew_text(("Producer", "Di"))),
    ("0", cast_text((8, "Zed")), crew_text(("Director", "Di"))),
    ("5", None, crew_text(("Director", "Cy"))),
    (None, None, None),
]


@pytest.fixture(scope="module")
def deliveries(spark):
    return spark.createDataFrame(MOVIES, MOVIES_SCHEMA), spark.createDataFrame(CREDITS, CREDITS_SCHEMA)


@pytest.fixture(scope="module")
def register(deliveries):
    return films.film_register(*deliveries).cache()


def test_one_record_per_film(register):
    found = sorted((r.id, r.title, r.revenue, r.director, r.roi) for r in register.collect() if r.id)
    assert found == [(1, "Film 01", 8000.0, "Cy", 3.0), (2, "B", 2000.0, "Bo", 0.0), (3, "Film 3", 5000.0, "Cy", 1.5)]


def test_films_without_an_id_are_told_apart(register):
    assert sorted((r.title, r.director) for r in register.where("id = 0").collect()) == [("X", None), ("Y", None)]


def test_repeated_deliveries_change_nothing(deliveries, register):
    movies, credits = deliveries
    again = films.film_register(movies.unionByName(movies), credits.unionByName(credits.where("id = '1'")))
    assert sorted(again.collect(), key=str) == sorted(register.collect(), key=str)


def test_actors_count_each_film_once(deliveries, register):
    movies, credits = deliveries
    rows = cast.cast_performance(register, credits.unionByName(credits), min_films=2).collect()
    # Films 1, 2 and 3 return 3, 0 and 1.5; the text id '8' and the cut-off list name nobody.
    assert [(r.actor_id, r.actor, r.numero_peliculas, r.roi_promedio, r.roi_mediano) for r in rows] == [(7, "Al", 3, 1.5, 1.5), (8, "Zed", 2, 1.5, 0.0)]


def test_projects_meet_their_past(deliveries, register):
    rows = outlook.project_outlook(outlook.unreleased_projects(*deliveries), register).collect()
    found = {(r.id, r.budget): tuple(r)[2:4] + tuple(r)[6:] for r in rows}
    # Five released Drama films under a million return 0, 1, 1, 1.5 and 3; director Cy made those with 1.5 and 3.
    assert found == {
        (5, 3000.0): ("Cy", "Drama", 2, 1.5, 5, 1.0, 0.8),
        (6, 3000.0): (None, "War", 0, None, 0, None, None),
        (0, 5000.0): (None, "Drama", 0, None, 5, 1.0, 0.8),
    }


def master_rows(spark, rows):
    columns = "release_year int, genre string, budget double, roi double"
    return spark.createDataFrame(rows, columns).select(
        F.lit(1).alias("id"), F.lit("t").alias("title"), F.lit("d").alias("director"), "budget", "budget", F.lit(0.0).alias("revenue"), F.lit(0.0).alias("profit"),
        "roi", "release_year", F.make_date("release_year", F.lit(1), F.lit(1)).alias("release_date"),
        F.concat(F.lit("[{'id': 1, 'name': '"), "genre", F.lit("'}]")).alias("genres"),
    ).select("id", "title", "director", F.lit(2e6).alias("budget"), "revenue", "profit", "roi", "release_year", "release_date", "genres")


PAST = [(1990, "War", 2e6, 1.0), (1990, "War", 2e6, 3.0), (1990, "Drama", 2e6, 2.0), (1991, "Drama", 2e6, 2.0), (1991, "War", 2e6, 0.5)]


def test_picks_follow_from_earlier_years(spark):
    later = [(1993, "War", 2e6, 9.0), (1993, "Drama", 2e6, 1.0)]
    rows = {(r.release_year, r.dimension): tuple(r)[2:] for r in backtest.strategy_backtest(master_rows(spark, PAST + later), min_films=2).collect()}
    band = "Medio: $1M-$10M"
    assert rows == {
        (1991, "genre"): ("War", 2, 1.0, 1, 0.5, 0.5, False),
        (1991, "budget_range"): (band, 3, 2.0, 2, 0.5, 0.5, False),
        (1993, "genre"): ("Drama", 2, 2.0, 1, 1.0, 1.0, False),
        (1993, "budget_range"): (band, 5, 2.0, 2, 1.0, 1.0, False),
    }


def test_running_medians_equal_a_sort(spark):
    # One group holds most rows, and many values repeat.
    rows = [("big" if i % 7 else "small", 1990 + i * i % 11, float(i * 37 % 101 // 3)) for i in range(900)]
    found = order_stats.medians_so_far(spark.createDataFrame(rows, "g string, y int, v double"), ["g"], "y", "v", bins=8)
    expected = {}
    for group in ("big", "small"):
        for year in {y for _, y, _ in rows}:
            past = sorted(v for g, y, v in rows if g == group and y < year)
            if past:
                expected[group, year] = (len(past), past[(len(past) + 1) // 2 - 1])
    assert {(r.g, r.y): (r.rows, r.median) for r in found.collect()} == expected


def test_forecast_ignores_what_a_release_reveals(spark, deliveries):
    rows = [movie(str(i), "5000", "9000" if i % 3 else "2000", f"{2010 + i % 8}-02-03", "War" if i % 3 else "Drama") for i in range(10, 90)]
    credits = spark.createDataFrame([(str(i), None, crew_text(("Director", "Bo"))) for i in range(10, 90)], CREDITS_SCHEMA)

    def chances(later_revenue):
        changed = [movie(r[0], "5000", later_revenue(r), r[10], "War" if int(r[0]) % 3 else "Drama", vote_count=later_revenue(r)) if r[10] >= "2015" else r for r in rows]
        known = films.film_register(spark.createDataFrame(changed, MOVIES_SCHEMA), credits)
        projects = outlook.unreleased_projects(*deliveries)
        return {(r.id, r.title): (r.success, r.probability) for r in forecast.success_forecast(known, projects, credits).collect()}

    found, changed = chances(lambda r: r[9]), chances(lambda r: "1500")
    assert {k: p for k, (_, p) in found.items()} == pytest.approx({k: p for k, (_, p) in changed.items()})
    assert found[5, "Film 5"][0] is None and found[13, "Film 13"][0] is True and len(found) == 3 + 30
    # War films gained and Drama films lost before 2015.
    assert found[13, "Film 13"][1] > found[15, "Film 15"][1]
    assert changed[13, "Film 13"][0] is False


def test_forecast_without_a_past_is_even(deliveries, register):
    rows = forecast.success_forecast(register.where("id < 0"), outlook.unreleased_projects(*deliveries), deliveries[1]).collect()
    assert [r.probability for r in rows] == [0.5] * 3
