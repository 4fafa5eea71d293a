"""Products and genre insights on a few made-up films, with results worked out by hand."""

import datetime

import pytest

from cinelake.operators import audit, genres, insights, master_columns, products
from cinelake.plans import jobs
from cinelake.sources import lake

SCHEMA = "id long, title string, release_date date, director string, genres string, roi double, profit double, budget double, revenue double, release_year int"


def film(genre, roi, budget=2e6, year=1999, director="D"):
    names = ", ".join(f"{{'id': 1, 'name': '{name}'}}" for name in genre.split("+"))
    return 1, "A film", datetime.date(year, 5, 1), director, f"[{names}]", roi, roi * budget, budget, (roi + 1) * budget, year


@pytest.fixture(scope="module")
def master(spark):
    # Ten Drama films and nine War films: only Drama reaches the minimum of ten.
    films = [film("Drama", roi) for roi in (-1.0, -0.5, 0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5)]
    films += [film("War+Drama", 1.0, budget=1e7, year=2000, director="E") for _ in range(9)]
    return spark.createDataFrame(films, SCHEMA).cache()


def test_genre_needs_ten_films(master):
    row, = products.genre_performance(master).collect()
    assert (row["genre"], row["numero_peliculas"], row["roi_promedio"], row["roi_mediano"]) == ("Drama", 10, 1.25, 1.0)
    assert row["ganancia_total"] == 25e6 and row["recaudacion_promedio"] == 4.5e6


def test_success_counts_only_gains(master):
    row, = products.genre_success_rate(master).collect()
    assert (row["total_movies"], row["profitable_movies"], row["success_rate"]) == (10, 7, 0.7)


def test_every_genre_of_a_film_counts(master):
    found = {r["genre"]: (r["numero_peliculas"], r["roi_promedio"]) for r in products.genre_performance_all(master).collect()}
    assert found == {"Drama": (19, 1.132), "War": (9, 1.0)}


def test_decades_part_at_the_year_ending_in_zero(master):
    found = {(r["genre"], r["decade"]): r["numero_peliculas"] for r in products.genre_decade_analysis(master).collect()}
    assert sorted(found.values()) == [9, 9, 10]
    assert len({decade for _, decade in found}) == 2


@pytest.mark.parametrize("build", [products.director_performance, products.genre_performance, products.yearly_trends, products.budget_range_analysis])
def test_sketched_medians_of_few_rows_are_exact(master, build):
    assert build(master, exact=False).collect() == build(master).collect()


def test_sketched_product_aggregates_once(master):
    plan = products.director_performance(master, exact=False)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1 and "Join" not in plan


def test_report_agrees_with_the_products_it_writes(spark, master, scratch):
    summary = {r["metric"]: r["winner"] for r in jobs.investment_report(spark, master, scratch).collect()}
    assert summary["most_prolific_director"] == "D" and summary["golden_genre"] == "Drama"
    assert summary["peak_production_year"] == "1999"
    for name in jobs.REPORT_PRODUCTS:
        assert lake.scan_table(spark, scratch, "curated", name).count() > 0
    assert [r["genre"] for r in lake.scan_table(spark, scratch, "report", "genre_roi_spread").collect()] == ["Drama"]
    assert insights.top_genre_set(products.genre_performance(master)).collect()[0]["genre"] == "Drama"


def counts(df, column):
    return {r[column]: r["count"] for r in df.groupBy(column).count().collect()}


def test_labels_of_master_rows(master):
    # Break-even is no gain; ten films cost 2 million in 1999, nine cost 10 million in 2000.
    assert counts(master_columns.with_profitable_flag(master), "is_profitable") == {0: 3, 1: 16}
    assert counts(master_columns.with_genre_band(master), "budget_range") == {"Bajo (<$10M)": 10, "Medio ($10M-$50M)": 9}
    assert counts(master_columns.with_decade(master), "decade") == {"1990-1999": 10, "2000-2009": 9}


def test_roi_rows_of_genres_with_enough_films(master):
    distribution = genres.genre_roi_distribution(genres.leading_genres(master, 1))
    assert counts(distribution, "genre") == {"Drama": 10, "War": 9}
    kept = insights.roi_of_top_genres(distribution, products.genre_volumes(master)).collect()
    assert sorted((r["genre"], r["roi"]) for r in kept) == [("Drama", x / 2) for x in range(-2, 8)]


def test_genres_by_budget(master):
    assert [tuple(r) for r in products.genre_budget_analysis(master).collect()] == [
        ("Drama", "Bajo (<$10M)", 10, 1.25, 2e6, 25e6), ("Drama", "Medio ($10M-$50M)", 9, 1.0, 1e7, 9e7), ("War", "Medio ($10M-$50M)", 9, 1.0, 1e7, 9e7)]
    assert [tuple(r) for r in insights.genre_budget_matrix(master, products.genre_performance(master)).collect()] == [(1, "Drama", 1.0, 0.0, 0.0, 0.0)]


def test_genre_coverage_and_headline(master):
    assert tuple(audit.genre_coverage(genres.all_genres(master)).first()) == (28, 2)
    assert tuple(audit.headline_metrics(master).first()) == (19, 2, 2, 1.0)


def test_box_plot_figures(spark):
    rows = [("A", float(v)) for v in (1, 2, 3, 4, 100)] + [("B", float(v)) for v in (-9, 0, 1, 2)] + [("B", None)]
    found = insights.genre_roi_spread(spark.createDataFrame(rows, "genre string, roi double")).collect()
    # A's box is 2 to 4, so it reaches from -1 to 7; B's is -2.25 to 1.25, so it reaches from -7.5 to 6.5.
    assert [tuple(r) for r in found] == [("A", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), ("B", 4, -2.25, 0.5, 1.25, 0.0, 2.0, 1)]


def test_genre_rankings(spark, master):
    every = products.genre_performance_all(master)
    assert [tuple(r)[-3:] for r in insights.top_genres_by_mean(every).collect()] == [("Drama", 1.132, 19), ("War", 1.0, 9)]
    assert {tuple(r) for r in insights.genre_leaders(every).collect()} == {
        ("most_films", "Drama", 19.0), ("highest_total_profit", "Drama", 115e6), ("highest_mean_budget", "War", 1e7)}
    success = spark.createDataFrame([("A", 0.7), ("B", 0.71), ("C", 0.5), ("D", 0.7)], "genre string, success_rate double")
    assert [(r["rank"], r["genre"], r["tier"]) for r in insights.genre_risk_tiers(success).collect()] == [(1, "C", "red"), (2, "A", "orange"), (3, "D", "orange"), (4, "B", "darkgreen")]


def test_market_series(master):
    # 1999: films of 2 million return 2.25 times that on average; 2000: nine of 10 million return twice that.
    assert [tuple(r) for r in insights.market_series(products.yearly_trends(master)).collect()] == [(1999, 10, 2e6, 45e6, 1.0), (2000, 9, 1e7, 18e7, 1.0)]


def test_genre_pairs_beside_each_genre_alone(spark):
    films = [film("B+A+A", 3.0)] * 5 + [film("A", 1.0)] * 5 + [film("B+C", 9.0)] * 4
    found = products.genre_pair_performance(spark.createDataFrame(films, SCHEMA)).collect()
    # A returns (10 * 3 + 5 * 1) / 15 on its own, as a film counts for each name it lists; B (15 + 36) / 9.
    assert [tuple(r) for r in found] == [("A", "B", 5, 3.0, 3.0, 0.0, 2.333, 5.667, False)]
