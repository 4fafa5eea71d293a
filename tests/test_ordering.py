"""Row order, ties and empty inputs of ranked products and leaderboards."""

from pyspark.sql import functions as F

from cinelake.operators import insights, products, refine
from cinelake.plans import runs
from tests.conftest import data_dir
from tests.fixtures import edge_tables


def test_products_are_sorted(spark):
    folder = data_dir("sf0.01")
    dp = [(r.roi_mediano, r.director) for r in runs.director_performance(spark, folder).collect()]
    assert dp == sorted(dp, key=lambda x: (-x[0], x[1]))
    gda = [(r.decade, r.roi_promedio, r.genre) for r in runs.genre_decade_analysis(spark, folder).collect()]
    assert gda == sorted(gda, key=lambda x: (x[0], -x[1], x[2]))
    gba = [(r.genre, r.budget_range) for r in runs.genre_budget_analysis(spark, folder).collect()]
    assert gba == sorted(gba)
    years = [r.release_year for r in runs.yearly_trends(spark, folder).collect()]
    assert years == sorted(years)


def test_leaders_break_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3, 1.0), ("a", 3, 2.0), ("c", 1, 2.0)], "director string, numero_peliculas long, ganancia_total double")
    got = {r.metric: (r.winner, r.value) for r in insights.director_leaders(df).collect()}
    assert got == {"most_films": ("a", 3.0), "highest_total_profit": ("a", 2.0)}


def test_top_k_cut_with_ties(spark):
    rows = [(f"g{i}", 2.0 if i < 4 else 1.0, 0.1, 10) for i in range(8)]
    df = spark.createDataFrame(rows, "genre string, roi_mediano double, roi_stddev double, numero_peliculas long")
    got = [(r.rank, r.genre) for r in insights.top_genres_by_median(df, 3).collect()]
    assert got == [(1, "g0"), (2, "g1"), (3, "g2")]


def test_empty_leaderboards(spark):
    movies, credits = edge_tables(spark)
    empty = refine.movies_master(movies, credits).where(F.lit(False))
    assert insights.director_leaders(products.director_performance(empty)).count() == 0
    assert insights.year_leaders(products.yearly_trends(empty)).count() == 0
    assert insights.top_directors(products.director_performance(empty)).count() == 0


def test_budget_strategy_marks_one_band(spark):
    folder = data_dir("sf0.01")
    rows = runs.budget_strategy(spark, folder).collect()
    assert sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.roi_mediano == max(r.roi_mediano for r in rows)


def test_approx_median_within_rank_bound(spark):
    folder = data_dir("sf0.01")
    master = runs.master_of(spark, folder)
    exact = {r.release_year: r.roi_mediano_anual for r in products.yearly_trends(master).collect()}
    approx = {r.release_year: r.roi_mediano_anual for r in products.yearly_trends(master, exact=False).collect()}
    rois = {}
    for r in master.select("release_year", "roi").collect():
        rois.setdefault(r.release_year, []).append(r.roi)
    import math

    for year, values in rois.items():
        s = sorted(values)
        n = len(s)
        target = math.ceil(n / 2)
        slack = math.ceil(n / 1000)
        allowed = {round(s[r - 1], 3) for r in range(max(1, target - slack), min(n, target + slack) + 1)}
        assert approx[year] in allowed
        assert exact[year] == round(s[target - 1], 3)
