"""Curated products: ROI, profit, budget and revenue measures per group.

Each product is grouping keys + measures + a minimum group size + a total
order.  Means, sums, counts and deviations are partial aggregates, so a hot
group is combined map-side before any shuffle.  The median is the lower median
(the smallest value with at least half the group's rows at or below it),
computed exactly by :mod:`cinelake.operators.order_stats` or, with
``exact=False``, by Spark's bounded-memory ``percentile_approx`` sketch.
Measures are rounded half away from zero before sorting; ties in the sort are
broken by the group key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import session
from cinelake.functions import bands, literals
from cinelake.functions.bands import money, ratio
from cinelake.operators import genres, order_stats

# Relative rank error of the approximate median is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000

PROFILE_COLUMNS = (
    "numero_peliculas", "roi_promedio", "roi_mediano", "roi_stddev",
    "ganancia_total", "presupuesto_promedio", "recaudacion_promedio",
)


def _rows() -> Column:
    return F.count(F.lit(1))


def _measures() -> list[Column]:
    """What products report of a group's film rows; a plan keeps only those that it uses."""
    return [
        _rows().alias("numero_peliculas"),
        F.avg("roi").alias("roi_promedio"),
        F.stddev_samp("roi").alias("roi_stddev"),
        F.count_if(F.col("roi") > 0).alias("profitable_movies"),
        F.sum("profit").alias("ganancia_total"),
        F.avg("profit").alias("ganancia_promedio"),
        F.avg("budget").alias("presupuesto_promedio"),
        F.avg("revenue").alias("recaudacion_promedio"),
        F.sum("revenue").alias("recaudacion_total"),
    ]


def measures_by(rows: DataFrame, *groupings: Sequence[str]) -> list[DataFrame]:
    """The measures of ``rows`` under each grouping, all from one pass over them.

    Products take them as ``measured``.  They are stored, one row per group, so
    that products written one after the other do not each read all rows again.
    """
    columns = list(dict.fromkeys(key for keys in groupings for key in keys))
    grouped = rows.groupingSets(groupings, *columns).agg(F.grouping_id(*columns).alias("_grouping"), *_measures())
    session.checkpoint_dir(rows.sparkSession)
    stored = grouped.checkpoint()
    # A grouping's number has a binary one for each column that it leaves out.
    number = lambda keys: sum(1 << i for i, column in enumerate(reversed(columns)) if column not in keys)
    left_out = lambda keys: [column for column in columns if column not in keys]
    return [stored.where(F.col("_grouping") == number(keys)).drop("_grouping", *left_out(keys)) for keys in groupings]


def _median_sketch(name: str, exact: bool) -> list[Column]:
    """The approximate median of roi as one more aggregate of a group's measures; none if it is to be exact."""
    return [] if exact else [F.percentile_approx("roi", 0.5, APPROX_ACCURACY).alias(name)]


def _with_median(
    rows: DataFrame, stats: DataFrame, keys: Sequence[str], name: str, exact: bool
) -> DataFrame:
    """The per-group ``stats`` of known groups with the lower median of roi.

    Unless ``exact``, ``stats`` already holds it (:func:`_median_sketch`).
    """
    if not exact:
        return stats.dropna(subset=list(keys))
    return stats.join(order_stats.lower_median(rows, keys, "roi", name), list(keys), "inner")


def _profile_stats(rows: DataFrame, key: str, min_films: int, exact: bool = True, measured: DataFrame | None = None) -> DataFrame:
    stats = rows.groupBy(key).agg(*_measures(), *_median_sketch("roi_mediano", exact)) if measured is None else measured
    return stats.where(F.col("numero_peliculas") >= F.lit(min_films))


def roi_totals(rows: DataFrame, key: str, min_films: int) -> DataFrame:
    """The rows and measures of :func:`roi_profile` except the median, for
    leaderboards that rank by counts, totals or means (no order-statistic pass)."""
    return _profile_stats(rows, key, min_films).select(
        key,
        "numero_peliculas",
        ratio("roi_promedio").alias("roi_promedio"),
        ratio("roi_stddev").alias("roi_stddev"),
        money("ganancia_total").alias("ganancia_total"),
        money("presupuesto_promedio").alias("presupuesto_promedio"),
        money("recaudacion_promedio").alias("recaudacion_promedio"),
    )


def roi_profile(rows: DataFrame, key: str, min_films: int, exact: bool = True, measured: DataFrame | None = None) -> DataFrame:
    """Director-style measures for each value of ``key`` with at least ``min_films`` rows.

    Ordered by median ROI descending, then key ascending.  ``measured`` may hold
    the groups' measures if they are known already (:func:`measures_by`), here
    and in the products below; exact medians always come from the rows.
    """
    stats = _profile_stats(rows, key, min_films, exact, measured)
    out = _with_median(rows, stats, [key], "roi_mediano", exact).select(
        key,
        "numero_peliculas",
        ratio("roi_promedio").alias("roi_promedio"),
        ratio("roi_mediano").alias("roi_mediano"),
        ratio("roi_stddev").alias("roi_stddev"),
        money("ganancia_total").alias("ganancia_total"),
        money("presupuesto_promedio").alias("presupuesto_promedio"),
        money("recaudacion_promedio").alias("recaudacion_promedio"),
    )
    return out.orderBy(F.desc("roi_mediano"), F.asc(key))


def director_totals(master: DataFrame, min_films: int = 3) -> DataFrame:
    """:func:`director_performance` without the median."""
    return roi_totals(master.select("director", "roi", "profit", "budget", "revenue"), "director", min_films)


def genre_totals(master: DataFrame, n: int = 1, min_films: int = 10) -> DataFrame:
    """:func:`genre_performance` without the median."""
    return roi_totals(genres.leading_genres(master, n), "genre", min_films)


def director_performance(master: DataFrame, min_films: int = 3, exact: bool = True, measured: DataFrame | None = None) -> DataFrame:
    """Director leaderboard data for directors with at least ``min_films`` master rows."""
    return roi_profile(master.select("director", "roi", "profit", "budget", "revenue"), "director", min_films, exact, measured)


def genre_performance(
    master: DataFrame, n: int = 1, min_films: int = 10, exact: bool = True, measured: DataFrame | None = None
) -> DataFrame:
    """Director measures per genre over each film's first ``n`` genres."""
    return roi_profile(genres.leading_genres(master, n), "genre", min_films, exact, measured)


def genre_volumes(master: DataFrame, n: int = 1, min_films: int = 10) -> DataFrame:
    """``(genre, numero_peliculas)`` of the genres that :func:`genre_performance`
    keeps, without its other measures: enough for cuts by film count."""
    return (
        genres.leading_genres(master, n)
        .groupBy("genre")
        .agg(_rows().alias("numero_peliculas"))
        .where(F.col("numero_peliculas") >= F.lit(min_films))
    )


def genre_performance_rows(rows: DataFrame, min_films: int = 10, exact: bool = True) -> DataFrame:
    """Director measures per genre over ready-made genre rows (e.g. legacy rows)."""
    return roi_profile(rows, "genre", min_films, exact)


def yearly_trends(master: DataFrame, exact: bool = True, measured: DataFrame | None = None) -> DataFrame:
    """Market trends per release year present; no minimum; year ascending."""
    stats = _profile_stats(master, "release_year", 1, exact, measured)
    out = _with_median(master, stats, ["release_year"], "roi_mediano", exact).select(
        "release_year",
        "numero_peliculas",
        money("presupuesto_promedio").alias("presupuesto_promedio"),
        money("recaudacion_total").alias("recaudacion_total"),
        ratio("roi_promedio").alias("roi_promedio_anual"),
        ratio("roi_mediano").alias("roi_mediano_anual"),
        ratio("roi_stddev").alias("roi_stddev_anual"),
        money("ganancia_total").alias("ganancia_total_anual"),
        money("ganancia_promedio").alias("ganancia_promedio"),
    )
    return out.orderBy("release_year")


def success_rate(rows: DataFrame, min_films: int = 10, measured: DataFrame | None = None) -> DataFrame:
    """Share of rows with roi > 0 per genre with at least ``min_films`` rows."""
    stats = _profile_stats(rows, "genre", min_films, measured=measured).withColumnRenamed("numero_peliculas", "total_movies")
    out = stats.select(
        "genre",
        "total_movies",
        "profitable_movies",
        F.round(F.col("profitable_movies") / F.col("total_movies"), 3).alias("success_rate"),
    )
    return out.orderBy(F.desc("success_rate"), F.asc("genre"))


def genre_success_rate(master: DataFrame, n: int = 1, min_films: int = 10, measured: DataFrame | None = None) -> DataFrame:
    """Probability of winning per genre over each film's first ``n`` genres."""
    return success_rate(genres.leading_genres(master, n), min_films, measured)


def budget_range_analysis(master: DataFrame, exact: bool = True, measured: DataFrame | None = None) -> DataFrame:
    """Median ROI and success rate per market budget band; film count ascending."""
    banded = master.select(bands.market_band(F.col("budget")).alias("budget_range"), "roi", "profit", "budget", "revenue")
    stats = _profile_stats(banded, "budget_range", 1, exact, measured)
    out = _with_median(banded, stats, ["budget_range"], "roi_mediano", exact).select(
        "budget_range",
        ratio("roi_mediano").alias("roi_mediano"),
        "numero_peliculas",
        "profitable_movies",
        F.round(F.col("profitable_movies") / F.col("numero_peliculas"), 3).alias("success_rate"),
    )
    return out.orderBy(F.asc("numero_peliculas"), F.asc("budget_range"))


def genre_performance_all(master: DataFrame, min_films: int = 5, measured: DataFrame | None = None) -> DataFrame:
    """Measures per genre counting every genre of every film (≥ ``min_films`` rows)."""
    out = _profile_stats(genres.all_genres(master), "genre", min_films, measured=measured).select(
        "genre",
        "numero_peliculas",
        ratio("roi_promedio").alias("roi_promedio"),
        money("ganancia_total").alias("ganancia_total"),
        money("presupuesto_promedio").alias("presupuesto_promedio"),
        money("recaudacion_promedio").alias("recaudacion_promedio"),
        money("recaudacion_total").alias("recaudacion_total"),
        money("ganancia_promedio").alias("ganancia_promedio"),
    )
    return out.orderBy(F.desc("roi_promedio"), F.asc("genre"))


def genre_decade_analysis(master: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Measures per (genre, decade); decade ascending, then mean ROI descending."""
    rows = genres.all_genres(master).withColumn("decade", bands.decade_label(F.col("release_year")))
    stats = rows.groupBy("genre", "decade").agg(*_measures()) if measured is None else measured
    out = stats.select(
        "genre",
        "decade",
        "numero_peliculas",
        ratio("roi_promedio").alias("roi_promedio"),
        money("ganancia_total").alias("ganancia_total"),
        money("presupuesto_promedio").alias("presupuesto_promedio"),
        money("recaudacion_total").alias("recaudacion_total"),
    )
    return out.orderBy(F.asc("decade"), F.desc("roi_promedio"), F.asc("genre"))


def genre_budget_analysis(master: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Measures per (genre, genre-analysis budget band); both ascending as text."""
    rows = genres.all_genres(master).withColumn("budget_range", bands.genre_band(F.col("budget")))
    stats = rows.groupBy("genre", "budget_range").agg(*_measures()) if measured is None else measured
    out = stats.select(
        "genre",
        "budget_range",
        "numero_peliculas",
        ratio("roi_promedio").alias("roi_promedio"),
        money("presupuesto_promedio").alias("presupuesto_promedio"),
        money("ganancia_total").alias("ganancia_total"),
    )
    return out.orderBy(F.asc("genre"), F.asc("budget_range"))


def genre_year_trends(master: DataFrame) -> DataFrame:
    """Per (leading genre, release year): film count, mean and lower-median ROI.

    No minimum; ordered by genre, then year.
    """
    rows = genres.leading_genres(master, 1).select("genre", "release_year", "roi")
    stats = rows.groupBy("genre", "release_year").agg(
        _rows().alias("numero_peliculas"), F.avg("roi").alias("roi_promedio")
    )
    out = _with_median(rows, stats, ["genre", "release_year"], "roi_mediano", True).select(
        "genre",
        "release_year",
        "numero_peliculas",
        ratio("roi_promedio").alias("roi_promedio"),
        ratio("roi_mediano").alias("roi_mediano"),
    )
    return out.orderBy("genre", "release_year")


def language_performance(master: DataFrame, min_films: int = 10, exact: bool = True) -> DataFrame:
    """Director-style measures per original_language with at least ``min_films`` films."""
    rows = master.where(F.col("original_language").isNotNull()).select(
        "original_language", "roi", "profit", "budget", "revenue"
    )
    return roi_profile(rows, "original_language", min_films, exact)


def director_consistency(master: DataFrame, min_films: int = 5) -> DataFrame:
    """Directors with at least ``min_films`` films by the share of profitable films.

    Columns: director, numero_peliculas, profitable_movies, success_rate
    (3 places) and roi_mediano (lower median, 3 places).  Ordered by
    success_rate descending, then film count descending, then director.
    """
    rows = master.select("director", "roi")
    stats = (
        rows.groupBy("director")
        .agg(_rows().alias("numero_peliculas"), F.count_if(F.col("roi") > 0).alias("profitable_movies"))
        .where(F.col("numero_peliculas") >= F.lit(min_films))
    )
    out = _with_median(rows, stats, ["director"], "roi_mediano", True).select(
        "director",
        "numero_peliculas",
        "profitable_movies",
        F.round(F.col("profitable_movies") / F.col("numero_peliculas"), 3).alias("success_rate"),
        ratio("roi_mediano").alias("roi_mediano"),
    )
    return out.orderBy(F.desc("success_rate"), F.desc("numero_peliculas"), F.asc("director"))


def collection_performance(master: DataFrame) -> DataFrame:
    """Films that belong to a collection against stand-alone films.

    A film belongs to a collection when ``belongs_to_collection`` holds a
    record (``{...}``).  Columns: film_group ('collection' / 'stand_alone'),
    numero_peliculas, roi_promedio, roi_mediano, profitable_movies and
    success_rate; ROI and rates to 3 places.
    """
    record = F.trim(F.col("belongs_to_collection"))
    group = F.when(record.startswith("{") & record.endswith("}"), F.lit("collection")).otherwise(F.lit("stand_alone"))
    rows = master.select(group.alias("film_group"), "roi")
    stats = rows.groupBy("film_group").agg(
        _rows().alias("numero_peliculas"),
        F.avg("roi").alias("roi_promedio"),
        F.count_if(F.col("roi") > 0).alias("profitable_movies"),
    )
    out = _with_median(rows, stats, ["film_group"], "roi_mediano", True).select(
        "film_group",
        "numero_peliculas",
        ratio("roi_promedio").alias("roi_promedio"),
        ratio("roi_mediano").alias("roi_mediano"),
        "profitable_movies",
        F.round(F.col("profitable_movies") / F.col("numero_peliculas"), 3).alias("success_rate"),
    )
    return out.orderBy("film_group")


def release_month_performance(master: DataFrame) -> DataFrame:
    """Per release month (1-12): film count, mean and lower-median ROI, success rate.

    Shows which release seasons favour returns.  Columns: release_month,
    numero_peliculas, roi_promedio, roi_mediano, profitable_movies and
    success_rate; ROI and rates to 3 places.  Ordered by month.
    """
    rows = master.select(F.month("release_date").alias("release_month"), "roi")
    stats = rows.groupBy("release_month").agg(
        _rows().alias("numero_peliculas"),
        F.avg("roi").alias("roi_promedio"),
        F.count_if(F.col("roi") > 0).alias("profitable_movies"),
    )
    out = _with_median(rows, stats, ["release_month"], "roi_mediano", True).select(
        "release_month",
        "numero_peliculas",
        ratio("roi_promedio").alias("roi_promedio"),
        ratio("roi_mediano").alias("roi_mediano"),
        "profitable_movies",
        F.round(F.col("profitable_movies") / F.col("numero_peliculas"), 3).alias("success_rate"),
    )
    return out.orderBy("release_month")


def genre_pair_performance(master: DataFrame, min_films: int = 5) -> DataFrame:
    """ROI per pair of genres that films combine, beside what each genre returns on its own.

    A genre that a film lists twice counts once for its pairs, and ``genre_a``
    sorts before ``genre_b``.  Only pairs with at least ``min_films`` rows are
    kept.  ``roi_promedio_a`` and ``roi_promedio_b`` are the genres' own means
    over all films (:func:`genre_performance_all`); ``beats_both`` says that
    the pair's mean is above both.  Ordered by mean ROI descending, then genres.
    """
    keys = ["genre_a", "genre_b"]
    names = F.array_distinct(literals.genre_names(F.col("genres")))
    # The generator keeps the genre text from being parsed once per use of the names.
    films = master.select("roi", F.explode(F.array(names)).alias("names"))
    rows = films.select("roi", "names", F.explode("names").alias("genre_a")).select("roi", "genre_a", F.explode("names").alias("genre_b")).where("genre_a < genre_b")
    stats = rows.groupBy(*keys).agg(
        _rows().alias("numero_peliculas"), F.avg("roi").alias("roi_promedio"), F.stddev_samp("roi").alias("roi_stddev")
    ).where(F.col("numero_peliculas") >= min_films)
    alone = genres.all_genres(master).groupBy("genre").agg(F.round(F.avg("roi"), 3).alias("own"))
    for side in ("a", "b"):
        stats = stats.join(alone.select(F.col("genre").alias(f"genre_{side}"), F.col("own").alias(f"roi_promedio_{side}")), f"genre_{side}")
    out = _with_median(rows, stats, keys, "roi_mediano", True).select(
        *keys, "numero_peliculas", ratio("roi_promedio").alias("roi_promedio"), ratio("roi_mediano").alias("roi_mediano"),
        ratio("roi_stddev").alias("roi_stddev"), "roi_promedio_a", "roi_promedio_b",
    )
    beats = F.col("roi_promedio") > F.greatest("roi_promedio_a", "roi_promedio_b")
    return out.withColumn("beats_both", beats).orderBy(F.desc("roi_promedio"), *keys)
