"""Leaderboards and report figures derived from the curated products.

Top-k cuts sort then limit (Spark plans a ``TakeOrderedAndProject``) and rank
the k survivors.  "Leaders" pick one winner per metric in a single global
aggregate: the winner is the smallest ``(−value, key)`` pair, so ties go to the
key that sorts first.  Only sets bounded by k (the top-10 genres, the top-12
genres, per-genre fences of those genres) are ever broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions import bands
from cinelake.operators import genres, order_stats, products

WHISKER_REACH = 1.5


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """First ``k`` rows in ``order`` with ``rank`` 1..k; fewer when fewer exist."""
    head = df.orderBy(*order).limit(k)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *columns).orderBy("rank")


def top_directors(director_perf: DataFrame, k: int = 5) -> DataFrame:
    order = [F.desc("roi_mediano"), F.asc("director")]
    return top_k(director_perf, order, k, ["director", "roi_mediano", "roi_stddev", "numero_peliculas"])


def top_genres_by_median(genre_perf: DataFrame, k: int = 5) -> DataFrame:
    order = [F.desc("roi_mediano"), F.asc("genre")]
    return top_k(genre_perf, order, k, ["genre", "roi_mediano", "roi_stddev", "numero_peliculas"])


def top_genres_by_mean(genre_perf_all: DataFrame, k: int = 5) -> DataFrame:
    order = [F.desc("roi_promedio"), F.asc("genre")]
    return top_k(genre_perf_all, order, k, ["genre", "roi_promedio", "numero_peliculas"])


def top_genres_by_volume(genre_perf: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc("numero_peliculas"), F.asc("genre")]
    return top_k(genre_perf, order, k, ["genre", "numero_peliculas"])


def genre_opportunities(genre_perf: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` genres by mean ROI, tiered gold (> 5), lightcoral (> 2), lightblue."""
    order = [F.desc("roi_promedio"), F.asc("genre")]
    tier = (
        F.when(F.col("roi_promedio") > 5, F.lit("gold"))
        .when(F.col("roi_promedio") > 2, F.lit("lightcoral"))
        .otherwise(F.lit("lightblue"))
    )
    return top_k(genre_perf, order, k, ["genre", "roi_promedio"]).withColumn("tier", tier)


def genre_risk_tiers(success: DataFrame) -> DataFrame:
    """Every genre of the success-rate product, riskiest first, as a percentage.

    The input has one row per genre, a small table, so the ranking window is
    global on purpose.
    """
    order = [F.asc("success_rate"), F.asc("genre")]
    tier = (
        F.when(F.col("success_rate") > 0.7, F.lit("darkgreen"))
        .when(F.col("success_rate") > 0.5, F.lit("orange"))
        .otherwise(F.lit("red"))
    )
    out = success.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "genre",
        (F.col("success_rate") * F.lit(100.0)).alias("success_pct"),
        tier.alias("tier"),
    )
    return out.orderBy("rank")


def leaders(df: DataFrame, key: str, metrics: Mapping[str, str]) -> DataFrame:
    """``(metric, winner, value)``: for each metric, the key with the greatest
    value; ties go to the key that sorts first.  Empty input gives no rows."""
    best = df.agg(
        *[
            F.min(
                F.when(
                    F.col(column).isNotNull(),
                    F.struct((-F.col(column).cast("double")).alias("v"), F.col(key).alias("k")),
                )
            ).alias(metric)
            for metric, column in metrics.items()
        ]
    )
    entries = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(metric)["k"].cast("string").alias("winner"),
            (-F.col(metric)["v"]).alias("value"),
        )
        for metric in metrics
    ]
    return best.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where(F.col("winner").isNotNull())


def director_leaders(director_perf: DataFrame) -> DataFrame:
    return leaders(
        director_perf, "director", {"most_films": "numero_peliculas", "highest_total_profit": "ganancia_total"}
    )


def year_leaders(yearly: DataFrame) -> DataFrame:
    return leaders(
        yearly,
        "release_year",
        {
            "best_median_roi": "roi_mediano_anual",
            "highest_revenue": "recaudacion_total",
            "most_films": "numero_peliculas",
        },
    )


def genre_leaders(genre_perf_all: DataFrame) -> DataFrame:
    return leaders(
        genre_perf_all,
        "genre",
        {
            "most_films": "numero_peliculas",
            "highest_total_profit": "ganancia_total",
            "highest_mean_budget": "presupuesto_promedio",
        },
    )


def budget_strategy(band_analysis: DataFrame) -> DataFrame:
    """Median ROI and success percentage per market band; ``is_best`` marks the
    band with the greatest median (ties: label that sorts first)."""
    best = leaders(band_analysis, "budget_range", {"best": "roi_mediano"}).select(F.col("winner").alias("_best"))
    marked = band_analysis.join(F.broadcast(best), F.col("budget_range") == F.col("_best"), "left")
    return marked.select(
        "budget_range",
        "roi_mediano",
        (F.col("success_rate") * F.lit(100.0)).alias("success_pct"),
        F.col("_best").isNotNull().alias("is_best"),
    ).orderBy("budget_range")


def market_series(yearly: DataFrame) -> DataFrame:
    return yearly.select(
        "release_year", "numero_peliculas", "presupuesto_promedio", "recaudacion_total", "roi_mediano_anual"
    ).orderBy("release_year")


def roi_of_top_genres(distribution: DataFrame, genre_perf: DataFrame, k: int = 10) -> DataFrame:
    """ROI rows of the ``k`` genres with the most films (a set of at most k names).

    ``genre_perf`` needs only ``genre`` and ``numero_peliculas``: the genre
    performance product or the cheaper :func:`products.genre_volumes`.
    """
    top = top_genre_set(genre_perf, k)
    return distribution.join(F.broadcast(top), "genre", "left_semi").select("id", "roi", "genre")


def _whiskers(rows: DataFrame, quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    fences = quartiles.select(
        "genre",
        "films",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(WHISKER_REACH) * iqr).alias("_lo"),
        (F.col("q3") + F.lit(WHISKER_REACH) * iqr).alias("_hi"),
    )
    # One row per genre; adaptive execution broadcasts it when it is small.
    joined = rows.select("genre", "roi").join(fences.select("genre", "_lo", "_hi"), "genre")
    reach = joined.groupBy("genre").agg(
        F.min(F.when(F.col("roi") >= F.col("_lo"), F.col("roi"))).alias("whisker_low"),
        F.max(F.when(F.col("roi") <= F.col("_hi"), F.col("roi"))).alias("whisker_high"),
        F.count_if((F.col("roi") < F.col("_lo")) | (F.col("roi") > F.col("_hi"))).alias("outliers"),
    )
    return fences.join(reach, "genre").select(
        "genre", "films", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    ).orderBy("genre")


def genre_roi_spread(top_rows: DataFrame, exact: bool = True) -> DataFrame:
    """Box-plot figures per genre: interpolated quartiles, whiskers at the furthest
    values within 1.5 × IQR of the box, and the count of rows outside."""
    rows = top_rows.where(F.col("roi").isNotNull())
    if exact:
        quartiles = order_stats.interpolated_quantiles(
            rows, ["genre"], "roi", {"q1": 0.25, "median": 0.5, "q3": 0.75}
        ).withColumnRenamed("rows", "films")
    else:
        q = F.percentile_approx("roi", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), products.APPROX_ACCURACY)
        quartiles = rows.groupBy("genre").agg(F.count(F.lit(1)).alias("films"), q.alias("_q")).select(
            "genre", "films", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
        )
    return _whiskers(rows, quartiles)


def top_genre_set(genre_perf: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` genres with the most films (ties: genre first)."""
    return genre_perf.orderBy(F.desc("numero_peliculas"), F.asc("genre")).limit(k).select("genre")


def spread_of_top_genres(distribution: DataFrame, genre_perf: DataFrame, k: int = 10, exact: bool = True) -> DataFrame:
    """:func:`genre_roi_spread` of :func:`roi_of_top_genres`."""
    return genre_roi_spread(roi_of_top_genres(distribution, genre_perf, k), exact)


MATRIX_COLUMNS = dict(zip(("bajo", "medio", "alto", "muy_alto"), bands.GENRE_LABELS))


def genre_budget_matrix(master: DataFrame, genre_perf: DataFrame, k: int = 12) -> DataFrame:
    """Lower-median ROI of the first ``k`` curated genres × four budget bands,
    computed from real leading-genre rows; an empty cell holds 0."""
    top = top_k(genre_perf, [F.desc("roi_mediano"), F.asc("genre")], k, ["genre"])
    rows = genres.leading_genres(master, 1).select(
        "genre", bands.genre_band(F.col("budget")).alias("budget_range"), "roi"
    )
    rows = rows.join(F.broadcast(top.select("genre")), "genre", "left_semi")
    cells = order_stats.lower_median(rows, ["genre", "budget_range"], "roi", "cell")
    wide = cells.groupBy("genre").agg(
        *[
            F.max(F.when(F.col("budget_range") == F.lit(label), F.round("cell", 3))).alias(name)
            for name, label in MATRIX_COLUMNS.items()
        ]
    )
    out = top.join(wide, "genre", "left").select(
        "rank", "genre", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MATRIX_COLUMNS]
    )
    return out.orderBy("rank")


def top_genre_per_decade(genre_decades: DataFrame) -> DataFrame:
    """Per decade, the genre with the highest mean ROI (ties: genre first)."""
    best = genre_decades.where(F.col("roi_promedio").isNotNull()).groupBy("decade").agg(
        F.min(
            F.struct(
                (-F.col("roi_promedio")).alias("v"),
                F.col("genre").alias("genre"),
                F.col("roi_promedio").alias("roi_promedio"),
                F.col("numero_peliculas").alias("numero_peliculas"),
                F.col("ganancia_total").alias("ganancia_total"),
            )
        ).alias("b")
    )
    return best.select(
        "decade", "b.genre", "b.roi_promedio", "b.numero_peliculas", "b.ganancia_total"
    ).orderBy("decade")


def executive_summary(
    director_perf: DataFrame,
    yearly: DataFrame,
    genre_perf: DataFrame,
    success: DataFrame,
    band_analysis: DataFrame,
) -> DataFrame:
    """The nine headline winners as ``(metric, winner, value)`` rows.

    ``director_perf`` and ``genre_perf`` need no median: the performance
    products or their cheaper ``*_totals`` forms both serve.
    """
    renamed = {"most_films": "most_prolific_director", "highest_total_profit": "most_profitable_director"}
    directors = director_leaders(director_perf).replace(renamed, subset=["metric"])
    years = year_leaders(yearly).replace(
        {
            "best_median_roi": "best_median_roi_year",
            "highest_revenue": "highest_revenue_year",
            "most_films": "peak_production_year",
        },
        subset=["metric"],
    )
    golden = genre_opportunities(genre_perf, 1).select(
        F.lit("golden_genre").alias("metric"), F.col("genre").alias("winner"), F.col("roi_promedio").alias("value")
    )
    safest = leaders(success, "genre", {"safest_genre": "success_rate"})
    riskiest = leaders(
        success.withColumn("_risk", -F.col("success_rate")), "genre", {"riskiest_genre": "_risk"}
    ).withColumn("value", -F.col("value"))
    band = budget_strategy(band_analysis).where("is_best").select(
        F.lit("best_budget_band").alias("metric"), F.col("budget_range").alias("winner"), F.col("roi_mediano").alias("value")
    )
    parts = [directors, years, golden, safest, riskiest, band]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
