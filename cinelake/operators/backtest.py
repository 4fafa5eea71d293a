"""Would the best group so far have been a good pick?  Strategies replayed year by year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import bands
from cinelake.operators import genres, order_stats


def strategy_backtest(master: DataFrame, min_films: int = 10) -> DataFrame:
    """For every release year, the genre and the budget band with the best median ROI until then.

    Only films of earlier years make a pick; a genre needs ``min_films`` of
    them, a budget band one.  Ties go to the name that sorts first.  Each pick
    stands beside its own films of that year and the whole market's.  Medians
    are lower medians, rounded to 3 places before they are compared.

    Columns: release_year, dimension ('genre' or 'budget_range'), pick,
    past_films, past_roi_mediano, films, roi_mediano, market_roi_mediano,
    beats_market (null if the pick has no films that year).
    """
    keys = ["dimension", "pick"]
    by_genre = genres.leading_genres(master, 1).select(F.lit("genre").alias("dimension"), F.col("genre").alias("pick"), "release_year", "roi")
    by_band = master.select(F.lit("budget_range").alias("dimension"), bands.market_band(F.col("budget")).alias("pick"), "release_year", "roi")
    rows = by_genre.unionByName(by_band)

    past = order_stats.medians_so_far(rows, keys, "release_year", "roi").withColumn("past_roi_mediano", F.round("median", 3))
    enough = F.when(F.col("dimension") == "genre", F.lit(min_films)).otherwise(F.lit(1))
    best = F.min_by(F.struct("pick", F.col("rows").alias("past_films"), "past_roi_mediano"), F.struct(-F.col("past_roi_mediano"), "pick"))
    picks = past.where(F.col("rows") >= enough).groupBy("release_year", "dimension").agg(best.alias("best")).select("release_year", "dimension", "best.*")

    year = [*keys, "release_year"]
    own = rows.groupBy(*year).agg(F.count(F.lit(1)).alias("films")).join(order_stats.lower_median(rows, year, "roi", "roi_mediano"), year)
    market = order_stats.lower_median(master, ["release_year"], "roi", "market_roi_mediano")
    return picks.join(own, year, "left").join(market, "release_year").select(
        "release_year", "dimension", "pick", "past_films", "past_roi_mediano",
        F.coalesce("films", F.lit(0)).cast("bigint").alias("films"), F.round("roi_mediano", 3).alias("roi_mediano"),
        F.round("market_roi_mediano", 3).alias("market_roi_mediano"),
    ).withColumn("beats_market", F.col("roi_mediano") > F.col("market_roi_mediano")).orderBy("release_year", "dimension")
