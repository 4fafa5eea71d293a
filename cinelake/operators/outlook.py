"""What is known about a project before its release: the past of its director and of films like it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import bands, parsing
from cinelake.functions.bands import ratio
from cinelake.operators import films, order_stats, refine

#: Stages of a film before its release.
PROJECT_STAGES = ("Rumored", "Planned", "In Production", "Post Production")


def unreleased_projects(movies: DataFrame, credits: DataFrame, minimum: float = refine.DEFAULT_MINIMUM) -> DataFrame:
    """One typed row per film that is still to come and has a real budget, with ``director`` or null.

    Revenue and date may be anything, as they are not known yet.
    """
    typed = refine.coerce_types(refine.keep_numeric_ids(movies))
    planned = typed.where(F.col("status").isin(*PROJECT_STAGES) & F.col("id").isNotNull() & parsing.is_real_amount_above(F.col("budget"), minimum))
    return films.with_lead_director(films.latest_films(planned), credits)


def project_outlook(projects: DataFrame, register: DataFrame) -> DataFrame:
    """Each project beside the returns of released films: its director's, and those of its genre and budget band.

    A missing director or genre matches nothing; without matches the counts
    are 0 and the measures null.  Medians are lower medians.
    """
    past = films.released(films.with_lead_genre(register)).select("director", "genre", bands.market_band(F.col("budget")).alias("budget_range"), "roi")
    directed = past.where(F.col("director").isNotNull())
    director_past = directed.groupBy("director").agg(F.count(F.lit(1)).alias("director_films")).join(
        order_stats.lower_median(directed, ["director"], "roi", "director_roi_mediano"), "director")
    alike = ["genre", "budget_range"]
    compared = past.where(F.col("genre").isNotNull())
    comparable_past = compared.groupBy(*alike).agg(
        F.count(F.lit(1)).alias("comparable_films"), (F.count_if(F.col("roi") > 0) / F.count(F.lit(1))).alias("comparable_success_rate")
    ).join(order_stats.lower_median(compared, alike, "roi", "comparable_roi_mediano"), alike)
    asked = films.with_lead_genre(projects).withColumn("budget_range", bands.market_band(F.col("budget")))
    seen = asked.join(director_past, "director", "left").join(comparable_past, alike, "left")
    none = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return seen.select(
        "id", "title", "director", "genre", "budget", "budget_range",
        none("director_films"), ratio("director_roi_mediano").alias("director_roi_mediano"),
        none("comparable_films"), ratio("comparable_roi_mediano").alias("comparable_roi_mediano"),
        ratio("comparable_success_rate").alias("comparable_success_rate"),
    )
