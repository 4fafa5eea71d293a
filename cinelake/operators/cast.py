"""Returns of the films that actors play in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import literals, parsing
from cinelake.operators import films, products


def film_people(credits: DataFrame, column: str = "cast") -> DataFrame:
    """``(id, person_id, name)``: each film's people once, with the name that sorts first.

    A person is known by the integer id of their records.  Lists that do not
    parse hold nobody.  ``name`` is null when no record of the pair has one.
    """
    # An id written as a string is no integer.
    text = literals.without_values(F.col(column), "id", literals.TEXT)
    records = credits.select(
        parsing.as_signed_long(F.col("id")).alias("id"), F.explode(literals.parse_record_list(text, literals.GENRE_RECORD)).alias("r"))
    people = records.select("id", parsing.as_signed_long(F.col("r.id")).alias("person_id"), F.nullif(F.col("r.name"), F.lit("")).alias("name"))
    return people.where(F.col("id").isNotNull() & F.col("person_id").isNotNull()).groupBy("id", "person_id").agg(F.min("name").alias("name"))


def cast_performance(register: DataFrame, credits: DataFrame, min_films: int = 3) -> DataFrame:
    """ROI and profit of the films of every actor with at least ``min_films``.

    A film counts once for an actor, however many credits rows or roles say
    so.  Films without an id of their own have no known cast.  Ordered by
    median ROI descending, then actor_id.
    """
    known = register.where(F.col("id") != films.UNASSIGNED).select("id", "roi", "profit", "budget", "revenue")
    played = film_people(credits).join(known, "id").withColumnRenamed("person_id", "actor_id")
    names = played.groupBy("actor_id").agg(F.min("name").alias("actor"))
    profile = products.roi_profile(played, "actor_id", min_films)
    return profile.join(names, "actor_id").select(
        "actor_id", "actor", "numero_peliculas", "roi_promedio", "roi_mediano", "roi_stddev", "ganancia_total"
    ).orderBy(F.desc("roi_mediano"), "actor_id")
