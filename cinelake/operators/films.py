"""The film register: one record per film, however often deliveries repeat or revise it.

The master table pairs every delivered film row with every credits row of its
id, so a film that is delivered twice counts twice in each average.  The
register keeps one whole movie row per film and the director that most of its
credits name.

Id 0 is the feed's placeholder for films without an id of their own: its rows
are told apart by their columns, and no credits row says who directed them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import literals, parsing
from cinelake.operators import refine

#: Id of films that have none of their own.
UNASSIGNED = 0
RELEASED = "Released"


def _votes() -> Column:
    """The vote count as a finite number, else null."""
    votes = parsing.as_amount(F.col("vote_count"))
    return F.when(F.abs(votes) < F.lit(float("inf")), votes)


def latest_films(films: DataFrame) -> DataFrame:
    """One whole row per film, out of typed movie rows.

    Of the rows with one id the one with the most votes stays, as later
    deliveries only add votes; unreadable counts come last.  Ties go to the row
    that is greatest column by column, null lowest, so the choice never
    depends on the order of rows.  Rows of id 0 are one film only when they
    are equal throughout.
    """
    columns = films.columns
    row = F.struct(*columns)
    # Rows of id 0 are grouped by their content: the placeholder, which can hold
    # a large share of the rows, is never one group.
    content = F.when(F.col("id") == UNASSIGNED, F.sha2(F.to_json(row), 256))
    kept = films.groupBy(F.col("id").alias("_id"), content.alias("_content")).agg(F.max(F.struct(_votes().alias("votes"), row.alias("row"))).alias("best"))
    return kept.select(*[F.col("best.row")[name].alias(name) for name in columns])


def film_directors(credits: DataFrame) -> DataFrame:
    """``(id, director)``: per film id, the director that most of its credits rows name.

    Rows with equal cast and crew count once, so a repeated delivery has no
    further vote.  Ties go to the name that sorts first.
    """
    digest = lambda name: F.sha2(F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("")), 256).alias(f"_{name}")
    first = F.slice(literals.director_names(F.col("crew")), 1, 1)
    named = credits.select(parsing.as_signed_long(F.col("id")).alias("id"), digest("cast"), digest("crew"), F.explode(first).alias("director"))
    votes = named.where(F.col("id").isNotNull()).distinct().groupBy("id", "director").agg(F.count(F.lit(1)).alias("_votes"))
    return votes.groupBy("id").agg(F.min_by("director", F.struct(-F.col("_votes"), "director")).alias("director"))


def _own_director() -> Column:
    return F.when(F.col("id") != UNASSIGNED, F.col("director")).alias("director")


def film_register(movies: DataFrame, credits: DataFrame, minimum: float = refine.DEFAULT_MINIMUM) -> DataFrame:
    """One row per film of the master table, with the master's columns.

    A film of id 0 is kept when any credits of id 0 name a director, as in the
    master table, and has itself no director.
    """
    dated = refine.valid_films(movies, minimum).where(F.col("release_date").isNotNull())
    films = refine.attach_director(latest_films(dated), film_directors(credits))
    own = films.select(*[_own_director() if name == "director" else F.col(name) for name in films.columns])
    return refine.with_release_year(refine.with_returns(own))


def with_lead_director(films: DataFrame, credits: DataFrame) -> DataFrame:
    """All ``films`` with the director of :func:`film_directors`, null where there is none."""
    joined = films.join(film_directors(credits), "id", "left")
    return joined.select(*films.columns, _own_director())


def with_lead_genre(films: DataFrame) -> DataFrame:
    """``genre``: the first genre name that the film lists, or null."""
    return films.withColumn("genre", F.get(literals.genre_names(F.col("genres")), 0))


def released(register: DataFrame) -> DataFrame:
    """Films of the register that are out, so that their returns are known."""
    return register.where(F.col("status") == RELEASED)
