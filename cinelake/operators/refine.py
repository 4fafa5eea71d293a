"""Refine zone: clean films, find directors, join, derive returns.

The master table has one row per pair of a kept film row and a credits row with
a director and the same id.  Nothing is deduplicated: k film rows and m director
rows sharing an id give k·m master rows.  The join is a plain equi-join so that
adaptive execution can split a hot id (placeholder id 0, or one film whose
credits are delivered thousands of times) across tasks; no side is forced to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import literals, parsing

DEFAULT_MINIMUM = 1000.0
LEGACY_DIRECTOR_PATTERN = r"'job':\s*'Director'[^}]*'name':\s*'([^']+)'"


def keep_numeric_ids(movies: DataFrame) -> DataFrame:
    """Movie rows whose id is a plain unsigned ASCII digit string (any length)."""
    return movies.where(parsing.is_digit_id(F.col("id")))


def coerce_types(movies: DataFrame) -> DataFrame:
    """Working types: bigint id, double budget / revenue, date release_date.

    Unparseable values become null; no row is dropped and other columns stay text.
    """
    return movies.withColumns(
        {
            "id": parsing.as_long_id(F.col("id")),
            "budget": parsing.as_amount(F.col("budget")),
            "revenue": parsing.as_amount(F.col("revenue")),
            "release_date": parsing.as_release_date(F.col("release_date")),
        }
    )


def keep_valid_financials(movies: DataFrame, minimum: float = DEFAULT_MINIMUM) -> DataFrame:
    """Films whose budget and revenue are both finite and strictly above ``minimum``."""
    return movies.where(
        parsing.is_real_amount_above(F.col("budget"), minimum)
        & parsing.is_real_amount_above(F.col("revenue"), minimum)
    )


def extract_director(credits: DataFrame) -> DataFrame:
    """``(id, director)`` per credits row that names a director.

    The director is the first crew record whose job is exactly 'Director' and
    whose name is a non-empty string; repeated credits rows repeat.
    """
    # A generator over the (at most one-element) list keeps the crew text parsed
    # once per row: a null test on a projected column would be pushed below the
    # projection and parse the text a second time.
    first = F.slice(literals.director_names(F.col("crew")), 1, 1)
    found = credits.select(parsing.as_signed_long(F.col("id")).alias("id"), F.explode(first).alias("director"))
    return found.where(F.col("id").isNotNull())


def extract_director_legacy(credits: DataFrame) -> DataFrame:
    """``(id, director)`` by the original text pattern over the raw crew text.

    A Director record counts only when job precedes a single-quoted, non-empty
    name; escapes are left as written and cut-off text can still match.
    """
    found = credits.select(
        parsing.as_signed_long(F.col("id")).alias("id"),
        F.regexp_extract(F.col("crew"), LEGACY_DIRECTOR_PATTERN, 1).alias("director"),
    )
    return found.where(F.col("id").isNotNull() & F.col("director").isNotNull() & (F.col("director") != ""))


def with_returns(films: DataFrame) -> DataFrame:
    """``profit = revenue − budget``; ``roi = profit / budget`` (0 when budget ≤ 0)."""
    profit = F.col("revenue") - F.col("budget")
    return films.withColumn("profit", profit).withColumn(
        "roi", F.when(F.col("budget") > 0, F.col("profit") / F.col("budget")).otherwise(F.lit(0.0))
    )


def with_release_year(films: DataFrame) -> DataFrame:
    """Adds ``release_year`` and drops films without a usable release date."""
    return films.where(F.col("release_date").isNotNull()).withColumn(
        "release_year", F.year("release_date").cast("int")
    )


def attach_director(films: DataFrame, directors: DataFrame) -> DataFrame:
    """Inner equi-join on id, bag semantics: all film columns plus ``director``."""
    return films.join(directors.select("id", "director"), on="id", how="inner")


def valid_films(movies: DataFrame, minimum: float = DEFAULT_MINIMUM) -> DataFrame:
    """Typed film rows that pass the id and financial checks."""
    typed = coerce_types(keep_numeric_ids(movies))
    return keep_valid_financials(typed.where(F.col("id").isNotNull()), minimum)


def films_with_directors(movies: DataFrame, directors: DataFrame, minimum: float = DEFAULT_MINIMUM) -> DataFrame:
    """Valid films × the given ``(id, director)`` rows, with returns and year."""
    return with_release_year(with_returns(attach_director(valid_films(movies, minimum), directors)))


def movies_master(movies: DataFrame, credits: DataFrame, minimum: float = DEFAULT_MINIMUM) -> DataFrame:
    """The refined master table: valid films × their directors, with returns and year.

    Columns: every movie column (typed), ``director``, ``profit``, ``roi``,
    ``release_year``.
    """
    return films_with_directors(movies, extract_director(credits), minimum)


def movies_master_legacy(movies: DataFrame, credits: DataFrame, minimum: float = DEFAULT_MINIMUM) -> DataFrame:
    """Master table with directors found by the original text pattern."""
    return films_with_directors(movies, extract_director_legacy(credits), minimum)
