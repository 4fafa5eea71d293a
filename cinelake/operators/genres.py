"""Genre rows: a film's genre names as one row each.

Names come from the film's ``genres`` text (see :mod:`cinelake.functions.literals`):
in list order, the records whose name is a non-empty string, kept exactly as
decoded.  One ``explode`` over the parsed array replaces a scan per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import literals

GENRE_ROW_COLUMNS = (
    "id", "title", "director", "budget", "revenue", "profit", "roi", "release_year", "release_date",
)

# The original three position patterns; N = 'name':\s*' and Q = [^']+ .
_N = r"'name':\s*'"
_Q = r"[^']+"
_NEXT = r"',\s*[^}]+},\s*\{[^}]*"
LEGACY_GENRE_PATTERNS = (
    _N + "(" + _Q + ")'",
    _N + _Q + _NEXT + _N + "(" + _Q + ")'",
    _N + _Q + _NEXT + _N + _Q + _NEXT + _N + "(" + _Q + ")'",
)


def _genre_rows(master: DataFrame, names) -> DataFrame:
    return master.select(*GENRE_ROW_COLUMNS, F.explode(names).alias("genre"))


def leading_genres(master: DataFrame, n: int = 1) -> DataFrame:
    """One row for each of a film's first ``n`` genre names (n=1: the leading genre)."""
    names = literals.genre_names(F.col("genres"))
    return _genre_rows(master, F.slice(names, 1, n))


def all_genres(master: DataFrame) -> DataFrame:
    """One row per genre name of each film; a film's whole amounts go to each."""
    return _genre_rows(master, literals.genre_names(F.col("genres")))


def leading_genres_legacy(master: DataFrame) -> DataFrame:
    """Up to three rows per film from the original position patterns.

    When ``name`` is a record's last key only the first pattern matches, so in
    practice this yields the first genre.
    """
    captures = [F.regexp_extract(F.col("genres"), p, 1) for p in LEGACY_GENRE_PATTERNS]
    found = F.filter(F.array(*captures), lambda g: g.isNotNull() & (g != F.lit("")))
    return _genre_rows(master, found)


def genre_roi_distribution(leading: DataFrame) -> DataFrame:
    """Unaggregated ``(id, roi, genre)`` of leading-genre rows with a non-null roi."""
    return leading.where(F.col("roi").isNotNull()).select("id", "roi", "genre")
