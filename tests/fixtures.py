"""Small hand-made deliveries with known answers.

All films, people and lists below are made up for the tests.
"""

from __future__ import annotations

from cinelake.sources.schemas import CREDITS_COLUMNS, CREDITS_SCHEMA, MOVIES_COLUMNS, MOVIES_SCHEMA


def genres_text(*names: str) -> str:
    return "[" + ", ".join(f"{{'id': {100 + i}, 'name': '{n}'}}" for i, n in enumerate(names)) + "]"


def crew_text(*people: tuple[str, str]) -> str:
    """Crew list text; a non-director record holding a None comes first."""
    records = ["{'credit_id': 'c0', 'department': 'Sound', 'gender': 0, 'id': 7, 'job': 'Foley', 'name': 'Ed Nye', 'profile_path': None}"]
    for i, (job, name) in enumerate(people):
        quoted = f'"{name}"' if "'" in name else f"'{name}'"
        records.append(
            f"{{'credit_id': 'c{i + 1}', 'department': 'Directing', 'gender': 2, 'id': {i + 10}, 'job': '{job}', 'name': {quoted}, 'profile_path': None}}"
        )
    return "[" + ", ".join(records) + "]"


def movie(id_, budget, revenue, date, genres, title=None):
    row = dict.fromkeys(MOVIES_COLUMNS)
    row.update(id=id_, budget=budget, revenue=revenue, release_date=date, genres=genres, title=title or f"Film {id_}")
    return tuple(row[c] for c in MOVIES_COLUMNS)


EDGE_MOVIES = [
    movie("1", "500000", "2000000", "1999-12-31", genres_text("Horror", "Thriller"), 'He said, "Hi", twice'),
    movie("2", "1000000", "2000000", "2000-01-01", genres_text("Drama"), "Line one\nline two"),
    movie("3", "10000000", "10000000", "2000-06-15", genres_text("Drama", "Horror")),
    movie("4", "50000000", "25000000", "2009-12-31", genres_text("Action", "Drama", "War", "History")),
    movie("5", "100000000", "300000000", "2010-01-01", "[]"),
    movie("6", "1001", "2002", "2010-05-05", "junk"),
    movie("7", "1000", "5000", "2001-01-01", genres_text("Drama")),
    movie("8", "5000", "1000", "2001-01-01", genres_text("Drama")),
    movie("9", "/x.jpg", "5000", "2001-01-01", genres_text("Drama")),
    movie("10", "5000", "10000", "1", genres_text("Drama")),
    movie("11", "5000", "10000", "2001-01-01", genres_text("Drama")),
    movie("12", "5000", "10000", "2001-01-01", genres_text("Drama")),
    movie("13", "5000", "10000", "2001-01-01", genres_text("Drama")),
    movie("1997-08-20", "5000", "10000", "2001-01-01", genres_text("Drama")),
    movie(None, "5000", "10000", "2001-01-01", genres_text("Drama")),
]

EDGE_CREDITS = [
    ("1", None, crew_text(("Director", "Ann Lee"))),
    ("2", None, crew_text(("Director", "Ann Lee"))),
    ("3", None, crew_text(("Director", "Ann Lee"))),
    ("4", None, crew_text(("Director", "Ann Lee"))),
    ("5", None, crew_text(("Director", "Bo Kim"), ("Director", "Cy Orr"))),
    ("6", None, crew_text(("Director", "Bo Kim"))),
    ("6", None, crew_text(("Director", "Bo Kim"))),
    ("10", None, crew_text(("Director", "Bo Kim"))),
    ("12", None, crew_text(("Director of Photography", "Di Fox"))),
    ("13", None, crew_text(("Director", "Pat O'Hara"))),
    ("99", None, crew_text(("Director", "Bo Kim"))),
]


def edge_tables(spark):
    return (
        spark.createDataFrame(EDGE_MOVIES, MOVIES_SCHEMA),
        spark.createDataFrame(EDGE_CREDITS, CREDITS_SCHEMA),
    )


__all__ = ["edge_tables", "genres_text", "crew_text", "movie", "CREDITS_COLUMNS"]
