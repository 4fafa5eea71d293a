"""Declared schemas of the two deliveries.  Every delivered column is text."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the movies delivery, in delivery order.
MOVIES_COLUMNS = (
    "id", "imdb_id", "title", "original_title", "original_language", "overview", "tagline",
    "genres", "budget", "revenue", "release_date", "runtime", "status", "popularity",
    "vote_average", "vote_count", "production_companies", "production_countries",
    "spoken_languages", "belongs_to_collection", "adult", "video", "homepage", "poster_path",
)
# Columns of the credits delivery, in delivery order.
CREDITS_COLUMNS = ("id", "cast", "crew")


def all_text(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


MOVIES_SCHEMA = all_text(MOVIES_COLUMNS)
CREDITS_SCHEMA = all_text(CREDITS_COLUMNS)
