"""Per-row labels added to master rows: profitability flag, bands, decade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import bands


def with_profitable_flag(master: DataFrame) -> DataFrame:
    """``is_profitable`` = 1 when roi > 0; break-even, losses and null give 0."""
    return master.withColumn("is_profitable", F.when(F.col("roi") > 0, F.lit(1)).otherwise(F.lit(0)))


def with_market_band(master: DataFrame) -> DataFrame:
    """``budget_range``: market bands cut at 1M, 10M and 50M dollars."""
    return master.withColumn("budget_range", bands.market_band(F.col("budget")))


def with_genre_band(master: DataFrame) -> DataFrame:
    """``budget_range``: genre-analysis bands cut at 10M, 50M and 100M dollars."""
    return master.withColumn("budget_range", bands.genre_band(F.col("budget")))


def with_decade(master: DataFrame) -> DataFrame:
    """``decade`` label such as '1990-1999'."""
    return master.withColumn("decade", bands.decade_label(F.col("release_year")))
