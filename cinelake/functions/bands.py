"""Budget bands, decade labels and presentation rounding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market bands: edges at 1M, 10M and 50M dollars; labels from low to high.
MARKET_EDGES = (1_000_000, 10_000_000, 50_000_000)
MARKET_LABELS = ("Bajo: <$1M", "Medio: $1M-$10M", "Alto: $10M-$50M", "Blockbuster: >$50M")

# Genre-analysis bands: edges at 10M, 50M and 100M dollars; labels from low to high.
GENRE_EDGES = (10_000_000, 50_000_000, 100_000_000)
GENRE_LABELS = ("Bajo (<$10M)", "Medio ($10M-$50M)", "Alto ($50M-$100M)", "Muy Alto (>$100M)")


def band(amount: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the band holding ``amount``: lower edge included, upper excluded.

    Anything not below the last edge (a null included) lands in the top band.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    expr = None
    for edge, label in zip(edges, labels):
        cond = amount < F.lit(float(edge))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def market_band(budget: Column) -> Column:
    return band(budget, MARKET_EDGES, MARKET_LABELS)


def genre_band(budget: Column) -> Column:
    return band(budget, GENRE_EDGES, GENRE_LABELS)


def decade_label(year: Column) -> Column:
    """'1990-1999' for any year of the nineties."""
    start = (F.floor(year / F.lit(10)) * F.lit(10)).cast("int")
    return F.format_string("%d-%d", start, start + F.lit(9))


def ratio(x: str) -> Column:
    """ROI-like measures are shown to 3 places, rounded half away from zero."""
    return F.round(F.col(x), 3)


def money(x: str) -> Column:
    """Money is shown to 2 places, rounded half away from zero."""
    return F.round(F.col(x), 2)
