"""Helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often ``use`` names it.

    The optimizer may copy a column's expression to each place that names it,
    even into a function that runs per array element; it cannot do so here.
    """
    return F.element_at(F.transform(F.array(value), use), 1)
