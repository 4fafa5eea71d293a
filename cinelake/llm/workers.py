"""Let Python workers import this package."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

_HOME = str(Path(__file__).resolve().parents[2])


def share_package(spark: SparkSession) -> None:
    """In a local session, put the package's folder on its workers' import path.

    On a cluster, ship the package with ``--py-files`` or install it.
    """
    context = spark.sparkContext
    paths = context.environment.get("PYTHONPATH", "").split(os.pathsep)
    if context.master.startswith("local") and _HOME not in paths:
        context.environment["PYTHONPATH"] = os.pathsep.join(p for p in [_HOME, *paths] if p)
