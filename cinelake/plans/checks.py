"""Checks of a lake that exists: does each table still follow from those it is made from?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import audit, refine
from cinelake.plans import jobs
from cinelake.sources import lake


def compare_rows(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """One row: ``stored_rows``, ``expected_rows``, ``missing_rows`` and ``surplus_rows``.

    Repeated rows count as often as they occur, and null equals null.  Tables
    whose columns differ in name or type have no row in common.
    """
    alike = sorted(stored.dtypes) == sorted(expected.dtypes)
    columns = expected.columns if alike else []
    sides = [
        df.select(*columns, F.lit(side).alias("_stored"), F.lit(1 - side).alias("_expected"))
        for df, side in ((stored, 1), (expected, 0))
    ]
    count = [F.sum("_stored").alias("_stored"), F.sum("_expected").alias("_expected")]
    if alike:
        # Equal rows cancel out.
        counted = sides[0].unionByName(sides[1]).groupBy(*columns).agg(*count)
    else:
        counted = sides[0].agg(*count).unionByName(sides[1].agg(*count))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    surplus = F.col("_stored") - F.col("_expected")
    return counted.agg(
        total(F.col("_stored"), "stored_rows"), total(F.col("_expected"), "expected_rows"),
        total(F.greatest(-surplus, F.lit(0)), "missing_rows"), total(F.greatest(surplus, F.lit(0)), "surplus_rows"),
    )


def audit_lake(spark: SparkSession, root: str, minimum: float = refine.DEFAULT_MINIMUM) -> DataFrame:
    """Per refined and curated table, how its stored rows differ from what its sources give now.

    The master table is compared with the raw zone, the curated products with
    the master as stored.  No table is changed.  A product that is absent has no
    stored rows and is never ``current``; an absent source raises ValueError.
    """
    for name in jobs.RAW_TABLES:
        lake.existing_table(spark, root, "raw", name)
    master = lake.existing_table(spark, root, "refined", "movies_master")
    pairs = {"movies_master": (master, refine.movies_master(*jobs.raw_deliveries(spark, root), minimum))}
    absent = set()
    for name, expected in audit.curated_products(master).items():
        try:
            stored = lake.existing_table(spark, root, "curated", name)
        except ValueError:
            absent.add(name)
            stored = expected.limit(0)
        pairs[name] = stored, expected
    rows = [compare_rows(*pair).select(F.lit(name).alias("product"), "*", F.lit(name not in absent).alias("_found")) for name, pair in pairs.items()]
    current = F.col("_found") & (F.col("missing_rows") == 0) & (F.col("surplus_rows") == 0)
    return reduce(DataFrame.unionByName, rows).withColumn("current", current).drop("_found")
