"""Changes to a lake that exists: add a further delivery, or take a faulty one back out."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import session
from cinelake.operators import refine
from cinelake.plans import jobs
from cinelake.sources import lake


def _fitted(df: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """``df`` with the columns of the stored table; absent ones are null."""
    extra = [c for c in df.columns if c not in stored.columns]
    if extra:
        raise ValueError(f"raw/{name} of this lake has no column {', '.join(extra)}")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(stored.schema[c].dataType).alias(c) for c in stored.columns])


def refresh_lake(
    spark: SparkSession,
    movies: DataFrame,
    credits: DataFrame,
    root: str,
    at: _dt.datetime | None = None,
    minimum: float = refine.DEFAULT_MINIMUM,
) -> DataFrame:
    """Append a further delivery to the lake and bring every table up to date; counts as ``build_lake``.

    Only new pairs are refined: new films with all directors, and earlier films
    with new directors.  They are worked out before the lake changes, then
    appended.  The curated products are built anew from the master table, as
    an exact median needs all rows of its group.  Nothing is deduplicated.

    ``at`` names the load.  If the raw zone already holds rows of it, an
    earlier run stopped on the way: what is missing is appended, and the refined
    zone is built anew from the raw one.
    """
    when = lake.load_time(at)
    stored = {name: lake.existing_table(spark, root, "raw", name) for name in jobs.RAW_TABLES}
    loads = {name: _fitted(lake.stamp_ingestion(df, when), stored[name], name) for name, df in zip(jobs.RAW_TABLES, (movies, credits))}
    begun = {name for name, df in stored.items() if not df.where(F.col("ingestion_date") == F.lit(when)).isEmpty()}
    if begun:
        for name in loads.keys() - begun:
            lake.append_rows(loads[name], root, "raw", name)
        return jobs.refine_and_publish(spark, root, minimum)

    staged = session.scratch_root(spark, "refresh")
    lake.write_table(refine.extract_director(loads["credits"]), staged, "refined", "film_directors")
    new_directors = lake.scan_table(spark, staged, "refined", "film_directors")
    all_directors = lake.existing_table(spark, root, "refined", "film_directors").unionByName(new_directors)
    new_films, old_films = loads["movies_metadata"].drop("ingestion_date"), stored["movies_metadata"].drop("ingestion_date")
    pairs = refine.films_with_directors(new_films, all_directors, minimum).unionByName(refine.films_with_directors(old_films, new_directors, minimum))
    lake.write_table(pairs, staged, "refined", "movies_master")

    for name, df in loads.items():
        lake.append_rows(df, root, "raw", name)
    for name in ("film_directors", "movies_master"):
        lake.append_rows(lake.scan_table(spark, staged, "refined", name), root, "refined", name)
    jobs.publish_curated(spark, lake.scan_table(spark, root, "refined", "movies_master"), root)
    return jobs.lake_counts(spark, root, minimum)


def withdraw_load(spark: SparkSession, root: str, at: _dt.datetime, minimum: float = refine.DEFAULT_MINIMUM) -> DataFrame:
    """Take the load of ingestion_date ``at`` out of the lake and bring every table in line; counts as ``build_lake``.

    Rows of other loads stay as they are, also where they equal a removed one.
    A time that no load has changes no table.

    The rows that stay are first written to a folder of their own, and the raw
    tables are replaced last.  So a run that stops before then can be repeated.
    If it stops while it replaces a raw table, that table's rows are still whole
    in that folder, under the session's checkpoint folder.
    """
    stored = {name: lake.existing_table(spark, root, "raw", name) for name in jobs.RAW_TABLES}
    of_load = F.col("ingestion_date").eqNullSafe(F.lit(at))
    hit = [name for name, df in stored.items() if not df.where(of_load).isEmpty()]
    if not hit:
        return jobs.lake_counts(spark, root, minimum)
    staged = session.scratch_root(spark, "withdraw")
    jobs.write_tables({name: df.where(~of_load) for name, df in stored.items()}, staged, "raw")
    jobs.write_refined_and_curated(spark, *jobs.raw_deliveries(spark, staged), root, minimum)
    for name in hit:
        lake.write_table(lake.scan_table(spark, staged, "raw", name), root, "raw", name)
    return jobs.lake_counts(spark, root, minimum)
