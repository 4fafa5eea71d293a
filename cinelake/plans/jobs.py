"""Zone-level jobs: ingest, refine, publish, genre analysis, report, full build.

Each stage writes its tables whole and the next stage reads exactly what was
just written, so lineage is cut at every zone and a failed stage stops the
build before any later stage can read a stale or partial table.  Re-running a
build on the same input replaces every table, which is also how a build that
stopped part-way is repaired.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import audit, films, genres, insights, market, products, refine
from cinelake.sources import csv as delivered_csv
from cinelake.sources import lake
from cinelake.sources.schemas import CREDITS_SCHEMA, MOVIES_SCHEMA

RAW_TABLES = ("movies_metadata", "credits")
CURATED_TABLES = (
    "director_performance",
    "genre_performance",
    "yearly_trends",
    "genre_success_rate",
    "budget_range_analysis",
    "genre_roi_distribution",
    "genre_performance_all",
    "genre_decade_analysis",
    "genre_budget_analysis",
)
GENRE_ANALYSIS_TABLES = ("genre_performance_all", "genre_decade_analysis", "genre_budget_analysis")
#: Products that the report reads, in the order of the executive summary.
REPORT_PRODUCTS = (
    "director_performance",
    "yearly_trends",
    "genre_performance",
    "genre_success_rate",
    "budget_range_analysis",
)
REPORT_TABLES = (
    "genre_opportunities",
    "genre_roi_spread",
    "genre_risk_tiers",
    "market_series",
    "genre_budget_matrix",
    "budget_strategy",
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Independent tables of one stage are written as concurrent Spark jobs, so the
# short stages of small tables overlap instead of queueing.
PARALLEL_WRITES = 4


def write_tables(tables: Mapping[str, DataFrame], root: str, zone: str, parallel: int = PARALLEL_WRITES) -> None:
    """Write every table of one stage; any failure is raised once all writes end."""
    if parallel <= 1 or len(tables) <= 1:
        for name, df in tables.items():
            lake.write_table(df, root, zone, name)
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(tables))) as pool:
        futures = [pool.submit(lake.write_table, df, root, zone, name) for name, df in tables.items()]
        for f in futures:
            f.result()


def _written_counts(spark: SparkSession, root: str, zone: str, names, label: str) -> DataFrame:
    """``(label, rows)`` per table, counted from what was written."""
    return _union(
        [lake.table_rows(spark, root, zone, n).select(F.lit(n).alias(label), "rows") for n in names]
    )


def ingest_raw(
    spark: SparkSession, movies: DataFrame, credits: DataFrame, root: str, at: _dt.datetime | None = None
) -> DataFrame:
    """Write both deliveries unchanged to the raw zone, stamped with one load time.

    Returns ``(table_name, rows, ingestion_date)`` read back from the raw zone.
    """
    when = lake.load_time(at)
    stamped = {name: lake.stamp_ingestion(df, when) for name, df in zip(RAW_TABLES, (movies, credits))}
    write_tables(stamped, root, "raw")
    return _union(
        [
            lake.scan_table(spark, root, "raw", n).agg(
                F.lit(n).alias("table_name"),
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.lit(when).cast("timestamp").alias("ingestion_date"),
            )
            for n in RAW_TABLES
        ]
    )


def raw_deliveries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The raw zone tables without their ingestion stamp."""
    movies = lake.scan_table(spark, root, "raw", "movies_metadata").drop("ingestion_date")
    credits = lake.scan_table(spark, root, "raw", "credits").drop("ingestion_date")
    return movies, credits


def write_master(
    spark: SparkSession, movies: DataFrame, directors: DataFrame, root: str, minimum: float = refine.DEFAULT_MINIMUM
) -> DataFrame:
    """Write ``refined/movies_master`` from films and ``(id, director)`` rows and return it as written."""
    lake.write_table(refine.films_with_directors(movies, directors, minimum), root, "refined", "movies_master")
    return lake.scan_table(spark, root, "refined", "movies_master")


def refine_master(spark: SparkSession, root: str, minimum: float = refine.DEFAULT_MINIMUM) -> DataFrame:
    """Build ``refined/movies_master`` from the raw zone and return it as written."""
    movies, credits = raw_deliveries(spark, root)
    return write_master(spark, movies, refine.extract_director(credits), root, minimum)


def publish_curated(spark: SparkSession, master: DataFrame, root: str) -> DataFrame:
    """Write the nine curated products; ``(product, rows)`` counted from the files."""
    write_tables(audit.curated_products(master), root, "curated")
    return _written_counts(spark, root, "curated", CURATED_TABLES, "product")


def run_genre_analysis(spark: SparkSession, master: DataFrame, root: str) -> DataFrame:
    """Write the three all-genre tables only; the leading-genre table is untouched."""
    built = {
        "genre_performance_all": products.genre_performance_all(master),
        "genre_decade_analysis": products.genre_decade_analysis(master),
        "genre_budget_analysis": products.genre_budget_analysis(master),
    }
    write_tables(built, root, "curated")
    return _written_counts(spark, root, "curated", GENRE_ANALYSIS_TABLES, "product")


def report_tables(master: DataFrame, curated: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The six report tables, from film rows and the curated products (:data:`REPORT_PRODUCTS`)."""
    genre_perf = curated["genre_performance"]
    distribution = genres.genre_roi_distribution(genres.leading_genres(master, 1))
    return {
        "genre_opportunities": insights.genre_opportunities(genre_perf),
        "genre_roi_spread": insights.spread_of_top_genres(distribution, genre_perf),
        "genre_risk_tiers": insights.genre_risk_tiers(curated["genre_success_rate"]),
        "market_series": insights.market_series(curated["yearly_trends"]),
        "genre_budget_matrix": insights.genre_budget_matrix(master, genre_perf),
        "budget_strategy": insights.budget_strategy(curated["budget_range_analysis"]),
    }


def investment_report(spark: SparkSession, master: DataFrame, root: str) -> DataFrame:
    """Write the six report tables and return the executive summary.

    The curated products that the report reads are first written anew from
    ``master``, so each is computed once and the report agrees with them.
    """
    built = {name: getattr(products, name)(master) for name in REPORT_PRODUCTS}
    write_tables(built, root, "curated")
    curated = {name: lake.scan_table(spark, root, "curated", name) for name in REPORT_PRODUCTS}
    write_tables(report_tables(master, curated), root, "report")
    return insights.executive_summary(*(curated[name] for name in REPORT_PRODUCTS))


def write_refined_and_curated(
    spark: SparkSession, movies: DataFrame, credits: DataFrame, root: str, minimum: float = refine.DEFAULT_MINIMUM
) -> None:
    """Build every refined and curated table anew from raw rows.

    Crew text is read once, into ``refined/film_directors``.
    """
    lake.write_table(refine.extract_director(credits), root, "refined", "film_directors")
    master = write_master(spark, movies, lake.scan_table(spark, root, "refined", "film_directors"), root, minimum)
    publish_curated(spark, master, root)


def refine_and_publish(spark: SparkSession, root: str, minimum: float = refine.DEFAULT_MINIMUM) -> DataFrame:
    """Build every refined and curated table anew from the raw zone; counts as :func:`lake_counts`."""
    write_refined_and_curated(spark, *raw_deliveries(spark, root), root, minimum)
    return lake_counts(spark, root, minimum)


def lake_counts(spark: SparkSession, root: str, minimum: float = refine.DEFAULT_MINIMUM) -> DataFrame:
    """``(stage, name, rows)``: the cleaning funnel of the raw zone, then the rows of each table built from it."""
    movies, credits = raw_deliveries(spark, root)
    directors = lake.scan_table(spark, root, "refined", "film_directors")
    funnel = audit.quality_funnel(movies, credits, minimum, directors).select(
        F.lit("funnel").alias("stage"), F.col("step").alias("name"), "rows"
    )
    tables = _union(
        [lake.table_rows(spark, root, "refined", "movies_master").select(F.lit("movies_master").alias("name"), "rows")]
        + [lake.table_rows(spark, root, "curated", n).select(F.lit(n).alias("name"), "rows") for n in CURATED_TABLES]
    ).select(F.lit("product").alias("stage"), "name", "rows")
    return funnel.unionByName(tables)


def build_lake(
    spark: SparkSession,
    movies: DataFrame,
    credits: DataFrame,
    root: str,
    at: _dt.datetime | None = None,
    minimum: float = refine.DEFAULT_MINIMUM,
) -> DataFrame:
    """Raw → refined → curated in one run; ``(stage, name, rows)`` counts.

    Stage order is fixed and any failure propagates at once, so no later stage
    runs.  Funnel counts come from the raw zone this run wrote, product counts
    from the tables this run wrote.
    """
    ingest_raw(spark, movies, credits, root, at)
    return refine_and_publish(spark, root, minimum)


def quarantine_rejected(
    spark: SparkSession, movies: DataFrame, credits: DataFrame, root: str, minimum: float = refine.DEFAULT_MINIMUM
) -> DataFrame:
    """Write the raw movie rows the refine job drops, with their reason, and read them back."""
    lake.write_table(audit.rejected_movies(movies, credits, minimum), root, "refined", "rejected_movies")
    return lake.scan_table(spark, root, "refined", "rejected_movies")


def write_register(
    spark: SparkSession, movies: DataFrame, credits: DataFrame, root: str, minimum: float = refine.DEFAULT_MINIMUM
) -> DataFrame:
    """Write ``refined/film_register``, one record per film, and read it back."""
    lake.write_table(films.film_register(movies, credits, minimum), root, "refined", "film_register")
    return lake.scan_table(spark, root, "refined", "film_register")


def constant_dollar_trends(spark: SparkSession, register: DataFrame, prices: DataFrame, root: str, base_year: int | None = None) -> DataFrame:
    """Write ``refined/constant_dollar_films`` and from it ``curated/constant_dollar_trends``, and read the latter back."""
    lake.write_table(market.in_constant_dollars(register, prices, base_year), root, "refined", "constant_dollar_films")
    restated = lake.scan_table(spark, root, "refined", "constant_dollar_films")
    lake.write_table(market.constant_dollar_trends(restated), root, "curated", "constant_dollar_trends")
    return lake.scan_table(spark, root, "curated", "constant_dollar_trends").orderBy(*market.MARKET)


#: Columns without which a delivery cannot be refined.
NEEDED_COLUMNS = {"movies_metadata": ("id", "budget", "revenue", "release_date"), "credits": ("id", "crew")}
#: Columns that the lake adds itself.
DERIVED_COLUMNS = ("director", "profit", "roi", "release_year")


def refine_csv_delivery(
    spark: SparkSession,
    movies_path: str | list[str],
    credits_path: str | list[str],
    root: str,
    at: _dt.datetime | None = None,
    minimum: float = refine.DEFAULT_MINIMUM,
) -> DataFrame:
    """Load CSV deliveries of any column order into the raw zone, and refine them.

    Columns are taken by their header names.  Those that the library does not
    know pass through every zone as text, last in the master table; one named
    like a column that the lake adds itself gets the prefix ``delivered_``.
    If a needed column is missing, ValueError names it and no table is written.
    """
    known = {"movies_metadata": MOVIES_SCHEMA, "credits": CREDITS_SCHEMA}
    paths = dict(zip(RAW_TABLES, (movies_path, credits_path)))
    found = {name: delivered_csv.scan_csv(spark, paths[name], known[name], NEEDED_COLUMNS[name]) for name in RAW_TABLES}
    for name, df in found.items():
        found[name] = df.withColumnsRenamed({c: f"delivered_{c}" for c in (*DERIVED_COLUMNS, "ingestion_date")})
    ingest_raw(spark, found["movies_metadata"], found["credits"], root, at)
    movies, credits = raw_deliveries(spark, root)
    master = refine.movies_master(movies, credits, minimum)
    extra = [c for c in movies.columns if c not in MOVIES_SCHEMA.names]
    lake.write_table(master.select(*(c for c in master.columns if c not in extra), *extra), root, "refined", "movies_master")
    return lake.scan_table(spark, root, "refined", "movies_master")


#: Curated products that the report tables are made from.
REPORT_SOURCES = ("genre_performance", "genre_success_rate", "yearly_trends", "budget_range_analysis")


def analyze_lake(spark: SparkSession, root: str) -> DataFrame:
    """Run the genre stage and the report on an existing lake; ``(product, rows)`` per written table.

    Reads only the master table and the curated products as they are stored,
    so a lake without its raw zone will do.  Other tables stay as they were.  A
    missing table raises ValueError with its name, before anything is written.
    """
    master = lake.existing_table(spark, root, "refined", "movies_master")
    curated = {name: lake.existing_table(spark, root, "curated", name) for name in REPORT_SOURCES}
    genre_rows = run_genre_analysis(spark, master, root)
    write_tables(report_tables(master, curated), root, "report")
    return genre_rows.unionByName(_written_counts(spark, root, "report", REPORT_TABLES, "product"))
