"""One run per report or table, over a directory of delivered Parquet tables.

Every function takes ``(spark, source_dir)``: ``source_dir`` holds
``movies_metadata.parquet``, ``credits.parquet`` and ``genre_catalog.parquet``.
Functions return a lazy DataFrame.  Runs that write lake tables write under a
fresh root inside the shared ``spark.checkpoint.dir`` folder and return what
they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from cinelake import session
from cinelake.operators import audit, backtest, cast, drivers, forecast, genres, insights, market, master_columns, outlook, portfolio, products, refine
from cinelake.plans import jobs
from cinelake.sources import lake

# Load time used by runs that stamp rows, so that repeated runs are comparable.
FIXED_LOAD_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def deliveries(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, source_dir, "movies_metadata"), read_source(spark, source_dir, "credits")


def _written_master(spark: SparkSession, master: DataFrame, label: str) -> DataFrame:
    """Write a master table once and read it back, so that every product of a
    run starts from columnar, pruned Parquet instead of re-parsing credits."""
    root = session.scratch_root(spark, label)
    lake.write_table(master, root, "refined", "movies_master")
    return lake.scan_table(spark, root, "refined", "movies_master")


# Master columns that products, leaderboards and audits read; runs that return
# master rows themselves use the full master.
PRODUCT_COLUMNS = (
    "id", "title", "original_language", "genres", "belongs_to_collection", "budget", "revenue", "release_date",
    "director", "profit", "roi", "release_year",
)


def movies_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master rows with all columns, as a lazy plan."""
    return refine.movies_master(*deliveries(spark, source_dir))


def master_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master rows, materialized with only the columns products read."""
    movies, credits = deliveries(spark, source_dir)
    master = refine.movies_master(movies, credits).select(*PRODUCT_COLUMNS)
    return _written_master(spark, master, "master")


def single_pass_master_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master rows as a lazy plan, for runs that read them exactly once:
    there the crew text is parsed once anyway, and writing it first only adds
    a job."""
    movies, credits = deliveries(spark, source_dir)
    return refine.movies_master(movies, credits).select(*PRODUCT_COLUMNS)


def legacy_master_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return refine.movies_master_legacy(*deliveries(spark, source_dir)).select(*PRODUCT_COLUMNS)


# --- refine steps -----------------------------------------------------------

def keep_numeric_ids(spark, source_dir):
    return refine.keep_numeric_ids(read_source(spark, source_dir, "movies_metadata"))


def coerce_types(spark, source_dir):
    return refine.coerce_types(keep_numeric_ids(spark, source_dir))


def keep_valid_financials(spark, source_dir):
    return refine.keep_valid_financials(coerce_types(spark, source_dir))


def extract_director(spark, source_dir):
    return refine.extract_director(read_source(spark, source_dir, "credits"))


def extract_director_legacy(spark, source_dir):
    return refine.extract_director_legacy(read_source(spark, source_dir, "credits"))


def with_returns(spark, source_dir):
    return refine.with_returns(keep_valid_financials(spark, source_dir))


def with_release_year(spark, source_dir):
    return refine.with_release_year(keep_valid_financials(spark, source_dir))


def attach_director(spark, source_dir):
    movies, credits = deliveries(spark, source_dir)
    return refine.attach_director(refine.valid_films(movies), refine.extract_director(credits))


# --- master columns -----------------------------------------------------------

def with_profitable_flag(spark, source_dir):
    return master_columns.with_profitable_flag(movies_master(spark, source_dir))


def with_market_band(spark, source_dir):
    return master_columns.with_market_band(movies_master(spark, source_dir))


def with_genre_band(spark, source_dir):
    return master_columns.with_genre_band(movies_master(spark, source_dir))


def with_decade(spark, source_dir):
    return master_columns.with_decade(movies_master(spark, source_dir))


# --- genre rows ------------------------------------------------------------------

def leading_genres(spark, source_dir):
    return genres.leading_genres(single_pass_master_of(spark, source_dir), 1)


def leading_three_genres(spark, source_dir):
    return genres.leading_genres(single_pass_master_of(spark, source_dir), 3)


def all_genres(spark, source_dir):
    return genres.all_genres(single_pass_master_of(spark, source_dir))


def leading_genres_legacy(spark, source_dir):
    return genres.leading_genres_legacy(legacy_master_of(spark, source_dir))


def genre_roi_distribution(spark, source_dir):
    return genres.genre_roi_distribution(leading_genres(spark, source_dir))


# --- curated products --------------------------------------------------------------

def director_performance(spark, source_dir):
    return products.director_performance(master_of(spark, source_dir))


def director_performance_approx(spark, source_dir):
    return products.director_performance(master_of(spark, source_dir), exact=False)


def genre_performance(spark, source_dir):
    return products.genre_performance(master_of(spark, source_dir))


def genre_performance_approx(spark, source_dir):
    return products.genre_performance(master_of(spark, source_dir), exact=False)


def genre_performance_first_three(spark, source_dir):
    return products.genre_performance(master_of(spark, source_dir), n=3)


def genre_performance_legacy(spark, source_dir):
    return products.genre_performance_rows(leading_genres_legacy(spark, source_dir))


def yearly_trends(spark, source_dir):
    return products.yearly_trends(master_of(spark, source_dir))


def yearly_trends_approx(spark, source_dir):
    return products.yearly_trends(master_of(spark, source_dir), exact=False)


def genre_success_rate(spark, source_dir):
    return products.genre_success_rate(single_pass_master_of(spark, source_dir))


def genre_success_rate_first_three(spark, source_dir):
    return products.genre_success_rate(single_pass_master_of(spark, source_dir), n=3)


def budget_range_analysis(spark, source_dir):
    return products.budget_range_analysis(master_of(spark, source_dir))


def budget_range_analysis_approx(spark, source_dir):
    return products.budget_range_analysis(master_of(spark, source_dir), exact=False)


def genre_performance_all(spark, source_dir):
    return products.genre_performance_all(single_pass_master_of(spark, source_dir))


def genre_decade_analysis(spark, source_dir):
    return products.genre_decade_analysis(single_pass_master_of(spark, source_dir))


def genre_budget_analysis(spark, source_dir):
    return products.genre_budget_analysis(single_pass_master_of(spark, source_dir))


def genre_year_trends(spark, source_dir):
    return products.genre_year_trends(master_of(spark, source_dir))


def language_performance(spark, source_dir):
    return products.language_performance(master_of(spark, source_dir))


def director_consistency(spark, source_dir):
    return products.director_consistency(master_of(spark, source_dir))


def collection_performance(spark, source_dir):
    return products.collection_performance(master_of(spark, source_dir))


def release_month_performance(spark, source_dir):
    return products.release_month_performance(master_of(spark, source_dir))


def genre_pair_performance(spark, source_dir):
    return products.genre_pair_performance(master_of(spark, source_dir))


# --- leaderboards and report figures --------------------------------------------------

def top_directors(spark, source_dir):
    return insights.top_directors(director_performance(spark, source_dir))


def top_genres_by_median(spark, source_dir):
    return insights.top_genres_by_median(genre_performance(spark, source_dir))


def top_genres_by_mean(spark, source_dir):
    return insights.top_genres_by_mean(genre_performance_all(spark, source_dir))


def top_genres_by_volume(spark, source_dir):
    return insights.top_genres_by_volume(products.genre_volumes(single_pass_master_of(spark, source_dir)))


def director_leaders(spark, source_dir):
    return insights.director_leaders(products.director_totals(single_pass_master_of(spark, source_dir)))


def year_leaders(spark, source_dir):
    return insights.year_leaders(yearly_trends(spark, source_dir))


def genre_leaders(spark, source_dir):
    return insights.genre_leaders(genre_performance_all(spark, source_dir))


def genre_opportunities(spark, source_dir):
    return insights.genre_opportunities(products.genre_totals(single_pass_master_of(spark, source_dir)))


def genre_risk_tiers(spark, source_dir):
    return insights.genre_risk_tiers(genre_success_rate(spark, source_dir))


def budget_strategy(spark, source_dir):
    return insights.budget_strategy(budget_range_analysis(spark, source_dir))


def market_series(spark, source_dir):
    return insights.market_series(yearly_trends(spark, source_dir))


def roi_of_top_genres(spark, source_dir):
    m = master_of(spark, source_dir)
    dist = genres.genre_roi_distribution(genres.leading_genres(m, 1))
    return insights.roi_of_top_genres(dist, products.genre_volumes(m))


def _spread(spark, source_dir, exact):
    m = master_of(spark, source_dir)
    dist = genres.genre_roi_distribution(genres.leading_genres(m, 1))
    return insights.spread_of_top_genres(dist, products.genre_volumes(m), exact=exact)


def genre_roi_spread(spark, source_dir):
    return _spread(spark, source_dir, True)


def genre_roi_spread_approx(spark, source_dir):
    return _spread(spark, source_dir, False)


def genre_budget_matrix(spark, source_dir):
    m = master_of(spark, source_dir)
    return insights.genre_budget_matrix(m, products.genre_performance(m))


def top_genre_per_decade(spark, source_dir):
    return insights.top_genre_per_decade(genre_decade_analysis(spark, source_dir))


def executive_summary(spark, source_dir):
    m = master_of(spark, source_dir)
    return insights.executive_summary(
        products.director_totals(m),
        products.yearly_trends(m),
        products.genre_totals(m),
        products.genre_success_rate(m),
        products.budget_range_analysis(m),
    )


# --- film register and what follows from it --------------------------------------------

def film_register(spark, source_dir):
    """One record per film, written to the refined zone of a fresh lake."""
    return jobs.write_register(spark, *deliveries(spark, source_dir), session.scratch_root(spark, "register"))


def cast_performance(spark, source_dir):
    """Returns of the films of every actor with at least three."""
    return cast.cast_performance(film_register(spark, source_dir), read_source(spark, source_dir, "credits"))


def _written_projects(spark, source_dir):
    root = session.scratch_root(spark, "projects")
    lake.write_table(outlook.unreleased_projects(*deliveries(spark, source_dir)), root, "refined", "projects")
    return lake.scan_table(spark, root, "refined", "projects")


def project_outlook(spark, source_dir):
    """Every unreleased project beside the past of its director, genre and budget band."""
    return outlook.project_outlook(_written_projects(spark, source_dir), film_register(spark, source_dir))


def investment_portfolio(spark, source_dir):
    """Unreleased projects, with those chosen that promise the most profit for 100 million dollars."""
    return portfolio.investment_portfolio(project_outlook(spark, source_dir))


def success_forecast(spark, source_dir):
    """Chance of a profit of every unreleased project, with later released films as a check."""
    credits = read_source(spark, source_dir, "credits")
    return forecast.success_forecast(film_register(spark, source_dir), _written_projects(spark, source_dir), credits)


def strategy_backtest(spark, source_dir):
    """The best genre and budget band so far against each year's market."""
    return backtest.strategy_backtest(master_of(spark, source_dir))


def studio_benchmark(spark, source_dir):
    """Every production company with at least three films against its markets."""
    return market.studio_benchmark(film_register(spark, source_dir))


def return_drivers(spark, source_dir):
    """How much each director, genre, budget band, decade and language adds to a film's returns."""
    return drivers.return_drivers(film_register(spark, source_dir))


def constant_dollar_trends(spark, source_dir):
    """Budgets and returns by decade and band, in dollars of the latest year with a price level."""
    root = session.scratch_root(spark, "constant-dollars")
    register = jobs.write_register(spark, *deliveries(spark, source_dir), root)
    return jobs.constant_dollar_trends(spark, register, read_source(spark, source_dir, "price_index"), root)


# --- audits ----------------------------------------------------------------------------

def quality_funnel(spark, source_dir):
    movies, credits = deliveries(spark, source_dir)
    return audit.quality_funnel(movies, credits)


def master_profile(spark, source_dir):
    return audit.master_profile(single_pass_master_of(spark, source_dir))


def genre_coverage(spark, source_dir):
    return audit.genre_coverage(all_genres(spark, source_dir))


def product_row_counts(spark, source_dir):
    return audit.product_row_counts(master_of(spark, source_dir))


def headline_metrics(spark, source_dir):
    return audit.headline_metrics(master_of(spark, source_dir))


def headline_metrics_approx(spark, source_dir):
    return audit.headline_metrics(master_of(spark, source_dir), exact=False)


def genre_name_audit(spark, source_dir):
    return audit.genre_name_audit(single_pass_master_of(spark, source_dir), read_source(spark, source_dir, "genre_catalog"))


# --- lake jobs -------------------------------------------------------------------------

def stamp_ingestion(spark, source_dir):
    return lake.stamp_ingestion(read_source(spark, source_dir, "movies_metadata"), FIXED_LOAD_TIME)


def zone_table_roundtrip(spark, source_dir):
    root = session.scratch_root(spark, "roundtrip")
    lake.write_table(read_source(spark, source_dir, "credits"), root, "raw", "credits")
    return lake.scan_table(spark, root, "raw", "credits")


def ingest_raw(spark, source_dir):
    movies, credits = deliveries(spark, source_dir)
    return jobs.ingest_raw(spark, movies, credits, session.scratch_root(spark, "ingest"), FIXED_LOAD_TIME)


def _refined_lake(spark, source_dir, label):
    root = session.scratch_root(spark, label)
    movies, credits = deliveries(spark, source_dir)
    return root, jobs.write_master(spark, movies, refine.extract_director(credits), root)


def refine_master(spark, source_dir):
    return _refined_lake(spark, source_dir, "refine")[1]


def publish_curated(spark, source_dir):
    root, master = _refined_lake(spark, source_dir, "curate")
    return jobs.publish_curated(spark, master, root)


def run_genre_analysis(spark, source_dir):
    root, master = _refined_lake(spark, source_dir, "genres")
    return jobs.run_genre_analysis(spark, master, root)


def investment_report(spark, source_dir):
    root, master = _refined_lake(spark, source_dir, "report")
    return jobs.investment_report(spark, master, root)


def build_lake(spark, source_dir):
    movies, credits = deliveries(spark, source_dir)
    return jobs.build_lake(spark, movies, credits, session.scratch_root(spark, "lake"), FIXED_LOAD_TIME)


def rejected_movies(spark, source_dir):
    movies, credits = deliveries(spark, source_dir)
    return jobs.quarantine_rejected(spark, movies, credits, session.scratch_root(spark, "quarantine"))


def analyze_lake(spark, source_dir):
    """Genre stage and report on a lake that was built before, from its tables as stored."""
    root = session.scratch_root(spark, "analysis")
    jobs.build_lake(spark, *deliveries(spark, source_dir), root, FIXED_LOAD_TIME)
    return jobs.analyze_lake(spark, root)
