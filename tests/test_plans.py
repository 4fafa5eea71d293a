"""Plan checks: no Python on executors, pruned scans, one crew parse."""

from pyspark.sql import functions as F

from cinelake.operators import audit, genres, products, refine
from cinelake.plans import runs
from cinelake.sources import lake
from tests.conftest import data_dir
from tests.fixtures import edge_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark):
    folder = data_dir("sf0.001")
    movies, credits = runs.deliveries(spark, folder)
    master = refine.movies_master(movies, credits)
    for df in (master, products.director_performance(master), products.genre_decade_analysis(master),
               audit.genre_name_audit(master, runs.read_source(spark, folder, "genre_catalog"))):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_added_products_run_without_python(spark):
    master = refine.movies_master(*runs.deliveries(spark, data_dir("sf0.001")))
    for build in (products.genre_year_trends, products.language_performance, products.director_consistency,
                  products.collection_performance, products.release_month_performance):
        plan = _plan(build(master))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_product_scan_reads_only_needed_columns(spark):
    master = runs.master_of(spark, data_dir("sf0.001"))
    plan = products.director_performance(master)._jdf.queryExecution().executedPlan().toString()
    assert "overview" not in plan and "tagline" not in plan


def test_credits_scan_is_pruned_to_id_and_crew(spark):
    movies, credits = runs.deliveries(spark, data_dir("sf0.001"))
    plan = refine.extract_director(credits)._jdf.queryExecution().executedPlan().toString()
    assert "cast:" not in plan


def test_curated_products_share_their_passes_over_the_master(spark, scratch):
    films = refine.movies_master(*edge_tables(spark))
    # Made-up rows: repeated films, and films that lack a value that products group by or add up.
    gaps = [films.withColumn(c, F.lit(None).cast(films.schema[c].dataType)) for c in ("director", "release_year", "budget", "genres", "roi")]
    for part in [films, films, *gaps]:
        lake.append_rows(part, scratch, "refined", "movies_master")
    master = lake.scan_table(spark, scratch, "refined", "movies_master")
    built = audit.curated_products(master)
    # The others follow from stored measures and medians.
    assert [name for name, df in built.items() if df.inputFiles()] == ["genre_roi_distribution"]
    assert all(df.count() for df in built.values())
    alone = {name: getattr(products, name)(master) for name in built if name != "genre_roi_distribution"}
    alone["genre_roi_distribution"] = genres.genre_roi_distribution(genres.leading_genres(master, 1))
    for name, df in built.items():
        assert df.dtypes == alone[name].dtypes
        assert sorted(map(str, df.collect())) == sorted(map(str, alone[name].collect())), name
