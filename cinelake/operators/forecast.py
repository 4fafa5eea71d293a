"""How likely a film is to make a profit, learned from films released before it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import session
from cinelake.functions import bands, literals
from cinelake.operators import cast, films

#: Slots that traits are hashed to.
TRAIT_SLOTS = 1 << 13
#: Weight of the penalty on large coefficients: traits of few films say little.
REGULARISATION = 0.05


def _traits() -> Column:
    """What is known of a film before its release, as texts such as 'director=Ann Lee'; unknown traits are left out."""
    named = lambda name, value: F.concat(F.lit(f"{name}="), value.cast("string"))
    each = lambda name, values: F.transform(values, lambda v: named(name, v))
    single = F.array(
        named("director", F.col("director")), named("language", F.col("original_language")),
        named("month", F.month("release_date")), named("budget", bands.market_band(F.col("budget"))))
    companies = F.transform(literals.parse_record_list(F.col("production_companies"), literals.GENRE_RECORD), lambda r: r["id"])
    parts = [single, each("genre", literals.genre_names(F.col("genres"))), each("company", companies), each("actor", F.col("actors"))]
    empty = F.array().cast("array<string>")
    return F.array_distinct(F.array_compact(F.concat(*[F.coalesce(p, empty) for p in parts])))


def _known_before_release(rows: DataFrame, credits: DataFrame) -> DataFrame:
    """``rows`` with the feature vector that the forecast reads."""
    people = cast.film_people(credits).where(F.col("id") != films.UNASSIGNED)
    actors = people.groupBy("id").agg(F.collect_set("person_id").alias("actors"))
    described = rows.join(actors, "id", "left").withColumn("traits", _traits()).withColumn("size", F.log10("budget") / 10)
    hashed = HashingTF(numFeatures=TRAIT_SLOTS, binary=True, inputCol="traits", outputCol="slots").transform(described)
    return VectorAssembler(inputCols=["slots", "size"], outputCol="features").transform(hashed)


def success_forecast(register: DataFrame, projects: DataFrame, credits: DataFrame, holdout_from: int = 2015) -> DataFrame:
    """Chance of a profit for every project, and for released films from ``holdout_from`` on as a check.

    The model, a penalised logistic regression, learns from films released
    before ``holdout_from``, and reads only what is known before a release:
    budget, genres, director, cast, companies, language and month.  Without
    both gains and losses among those films, each film gets their smoothed
    share of gains.

    Columns: id, title, success (null for projects), probability.
    """
    released = films.released(register)
    columns = ["id", "title", "director", "original_language", "release_date", "budget", "genres", "production_companies"]
    success = (F.col("roi") > 0).alias("success")
    past = released.where(F.col("release_year") < holdout_from).select(*columns, success)
    asked = released.where(F.col("release_year") >= holdout_from).select(*columns, success).unionByName(
        projects.select(*columns, F.lit(None).cast("boolean").alias("success")))
    seen = past.agg(F.count_if("success").alias("gains"), F.count_if(~F.col("success")).alias("losses")).first()
    if not seen["gains"] or not seen["losses"]:
        share = (seen["gains"] + 1) / (seen["gains"] + seen["losses"] + 2)
        return asked.select("id", "title", "success", F.lit(share).alias("probability"))
    # Stored once: each step of the fit reads them, and the traits are read from long lists.
    session.checkpoint_dir(register.sparkSession)
    rows = past.withColumn("is_past", F.lit(True)).unionByName(asked.withColumn("is_past", F.lit(False)))
    known = _known_before_release(rows, credits).select("id", "title", "success", "is_past", "features").checkpoint()
    lessons = known.where("is_past").select("features", F.col("success").cast("double").alias("label"))
    model = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=20).fit(lessons)
    scored = model.transform(known.where("NOT is_past"))
    return scored.select("id", "title", "success", vector_to_array("probability")[1].alias("probability"))
