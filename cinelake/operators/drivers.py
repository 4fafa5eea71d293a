"""What drives returns: the effect of each trait of a film when its other traits are equal.

A ridge regression of log(revenue / budget) on director, genres, budget band,
decade and language.  A film has at most one director, so for given effects of
the other traits each director's effect follows from sums over their own films.
Putting that into the normal equations leaves a system over the other traits
only, a few hundred, however many films and directors there are.  Spark sums
its entries; the solution is exact, without iterations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake import session
from cinelake.functions import bands, literals

RESULT = "factor string, value string, films bigint, multiplier double"
#: The constant is a trait of every film, and the only one without a penalty.
CONSTANT = "constant"


def _trait(factor: str, value: Column) -> Column:
    return F.struct(F.lit(factor).alias("factor"), value.cast("string").alias("value"))


def return_drivers(register: DataFrame, penalty: float = 10.0, most_traits: int = 3000) -> DataFrame:
    """One row per trait: its films, and the factor by which it multiplies revenue / budget.

    The effects minimise the squared errors plus ``penalty`` times the squared
    effects, so traits of few films stay near 1.  A null is no trait.  An empty
    register gives no rows.  More than ``most_traits`` traits besides directors
    raise ValueError, as their system would no longer fit one machine.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0, or the effects are not unique")
    spark = register.sparkSession
    single = F.array(
        _trait(CONSTANT, F.lit("")),
        _trait("budget_range", bands.market_band(F.col("budget"))),
        _trait("decade", bands.decade_label(F.col("release_year"))),
        _trait("original_language", F.col("original_language")),
    )
    genres = F.transform(F.array_distinct(literals.genre_names(F.col("genres"))), lambda name: _trait("genre", name))
    traits = F.filter(F.concat(single, genres), lambda t: t["value"].isNotNull())
    session.checkpoint_dir(spark)
    films = register.select("director", F.log(F.col("revenue") / F.col("budget")).alias("y"), traits.alias("traits")).checkpoint()

    # Per director and trait: films and the sum of y.  Null holds the films without a director.
    held = films.select("director", "y", F.explode("traits").alias("t")).groupBy("director", "t").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")).checkpoint()
    totals = held.groupBy("t").agg(F.sum("n").alias("n"), F.sum("y").alias("y")).limit(most_traits + 2).collect()
    if len(totals) > most_traits + 1:
        raise ValueError(f"more than {most_traits} traits besides directors")
    if not totals:
        return spark.createDataFrame([], RESULT)
    place = {tuple(row.t): i for i, row in enumerate(totals)}
    constant = place[CONSTANT, ""]

    # What a director's own effect takes up: their sums, shrunk by the penalty.
    constants = held.where((F.col("t.factor") == CONSTANT) & F.col("director").isNotNull())
    directors = constants.select("director", F.col("n").alias("films"), F.col("y").alias("total"))
    by_director = held.drop("y").join(directors, "director")
    shrunk = F.col("films") + F.lit(float(penalty))
    taken = by_director.groupBy("t").agg(F.sum(F.col("n") * F.col("total") / shrunk).alias("y")).collect()
    right = np.array([row.y for row in totals])
    for row in taken:
        right[place[tuple(row.t)]] -= row.y

    # A film has a handful of traits, and a director at most one entry per trait, so neither list of pairs grows with a director's films.
    pairs = films.select(F.explode("traits").alias("a"), "traits").select("a", F.explode("traits").alias("b"), F.lit(1.0).alias("w"))
    lists = by_director.groupBy("director", shrunk.alias("s")).agg(F.collect_list(F.struct("t", "n")).alias("held"))
    shared = lists.select("s", "held", F.explode("held").alias("a")).select("s", "a", F.explode("held").alias("b"))
    minus = shared.select(F.col("a.t").alias("a"), F.col("b.t").alias("b"), (-F.col("a.n") * F.col("b.n") / F.col("s")).alias("w"))
    left = np.diag([0.0 if i == constant else float(penalty) for i in range(len(totals))])
    for row in pairs.unionByName(minus).groupBy("a", "b").agg(F.sum("w").alias("w")).toLocalIterator():
        left[place[tuple(row.a)], place[tuple(row.b)]] += row.w
    effects = np.linalg.solve(left, right)

    found = [(*row.t, row.n, float(np.exp(effects[i]))) for i, row in enumerate(totals) if i != constant]
    others = spark.createDataFrame(found, RESULT)
    known = spark.createDataFrame([(row.t, float(effects[i])) for i, row in enumerate(totals)], "t struct<factor string, value string>, effect double")
    # At most ``most_traits`` rows.
    explained = by_director.join(F.broadcast(known), "t").groupBy("director", "films", "total").agg(F.sum(F.col("n") * F.col("effect")).alias("explained"))
    own = explained.select(
        F.lit("director").alias("factor"), F.col("director").alias("value"), "films", F.exp((F.col("total") - F.col("explained")) / shrunk).alias("multiplier"))
    return own.unionByName(others)
