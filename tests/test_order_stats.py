"""Distributed order statistics against a brute-force sort."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.operators import order_stats


def lower_median(values):
    s = sorted(values)
    return s[math.ceil(len(s) / 2) - 1]


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(11)
    rows = []
    # One hot group with a third of the rows and many repeats, plus small groups.
    for _ in range(3000):
        rows.append(("hot", float(rnd.randint(-50, 50))))
    for g in range(200):
        for _ in range(rnd.randint(1, 12)):
            rows.append((f"g{g:03d}", rnd.uniform(-1, 5)))
    rows.append(("nulls", None))
    rows.append(("nulls", 3.0))
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_lower_median_matches_sort(skewed):
    rows, df = skewed
    got = {r.g: r.m for r in order_stats.lower_median(df, ["g"], "v", "m").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: lower_median(vs) for g, vs in groups.items()}


def test_lower_median_without_keys(skewed):
    rows, df = skewed
    got = order_stats.lower_median(df, [], "v", "m").collect()[0].m
    assert got == lower_median([v for _, v in rows if v is not None])


def test_interpolated_quantiles_match_numpy(skewed):
    rows, df = skewed
    got = {r.g: r for r in order_stats.interpolated_quantiles(df, ["g"], "v", {"q1": 0.25, "q3": 0.75}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, vs in groups.items():
        assert got[g].rows == len(vs)
        assert got[g].q1 == pytest.approx(np.quantile(vs, 0.25), abs=1e-12)
        assert got[g].q3 == pytest.approx(np.quantile(vs, 0.75), abs=1e-12)


def test_same_answer_with_one_or_many_partitions(spark, skewed):
    rows, df = skewed
    one = order_stats.lower_median(df.coalesce(1), ["g"], "v", "m").collect()
    many = order_stats.lower_median(df.repartition(7), ["g"], "v", "m").collect()
    assert sorted(one) == sorted(many)


def test_empty_input(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert order_stats.lower_median(df, ["g"], "v", "m").count() == 0
    assert order_stats.lower_median(df, [], "v", "m").collect()[0].m is None


@pytest.mark.parametrize("cached", [True, False])
def test_medians_of_many_values_need_no_exchange_reuse(spark, cached):
    """A million distinct values, so the ranges are sampled, from input that is read anew for each use."""
    df = spark.range(0, 1_000_000, numPartitions=8).select((F.col("id") % 3).alias("g"), (F.xxhash64("id") / 1e9).alias("v"))
    expected = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY v)").alias("m")).collect()}
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = df.cache() if cached else df
        found = {r["g"]: r["m"] for r in order_stats.lower_median(df, ["g"], "v", "m").collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
        df.unpersist()
    assert found == expected
