"""Connected components of a graph whose links are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake import session


def _smallest(links: DataFrame) -> DataFrame:
    """Per node, the smallest of itself and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that its links lead to.

    ``links`` has the long columns a and b; loops and repeated links do no
    harm.  Each round joins every node's neighbours to its smallest one, from
    both sides, so paths shrink geometrically.  Rounds are cut by checkpoints,
    so a lost executor costs one round at most.  Returns (node, component).
    """
    session.checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        # Larger neighbours go to the smallest node around.
        low = _smallest(links)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        # Smaller neighbours, and the node itself, go to the smallest of them.
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        stars = larger.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("l"))
        links = stars.select("l.a", "l.b").where("a > b").distinct().checkpoint()
        sums = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == state:
            break
        state = sums
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
