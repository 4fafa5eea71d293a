"""Mix sources to target weights by Sainte-Laguë apportionment.

Each source gets a number of equal word blocks by highest quotients, and
splits it over its shards in the same way.  Every shard takes its blocks from
a seeded order of its documents.  Only ids and sizes are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Weights of the sources in name order; they repeat.
WEIGHTS = (5, 2, 1)
#: No source and no document is taken more often than this.
MOST_REPEATS = 3
BLOCK_WORDS = 128
#: Documents of a source that one shard holds, about.
SHARD_DOCUMENTS = 2_000
SEED = 17

_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Target words of each source: a share of all words by weight, at most ``most`` times its own.

    ``sizes`` has source, documents and source_size, one row per source.  What
    a source cannot take goes to the others by weight.  In order of their
    limit per weight, sources are full up to some point; the rest share what
    is left in proportion.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn + 1).cast("int")))
    weighted = weighted.withColumn("limit", (most * F.col("source_size")).cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / sharing)
    # The level rises with each source that is full and falls after the first that is not.
    reached = F.max("level").over(everyone)
    return level.withColumn("target", F.least("limit", F.coalesce(reached, F.lit(0.0)) * F.col("weight"))).drop("weight", "limit", "level")


def apportion(claims: DataFrame, group: list[Column], claim: str, seats: Column, tie: list[Column]) -> DataFrame:
    """Add ``quota``: whole seats per row in proportion to ``claim``, by Sainte-Laguë.

    Seat k + 1 of a row has the quotient claim / (2k + 1), and each group's
    highest quotients win.  Only seats near a row's exact share are in doubt,
    so just those are ranked, a few per row.
    """
    whole = Window.partitionBy(*group)
    shares = claims.withColumn("_seats", seats).withColumn("_rows", F.count(F.lit(1)).over(whole)).withColumn("_all", F.sum(claim).over(whole))
    share = F.when(F.col("_all") > 0, F.col(claim) / F.col("_all")).otherwise(0.0)
    # Rounding all shares misses the seats by half a seat per row at most; that moves a row by its part of it.
    doubt = F.ceil(share * F.col("_rows")) + 2
    shares = shares.withColumn("_sure", F.greatest(F.lit(0), F.floor(share * F.col("_seats")) - doubt).cast("long"))
    shares = shares.withColumn("_last", (F.ceil(share * F.col("_seats")) + doubt).cast("long"))
    shares = shares.withColumn("_open", F.col("_seats") - F.sum("_sure").over(whole))
    rows = shares.withColumn("_k", F.explode(F.sequence("_sure", "_last")))
    rank = F.row_number().over(whole.orderBy(F.desc(F.col(claim) / (2 * F.col("_k") + 1)), *tie, "_k"))
    won = ((rank <= F.col("_open")) & (F.col(claim) > 0)).cast("long")
    return rows.withColumn("_won", won).groupBy(*claims.columns).agg((F.first("_sure") + F.sum("_won")).alias("quota"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, block_words: int = BLOCK_WORDS,
                shard_documents: int = SHARD_DOCUMENTS, seed: int = SEED, keep: Sequence[str] = ()) -> DataFrame:
    """How many words of each document the mix takes.

    Returns doc_id, size, source_size, target (words wanted of the source) and
    taken, with repeats counted.  A shard that needs more words than it has
    takes all its documents again; of the last pass it takes the first
    documents of the seeded order, and cuts one of them.  Null texts have size
    0 and are never taken; null is a source of its own, last in name order.
    Repeated rows each count.  A source that is to give less than one block
    gives its target to the word.  The columns named in ``keep`` come back
    too; others are ignored.
    """
    own = ("doc_id", "size", "source_size", "target", "taken")
    kept = {f"_kept{i}": name for i, name in enumerate(keep) if name not in own}
    sized = docs.select(*(F.col(name).alias(alias) for alias, name in kept.items()), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count().alias("size"))
    totals = sized.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    quotas = apportion(targets, [F.lit(0)], "target", blocks, [F.col("source").asc_nulls_last()]).withColumnRenamed("quota", "source_quota")
    named = quotas.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "documents", "source_size", "target", "source_quota")

    # A large source is split into shards, so none of its windows grows with it.
    named_rows = sized.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).join(named, "key")
    place = F.xxhash64(F.lit(seed), "doc_id")
    # Dealt by source alone, as the join may leave them, a large source would lie in one task.
    sharded = named_rows.withColumn("shard", F.pmod(place, F.ceil(F.col("documents") / shard_documents))).repartition("key", "shard")
    shards = sharded.groupBy("key", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"),
                                                  F.try_divide(F.first("target"), F.first("source_size")).alias("part"), (F.first("target") < block_words).alias("small"))
    shards = apportion(shards, [F.col("key")], "shard_size", F.col("source_quota"), [F.col("shard")]).select("key", "shard", "shard_size", "quota", "part", "small")

    order = Window.partitionBy("key", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = sharded.withColumn("start", start).join(shards.hint("shuffle_hash"), ["key", "shard"])
    asked = F.when(F.col("small"), F.round(F.coalesce("part", F.lit(0)) * F.col("shard_size")).cast("long")).otherwise(F.col("quota") * block_words)
    words = F.least(asked, most * F.col("shard_size"))
    passes = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    rest = words - passes * F.col("shard_size")
    last_pass = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return placed.select(*(F.col(alias).alias(name) for alias, name in kept.items()), "doc_id", "size", "source_size", "target", (passes * F.col("size") + last_pass).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table to the sources' weights."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
