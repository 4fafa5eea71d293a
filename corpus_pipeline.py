"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before
it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import jaccard, mixing, packing, quality, toxicity
from cinelake.session import scratch_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the severity model does not call toxic."""
    model = toxicity.fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where("NOT toxic").select(docs.columns)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier does not take for junk."""
    model = quality.fit_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where(F.col("score") >= quality.KEEP_FROM).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number of each row's own: a doc_id may be null or repeated.

    In a stored table it follows from the row's file and place in it, so each
    reading gives the same numbers, however the files are split among tasks.
    """
    if not docs.inputFiles():
        return docs.withColumn("_row", F.monotonically_increasing_id())
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    # One row per file of the table, which the driver lists anyway.
    files = docs.select(F.col("_metadata.file_path").alias("_file")).distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")))
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, (F.shiftleft(F.col("_number").cast("long"), 40) + F.col("_place")).alias("_row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates: the one with the smallest doc_id.

    Rows without a doc_id belong to classes like all others, and come last in
    them.  Texts without words are alike only in repeated rows of one doc_id.
    """
    rows = _numbered(docs)
    classes = jaccard.near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    named = classes.join(rows.select("_row", "doc_id"), "_row")
    wordless = F.col("n_shingles") == 0
    same = [F.when(~wordless, F.col("component_id")), F.when(wordless, F.col("doc_id")), F.when(wordless & F.col("doc_id").isNull(), F.col("_row"))]
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = named.groupBy(*(c.alias(f"_same{i}") for i, c in enumerate(same))).agg(F.min(order).alias("first")).select("first._row")
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources come near their target weights.

    A document of which the mix takes a part is in when that is at least half.
    """
    rows = _numbered(docs)
    # Rows that share a doc_id, or have none, are spread by their texts.
    spread = rows.withColumn("doc_id", F.xxhash64("doc_id", "text"))
    copies = mixing.mix_sources(spread, keep=["_row"]).where("size > 0").select("_row", F.round(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    taken = rows.join(copies.where("_copies > 0"), "_row")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    root = scratch_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
