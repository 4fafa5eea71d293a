"""Stages of the corpus pipeline: rows whose doc_id is null or repeated (all texts made up), and whole runs over the shared tables."""

import collections

import corpus_pipeline
from tests.conftest import data_dir
from tests.llm.test_corpus_operators import words

SCHEMA = "doc_id long, text string, source string"


def test_one_row_of_each_class_stays(spark):
    a, b, c, d = (" ".join(words(seed, 40)) for seed in range(4))
    rows = [(7, a, "s"), (7, a, "s"), (3, a, "s"), (None, a, "s"), (None, b, "s"), (None, b + " more", "s"), (5, c, "s"), (5, d, "s"), (8, "", "s"), (8, "", "s"), (9, None, "s")]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    left = collections.Counter((r["doc_id"], (r["text"] or "").removesuffix(" more")) for r in found)
    assert left == {(3, a): 1, (None, b): 1, (5, c): 1, (5, d): 1, (8, ""): 1, (9, ""): 1}


def test_mix_repeats_rows_not_pairs_of_rows(spark):
    rows = [(1, " ".join(words(1, 50)), "s")] * 40 + [(None, " ".join(words(i, 50)), "s") for i in range(40)]
    found = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert 70 <= len(found) <= 90
    assert any(r["doc_id"] is None for r in found)


def test_filters_drop_what_the_labels_reject(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}

    def kept(stage, rejected):
        left = {r["doc_id"] for r in stage(spark, docs, folder).select("doc_id").collect()}
        share = lambda ids: len(left & ids) / len(ids)
        bad = {i for i, r in labels.items() if rejected(r)}
        return share(bad), share(set(labels) - bad)

    for stage, rejected in ((corpus_pipeline.drop_toxic, lambda r: r["toxic"] == 1), (corpus_pipeline.drop_junk, lambda r: r["quality"] == 0)):
        bad, good = kept(stage, rejected)
        assert bad <= 0.2 and good >= 0.95


def test_the_last_stage_fills_sequences_without_gaps(spark):
    folder = data_dir("sf0.001")
    pieces = corpus_pipeline.run(spark, folder).collect()
    delivered = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert pieces and {r["doc_id"] for r in pieces} <= delivered
    ends = collections.Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024
