"""Vector search by vantage points, prefix tries and periodic runs; repeated and odd rows of other operators.

All texts, turns and captures here are made up for the tests.
"""

import collections
import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinelake.llm import licenses, mixing, periodic_runs, prefix_trie, range_coder, revisits, vantage_search, winnowing
from tests.llm.test_corpus_operators import ODD, documents, words


# --- periodic runs ----------------------------------------------------------------------

def runs_by_hand(text):
    found = {}
    for q in range(1, len(text) // 4 + 1):
        i = 0
        while i + q < len(text):
            j = i
            while j + q < len(text) and text[j] == text[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(40))
def test_runs_equal_a_search_of_all_periods(seed):
    rnd = random.Random(seed)
    texts = []
    for _ in range(6):
        text = []
        for _ in range(rnd.randrange(8)):
            unit = [rnd.randrange(rnd.choice([1, 2, 3, 30])) for _ in range(rnd.randrange(1, 8))]
            text += (unit * 9)[: rnd.randrange(1, 50)]
        texts += [text] * rnd.randrange(1, 3)
    offsets = np.cumsum([0, *map(len, texts)])
    found = periodic_runs.find_runs(np.array(sum(texts, []), dtype=np.int64), offsets)
    assert list(zip(*(part.tolist() for part in found))) == [(s + o, e + o, q) for o, text in zip(offsets.tolist(), texts) for s, e, q in runs_by_hand(text)]


def test_runs_of_odd_texts(spark):
    texts = [*ODD, "go " * 400_000, "a b a b  a\tb a B x", "so so so so so so and on and on and on and on"]
    docs = documents(spark, texts).withColumn("runs", F.lit("other"))
    found = periodic_runs.periodic_runs(docs).withColumn("short", periodic_runs.without_repeats(F.col("text"), F.col("runs")))
    rows = {r["doc_id"]: r for r in found.collect()}
    n = len(ODD)
    assert found.count() == len(texts) + 2 and rows[0]["score"] == "kept"
    assert [tuple(r) for r in rows[n]["runs"]] == [(0, 400_000, 1)] and rows[n]["short"] == "go"
    assert rows[n + 1]["runs"] == [] and rows[n + 1]["short"] == "a b a b a b a B x"
    assert [tuple(r) for r in rows[n + 2]["runs"]] == [(0, 6, 1), (6, 8, 2)] and rows[n + 2]["short"] == "so and on"
    assert rows[1]["runs"] == [] and rows[1]["short"] == "" and rows[None]["runs"] == []
    assert periodic_runs.run_report(docs.limit(0)).count() == 0


# --- vantage points -----------------------------------------------------------------------

def test_factor_one_finds_exactly_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (300, 4)).astype(float)
    vectors[::40] = vectors[1]
    rows = [(i, v.tolist(), "kept") for i, v in enumerate(vectors)]
    rows += [(900, None, ""), (901, [0.0] * 4, ""), (902, [1.0, None, 1.0, 1.0], ""), (903, [float("nan")] * 4, ""), (None, [1.0] * 4, ""), (1, vectors[1].tolist(), ""), (904, [1.0], "")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard string")
    found = vantage_search.nearest_found(table, F.col("vec_id") % 20 == 0, k=7, factor=1.0, shard_rows=50)
    usable = np.flatnonzero((vectors != 0).any(axis=1))
    expected = []
    for q in usable[usable % 20 == 0]:
        scores = vectors @ vectors[q]
        best = sorted((i for i in usable if i != q), key=lambda i: (-scores[i], i))[:7]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected
    assert vantage_search.nearest_found(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("even", [True, False])
def test_relaxed_search_keeps_most_neighbours(even):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None] if even else 1
    tree = vantage_search.VantageTree(np.arange(6000), vectors)
    row, found, _ = tree.search(vectors[:200], np.arange(200), k=20)
    exact = [set(np.argsort(-np.where(np.arange(6000) == q, -np.inf, vectors @ vectors[q]))[:20]) for q in range(200)]
    assert sum(i in exact[q] for q, i in zip(row, found)) / 4000 >= 0.9


# --- prefix trie ----------------------------------------------------------------------------

def test_trie_of_a_few_conversations(spark, monkeypatch):
    talks = {1: ["hi you", "yes", "a b c"], 2: ["hi you", "yes", "d"], 3: ["hi you", "yes", "d"], 4: ["hi you", "no"], 5: ["bye"], 7: [None]}
    rows = [(c, i if i else None, "user", t, "kept") for c, ts in talks.items() for i, t in enumerate(ts)] + [(None, 1, "user", "nobody", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    silent = spark.createDataFrame([(6,), (1,)], "conv_id long")
    expected = {
        (1, 0): (None, 7, 3, 5, 9), (1, 1): (1, 4, 2, 3, 9), (1, 2): (1, 3, 2, 2, 3), (1, 3): (1, 1, 0, 1, 0), (2, 3): (1, 2, 0, 1, 1),
        (4, 2): (1, 1, 0, 1, 0), (5, 1): (1, 1, 0, 1, 0), (7, 1): (1, 1, 0, 1, 0),
    }
    for most in (1 << 16, 2):
        # With two counters nearly every prefix seems shared; the result is the same.
        monkeypatch.setattr(prefix_trie, "MOST_COUNTERS", most)
        nodes, ends = prefix_trie.prefix_trie(turns, silent)
        assert {(r.conv_id, r.depth): tuple(r)[3:] for r in nodes.collect()} == expected
        names = {r.node: (r.conv_id, r.depth) for r in nodes.collect()}
        assert sorted((names[r.node], r.conv_id) for r in ends.collect()) == [((1, 0), 6), ((1, 3), 1), ((2, 3), 2), ((2, 3), 3), ((4, 2), 4), ((5, 1), 5), ((7, 1), 7)]
    assert prefix_trie.trie_report(turns.limit(0)).count() == 0


# --- repeated and odd rows ------------------------------------------------------------------

def test_repeated_captures_do_not_multiply(spark):
    day = lambda d: datetime.datetime(2024, 1, d)
    rows = [(1, "http://a.example/x", day(1), 200, [("ETag", "1")], "page")] * 2 + [(2, "http://a.example/x", day(2), 304, [("ETag", "1")], None)] * 3 + [(None, "http://a.example/x", day(3), 304, None, None)]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured timestamp, status int, headers array<struct<name:string,value:string>>, payload string")
    found = collections.Counter((r["record_id"], r["response_id"], r["validator"], r["payload"]) for r in revisits.resolve_revisits(captures).collect())
    assert found == {(2, 1, "etag", "page"): 3, (None, 1, "none", "page"): 1}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0


def test_tiny_sources_come_near_their_targets(spark):
    rows = [(i, "word " * 100, "big") for i in range(400)] + [(1000, "word " * 15, "c"), (1001, "word " * 20, "d"), (1002, None, "e")]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), keep=["source", "text"]).collect()
    taken = {r["source"]: (r["taken"], r["target"]) for r in found if r["doc_id"] >= 1000}
    assert taken == {"c": (45, 45.0), "d": (60, 60.0), "e": (0, 0.0)}


def test_ordinary_lines_are_no_licences(spark):
    lines = ["The Software", "the license", "The copyright holder", "This program is distributed in the morning."]
    rows = [(i, " ".join(words(i, 30))) for i in range(200)] + [(1000 + i, line) for i, line in enumerate(lines)] + [(2000, "Released under the MIT License.")] * 2
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, family string")
    model = licenses.train_classifier(docs)
    found = licenses.find_licenses(docs, *model).where("confirmed").collect()
    assert [r["doc_id"] for r in found] == [2000, 2000]
    assert licenses.find_licenses(docs.limit(0), *model).count() == 0


def test_every_line_teaches_what_is_no_licence(spark):
    lines = [" ".join(words(i, 12)) for i in range(3000)] + ["Read this in the terms of use"] * 40 + ["Released under the MIT License."] * 7
    docs = spark.createDataFrame([(i // 2, "\n".join(lines[i : i + 2])) for i in range(0, len(lines), 2)], "doc_id long, text string")
    counted = {tuple(r.pairs): r.lines for r in licenses._ordinary_lines(docs).collect()}
    assert sum(counted.values()) == 3040
    assert counted["in the", "of use", "terms of", "the terms"] == 40


def test_token_blocks_are_coded_in_bounded_groups(monkeypatch):
    ids = np.random.default_rng(5).zipf(1.3, 10_500).clip(0, 65_535).astype(np.uint32)
    together = range_coder.encode(ids, 100)
    monkeypatch.setattr(range_coder, "BLOCKS_TOGETHER", 7)
    most, model = [], range_coder._Model
    monkeypatch.setattr(range_coder, "_Model", lambda blocks, usual: most.append(blocks) or model(blocks, usual))
    assert range_coder.encode(ids, 100) == together
    assert (range_coder.decode(together) == ids).all()
    assert max(most) == 7


def test_token_blocks_learn_from_each_other_in_few_steps(monkeypatch):
    ids = np.tile(np.random.default_rng(6).integers(0, 50_000, 1000, np.uint32), 300)
    steps, predict = [], range_coder._Model.predict
    monkeypatch.setattr(range_coder._Model, "predict", lambda model: steps.append(1) or predict(model))
    data = range_coder.encode(ids)
    # Ids that only repeat in other blocks take less than the 10 bits that telling them apart needs.
    assert len(steps) <= 256 and len(data) * 8 < 6 * len(ids)
    assert (range_coder.decode(data) == ids).all()


def test_next_documents_across_parts(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "ORDERED_TOGETHER", 7)
    ids = random.Random(3).sample(range(10_000), 400)
    rows = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    ids.sort(reverse=True)
    assert {r["doc_id"]: r["next_text"] for r in winnowing.with_next(rows).collect()} == {a: f"text {b}" for a, b in zip(ids, ids[1:] + ids[:1])}


def test_row_numbers_do_not_depend_on_splits(spark, scratch):
    spark.range(5000).selectExpr("id % 7 AS doc_id", "repeat(string(id), 9) AS text").repartition(3).write.parquet(f"{scratch}/docs")
    found = []
    for size in ("128m", "8k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        numbered = corpus_pipeline._numbered(spark.read.parquet(f"{scratch}/docs"))
        found.append({r["_row"]: r["text"] for r in numbered.collect()})
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and len(found[0]) == 5000
