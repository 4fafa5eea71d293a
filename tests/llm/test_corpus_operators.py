"""Corpus operators against brute force, round trips and held-out labels.

All texts, labels and captures here are made up for the tests.
"""

import collections
import datetime
import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinelake.llm import (components, jaccard, licenses, mixing, packing, quality, range_coder, revisits, token_files, tokens,
                          toxicity, vector_search, winnowing)
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, score string, part string"
ODD = ["", None, "   ", "one", "two words", "a  b\n c\t d", "été " * 400, "same text here for two rows", "same text here for two rows", "x" * 5000]


def documents(spark, texts):
    """Rows with odd texts, a null id, a repeated row and columns whose names operators use themselves."""
    rows = [(i, t, ["a", "b", None][i % 3], "kept", "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", "a", "kept", "kept")], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, ODD)


def words(seed, count):
    rnd = random.Random(seed)
    return [f"w{rnd.randrange(10_000)}" for _ in range(count)]


def test_token_ids_equal_whole_text_encoding():
    encoder = tokens.TextEncoder(tokens.read_definition(tokens.default_tokenizer_file()))
    texts = [*ODD, "<|endoftext|> is text", " lead", "trail ", "a b c", "don't  stop\n\nnow "]
    found = [ids[a:b].tolist() for _, ids, ends in encoder.encode(pa.array(texts)) for a, b in zip(ends, ends[1:])]
    assert found == [encoder._tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("ids", [[], [7], [0] * 50, [65535, 0] * 9, list(range(9000)), np.random.default_rng(3).integers(0, 50_000, 9000).tolist()])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (range_coder.decode(range_coder.encode(ids, 1000)) == ids).all()


def test_damaged_block_is_found():
    data = bytearray(range_coder.encode(np.arange(3000, dtype=np.uint32)))
    data[-900] ^= 255
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(bytes(data))


def test_token_files_round_trip(spark, odd, scratch):
    token_files.write_token_files(odd, f"{scratch}/ids")
    found = token_files.read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, *range(len(ODD)), len(ODD) - 1]
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    plain = Tokenizer.from_file(tokens.default_tokenizer_file())
    for r in found[1:]:
        ids = [*plain.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_token_files_of_an_empty_table(spark, odd, scratch):
    token_files.write_token_files(odd.limit(0), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_range_coder_takes_more_ids_than_a_segment():
    encoded = range_coder.encode(np.tile(np.arange(50_000, dtype=np.uint32), 90))
    assert (range_coder.decode(encoded).reshape(90, -1) == np.arange(50_000)).all()


def test_packing_is_tight_and_gapless(odd):
    rows = packing.pack_documents(odd, length=64).collect()
    by_sequence = collections.defaultdict(list)
    for r in rows:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= sum(r["length"] for r in rows) / 64 + 2
    assert {r["doc_id"] for r in rows} == {None, *range(len(ODD))}


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit_decreasing(np.array([6, 5, 4, 5, 10]), 10)
    assert sequence[0] == sequence[2] and sequence[1] == sequence[3] and offset[2] == 6


def brute_force_classes(texts):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(len(s), c) for s, c in zip(sets, label)]


@pytest.mark.parametrize("search, sampled, frequent", [(2000, 64, 64), (300, 1, 3)], ids=["whole groups", "large groups and frequent shingles in parts"])
def test_near_duplicate_classes_equal_brute_force(spark, monkeypatch, search, sampled, frequent):
    for name, value in {"SEARCH_SHINGLES": search, "SAMPLED": sampled, "FREQUENT": frequent}.items():
        monkeypatch.setattr(jaccard, name, value)
    texts = list(ODD)
    for seed in range(6):
        base = words(seed, 30 + 120 * seed)
        for copy in range(8):
            changed = list(base)
            for k in range(copy):
                changed[(k * 37 + copy) % len(changed)] = f"new{copy}{k}"
            texts.append(" ".join(changed))
    texts += [" ".join(words("passage", 60) + words(i, 100)) for i in range(100, 120)]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found.pop(None) == (1, None)
    assert [found[i] for i in range(len(texts))] == brute_force_classes(texts)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = dict(components.connected_components(links).collect())
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_vector_search_equals_brute_force(spark):
    rnd = np.random.default_rng(5)
    vectors = rnd.normal(0, 0.3, (300, 20)).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [float("nan")] * 20), (1000, [None] * 20)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(df, df["vec_id"] % 50 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert [tuple(r) for r in found] == expected


@pytest.mark.parametrize("fading", [0, 0.2])
def test_vector_search_drops_candidates_only_where_bounds_can_tell(fading):
    # Made-up vectors: even ones, and ones whose later dimensions fade; ids repeat.
    rnd = np.random.default_rng(5)
    vectors, ids = np.floor(256 * rnd.normal(size=(700, 64)) * np.exp(-fading * np.arange(64))), rnd.integers(0, 500, 700)
    stored = vector_search.VerticalVectors(ids, vectors)
    # Looks at bounds that are still wide cost more than the products they save.
    assert stored.cuts[stored.first] == (8 if fading else 56)
    order = np.argsort(ids, kind="stable")
    for (places, scores), query, own in zip(stored.search(vectors[:300], ids[:300], 5), vectors, ids):
        exact = np.where(ids[order] == own, -np.inf, vectors[order] @ query)
        best = np.argsort(-exact, kind="stable")[:5]
        assert places.tolist() == best.tolist() and scores.tolist() == exact[best].tolist()


def test_vector_search_without_usable_vectors_or_neighbours(spark):
    odd = spark.createDataFrame([(0, None), (50, []), (None, [1.0]), (100, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for df in (odd, odd.limit(0)):
        assert vector_search.nearest_vectors(df, df["vec_id"] % 50 == 0).count() == 0


def test_fingerprints_and_edited_texts(odd, spark):
    shared = " ".join(words("shared", 12))
    texts = [f"{' '.join(words(i, 40))} {shared} {' '.join(words(-i, 40))}" for i in (1, 2)]
    rows = {r["doc_id"]: r for r in winnowing.fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    prints = [{mark.split(":")[1] for mark in rows[i]["fingerprint"].split()} for i in (0, 1)]
    assert prints[0] & prints[1], "twelve words in common leave a common hash"
    edited = texts[0][: len(texts[0]) - len(texts[0]) // 2] + texts[1][: len(texts[0]) // 2]
    assert rows[0]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    found = winnowing.fingerprint_documents(odd).collect()
    assert len(found) == len(ODD) + 2
    same = [r["fingerprint"] for r in found if r["doc_id"] in (7, 8)]
    assert same[0] == same[1]


def test_edited_texts_stay_alike_when_short_or_without_spaces(spark):
    texts = ["the quick brown fox jumps over the lazy dog", "pack my box with five dozen liquor jugs today", "".join(words(3, 60)), "".join(words(4, 60)), "雨" * 9 + "春眠不覺曉處處聞啼鳥夜來風雨聲花落知多少" * 2]
    found = winnowing.fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(0.1 < r["near_edited"] < 1 for r in found), "half of each text is kept"
    assert all(r["near_next"] < 0.1 for r in found)


def test_white_space_does_not_change_a_fingerprint(spark):
    plain = " ".join(words(5, 30))
    rows = spark.createDataFrame([(plain,), ("\n " + plain.replace(" ", "\r\n", 9).replace(" ", "  ", 9) + "\t",)], "text string")
    assert rows.select(winnowing.fingerprint(rows["text"]).alias("print")).distinct().count() == 1


def test_abuse_of_a_small_language_gets_higher_grades(spark):
    # Invented words stand for abusive terms.
    rows = [(i, " ".join([*words(i, 20), *["grolb"] * 8]), 1) for i in range(600)]
    rows += [(1000 + i, " ".join([*words(1000 + i, 20), *(f"zwarkel{x}" for x in "abcdefgh"[i:] + "ijklmnopq"[: i + 1])]), 1) for i in range(6)]
    rows += [(2000 + i, " ".join(words(2000 + i, 20)), 0) for i in range(600)]
    grades = {r["doc_id"]: r["grade"] for r in toxicity.grade_labels(spark.createDataFrame(rows, "doc_id long, text string, toxic int")).collect()}
    assert {grades[1000 + i] for i in range(6)} == {3}
    assert {grades[2000 + i] for i in range(600)} == {0}


def test_mix_takes_what_the_targets_ask(spark):
    rows = [(i, "word " * (20 + i % 50), f"s{min(i % 9, 4)}", "", "") for i in range(3000)]
    found = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA).drop("part"), shard_documents=200).collect()
    taken, target = collections.Counter(), {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        source = f"s{min(r['doc_id'] % 9, 4)}"
        taken[source] += r["taken"]
        target[source] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in target)


def test_quality_on_held_out_labels(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good = [r for r in found if r["quality"] == 1]
    assert sum(r["predicted"] for r in good) >= 0.98 * len(good)
    assert np.mean([r["predicted"] == r["quality"] for r in found]) >= 0.93


def test_classifiers_take_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (6, None, None), (99, 1, 1)], "doc_id long, quality int, toxic int")
    for docs in (odd, odd.limit(0)):
        scored = quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()
        graded = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
        assert len(scored) == len(graded) == docs.count()
        assert all(0 <= r["score"] <= 1 for r in scored)


def test_operators_return_nothing_for_an_empty_table(odd):
    empty = odd.limit(0)
    for run in (packing.pack_documents, mixing.mix_sources, jaccard.near_duplicate_classes, winnowing.fingerprint_documents):
        assert run(empty).count() == 0


def test_license_lines_are_found_and_confirmed(spark):
    docs = spark.createDataFrame(
        [(i, "\n".join([" ".join(words(i, 30)), "Released under the MIT License." if i % 5 == 0 else " ".join(words(-i - 1, 9))])) for i in range(200)]
        + [(200, None), (201, "")], "doc_id long, text string")
    found = licenses.find_licenses(docs, *licenses.train_classifier(docs)).where("confirmed").collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(i, 1, "mit") for i in range(0, 200, 5)]


def test_whole_wrapped_and_embedded_notices_are_confirmed(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
           '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
           "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
           "the following conditions:")
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
           "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    prose = [" ".join(words(seed, 40)) for seed in range(4)]
    notices = [(mit, "mit"), (gpl, "gpl"), (f"{prose[0]} Released under the MIT License. {prose[1]}", "mit"),
               (f"{' '.join(words(9, 3000))} Licensed under the Apache License, Version 2.0. {prose[2]}", "apache")]
    rows = [(i, " ".join(words(i, 30)) + "\n" + " ".join(words(-i - 1, 200))) for i in range(200)] + [(1000 + i, text) for i, (text, _) in enumerate(notices)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = licenses.find_licenses(docs, *licenses.train_classifier(docs)).where("confirmed").collect()
    assert sorted((r["doc_id"], r["family"]) for r in found) == [(1000 + i, family) for i, (_, family) in enumerate(notices)]


def test_revisits_resolve_to_the_latest_earlier_response(spark):
    day = lambda d, h=0: datetime.datetime(2024, 1, d, h)
    tag = lambda value, *more: [("ETag", value), *more]
    rows = [
        (1, "http://www.a.example/x/", day(1), 200, tag('"1"', ("Cache-Control", "old"), ("Content-Length", "9")), "first"),
        (2, "https://a.example/x?utm_source=q#top", day(3), 200, tag('"2"'), "second"),
        (3, "https://A.example/x", day(2), 304, tag('W/"1"', ("cache-control", "new"), ("Content-Length", "0")), None),
        (4, "https://a.example/x", day(9), 304, tag('"1"'), None),
        (5, "https://a.example/x", day(1), 304, tag('"1"'), None),
        (6, None, day(4), 304, None, None),
        (7, "https://a.example/x", day(3, 5), 304, None, None),
    ]
    schema = "record_id long, url string, captured timestamp, status int, headers array<struct<name:string,value:string>>, payload string"
    found = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    verdicts = {k: (r["response_id"], r["validator"], r["payload"]) for k, r in found.items()}
    assert verdicts == {3: (1, "etag", "first"), 4: (2, "changed", None), 5: (None, "missing", None), 6: (None, "missing", None), 7: (2, "none", "second")}
    assert {(h["name"], h["value"]) for h in found[3]["headers"]} == {("ETag", 'W/"1"'), ("cache-control", "new"), ("Content-Length", "9")}
