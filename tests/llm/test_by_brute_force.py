"""Fingerprints, packing and source mixing against plain Python on texts made up for the tests."""

import hashlib
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinelake.llm import mixing, packing, tokens, winnowing


def marks(text):
    """Position and hash of the smallest run of eight characters in every eight runs, the last of equal ones."""
    plain = re.sub(r"[\x20\x09-\x0D]+", " ", text).strip(" ")
    runs = [plain[i : i + 8] for i in range(max(len(plain) - 7, min(len(plain), 1)))]
    signed = [int.from_bytes(xxhash.xxh64(run.encode("utf-32-be"), seed=42).digest(), "big", signed=True) >> 31 for run in runs]
    windows = [range(i, min(i + 8, len(runs))) for i in range(max(len(runs) - 7, min(len(runs), 1)))]
    kept = sorted({min(window, key=lambda i: (signed[i], -i)) for window in windows})
    return [(i, signed[i] % (1 << 33)) for i in kept]


def alike(left, right):
    a, b = {h for _, h in left}, {h for _, h in right}
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints_equal_plain_winnowing(spark):
    rnd = random.Random(8)
    # Few letters make many equal runs, and so ties.
    texts = ["".join(rnd.choices("ab \n", k=rnd.randrange(90))) for _ in range(40)] + ["a" * 70, "", "été 雨😀 " * 9, "short"]
    found = {r["doc_id"]: r for r in winnowing.fingerprint_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    written = lambda print_: " ".join(f"{i:x}:{h:x}" for i, h in print_)
    for i, text in enumerate(texts):
        following, half = texts[i - 1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[i]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row["fingerprint"], row["edited_fingerprint"]) == (written(marks(text)), written(marks(edited)))
        assert row["near_edited"] == pytest.approx(alike(marks(text), marks(edited)))
        assert row["near_next"] == pytest.approx(alike(marks(text), marks(following)))


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choices(["rain", "Unwetter", "été", "7", "\n"], k=rnd.randrange(120))) for _ in range(50)] + ["", None]
    plain = Tokenizer.from_file(tokens.default_tokenizer_file())
    found = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=32).collect()
    by_document = {}
    for r in found:
        by_document.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = sorted(by_document[i])
        assert len(pieces) == -(-len(ids) // 32) and sum(length for _, _, length, _ in pieces) == len(ids)
        assert [start for _, start, _, _ in pieces] == np.cumsum([0, *(length for _, _, length, _ in pieces)])[:-1].tolist()
        assert all(sum_ == zlib.crc32(ids[start : start + length].tobytes()) for _, start, length, sum_ in pieces)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_a_search_of_all_open_sequences(seed):
    lengths = np.random.default_rng(seed).integers(1, 41, 300)
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 40) - length)
    sequence, offset = packing.best_fit_decreasing(lengths, 40)
    used = np.bincount(sequence, weights=lengths)
    assert sorted(40 - used) == sorted(rooms)
    assert all(offset[i] == 0 or (offset[i] == (offset + lengths)[sequence == sequence[i]]).any() for i in range(300))


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1001])
def test_seats_go_to_the_highest_quotients(spark, seats):
    claims = {"a": 1000.0, "b": 333.0, "c": 333.0, "d": 1.0, "e": 0.0, "f": 57.0}
    ranked = sorted((-Fraction(claim) / (2 * k + 1), name) for name, claim in claims.items() if claim for k in range(seats))
    expected = dict.fromkeys(claims, 0)
    for _, name in ranked[:seats]:
        expected[name] += 1
    rows = spark.createDataFrame(list(claims.items()), "name string, claim double")
    found = mixing.apportion(rows, [F.lit(0)], "claim", F.lit(seats), [F.col("name")])
    assert {r["name"]: r["quota"] for r in found.collect()} == expected


def test_excess_of_full_sources_is_shared_by_weight(spark):
    sizes = {"a": 10, "b": 500, "c": 30, "d": 2000, "e": 0, None: 40}
    weights = dict(zip(sizes, [5, 2, 1, 5, 2, 1]))
    target, open_, left = {}, set(sizes), Fraction(sum(sizes.values()))
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if s in full else level * weights[s] for s in (full or open_)}
        left -= sum(3 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(totals, mixing.WEIGHTS, mixing.MOST_REPEATS).collect()}
    assert found == pytest.approx({s: float(t) for s, t in target.items()})
