"""Seeded property test: the Spark reading of record lists equals Python's own.

Lists are produced by Python's ``repr``, so they carry exactly the quoting and
escapes of the deliveries; names and jobs are random made-up strings.
"""

import ast
import random

from pyspark.sql import functions as F

from cinelake.functions import literals

ALPHABET = list("abcXYZ ,:{}[]'\"\\") + ["\xa0", "\n", "\t", "\x00", "é", "ß", "名", "None", "Director"]


def _text(rnd):
    return "".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 8)))


def _record(rnd):
    rec = {"credit_id": _text(rnd), "id": rnd.randint(-5, 500)}
    rec["job"] = rnd.choice(["Director", "director", "Director ", "Writer", _text(rnd)])
    rec["name"] = rnd.choice([None, "", _text(rnd), _text(rnd), "True Grit", "False Dawn"])
    if rnd.random() < 0.3:
        rec["adult"] = rnd.choice([True, False, None])
    if rnd.random() < 0.3:
        rec = dict(reversed(list(rec.items())))
    return rec


def _cases(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        text = repr([_record(rnd) for _ in range(rnd.randint(0, 6))])
        roll = rnd.random()
        if roll < 0.15:
            text = text[: rnd.randint(0, len(text))]
        elif roll < 0.2:
            text = "  " + text + " "
        out.append(text)
    return out


def _python_reading(text):
    try:
        value = ast.literal_eval(text.strip())
    except Exception:
        return [], None
    if not isinstance(value, list):
        return [], None
    names = [r["name"] for r in value if isinstance(r.get("name"), str) and r["name"] != ""]
    directors = [r["name"] for r in value if r.get("job") == "Director" and isinstance(r.get("name"), str) and r["name"] != ""]
    return names, (directors[0] if directors else None)


def test_spark_reading_equals_python_reading(spark):
    cases = _cases()
    df = spark.createDataFrame(list(enumerate(cases)), "k int, t string")
    got = {
        r.k: (list(r.names), r.director)
        for r in df.select(
            "k",
            literals.genre_names(F.col("t")).alias("names"),
            literals.first_director(F.col("t")).alias("director"),
        ).collect()
    }
    mismatches = [(cases[k], got[k], _python_reading(cases[k])) for k in got if got[k] != _python_reading(cases[k])]
    assert not mismatches, mismatches[:3]
