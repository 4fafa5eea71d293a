"""Reading Python-literal record lists; every value here is made up for the test."""

import ast

import pytest
from pyspark.sql import functions as F

from cinelake.functions import literals

CASES = [
    "[{'id': 1, 'name': 'Drama'}, {'name': 'War', 'id': 2}]",
    "[{'id': 1, 'name': None}, {'id': 2, 'name': 'A\\xa0B'}, {'id': 3, 'name': ''}]",
    "[{'id': 1, 'name': 'Drama'}, {'id': 2, 'na",
    "{'id': 1, 'name': 'Drama'}",
    "junk",
    "[]",
    "  [{'id': 4, 'name': ' padded '}]  ",
    "[{'id': 5, 'name': 'None'}, {'id': 6, 'name': 'drama'}, {'id': 6, 'name': 'drama'}]",
    "[{'id': 7, 'name': \"It's\"}, {'id': 8, 'name': 'Back\\\\slash'}]",
    "[{'id': 9, 'name': 'Tail'}] trailing",
    "[{'id': 1, 'name': 5}, {'id': 2, 'name': True}, {'id': 3, 'name': ['x']}, {'id': 4, 'name': 'Kept'}]",
    "[{'id': 1, 'name': 'Drama'}] ]",
    "[{'id': 1, 'name': 'Drama'}], [{'id': 2, 'name': 'War'}]",
    "[{'id': 1, 'name': 'Smile \\U0001f600!'}, {'id': 2, 'name': 'A\\\\U0001f600'}]",
    "[{'x': \"'name': 5\", 'name': 'Quoted key'}]",
    None,
]


def python_names(text):
    """Brute-force reading with Python's own literal parser."""
    if text is None:
        return []
    try:
        value = ast.literal_eval(text.strip())
    except Exception:
        return []
    if not isinstance(value, list):
        return []
    return [r["name"] for r in value if isinstance(r, dict) and isinstance(r.get("name"), str) and r["name"] != ""]


def test_genre_names_match_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "k int, g string")
    got = {r.k: list(r.names) for r in df.select("k", literals.genre_names(F.col("g")).alias("names")).collect()}
    for i, text in enumerate(CASES):
        assert got[i] == python_names(text), text


@pytest.mark.parametrize(
    "crew, expected",
    [
        ("[{'job': 'Director', 'name': None}, {'job': 'Director', 'name': 'Second'}]", "Second"),
        ("[{'job': 'director', 'name': 'Low'}, {'job': 'Director ', 'name': 'Pad'}, {'job': 'Co-Director', 'name': 'Co'}]", None),
        ("[{'name': 'Name First', 'job': 'Director'}]", "Name First"),
        ("[{'job': 'Director', 'name': \"Pat O'Hara\"}]", "Pat O'Hara"),
        ("[{'job': 'Director', 'name': 'Ann\\xa0Lee'}]", "Ann\u00a0Lee"),
        ("[{'job': 'Director', 'name': 'None Smith', 'profile_path': None}]", "None Smith"),
        ("[{'job': 'Director', 'name': 'Cut Off'}, {'job': 'Wri", None),
        (None, None),
    ],
)
def test_first_director(spark, crew, expected):
    df = spark.createDataFrame([(crew,)], "crew string")
    assert df.select(literals.first_director(F.col("crew")).alias("d")).collect()[0].d == expected
