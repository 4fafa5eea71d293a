"""Each query against its DuckDB statement, over the shared test tables."""

import collections
import math

import duckdb
import pytest

from cinelake import reference_sql
from cinelake.plans import runs
from tests.conftest import data_dir

# Runs that write lake tables are covered in test_lake; the rest are compared here.
COMPARED = [
    name for name in reference_sql.QUERIES
    if name not in {"scan_movies_csv", "scan_credits_csv", "stream_ingest_raw", "rebuild_after_stop"}
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    folder = data_dir(request.param) if request.param != "odd" else data_dir("odd")
    con = duckdb.connect()
    for table in ("movies_metadata", "credits", "genre_catalog"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", COMPARED)
def test_query_matches_reference_sql(spark, source, name):
    folder, con = source
    expected = con.sql(reference_sql.QUERIES[name])
    df = getattr(runs, name)(spark, folder)
    assert df.columns == expected.columns
    assert _bag(df.collect()) == _bag(expected.fetchall())
