"""Queries on the film register against their DuckDB statements, over the shared test tables."""

import duckdb
import pytest

from cinelake import register_sql
from cinelake.plans import runs
from tests.conftest import data_dir
from tests.test_reference_sql import _bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    folder = data_dir(request.param)
    con = duckdb.connect()
    for table in ("movies_metadata", "credits", "genre_catalog", "price_index"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", register_sql.QUERIES)
def test_query_matches_reference_sql(spark, source, name):
    folder, con = source
    expected = con.sql(register_sql.QUERIES[name])
    df = getattr(runs, name)(spark, folder)
    assert df.columns == expected.columns
    assert _bag(df.collect()) == _bag(expected.fetchall())
