"""CSV deliveries are read by header name."""

import pytest

from cinelake.sources import csv


def write(folder, text):
    path = folder / "credits.csv"
    path.write_text(text)
    return str(path)


def test_columns_in_any_order_and_extra_ones(spark, tmp_path):
    df = csv.scan_credits_csv(spark, write(tmp_path, "note,cast,crew,id\nx,[1],[2],7\n"))
    assert df.columns == ["id", "cast", "crew", "note"]
    assert [tuple(r) for r in df.collect()] == [("7", "[1]", "[2]", "x")]


def test_missing_column_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="crew"):
        csv.scan_credits_csv(spark, write(tmp_path, "id,cast\n7,[1]\n"))
