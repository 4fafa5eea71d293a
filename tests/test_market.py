"""Studios, constant dollars and return drivers, on a few made-up films with known answers."""

import math

import numpy as np
import pytest

from cinelake.operators import drivers, market
from tests.fixtures import genres_text

FILM = "id long, budget double, revenue double, roi double, release_year int, director string, original_language string, genres string, production_companies string"


def films(spark, rows):
    return spark.createDataFrame([(i, b, r, (r - b) / b, *rest) for i, b, r, *rest in rows], FILM)


def test_studios_meet_their_markets(spark):
    a, b = "{'name': 'Ara', 'id': 1}", "{'name': 'Bor', 'id': 2}"
    rows = films(spark, [
        (1, 2e6, 2e6, 1991, None, None, None, f"[{a}, {a}, {b}]"),
        (0, 2e6, 4e6, 1992, None, None, None, f"[{a}, {{'name': 'Text', 'id': '1'}}]"),
        (0, 2e6, 8e6, 1999, None, None, None, "[{'name': '', 'id': 2}, {'name': None, 'id': 3}]"),
        (4, 2e6, 9e6, 2000, None, None, None, f"[{{'name': 'Ada', 'id': 1}}, {b}]"),
        (5, 2e6, 9e6, 2001, None, None, None, "[{'id': 3}"),
        (6, 2e6, 9e6, 2001, None, None, None, None),
    ])
    # The nineties' median return is 1, the next decade's 3.5.
    found = [tuple(r) for r in market.studio_benchmark(rows, min_films=2).collect()]
    assert found == [(1, "Ada", 3, 1.0, 0.0, 0.0), (2, "Bor", 3, 3.0, 0.0, 0.333)]
    assert market.studio_benchmark(rows, min_films=1).collect()[0]["company"] is None
    assert market.studio_benchmark(rows.limit(0)).collect() == []


def test_amounts_in_constant_dollars(spark):
    rows = films(spark, [
        (1, 6e5, 1.2e6, 1980, None, None, None, None),
        (2, 2e6, 1e6, 1989, None, None, None, None),
        (3, 2e6, 1e6, 1990, None, None, None, None),
        (4, 2e6, 1e6, 1991, None, None, None, None),
    ])
    levels = [(1980, 50.0), (1989, 80.0), (1990, float("nan")), (1991, 0.0), (2000, 100.0), (2001, float("inf"))]

    def trends(factor, base_year=None):
        prices = spark.createDataFrame([(y, l * factor) for y, l in levels], "year int, level double")
        return [tuple(r) for r in market.constant_dollar_trends(market.in_constant_dollars(rows, prices, base_year)).collect()]

    # Budgets of 0.6 and 2 million become 1.2 and 2.5 million; films of 1990 and 1991 have no level.
    band = "Medio: $1M-$10M"
    assert trends(1) == trends(4) == [("1980-1989", band, 2, 1, 1_850_000.0, 3_650_000.0, -0.5, 0.5)]
    assert [r[:4] for r in trends(1, 1980)] == [("1980-1989", "Bajo: <$1M", 1, 0), ("1980-1989", band, 1, 0)]
    assert trends(1, 1991) == trends(1, 1950) == []


def test_drivers_equal_a_ridge_regression(spark):
    rng = np.random.default_rng(5)
    names = ("War", "Drama", "Comedy")
    rows = []
    for i in range(120):
        director = None if i % 11 == 0 else "hot" if i % 3 else f"d{i % 13}"
        budget = float(rng.choice([5e5, 5e6, 6e7]))
        genres = [g for g in names if rng.random() < 0.5]
        rows.append((i, budget, budget * float(np.exp(rng.normal())), 1980 + i % 30, director, (None, "en", "fr")[i % 3], genres_text(*genres, *genres), None))
    found = {(r.factor, r.value): (r.films, r.multiplier) for r in drivers.return_drivers(films(spark, rows), penalty=3.0).collect()}

    bands = {5e5: "Bajo: <$1M", 5e6: "Medio: $1M-$10M", 6e7: "Blockbuster: >$50M"}
    traits = [
        {("budget_range", bands[b]), ("decade", f"{y // 10 * 10}-{y // 10 * 10 + 9}")}
        | {(k, v) for k, v in (("director", d), ("original_language", l)) if v} | {("genre", n) for n in names if f"'{n}'" in g}
        for _, b, _, y, d, l, g, _ in rows
    ]
    columns = sorted(set().union(*traits))
    x = np.array([[1.0] + [float(c in t) for c in columns] for t in traits])
    y = np.array([math.log(r[2] / r[1]) for r in rows])
    effects = np.linalg.solve(x.T @ x + np.diag([0.0] + [3.0] * len(columns)), x.T @ y)[1:]
    assert {k: n for k, (n, _) in found.items()} == {c: sum(c in t for t in traits) for c in columns}
    assert {k: m for k, (_, m) in found.items()} == pytest.approx(dict(zip(columns, np.exp(effects))), rel=1e-9)


def test_drivers_of_few_films(spark):
    one = films(spark, [(1, 2e6, 4e6, 1999, None, None, "junk", None)])
    # The constant alone explains a single film.
    assert sorted(map(tuple, drivers.return_drivers(one).collect())) == [("budget_range", "Medio: $1M-$10M", 1, pytest.approx(1)), ("decade", "1990-1999", 1, pytest.approx(1))]
    assert drivers.return_drivers(one.limit(0)).collect() == []
    with pytest.raises(ValueError, match="traits"):
        drivers.return_drivers(one, most_traits=1)
