"""The investment portfolio against the best choice, found by trying every capital; all projects are made up."""

import random

import pytest

from cinelake.operators import portfolio

PROJECT = "id long, title string, budget double, comparable_roi_mediano double, comparable_success_rate double"


def best_profit(projects, capital):
    best = [0.0] * (capital // 1000 + 1)
    for budget, profit in projects:
        cells = int(budget) // 1000
        for c in range(len(best) - 1, cells - 1, -1):
            best[c] = max(best[c], best[c - cells] + profit)
    return best[-1]


@pytest.mark.parametrize("budgets, rates", [
    ((30, 90), (0.5, 0.9, 1.1, 2.0)),  # a few large projects
    ((2, 6), (0.5, 1.5)),  # many small ones, most of one rate
    ((2, 120), (0.1, 0.7, 3.0)),  # both, and some beyond the capital
])
def test_choice_is_nearly_the_best(spark, budgets, rates):
    rng = random.Random(3)
    rows = [(0, None, rng.randint(*budgets) * 1000.0, rng.choice(rates), rng.choice((0.4, 0.9, 0.9))) for _ in range(400)]
    rows += [(1, "loss", 2000.0, -0.5, 0.9), (2, "unknown", 2000.0, None, None), (3, "even", 2000.0, 1.0, 0.5)]
    found = portfolio.investment_portfolio(spark.createDataFrame(rows, PROJECT).repartition(5), capital=100_000).collect()
    assert len(found) == len(rows) and all(r.chosen is not None and (r.eligible or not r.chosen) for r in found)
    assert {r.title: (r.expected_profit, r.eligible) for r in found if r.title} == {"loss": (-1000.0, False), "unknown": (None, False), "even": (2000.0, False)}
    chosen = [r for r in found if r.chosen]
    assert sum(r.budget for r in chosen) <= 100_000
    eligible = [(b, b * rate) for _, _, b, rate, s in rows if rate and rate > 0 and s > 0.5]
    assert sum(r.expected_profit for r in chosen) >= 0.95 * best_profit(eligible, 100_000)


def test_nothing_affordable(spark):
    rows = spark.createDataFrame([(1, "A", 5e6, 1.0, 0.9)], PROJECT)
    assert [(r.eligible, r.chosen) for r in portfolio.investment_portfolio(rows, capital=1e6).collect()] == [(True, False)]
    assert portfolio.investment_portfolio(rows.limit(0)).collect() == []
