"""Choose the unreleased projects that together promise the most profit for a given capital."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake import session

#: Projects that promise less than this share of the highest possible profit are small: one more or less hardly counts.
SMALL = 0.01
#: Profits of large projects are rounded down by at most this share.
ROUNDING = 0.02


def _filling(projects: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rates of return, best first, with the budget and profit of all projects up to each.

    Projects of one genre and budget band share their rate, so there are few.
    """
    sums = sorted(((r["_rate"], r["budget"]) for r in projects.groupBy("_rate").agg(F.sum("budget").alias("budget")).collect()), reverse=True)
    rates, budgets = np.array(sums).reshape(-1, 2).T
    return rates, np.cumsum(budgets), np.cumsum(rates * budgets)


def _promise(filling, capital):
    """Profit of spending ``capital`` at the best rates, as if projects could be cut."""
    _, budgets, profits = filling
    return np.interp(capital, np.append(0.0, budgets), np.append(0.0, profits))


def _choose_large(items: list, steps: int, unit: float, capital: float, filling) -> tuple[list[int], float]:
    """Keys of the large projects to take, and what they cost, when small ones fill the rest.

    ``cost[k]`` is the least budget that promises ``k`` units of profit.
    """
    cost = np.full(steps + 1, np.inf)
    cost[0] = 0.0
    taken = []
    for _, budget, units in items:
        instead = cost[:-units] + budget
        better = instead < cost[units:]
        cost[units:][better] = instead[better]
        taken.append(np.packbits(better))
    total = np.where(cost <= capital, np.arange(steps + 1) * unit + _promise(filling, np.clip(capital - cost, 0, None)), -1.0)
    k = int(np.argmax(total))
    spent, keys = float(cost[k]), []
    for (key, _, units), better in zip(reversed(items), reversed(taken)):
        if k >= units and better[(k - units) // 8] >> (7 - (k - units) % 8) & 1:
            keys.append(key)
            k -= units
    return keys, spent


def investment_portfolio(outlook: DataFrame, capital: float = 100_000_000, min_success_rate: float = 0.5) -> DataFrame:
    """Every project of ``outlook`` with its expected profit, and whether it is ``chosen``.

    Eligible are projects with a profit to expect whose comparable films
    succeeded more often than ``min_success_rate``.  The chosen ones cost at most
    ``capital`` and promise at least 95% of the highest profit that any choice
    reaches.

    Few large projects fit into any choice, so of those with about the same
    profit only the cheapest are candidates, and the best combination is worked
    out from them.  Small projects, however many, fill the rest by rate of return.
    """
    session.checkpoint_dir(outlook.sparkSession)
    profit = F.col("budget") * F.col("comparable_roi_mediano")
    eligible = F.coalesce((profit > 0) & (F.col("comparable_success_rate") > F.lit(float(min_success_rate))), F.lit(False))
    # Stored once, so that each project keeps its key.
    rows = outlook.select(
        "id", "title", "budget", profit.alias("expected_profit"), eligible.alias("eligible"), F.col("comparable_roi_mediano").alias("_rate"),
        F.monotonically_increasing_id().alias("_key"), F.spark_partition_id().alias("_part"),
    ).checkpoint()
    result = ["id", "title", "budget", "expected_profit", "eligible"]
    fits = F.col("eligible") & (F.col("budget") <= F.lit(float(capital)))
    bound = float(_promise(_filling(rows.where(fits)), capital))
    if bound <= 0:
        return rows.select(*result, F.lit(False).alias("chosen"))

    small = fits & (F.col("expected_profit") <= F.lit(SMALL * bound))
    unit = ROUNDING * SMALL * bound
    steps = int(np.ceil(bound / unit))
    large = rows.where(fits & ~small).select("_key", "budget", F.floor(F.col("expected_profit") / F.lit(unit)).cast("int").alias("units"))
    place = F.row_number().over(Window.partitionBy("units").orderBy("budget", "_key"))
    # The fixed limit is applied before the shuffle, so equal profits never meet in one task.
    cheapest = large.withColumn("_place", place).where(F.col("_place") <= round(1 / SMALL)).where(F.col("_place") * F.col("units") <= steps)
    items = [(r["_key"], r["budget"], r["units"]) for r in cheapest.collect()]
    filling = _filling(rows.where(small))
    keys, spent = _choose_large(items, steps, unit, capital, filling)

    # Rates whose projects all fit are taken whole; of the next rate, as many projects as fit.
    rates, budgets, _ = filling
    whole = int(np.searchsorted(budgets, capital - spent, side="right"))
    left = capital - spent - (float(budgets[whole - 1]) if whole else 0.0)
    last = F.lit(float(rates[whole]) if whole < len(rates) else 0.0)
    cost = F.when(small & (F.col("_rate") == last), F.col("budget")).otherwise(0.0)
    parts = rows.groupBy("_part").agg(F.sum(cost).alias("_cost"))
    before = parts.select("_part", (F.sum("_cost").over(Window.orderBy("_part")) - F.col("_cost")).alias("_before"))
    running = F.sum(cost).over(Window.partitionBy("_part").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumn("_running", running).join(before, "_part")
    fill = small & ((F.col("_rate") > last) | ((F.col("_rate") == last) & (F.col("_before") + F.col("_running") <= F.lit(left))))
    return placed.select(*result, (F.col("_key").isin(keys) | fill).alias("chosen"))
