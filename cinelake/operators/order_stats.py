"""Exact order statistics (medians, quartiles) that never put a group in one task.

Spark's ``percentile`` / ``percentile_disc`` aggregates hold every distinct value
of a group in one hash map and merge it in one final task.  A director, year or
budget band that holds a third of all rows would then be sorted and held by a
single task.  Here a group is instead cut into value ranges:

1. ``(keys, value)`` duplicates collapse to a count (map-side combine).
2. A range exchange on ``(keys, value)`` samples the key distribution and cuts
   a hot group across many partitions, in value order.
3. Within each partition a running sum gives each value's rank inside its
   slice; a tiny per-slice table (at most groups + partitions rows) turns that
   into the rank inside the whole group.
4. Any order statistic is then ``min(value) where cumulative rank >= r``, an
   ordinary partial aggregate.

Every step is a built-in operator, so the plan stays JVM-side and in codegen.
Null values are ignored, as SQL aggregates do; grouping keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake import session

_C = "__oc_count"
_P = "__oc_part"
_RUN = "__oc_run"
_SLICE = "__oc_slice"
_BEFORE = "__oc_before"
CUM = "__oc_cum"
N = "__oc_n"


def ranked_values(df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None) -> DataFrame:
    """Distinct ``(keys, value)`` rows with ``CUM`` = rows of the group at or
    below ``value`` and ``N`` = rows of the group (duplicates counted)."""
    keys = list(keys)
    counted = (
        df.select(*keys, value)
        .where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias(_C))
    )
    # Without an explicit count, adaptive execution may coalesce the range
    # partitions; it only merges neighbours, so partition ids stay in key order.
    if partitions is None:
        ranged = counted.repartitionByRange(*keys, value)
    else:
        ranged = counted.repartitionByRange(partitions, *keys, value)
    # Both uses below must see the same ranges, and a second evaluation could
    # sample others, so the ranged rows are stored once.
    session.checkpoint_dir(df.sparkSession)
    ranged = ranged.withColumn(_P, F.spark_partition_id()).checkpoint()
    in_slice = Window.partitionBy(_P, *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn(_RUN, F.sum(_C).over(in_slice))
    slices = local.groupBy(_P, *keys).agg(F.max(_RUN).alias(_SLICE))
    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    earlier = by_group.orderBy(_P).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        _P,
        *keys,
        F.coalesce(F.sum(_SLICE).over(earlier), F.lit(0)).alias(_BEFORE),
        F.sum(_SLICE).over(by_group).alias(N),
    )
    return local.join(offsets, [_P, *keys]).select(
        *keys, value, (F.col(_BEFORE) + F.col(_RUN)).alias(CUM), N
    )


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate over :func:`ranked_values` rows: the value at 1-based ``rank``."""
    return F.min(F.when(F.col(CUM) >= rank, F.col(value)))


def lower_median_rank(n: Column) -> Column:
    """Rank of the lower median: the smallest value with at least half the rows
    at or below it (for 1, 2, 3, 4 it is the 2nd)."""
    return F.ceil(n / F.lit(2))


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """One row per group: ``keys``, ``rows`` and one column per named rank.

    ``ranks`` maps an output name to a function of the group size that returns
    the wanted 1-based rank.
    """
    ranked = ranked_values(df, keys, value)
    n = F.col(N)
    aggs = [value_at_rank(value, fn(n)).alias(name) for name, fn in ranks.items()]
    return ranked.groupBy(*keys).agg(F.max(N).alias("rows"), *aggs)


def lower_median(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact lower median of ``value`` per group, as column ``name``."""
    stats = order_statistics(df, keys, value, {name: lower_median_rank})
    return stats.drop("rows")


def interpolated_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Linear-interpolation quantiles per group, one column per fraction.

    For fraction p over n sorted values, take position p·(n−1) counted from 0
    and interpolate between its two neighbours.
    """
    def neighbour(p: float, rounding: Callable[[Column], Column]) -> Callable[[Column], Column]:
        return lambda n: rounding(F.lit(p) * (n - F.lit(1))) + F.lit(1)

    ranks: dict[str, Callable[[Column], Column]] = {}
    for name, p in fractions.items():
        ranks[f"__lo_{name}"] = neighbour(p, F.floor)
        ranks[f"__hi_{name}"] = neighbour(p, F.ceil)
    stats = order_statistics(df, keys, value, ranks)
    cols = [F.col(k) for k in keys] + [F.col("rows")]
    for name, p in fractions.items():
        pos = F.lit(p) * (F.col("rows") - F.lit(1))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo_{name}"), F.col(f"__hi_{name}")
        cols.append((lo + frac * (hi - lo)).alias(name))
    return stats.select(*cols)


def medians_so_far(df: DataFrame, keys: Sequence[str], period: str, value: str, bins: int = 64) -> DataFrame:
    """Exact lower median of ``value`` over each group's rows of earlier periods.

    One row per group and period of ``df`` that the group has earlier rows
    for: ``keys``, ``period``, ``rows`` (how many) and ``median``.

    A group's values are first cut into about ``bins`` ranges.  Counts per range
    and period, which are few, say in which range each median lies and at
    which rank; only the rows of that range are then ranked.  So a row is not
    copied to every later period, and no group is sorted in one task.
    """
    keys = list(keys)
    rows = df.select(*keys, period, value).where(F.col(value).isNotNull())
    edges = rows.groupBy(*keys).agg(F.percentile_approx(value, [i / bins for i in range(1, bins)], 1000).alias("_edges"))
    below = F.size(F.filter("_edges", lambda edge: edge < F.col(value)))
    # Another evaluation could cut other ranges, so the cut rows are stored once.
    session.checkpoint_dir(df.sparkSession)
    cut = rows.join(edges, keys).select(*keys, period, value, below.alias("_bin")).checkpoint()

    # How many rows of a range come before each period: a running count holds until the range's next rows.
    counts = cut.groupBy(*keys, "_bin", period).agg(F.count(F.lit(1)).alias("_rows"))
    in_range = Window.partitionBy(*keys, "_bin").orderBy(period)
    running = counts.select(*keys, "_bin", F.col(period).alias("_from"), F.sum("_rows").over(in_range).alias("_rows"), F.lead(period).over(in_range).alias("_to"))
    periods = df.agg(F.collect_set(period).alias("_periods"))
    later = F.filter("_periods", lambda p: (p > F.col("_from")) & (F.col("_to").isNull() | (p <= F.col("_to"))))
    known = running.crossJoin(F.broadcast(periods)).select(*keys, "_bin", "_rows", F.explode(later).alias(period))

    group = Window.partitionBy(*keys, period)
    upto = F.sum("_rows").over(group.orderBy("_bin"))
    ranked = known.select(*keys, period, "_bin", "_rows", upto.alias("_upto"), F.sum("_rows").over(group).alias("rows"))
    rank = lower_median_rank(F.col("rows")) - (F.col("_upto") - F.col("_rows"))
    wanted = ranked.select(*keys, F.col(period).alias("_asked"), "_bin", "rows", "_rows", rank.alias("_rank")).where("_rank BETWEEN 1 AND _rows")

    near = cut.join(wanted.drop("_rows"), [*keys, "_bin"]).where(F.col(period) < F.col("_asked"))
    asked = [*keys, "_asked", "rows", "_rank"]
    found = ranked_values(near, asked, value).groupBy(*asked).agg(value_at_rank(value, F.col("_rank")).alias("median"))
    return found.select(*keys, F.col("_asked").alias(period), "rows", "median")
