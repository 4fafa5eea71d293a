"""Find stretches of text that repeat the same words over and over, on grammar-compressed words.

The words of many texts are compressed by Re-Pair: pairs of neighbours become
new symbols, the most frequent ones first, until each text is one symbol.  A
run of repeats crosses the boundary between the two halves of the smallest
symbol that holds it.  So runs are looked for once per symbol, around that
boundary, and then copied to all places where the symbol stands; pieces of
one run are merged.  A passage that a thousand texts share is searched once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm import hashing, workers

#: A run holds its period at least this often, and at least so many words.
MIN_REPEATS, MIN_LENGTH = 4, 6
#: White space between words.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of ``sizes`` rows: each row's group, and its place in it from 0."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Words:
    """Word ids of texts laid end to end; spans are compared by hashes that follow from running sums."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.power = np.full(len(ids) + 1, _ODD)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        values = hashing.mix(ids.astype(np.uint64) + np.uint64(1))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self.power[:-1])])

    def same(self, at: np.ndarray, shift: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``at`` on equal those ``shift`` words further on."""
        here, there = self.sums[at + size] - self.sums[at], self.sums[at + shift + size] - self.sums[at + shift]
        return here * self.power[shift] == there

    def common(self, at: np.ndarray, shift: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
        """How many words, up to ``most``, stay equal from ``at`` and ``at + shift`` on, or going ``back`` before them."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(at - middle if back else at, shift, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def _chosen_pairs(symbols: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to join now, and each one's kind.

    ``inside`` tells which neighbours belong to one text.  A pair is joined
    where it is more frequent than the pairs that overlap it; ties are broken
    by a hash, so equal passages are joined alike.  Of equal symbols in a row,
    every second pair is joined.
    """
    pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:].astype(np.uint64)
    _, kind, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    first = np.zeros(len(counts), np.uint64)
    first[kind] = pairs
    rank[np.lexsort((hashing.mix(first), counts))] = np.arange(1, len(counts) + 1)
    weight = np.where(inside, rank[kind], 0)
    # Equal weights in a row are one level, which is joined if it is above both its sides.
    starts = np.flatnonzero(np.concatenate([[True], weight[1:] != weight[:-1]]))
    level = weight[starts]
    around = np.concatenate([[0], level, [0]])
    peak = (level > around[:-2]) & (level > around[2:])
    sizes = np.diff(np.append(starts, len(weight)))
    owner, place = _ragged(sizes)
    at = np.flatnonzero(peak[owner] & (place % 2 == 0))
    return at, kind[at]


def _runs_at_boundaries(words: Words, start: np.ndarray, middle: np.ndarray, end: np.ndarray, repeats: int, least: int) -> tuple[np.ndarray, ...]:
    """Runs around the ``middle`` of each span [start, end), as far as the span reaches: owner, start, end, period.

    A run of four periods or more has two of them on one side of the boundary.
    """
    found = []
    most = (end - start) // repeats
    for right in (True, False):
        side = end - middle if right else middle - start
        owner, period = _ragged(np.minimum(side // 2, most))
        period = period + 1
        edge = middle[owner] - (0 if right else 1)
        keep = words.ids[edge] == words.ids[edge + period if right else edge - period]
        owner, period = owner[keep], period[keep]
        at = middle[owner] - (0 if right else 2 * period)
        keep = words.same(at, period, period)
        owner, period = owner[keep], period[keep]
        # Words from ``at`` on are compared with those one period further.
        at = middle[owner] - (0 if right else period)
        after = words.common(at, period, end[owner] - at - period, back=False)
        before = words.common(at, period, at - start[owner], back=True)
        found.append((owner, at - before, at + period + after, period))
    owner, low, high, period = (np.concatenate(part) for part in zip(*found))
    keep = high - low >= np.maximum(least, repeats * period)
    owner, low, high, period = owner[keep], low[keep], high[keep], period[keep]
    # A stretch also repeats at multiples of its smallest period.
    order = np.lexsort((period, high, low, owner))
    owner, low, high, period = owner[order], low[order], high[order], period[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    return owner[new], low[new], high[new], period[new]


def find_runs(ids: np.ndarray, offsets: np.ndarray, repeats: int = MIN_REPEATS, least: int = MIN_LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of the texts whose word ids lie from each of ``offsets`` to the next: start, end, period, by start.

    ``repeats`` is at least 4.
    """
    if repeats < 4:
        raise ValueError("runs must repeat their period at least 4 times")
    words, pieces = Words(ids), []
    symbols, starts = ids.astype(np.int64), np.arange(len(ids))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ends, fresh = starts + 1, int(ids.max(initial=-1)) + 1
    while True:
        inside = text[1:] == text[:-1]
        if not inside.any():
            break
        at, kind = _chosen_pairs(symbols, inside)
        # The first place of each new symbol stands for all of them.
        _, first, symbol = np.unique(kind, return_index=True, return_inverse=True)
        low, middle, high = starts[at], starts[at + 1], ends[at + 1]
        a, b, c = low[first], middle[first], high[first]
        wide = np.flatnonzero(c - a >= least)
        owner, begin, stop, period = _runs_at_boundaries(words, a[wide], b[wide], c[wide], repeats, least)
        if len(owner):
            owner = wide[owner]
            by_symbol = np.argsort(symbol, kind="stable")
            count = np.bincount(symbol, minlength=len(first))
            run, place = _ragged(count[owner])
            where = by_symbol[(np.cumsum(count) - count)[owner[run]] + place]
            shift = low[where] - a[owner[run]]
            pieces.append((begin[run] + shift, stop[run] + shift, period[run]))
        ends[at], symbols[at] = high, fresh + symbol
        fresh += len(first)
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, starts, ends, text = symbols[left], starts[left], ends[left], text[left]
        if fresh >= 2**32 - len(ids):
            used, symbols = np.unique(symbols, return_inverse=True)
            fresh = len(used)
    if not pieces:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    return _merged(*(np.concatenate(part) for part in zip(*pieces)))


def _merged(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join pieces of one run: they have one period and share at least that many words."""
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    # Ends never reach from one period's runs into the next one's.
    lift = period * (int(end.max()) + 1)
    reach = np.maximum.accumulate(end + lift)
    new = np.ones(len(start), bool)
    new[1:] = (start + lift)[1:] > reach[:-1] - period[1:]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    start, end, period = start[first], reach[last] - lift[last], period[first]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _text_runs(texts: pa.Array, repeats: int, least: int) -> pa.Array:
    """The runs of each text, as a list of (start, length, period) by start."""
    counts, found = [np.zeros(0, np.int64)], [np.zeros((3, 0), np.int64)]
    for _, data, offsets in hashing.text_slices(texts):
        hashes, begins = hashing.word_hashes(data, offsets, lower=False)
        start, end, period = find_runs(np.unique(hashes, return_inverse=True)[1].astype(np.int64), begins, repeats, least)
        owner = np.searchsorted(begins, start, "right") - 1
        # Texts without words share their offset with the next one, which the search passes over.
        counts.append(np.bincount(owner, minlength=len(begins) - 1))
        found.append(np.stack([start - begins[owner], end - start, period]))
    columns = np.concatenate(found, axis=1)
    ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], names=_RUN.names)
    return pa.ListArray.from_arrays(pa.array(ends), runs)


def periodic_runs(docs: DataFrame, repeats: int = MIN_REPEATS, least: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with ``runs``: all stretches of ``text`` that repeat their first words.

    A run is a stretch of consecutive words, as long as it gets, in which words
    ``period`` apart are equal, and which is at least ``repeats`` periods and
    ``least`` words long; ``period`` is the smallest that fits.  Words are
    parted by ASCII white space and numbered from 0; letter case counts.  Runs
    are ordered by start, then period.

    Null and empty texts have no runs.  Each row is read by itself, so repeated
    rows and null ids do no harm.  A column named ``runs`` is replaced; all
    others stay.
    """
    workers.share_package(docs.sparkSession)
    kept = docs.drop("runs")
    schema = T.StructType([*kept.schema.fields, T.StructField("runs", T.ArrayType(_RUN))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = _text_runs(batch.column("text"), repeats, least)
            yield pa.RecordBatch.from_arrays([*batch.columns, runs], names=schema.names)

    return kept.mapInArrow(search, schema)


def without_repeats(text: Column, runs: Column) -> Column:
    """``text`` with only the first period of each run, its words parted by one space; null is empty."""
    text = F.coalesce(text, F.lit(""))
    repeated = lambda i: F.exists(runs, lambda r: (i >= r["start"] + r["period"]) & (i < r["start"] + r["length"]))
    kept = F.filter(F.regexp_extract_all(text, F.lit(f"({WORD})"), 1), lambda _, i: ~repeated(i))
    # Texts without runs, nearly all, are not taken apart.
    return F.when(F.size(runs) > 0, F.array_join(kept, " ")).otherwise(F.trim(F.regexp_replace(text, SPACES, " ")))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its most repetitive run, and digests of all runs and of the text without repeats.

    The most repetitive run has the most periods; ties go to the smallest
    start, then period.
    """
    found = periodic_runs(docs.select("doc_id", "text"))
    # Exact fractions are compared by cross products, not as rounded numbers.
    periods = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    better = lambda a, b: F.when(a["start"].isNull() | (periods(b, a) > 0), b).otherwise(a)
    none = F.lit(None).cast(_RUN)
    best = F.aggregate("runs", none, better)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2(without_repeats(F.col("text"), F.col("runs")), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
