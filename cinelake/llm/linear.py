"""Sparse linear text models: hashed word features, online training, scoring.

Training reads a bounded sample in one task, in an order fixed by ``doc_id``,
so that reruns agree; scoring is a dot product per whole text on all data.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from cinelake.llm import hashing, workers

_FEATURES = "doc_id long, target int, words long, features array<int>, counts array<int>"


class Ftrl:
    """Follow-the-regularised-leader weights, one learning rate per feature."""

    def __init__(self, size: int, rate: float, l1: float, l2: float):
        self._z, self._n = np.zeros(size), np.zeros(size)
        self._rate, self._l1, self._l2 = rate, l1, l2

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        """A weight stays exactly zero until its evidence exceeds ``l1``."""
        z, n = self._z[at], self._n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self._l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / self._rate + self._l2)

    def update(self, at: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        before = self._n[at]
        after = before + gradient * gradient
        self._z[at] += gradient - (np.sqrt(after) - np.sqrt(before)) / self._rate * weights
        self._n[at] = after


@dataclasses.dataclass(frozen=True)
class Features:
    """What a text is reduced to: hashed runs of 1 to ``orders`` words, and hashed word beginnings."""

    bits: int
    orders: int = 1
    beginnings: tuple[int, ...] = ()
    lower: bool = True

    def slots(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per kind of feature: slots, texts' offsets into them, and which of them lie within one text."""
        words, starts, *begun = hashing.word_hashes(data, offsets, self.lower, marks=True, beginnings=self.beginnings)
        everywhere = np.ones(len(words), bool)
        for n in range(1, self.orders + 1):
            grams = hashing.ngram_hashes(words, n) if n > 1 else words
            inside = everywhere.copy()
            for back in range(1, n):
                ends = starts[1:] - back
                inside[ends[ends >= starts[:-1]]] = False
            slots = np.zeros(len(words), np.int64)
            slots[: len(grams)] = self._slot(grams)
            yield slots, starts, inside
        for size, hashes in zip(self.beginnings, begun):
            yield self._slot(hashing.mix(hashes + np.uint64(size))), starts, everywhere

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)


def features(docs: DataFrame, target: Column, kinds: Features) -> DataFrame:
    """Feature counts of each whole text, beside its target."""
    workers.share_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in hashing.text_slices(batch.column(1)):
                size = len(offsets) - 1
                parts = list(kinds.slots(data, offsets))
                slots, counts, words = [], [], np.diff(parts[0][1])
                for i in range(size):
                    own = [s[o[i] : o[i + 1]][k[o[i] : o[i + 1]]] for s, o, k in parts]
                    found, times = np.unique(np.concatenate(own), return_counts=True)
                    slots.append(found.astype(np.int32))
                    counts.append(times.astype(np.int32))
                ends = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in slots])]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (slots, counts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, size), batch.column(2).slice(first, size), pa.array(words, pa.int64()), *lists],
                                                 names=["doc_id", "target", "words", "features", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), target.cast("int").alias("target"))
    return rows.mapInArrow(count, _FEATURES)


Example = tuple[int, int, np.ndarray, np.ndarray]


def fit(examples: DataFrame, train: Callable[[list[Example]], np.ndarray]) -> np.ndarray:
    """Train on a bounded set of examples in one task and return the model's numbers.

    ``train`` gets (target, words, features, counts) per example.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Example] = []
        for batch in batches:
            targets, words = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for i, target in enumerate(targets):
                held.append((target, words[i], *(batch.column(c)[i].values.to_numpy().copy() for c in (3, 4))))
        yield pa.RecordBatch.from_arrays([pa.array([train(held).astype("<f4").tobytes()], pa.binary())], names=["model"])

    ordered = examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "words")
    models = ordered.mapInArrow(run, "model binary").collect()
    return np.frombuffer(models[0]["model"], "<f4") if models else train([]).astype("<f4")


def sample_labels(labels: DataFrame, at_most: int) -> DataFrame:
    """Labelled rows, thinned evenly by ``doc_id`` to about ``at_most`` (never over twice as many)."""
    share = at_most / max(labels.count(), at_most)
    spread = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30))
    return labels.where(spread < int(share * (1 << 30))).limit(2 * at_most)


def text_sums(texts: pa.Array, weights: np.ndarray, kinds: Features, damped: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Dot product of each whole text's feature counts with the weights, and its number of words.

    With ``damped``, a count enters as the logarithm of one more than itself.
    """
    sums, words = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for first, data, offsets in hashing.text_slices(texts):
        size = len(offsets) - 1
        here = slice(first, first + size)
        for n, (slots, starts, inside) in enumerate(kinds.slots(data, offsets)):
            if not n:
                words[here] = np.diff(starts)
            found = np.flatnonzero(inside & (weights[slots] != 0))
            rows = np.searchsorted(starts, found, "right") - 1
            if damped:
                keys, counts = np.unique((rows << kinds.bits) | slots[found], return_counts=True)
                sums[here] += np.bincount(keys >> kinds.bits, weights[keys & ((1 << kinds.bits) - 1)] * np.log1p(counts), size)
            else:
                sums[here] += np.bincount(rows, weights[slots[found]], size)
    return sums, words


def with_columns(df: DataFrame, added: dict[str, DataType]) -> StructType:
    """The schema of ``df`` with further columns at its end."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in added.items())])
