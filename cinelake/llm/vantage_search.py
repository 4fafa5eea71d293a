"""Approximate nearest vectors by inner product, with vantage-point trees.

Vectors are dealt to shards of bounded size, and each shard is put in a tree:
every inner node picks a vantage point and halves its vectors by their
distance to it.  By the triangle inequality a query can pass over a half that
lies too far from its own distance.  A factor above one passes over more, at
the price of some neighbours; factor one finds exactly the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import workers

TOP = 20
#: How much more a half must seem out of reach than the triangle inequality asks.
FACTOR = 5.0
#: Most vectors of one tree, and fewest that are worth a shard of their own.
SHARD_ROWS, SMALL_SHARD_ROWS = 1 << 17, 1 << 12
#: Vectors that a leaf holds.
LEAF_ROWS = 512
#: Vectors differ in length when one needs to be lifted by more than this part of the longest.
UNEVEN = 0.1
#: Room for rounding when sums of products in different order are compared.
_SLACK = 1e-9

_FOUND = "query_id long, vec_id long, score double"


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products row by row, added up from the first dimension to the last: equal vectors get equal scores."""
    total = np.zeros(len(a))
    for x, y in zip(a.T, b.T):
        total += x * y
    return total


class VantageTree:
    """A shard's vectors, lifted to one sphere on which the nearest has the largest inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF_ROWS):
        squares = (vectors**2).sum(axis=1)
        self.radius = float(np.sqrt(squares.max()))
        self.lift = np.sqrt(np.maximum(self.radius**2 - squares, 0))
        self.order = np.lexsort((*vectors.T[::-1], ids))
        self._vectors, self._leaf = vectors, leaf
        #: Node: (first, last, vantage point, distance that parts the halves, first half, second half).
        self.nodes: list[tuple] = []
        self._grow(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        del self._vectors

    def _grow(self, first: int, last: int) -> int:
        here = len(self.nodes)
        self.nodes.append((first, last, None, 0.0, 0, 0))
        if last - first <= self._leaf:
            return here
        rows = self.order[first:last]
        # The vector furthest from the first one lies at the edge, where distances differ most.
        point = rows[np.argmax(self._distances(rows, rows[0]))]
        away = self._distances(rows, point)
        half = len(rows) // 2
        parted = np.argpartition(away, half)
        self.order[first:last] = rows[parted]
        cut = float(away[parted[half]])
        middle = first + half
        vantage = np.append(self._vectors[point], self.lift[point])
        self.nodes[here] = (first, last, vantage, cut, self._grow(first, middle), self._grow(middle, last))
        return here

    def _distances(self, rows: np.ndarray, point: int) -> np.ndarray:
        product = self._vectors[rows] @ self._vectors[point] + self.lift[rows] * self.lift[point]
        return np.sqrt(np.maximum(2 * self.radius**2 - 2 * product, 0))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int = TOP, factor: float = FACTOR) -> tuple[np.ndarray, ...]:
        """The ``k`` nearest found of each query, but for vectors of its ``own`` id: query row, id, score.

        The factor works only on vectors of about one length.  Others are
        searched exactly: queries then lie off the data, and a stretched bound
        would pass over true neighbours.
        """
        if self.lift.max() > UNEVEN * self.radius:
            factor = 1.0
        lengths = np.sqrt((queries**2).sum(axis=1))
        best = np.full((len(queries), k), -np.inf)
        hits: list[tuple[np.ndarray, np.ndarray]] = []
        seen = np.full(len(queries), -1)

        def look(node: int, asked: np.ndarray) -> None:
            first, last = self.nodes[node][:2]
            scores = queries[asked] @ self.vectors[first:last].T
            scores[self.ids[first:last] == own[asked][:, None]] = -np.inf
            near = scores >= best[asked, 0][:, None] - _SLACK * self.radius * lengths[asked][:, None]
            near &= scores > -np.inf
            row, column = np.nonzero(near)
            hits.append((asked[row], first + column))
            better = np.flatnonzero(near.any(axis=1))
            both = np.concatenate([best[asked[better]], scores[better]], axis=1)
            best[asked[better]] = np.sort(np.partition(both, -k, axis=1)[:, -k:], axis=1)

        def distance(node: int, asked: np.ndarray) -> np.ndarray:
            vantage = self.nodes[node][2]
            # Queries are scaled to the sphere, where they need no lift.
            cosine = queries[asked] @ vantage[:-1] / lengths[asked]
            return np.sqrt(np.maximum(2 * self.radius**2 - 2 * self.radius * cosine, 0))

        def descend(node: int, asked: np.ndarray) -> None:
            """First only the leaf on whose side each query lies, for a first bound."""
            if not len(asked):
                return
            if self.nodes[node][2] is None:
                seen[asked] = node
                return look(node, asked)
            inner = distance(node, asked) < self.nodes[node][3]
            descend(self.nodes[node][4], asked[inner])
            descend(self.nodes[node][5], asked[~inner])

        def visit(node: int, asked: np.ndarray) -> None:
            if self.nodes[node][2] is None:
                asked = asked[seen[asked] != node]
            if not len(asked):
                return
            if self.nodes[node][2] is None:
                return look(node, asked)
            beyond = distance(node, asked) - self.nodes[node][3]
            for side, sign in ((4, 1), (5, -1)):
                bound = best[asked, 0] / lengths[asked]
                reach = np.sqrt(np.maximum(2 * self.radius**2 - 2 * self.radius * np.maximum(bound, -self.radius), 0))
                visit(self.nodes[node][side], asked[sign * factor * beyond <= reach + _SLACK * self.radius])

        everyone = np.arange(len(queries))
        descend(0, everyone)
        visit(0, everyone)
        row, place = (np.concatenate(part) for part in zip(*hits))
        score = inner_products(queries[row], self.vectors[place])
        order = np.lexsort((self.ids[place], -score, row))
        row, place, score = row[order], place[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        return row[rank < k], self.ids[place][rank < k], score[rank < k]


def _usable(vectors: DataFrame) -> DataFrame:
    """One vector of doubles per id; those that have no direction are left out."""
    values = F.col("embedding").cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & sound).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(values).alias("v"))


def nearest_found(vectors: DataFrame, is_query: Column, k: int = TOP, factor: float = FACTOR, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other vectors.

    Reads vec_id and embedding; ``is_query`` is a condition on vec_id.  Vectors
    that are null, empty, all zero or hold null or non-finite components take
    no part, and only vectors of as many dimensions are compared.  Of rows that
    share an id, the vector that is smallest component by component counts.
    With ``factor`` 1, or vectors of uneven length, the result is exact.

    Each task holds one shard of at most about ``shard_rows`` vectors and lets
    the queries pass by.  Columns: query_id, rank (from 1; ties go to the
    smaller id), vec_id, score.  Fewer than ``k`` other vectors all appear.
    """
    workers.share_package(vectors.sparkSession)
    whole = _usable(vectors).withColumn("dimensions", F.size("v"))
    rows = vectors.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-rows // shard_rows), min(2 * cores, -(-rows // SMALL_SHARD_ROWS)), 1)
    candidates = whole.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("asks", F.lit(False))
    questions = whole.where(is_query).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))
    key = ["dimensions", "shard"]
    dealt = candidates.unionByName(questions).select(*key, "asks", "vec_id", "v")
    sorted_shards = dealt.repartition(shards, *key).sortWithinPartitions(*key, "asks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, parts = None, None, [], []
        for batch in batches:
            dimensions, number, asks, vec_id = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            values, ends = batch.column(4).flatten().to_numpy(), np.concatenate([[0], np.cumsum(dimensions, dtype=np.int64)])
            change = (np.diff(dimensions) != 0) | (np.diff(number) != 0) | (np.diff(asks.astype(np.int8)) != 0)
            cuts = np.concatenate([[0], np.flatnonzero(change) + 1, [len(asks)]])
            for a, z in zip(cuts[:-1], cuts[1:]):
                if a == z:
                    continue
                block = values[ends[a] : ends[z]].reshape(z - a, -1)
                if shard != (dimensions[a], number[a]):
                    shard, tree, ids, parts = (dimensions[a], number[a]), None, [], []
                if not asks[a]:
                    ids.append(vec_id[a:z])
                    parts.append(block)
                    continue
                if tree is None and parts:
                    tree, parts = VantageTree(np.concatenate(ids), np.concatenate(parts)), []
                if tree is not None:
                    # A thousand queries at once keep the table of their products small.
                    for q in range(0, z - a, 1024):
                        own = vec_id[a:z][q : q + 1024]
                        row, found, score = tree.search(block[q : q + 1024], own, k, factor)
                        yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(found), pa.array(score)], names=["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    found = sorted_shards.mapInArrow(search, _FOUND).withColumn("rank", rank)
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Twenty nearest vectors of every twentieth row of ``embeddings``, among all others."""
    return nearest_found(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
