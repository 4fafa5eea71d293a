"""Exact top-k search by inner product, with columnar branch and bound.

Vectors are stored dimension by dimension.  A search adds up products one
block of dimensions after another, and drops each candidate whose remaining
mass cannot lift it to the k-th best any more.  While much of the mass remains,
hardly any can be dropped, so those blocks are added for many queries at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import workers

TOP = 5
#: Components become whole numbers by this factor.
SCALE = 256
#: Dimensions added up between two looks at the bounds.
BLOCK_DIMENSIONS = 8
#: Share of the squared lengths that may remain at the first look.
LOOSE = 1 / 6
#: Vectors that one search holds, and queries it answers.
CANDIDATES, QUERIES = 8192, 4096
#: Queries whose scores for all candidates are held at once.
TOGETHER = 128

_FOUND = "query_id long, vec_id long, score long"


class VerticalVectors:
    """Whole-number vectors by dimension, with the mass that remains after each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block: int = BLOCK_DIMENSIONS):
        order = np.argsort(ids, kind="stable")
        self.ids, self.columns = ids[order], np.ascontiguousarray(vectors[order].T, dtype=np.float64)
        self.cuts = [*range(0, len(self.columns), block), len(self.columns)]
        self.mass = remaining_mass(self.columns, self.cuts)
        left = (self.mass**2).sum(axis=1)
        #: The first cut whose bounds are worth a look.
        self.first = max(1, int(np.argmax(left <= LOOSE * left[0])))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Positions and scores of each query's ``k`` best vectors of another id; ties go to smaller ids."""
        columns = np.ascontiguousarray(queries.T, dtype=np.float64)
        mass = remaining_mass(columns, self.cuts)
        begun, found = self.cuts[self.first], []
        for start in range(0, len(queries), TOGETHER):
            # Up to the first look all pairs are needed, which makes them one matrix product.
            products = columns[:begun, start : start + TOGETHER].T @ self.columns[:begun]
            found += [self._best(scores, columns[:, q], mass[:, q], own[q], k) for q, scores in enumerate(products, start)]
        return found

    def _best(self, scores: np.ndarray, query: np.ndarray, mass: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best of one query, from its ``scores`` up to the first look."""
        scores[np.searchsorted(self.ids, own) : np.searchsorted(self.ids, own, "right")] = -np.inf
        left = np.arange(len(scores))
        for b in range(self.first, len(self.cuts)):
            if len(left) > k:
                slack = mass[b] * self.mass[b][left] * (1 + 1e-9)
                # At least k vectors end up no lower than this.
                floor = np.partition(scores - slack, -k)[-k]
                alive = np.flatnonzero(scores + slack >= floor - 0.5)
                left, scores = left[alive], scores[alive]
            block = slice(*self.cuts[b : b + 2]) if b + 1 < len(self.cuts) else slice(0, 0)
            scores = scores + query[block] @ self.columns[block, left]
        best = np.lexsort((left, -scores))[:k]
        best = best[scores[best] > -np.inf]
        return left[best], scores[best]


def remaining_mass(columns: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Length of each vector's part from each cut on; two such lengths bound the part's inner product."""
    blocks = np.array([(columns[a:z] ** 2).sum(axis=0) for a, z in zip(cuts, [*cuts[1:], None])])
    return np.sqrt(np.cumsum(blocks[::-1], axis=0)[::-1])


def _whole(vectors: DataFrame) -> DataFrame:
    """Long ids and whole-number components; unusable vectors are left out."""
    values = F.col("embedding").cast("array<double>")
    usable = F.col("vec_id").isNotNull() & (F.size(values) > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x * SCALE)).alias("v"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Reads vec_id and embedding.  Vectors that are null, empty or hold null or
    non-finite components take no part; only vectors of as many dimensions
    are compared.  Candidates and queries are dealt to a grid of searches of
    bounded size; each returns its ``k`` best per query, and the best of those
    are the result: query_id, rank (from 1), vec_id, score.  Rows that share an
    id are each candidates for other ids, and queries of their own rank together.
    """
    workers.share_package(vectors.sparkSession)
    whole = _whole(vectors).withColumn("dimensions", F.size("v"))
    queries = whole.where(is_query)
    # Unusable vectors count too: the ids alone say how large a grid is needed.
    rows, asked = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    strips, blocks = -(-rows // CANDIDATES) or 1, -(-asked // QUERIES) or 1
    strip, block = F.pmod(F.xxhash64("vec_id", "v"), F.lit(strips)), F.pmod(F.xxhash64("v", "vec_id", F.lit(1)), F.lit(blocks))
    to_all = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = whole.withColumn("strip", strip.cast("int")).withColumn("block", to_all(blocks)).withColumn("asks", F.lit(False))
    questions = queries.withColumn("block", block.cast("int")).withColumn("strip", to_all(strips)).withColumn("asks", F.lit(True))

    def search(cell: pa.Table) -> pa.Table:
        asks, ids = cell["asks"].to_numpy(), cell["vec_id"].to_numpy()
        if asks.all() or not asks.any():
            return pa.table({c.split()[0]: pa.array([], pa.int64()) for c in _FOUND.split(", ")})
        values, own = pc.list_flatten(cell["v"]).to_numpy().reshape(len(ids), -1), ids[asks]
        stored = VerticalVectors(ids[~asks], values[~asks])
        found = stored.search(values[asks], own, k)
        places = np.concatenate([p for p, _ in found])
        scores = np.concatenate([s for _, s in found]).astype(np.int64)
        return pa.table({"query_id": np.repeat(own, [len(p) for p, _ in found]), "vec_id": stored.ids[places], "score": scores})

    cells = candidates.unionByName(questions).groupBy("strip", "block", "dimensions").applyInArrow(search, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return cells.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth row of ``embeddings``, among all others."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
