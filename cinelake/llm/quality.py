"""Quality classifier: hashed word n-gram logistic regression.

The weights are trained one document at a time with follow-the-regularised-
leader updates; a document's score is a sparse dot product over its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cinelake.llm import linear, workers

FEATURES = linear.Features(bits=20, orders=2, lower=False)
#: Labelled documents to learn from, at most about this many.
TRAINING_DOCUMENTS = 10_000
EPOCHS = 3
#: Documents that score at least this are kept.
KEEP_FROM = 0.3


def _logistic(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(examples: list[linear.Example]) -> np.ndarray:
    """Feature weights, then the intercept.  Without examples all are zero."""
    size = 1 << FEATURES.bits
    model = linear.Ftrl(size + 1, rate=0.3, l1=0.3, l2=0.1)
    for _ in range(EPOCHS):
        for target, words, slots, counts in examples:
            at = np.append(slots, size)
            x = np.append(counts / np.sqrt(max(words, 1)), 1.0)
            w = model.weights(at)
            model.update(at, w, (_logistic(float(w @ x)) - target) * x)
    return model.weights(slice(None))


def fit_quality(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn from the documents that ``labels`` (doc_id, quality 0 or 1) marks.

    Labels that are null or have no document teach nothing.
    """
    known = labels.select("doc_id", F.col("quality").alias("_target")).where("quality IN (0, 1)")
    marked = docs.select("doc_id", "text").join(F.broadcast(linear.sample_labels(known, at_most)), "doc_id")
    return linear.fit(linear.features(marked, F.col("_target"), FEATURES), train)


def score_quality(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """All rows and columns of ``docs`` plus ``score``, from 0 (junk) to 1.

    An existing ``score`` column is replaced.  Null and empty texts get the
    score of a text without words.
    """
    workers.share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")
    place = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = shared.value[:-1], float(shared.value[-1])
        for batch in batches:
            sums, words = linear.text_sums(batch.column(place), weights, FEATURES)
            scores = _logistic(sums / np.sqrt(np.maximum(words, 1)) + intercept)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(score, linear.with_columns(kept, {"score": DoubleType()}))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all ``documents``; learn only from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score_quality(docs, fit_quality(docs, labels)).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
