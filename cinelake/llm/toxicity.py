"""Toxicity: cumulative-link ordinal regression on sparse text features.

One weight per word feature serves all grades; ordered thresholds cut the
score into severity grades from 0 (clean) to 3 (severe).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from cinelake.llm import linear, workers

#: Word beginnings catch inflected and compound forms of a term.
FEATURES = linear.Features(bits=18, beginnings=(4, 6))
GRADES = 4
TRAINING_DOCUMENTS = 10_000
EPOCHS = 5
#: A text is toxic when some grade above 0 is at least this likely.
TOXIC_FROM = 0.25
#: A toxic text with at least so many abusive words is of grade 2 or 3.
MORE_ABUSE = (3, 7)

#: Abusive terms occur in so many toxic texts at least, and in so many times more toxic texts than clean ones.
LEAST_TEXTS, LEAST_RATIO = 4, 20

_WORDS = r"[^\p{L}\p{N}]+"


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forms(word: Column) -> list[Column]:
    """What a word counts as: itself, with a space behind, and its beginnings."""
    return [F.concat(word, F.lit(" ")), *(F.when(F.length(word) >= n, F.substring(word, 1, n)) for n in FEATURES.beginnings)]


def grade_labels(marked: DataFrame, most_terms: int = 10_000) -> DataFrame:
    """Turn toxic / clean marks into severity grades by the amount of abuse.

    Abusive terms are words and word beginnings that several toxic texts share
    and that hardly ever occur in clean ones.  How many texts are toxic does
    not matter, so terms of a language with few texts count too; inflected
    forms add up in their beginning.  Clean texts are of grade 0;
    toxic ones of grade 1, 2 or 3, by how many such words they hold.
    ``marked`` has doc_id, text and toxic (0 or 1), and is a bounded sample.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), _WORDS)
    totals = marked.agg(F.count_if(F.col("toxic") == 1).alias("toxic_texts")).first()
    forms = F.array_compact(F.flatten(F.transform(F.array_distinct(F.filter(words, lambda w: w != "")), lambda w: F.array(*_forms(w)))))
    uses = marked.select("toxic", F.explode(F.array_distinct(forms)).alias("term")).groupBy("term")
    uses = uses.agg(F.count_if(F.col("toxic") == 1).alias("in_toxic"), F.count_if(F.col("toxic") == 0).alias("in_clean"))
    typical = (F.col("in_toxic") >= min(LEAST_TEXTS, max(2, 0.02 * totals["toxic_texts"]))) & (F.col("in_toxic") >= LEAST_RATIO * F.col("in_clean"))
    terms = [r["term"] for r in uses.where(typical).orderBy(F.desc("in_toxic"), "term").limit(most_terms).collect()]
    abuse = F.size(F.filter(words, lambda w: F.coalesce(*(F.when(form.isin(terms), True) for form in _forms(w)), F.lit(False)))) if terms else F.lit(0)
    grade = F.lit(1) + sum((F.col("_abuse") >= least).cast("int") for least in MORE_ABUSE)
    return marked.withColumn("_abuse", abuse).withColumn("grade", F.when(F.col("toxic") == 0, 0).otherwise(grade)).drop("_abuse")


def train(examples: list[linear.Example]) -> np.ndarray:
    """Shared feature weights, then the ordered thresholds between the grades."""
    model = linear.Ftrl(1 << FEATURES.bits, rate=1.0, l1=8.0, l2=0.01)
    # Thresholds are a first one plus positive steps, so they keep their order.
    first, steps, heard = 1.0, np.full(GRADES - 2, 1.0), np.full(GRADES - 1, 1.0)
    for _ in range(EPOCHS):
        for target, _, slots, counts in examples:
            w = model.weights(slots)
            x = np.log1p(counts)
            cuts = first + np.concatenate([[0], np.cumsum(steps)])
            above = np.concatenate([[1.0], _logistic(float(w @ x) - cuts), [0.0]])
            here = max(above[target] - above[target + 1], 1e-9)
            slope = above * (1 - above)
            model.update(slots, w, -(slope[target] - slope[target + 1]) / here * x)
            by_cut = np.zeros(GRADES + 1)
            by_cut[target], by_cut[target + 1] = slope[target] / here, -slope[target + 1] / here
            by_cut = by_cut[1:-1]
            by_step = np.cumsum(by_cut[::-1])[::-1]
            heard += by_step**2
            moves = 0.3 * by_step / np.sqrt(heard)
            first -= moves[0]
            steps = np.maximum(steps - moves[1:], 0.05)
    return np.concatenate([model.weights(slice(None)), first + np.concatenate([[0], np.cumsum(steps)])])


def fit_toxicity(docs: DataFrame, labels: DataFrame, at_most: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Learn severity from documents that ``labels`` (doc_id, toxic 0 or 1) marks.

    Labels that are null or have no document teach nothing.
    """
    known = labels.select("doc_id", "toxic").where("toxic IN (0, 1)")
    marked = docs.select("doc_id", "text").join(F.broadcast(linear.sample_labels(known, at_most)), "doc_id")
    return linear.fit(linear.features(grade_labels(marked), F.col("grade"), FEATURES), train)


def score_toxicity(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """All rows and columns of ``docs`` plus ``expected_severity``, ``severity`` and ``toxic``.

    ``expected_severity`` is the mean grade under the model, ``severity`` the
    likeliest grade, and ``toxic`` tells whether a grade above 0 is at least
    ``TOXIC_FROM`` likely.  Existing columns of these names are replaced.  Null and
    empty texts hold no abuse.
    """
    workers.share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("expected_severity", "severity", "toxic")
    place = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, cuts = shared.value[: 1 << FEATURES.bits], shared.value[1 << FEATURES.bits :]
        for batch in batches:
            sums, _ = linear.text_sums(batch.column(place), weights, FEATURES, damped=True)
            above = _logistic(sums[:, None] - cuts[None, :])
            chances = -np.diff(np.column_stack([np.ones(len(above)), above, np.zeros(len(above))]), axis=1)
            columns = [pa.array(above.sum(axis=1)), pa.array(chances.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] >= TOXIC_FROM)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, "expected_severity", "severity", "toxic"])

    added = {"expected_severity": DoubleType(), "severity": IntegerType(), "toxic": BooleanType()}
    return kept.mapInArrow(score, linear.with_columns(kept, added))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity and grade of every document, learned from ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score_toxicity(docs, fit_toxicity(docs, labels)).drop("text")
