"""Write a corpus as compressed token-id files, and read them back.

A file set is a Parquet folder; each row is a segment of whole documents with
their ids and lengths, and their token ids as one range-coded value.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import range_coder, tokens, workers
from cinelake.session import scratch_root

#: Token that ends each document.
END_ID = 0
#: Ids after which a segment is closed; a longer document is a segment of its own.
SEGMENT_IDS = 4_000_000

_SEGMENTS = "part int, segment int, doc_ids array<long>, lengths array<long>, ids binary"
_DOCUMENTS = "part int, segment int, place int, doc_id long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of all documents, in ascending doc_id order, to a new folder.

    Reads doc_id and text; other columns are ignored.  Null and empty texts
    hold the end token alone.  Null doc_ids come first; rows that share a
    doc_id follow each other.
    """
    workers.share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokens.read_definition(tokenizer_file or tokens.default_tokenizer_file()))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = tokens.encoder(shared.value), TaskContext.get().partitionId()
        doc_ids, lengths, held, segment = [], [], [], 0

        def close() -> pa.RecordBatch:
            data = range_coder.encode(np.concatenate(held))
            columns = [pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())), pa.array([data], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _SEGMENTS.split(", ")])

        for batch in batches:
            own = batch.column(0).to_pylist()
            for first, ids, offsets in encoder.encode(batch.column(1)):
                doc_ids += own[first : first + len(offsets) - 1]
                lengths += (np.diff(offsets) + 1).tolist()
                held.append(np.insert(ids, offsets[1:], end_id))
                if sum(map(len, held)) >= SEGMENT_IDS:
                    yield close()
                    doc_ids, lengths, held, segment = [], [], [], segment + 1
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(write, _SEGMENTS).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a folder of token files: one row per document, in the order of the files.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian 32-bit numbers).  A damaged block
    stops the read.
    """
    workers.share_package(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, segment, doc_ids, lengths, data = (batch.column(c)[row] for c in range(5))
                ids = range_coder.decode(data.as_py()).astype("<u4", copy=False)
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                view = memoryview(ids).cast("B")
                sums = [zlib.crc32(view[4 * (end - size) : 4 * end]) for end, size in zip(ends.tolist(), sizes.tolist())]
                count = len(sizes)
                columns = [pa.array([part.as_py()] * count, pa.int32()), pa.array([segment.as_py()] * count, pa.int32()), pa.array(range(count), pa.int32()), doc_ids.values, lengths.values, pa.array(sums, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _DOCUMENTS.split(", ")])

    segments = spark.read.schema(_SEGMENTS).parquet(folder)
    # One row per segment: where its first id lies in the whole corpus.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = segments.select("part", "segment", size.alias("size"))
    before = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.withColumn("first", F.coalesce(F.sum("size").over(before), F.lit(0))).drop("size")
    within = Window.partitionBy("part", "segment").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.mapInArrow(read, _DOCUMENTS).withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    return placed.join(firsts, ["part", "segment"]).select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files in the shared folder and read them back."""
    folder = f"{scratch_root(spark, 'token-files')}/ids"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder)
    return read_token_files(spark, folder)
