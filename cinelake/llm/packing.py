"""Pack tokenised documents into fixed-length training sequences.

Best-fit decreasing: the longest piece goes first, into the fullest open
sequence that still has room for it.  A segment tree over the remaining room
finds that sequence in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import tokens, workers

#: Token that ends each document.
END_ID = 2
SEQUENCE_LENGTH = 1024
#: Documents packed together, about: each such group leaves at most a few sequences unfilled.
GROUP_DOCUMENTS = 30_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, group long"
_PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class OpenSequences:
    """Open sequences by remaining room, with a segment tree over the rooms."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(self._leaves)]

    def _add(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self._with_room[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the sequence (and its room) with the least room of at least ``length``."""
        node = length + self._leaves
        while not self._count[node]:
            # Climb until there is a subtree to the right, then try that.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._with_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths are 1 to ``capacity``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == capacity).sum())
    sequence[order[:full]] = np.arange(full)
    opened, rooms = full, OpenSequences(capacity)
    for i in order[full:].tolist():
        length = int(lengths[i])
        found = rooms.take_tightest(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence[i], offset[i] = found[0], capacity - found[1]
        if found[1] > length:
            rooms.put(found[0], found[1] - length)
    return sequence, offset


def token_pieces(docs: DataFrame, definition: str, groups: int, length: int = SEQUENCE_LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece of each document: its place in the document and its ids' checksum.

    A document longer than ``length`` is cut so that all pieces but the first
    are full.  ``group`` deals the documents out evenly.
    """
    workers.share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shared.value)
        for batch in batches:
            doc_ids, group = batch.column(0), batch.column(2)
            for first, ids, offsets in encoder.encode(batch.column(1)):
                rows, numbers, starts, sizes, sums = [], [], [], [], []
                for i in range(len(offsets) - 1):
                    own = np.append(ids[offsets[i] : offsets[i + 1]], np.uint32(end_id))
                    data, size = memoryview(own.astype("<u4", copy=False)).cast("B"), len(own)
                    bounds = [0, *range((size - 1) % length + 1, size + 1, length)]
                    for number, (a, b) in enumerate(zip(bounds, bounds[1:])):
                        rows.append(first + i)
                        numbers.append(number)
                        starts.append(a)
                        sizes.append(b - a)
                        sums.append(zlib.crc32(data[4 * a : 4 * b]))
                at = pa.array(rows, pa.int64())
                columns = [doc_ids.take(at), pa.array(numbers, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, sizes, sums)), group.take(at)]
                yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in _PIECES.split(", ")])

    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.withColumn("group", spread).mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = SEQUENCE_LENGTH, end_id: int = END_ID,
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``length`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null or empty
    text is a piece that holds the end token alone; a null ``doc_id`` stays
    null; repeated rows are packed as often as they come.  An empty table
    gives no rows.  Documents are packed in groups of about
    ``group_documents``, so no task grows with the table.
    """
    groups = -(-docs.count() // group_documents) or 1
    definition = tokens.read_definition(tokenizer_file or tokens.default_tokenizer_file())

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        # Order within the group must not depend on how rows arrived.
        pieces = pieces.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = best_fit_decreasing(pieces["length"].to_numpy(), length)
        pieces["sequence_id"] = sequence * groups + pieces["group"]
        pieces["offset"] = offset
        return pieces.drop(columns="group")

    return token_pieces(docs, definition, groups, length, end_id).groupBy("group").applyInPandas(pack, _PACKED)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
