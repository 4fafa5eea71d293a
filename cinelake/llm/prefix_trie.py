"""A trie of the turns that conversations begin with, found without shuffling what no two of them share.

A conversation's first d turns are a node of the trie.  Most conversations soon
go their own way, and from there on their nodes have one member.  A count-min
sketch of all prefixes tells where: an estimate of one proves that a prefix
occurs once, as the sketch never counts too low.  Those tails are complete as
they stand.  Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake import session
from cinelake.llm import workers

WORD = r"[^\x20\x09-\x0D]+"
#: Counters of the sketch: rows of counters, counters in a row for each prefix, and most of them in a row.
SKETCH_ROWS, COUNTERS_A_PREFIX, MOST_COUNTERS = 2, 4, 1 << 27
#: Counters that are added up together.
_CHUNK = 1 << 16
#: Bytes that name a prefix.
_DIGEST = 16
#: The prefix of no turns.
ROOT = bytes(_DIGEST)

_PATHS = "conv_id long, prefixes binary, words array<int>"
_MEMBERS = "conv_id long, depth long, node binary, parent binary, words long, ends boolean, alone boolean, heads boolean"


def _turn_digest() -> Column:
    """What a turn says and who says it; null parts are empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, _DIGEST)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation, the digests of all its prefixes, end to end, and the words of each one's last turn.

    Texts are reduced to digests before a conversation's turns come together.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).alias("words")
    turn = F.struct(F.col("turn").isNotNull().alias("placed"), "turn", _turn_digest().alias("digest"), words)
    said = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("said"))
    if conversations is not None:
        silent = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(said.schema["said"].dataType).alias("said"))
        said = said.unionByName(silent)
    # collect_list passes over nulls, so a conversation without turns has an empty list.
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said")).select("conv_id", F.col("said.digest").alias("digests"), F.col("said.words").alias("words"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = []
            for digests in batch.column("digests").to_pylist():
                path = [ROOT]
                for digest in digests:
                    path.append(hashlib.blake2b(path[-1] + digest, digest_size=_DIGEST).digest())
                prefixes.append(b"".join(path))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(prefixes, pa.binary()), batch.column("words")], names=["conv_id", "prefixes", "words"])

    return whole.mapInArrow(chain, _PATHS)


def _cells(digests: np.ndarray, counters: int) -> list[np.ndarray]:
    """The counter of each prefix in each row of the sketch; ``counters`` is a power of two."""
    first, step = digests[:, 0], digests[:, 1] | np.uint64(1)
    return [((first + np.uint64(i) * step) & np.uint64(counters - 1)).astype(np.int64) for i in range(SKETCH_ROWS)]


def _digests(prefixes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All prefixes of a batch as pairs of 64-bit numbers, and how many each conversation has."""
    texts = prefixes.to_pylist()
    return np.frombuffer(b"".join(texts), np.uint64).reshape(-1, 2), np.array([len(t) // _DIGEST for t in texts], np.int64)


def _shared_counters(paths: DataFrame, counters: int) -> np.ndarray:
    """The count-min sketch of all prefixes, as one bit per counter: whether it counts more than one.

    Each task counts its own prefixes and passes on the counters it used, in
    chunks that are added up apart.  The result holds at most
    ``SKETCH_ROWS * MOST_COUNTERS`` bits.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, _ = _digests(batch.column("prefixes"))
            cells = np.concatenate([cell + i * counters for i, cell in enumerate(_cells(digests, counters))])
            used, times = np.unique(cells, return_counts=True)
            # Two and more are alike, so a counter is named twice at most.
            used = np.repeat(used, np.minimum(times, 2))
            cuts = np.flatnonzero(np.diff(used // _CHUNK)) + 1
            parts = np.split(used, cuts) if len(used) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(p[0]) // _CHUNK for p in parts], pa.int64()), pa.array([(p % _CHUNK).astype(np.uint16).tobytes() for p in parts], pa.binary())],
                names=["chunk", "used"])

    def add(chunk: pa.Table) -> pa.Table:
        used = np.frombuffer(b"".join(chunk.column("used").to_pylist()), np.uint16)
        shared = np.packbits(np.bincount(used, minlength=_CHUNK) > 1)
        return pa.table({"chunk": chunk.column("chunk").slice(0, 1), "shared": pa.array([shared.tobytes()], pa.binary())})

    bits = np.zeros((SKETCH_ROWS * max(counters, _CHUNK) // _CHUNK, _CHUNK // 8), np.uint8)
    chunks = paths.mapInArrow(count, "chunk long, used binary").groupBy("chunk").applyInArrow(add, "chunk long, shared binary")
    for row in chunks.collect():
        bits[row["chunk"]] = np.frombuffer(row["shared"], np.uint8)
    return bits.reshape(-1)


def _members(paths: DataFrame, shared: np.ndarray, counters: int) -> DataFrame:
    """One row per conversation and prefix; ``alone`` marks prefixes that are proven to occur once, ``heads`` the first of them."""
    sketch = paths.sparkSession.sparkContext.broadcast(shared)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in batches:
            digests, sizes = _digests(batch.column("prefixes"))
            if not len(digests):
                continue
            maybe = np.ones(len(digests), bool)
            for i, cell in enumerate(_cells(digests, counters)):
                cell = cell + i * counters
                maybe &= bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1 == 1
            first = np.cumsum(sizes) - sizes
            depth = np.arange(len(digests)) - np.repeat(first, sizes)
            # The root belongs to all.  Whatever follows a prefix that occurs once occurs once too.
            maybe[first] = True
            places = np.arange(len(digests))
            tail = np.repeat(np.minimum.reduceat(np.where(maybe, len(digests), places), first), sizes)
            alone, heads = tail <= places, tail == places
            words = np.zeros(len(digests), np.int64)
            words[depth > 0] = batch.column("words").flatten().to_numpy()
            names = _names(digests)
            parents = names.take(pa.array(np.maximum(np.arange(len(digests)) - 1, 0), mask=depth == 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column("conv_id").to_numpy(), sizes)), pa.array(depth), names, parents, pa.array(words),
                 pa.array(depth == np.repeat(sizes, sizes) - 1), pa.array(alone), pa.array(heads)],
                names=["conv_id", "depth", "node", "parent", "words", "ends", "alone", "heads"])

    return paths.mapInArrow(screen, _MEMBERS)


def _names(digests: np.ndarray) -> pa.Array:
    """The 16 bytes of each prefix."""
    ends = np.arange(len(digests) + 1, dtype=np.int32) * _DIGEST
    return pa.Array.from_buffers(pa.binary(), len(digests), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(digests))])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of what conversations begin with: its nodes, and where each conversation ends.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``,
    null first; turns with the same number are ordered by a digest of their
    content, so reruns agree.  A null role or text is empty.  Rows without a
    conv_id are left out, and further columns are not read.  ``conversations``
    may list conv_ids that count even without turns.

    Nodes: node (names the prefix), depth (turns), conv_id (its smallest
    member), parent_conv_id (the parent's; null for the root), n_convs
    (members), n_children, n_leaves (childless nodes from here on, itself
    included) and saved_tokens (words of repeated turns that members from here
    on share).  Ends: node and conv_id.  Without conversations both are empty.
    """
    spark = turns.sparkSession
    workers.share_package(spark)
    session.checkpoint_dir(spark)
    paths = _paths(turns, conversations).checkpoint()
    prefixes = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    counters = min(max(1 << int(prefixes * COUNTERS_A_PREFIX).bit_length(), _CHUNK), MOST_COUNTERS)
    members = _members(paths, _shared_counters(paths, counters), counters).checkpoint()
    together, tails = members.where("NOT alone"), members.where("alone")

    shared = together.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("words").alias("words"))
    # Of a tail, only the first node hangs from one that may be shared.
    children = shared.select("parent").unionByName(tails.where("heads").select("parent")).where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    shared = shared.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    shared = shared.withColumn("_saved", (F.col("n_convs") - 1) * F.col("words")).checkpoint()

    # The smallest member of a node is also that of the nodes on its own way on.
    # So each conversation answers for a stretch of nodes, and what a node's
    # members answer for, less what lies before it on its own stretch, is its subtree.
    answers = shared.groupBy("conv_id").agg(F.sum("_saved").alias("_all"), F.max((F.col("n_children") == 0).cast("int")).alias("_leaf"))
    answers = answers.unionByName(tails.where("ends").select("conv_id", F.lit(0).alias("_all"), F.lit(1).alias("_leaf")))
    answers = answers.groupBy("conv_id").agg(F.sum("_all").alias("_all"), F.max("_leaf").alias("_leaf"))
    below = together.select("node", "conv_id").join(answers, "conv_id").groupBy("node").agg(F.sum("_all").alias("_all"), F.sum("_leaf").alias("n_leaves"))
    stretch = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    passed = F.sum("_saved").over(stretch)
    nodes = shared.withColumn("_passed", passed).join(below, "node").select(
        "node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("_all") - F.coalesce("_passed", F.lit(0))).alias("saved_tokens"), F.col("_passed").isNull().alias("_first"))
    lone = tails.select(
        "node", "parent", "depth", "conv_id", F.lit(1).alias("n_convs"), (~F.col("ends")).cast("long").alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.col("heads").alias("_first"))
    nodes = nodes.unionByName(lone)
    # Within its stretch or tail a node follows its own conversation; only the first one's parent is looked up.
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    first = nodes.where("_first").join(parents, "parent", "left").withColumnRenamed("_above", "parent_conv_id")
    linked = first.unionByName(nodes.where("NOT _first").withColumn("parent_conv_id", F.col("conv_id")))
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return linked.select("node", "depth", "conv_id", "parent_conv_id", *(F.col(c).cast("long").alias(c) for c in counts)), members.where("ends").select("node", "conv_id")


def _end_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the conv_ids that end there, ascending and parted by commas.

    Ids are first joined by ranges of 4,096 neighbours, many at a time; a node
    where very many conversations end is then read as a stream of such pieces.
    """
    span = F.floor(F.col("conv_id") / 4096).alias("span")
    pieces = ends.groupBy("node", span).agg(F.array_join(F.array_sort(F.collect_set("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = name, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "span").mapInArrow(digest, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, each with a digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    return nodes.join(_end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
