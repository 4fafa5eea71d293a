"""Near duplicates by exact Jaccard similarity of word shingles.

Most texts share too few shingles with all others together to have a near
duplicate; they drop out first.  Of the rest, texts that share a rare shingle
meet in a group; within a group, a T-occurrence search finds those that share
enough.  Its DivideSkip form merges
the short inverted lists of a text's shingles and looks candidates up in the
long ones by binary search.

A set of shingles is known by a 64-bit hash, so equal sets are one node, no
matter how many copies there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake import session
from cinelake.llm import components, hashing, workers

SHINGLE_WORDS = 5
#: Two sets are near duplicates from this percentage of their union in common.
SIMILARITY_PERCENT = 80
#: Shingles that one search holds, about: 8 bytes each, and as much again for the lists.
SEARCH_SHINGLES = 2_000_000
#: Sets up to this size compare all their shingles to find candidates.
SHORT_SHINGLES = 320
#: One text in so many shows which shingles are frequent; so many of them must hold one.
SAMPLED, FREQUENT = 64, 64
#: Frequent shingles that are spread over several tasks each; any other is at most this part of all.
MOST_SPREAD = 10_000
_SHORT_VIEW = np.uint64(0x5555555555555555)
_REMEMBERED = 1_000_000
#: The map of likely nodes has 2**20 words of 64 bits, for any number of texts.
_MAP_WORD_BITS = 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its word shingles.

    A text of fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    words, starts = hashing.word_hashes(data, offsets)
    grams = hashing.ngram_hashes(words, size)
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(grams[a : b - size + 1]))
        else:
            sets.append(hashing.ngram_hashes(words[a:b], b - a) if b > a else words[:0])
    return sets


def _node(shingles: np.ndarray) -> int:
    """A set's own number; equal sets have equal numbers."""
    with np.errstate(over="ignore"):
        total = np.add.reduce(hashing.mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))
    return int(hashing.mix(np.array([total], np.uint64)).view(np.int64)[0])


def _prefix(size: int, percent: int) -> int:
    """So many of a set's first shingles, in any order common to all sets, hold one of each near duplicate's."""
    return size - -(-size * percent // 100) + 1


def _map_sets(docs: DataFrame, schema: str, rows: Callable[[pa.RecordBatch, int, list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    workers.share_package(docs.sparkSession)
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in hashing.text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(rows(batch, first, shingle_sets(data, offsets)), names=names)

    return docs.mapInArrow(run, schema)


def _sized_sets(docs: DataFrame) -> DataFrame:
    """doc_id, node and size of every text's shingle set."""
    def rows(batch: pa.RecordBatch, first: int, sets: list[np.ndarray]) -> list[pa.Array]:
        return [batch.column(0).slice(first, len(sets)), pa.array([_node(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64())]

    return _map_sets(docs, "doc_id long, node long, n_shingles long", rows)


def _frequent_shingles(sample: DataFrame) -> DataFrame:
    """The most frequent shingles of a sample of the texts: shingle, estimated uses, and tasks to spread it over."""
    counts = sample.groupBy("shingle").agg(F.count("*").alias("_found"), (F.min("node") < F.max("node")).alias("_shared"))
    top = counts.where((F.col("_found") >= FREQUENT) & F.col("_shared")).orderBy(F.desc("_found"), "shingle").limit(MOST_SPREAD)
    return top.select("shingle", (F.col("_found") * SAMPLED).alias("estimate"), F.ceil(F.col("_found") / FREQUENT).alias("spread"))


def _meeting_links(docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that put every two near duplicates in one group of candidates.

    Of a set, only shingles whose hash lies in one part of all hashes count,
    the same part for every text.  A near duplicate lacks ``own - need`` of
    them at most.  So a set with fewer than ``need`` shingles in common with
    all others together has none, and its rarest ``own - need + 1`` hold one
    of each near duplicate's.  Short texts would leave too few shingles in the
    part; they compare all of theirs, apart from the long ones.
    """
    part = np.uint64(int(2.0**64 * min(1.0, 2 * (100 - percent) / 100)) - 1)
    seen: set[int] = set()

    def rows(batch: pa.RecordBatch, first: int, sets: list[np.ndarray]) -> list[pa.Array]:
        chosen, numbers = [np.zeros(0, np.uint64)], [np.zeros((0, 3), np.int64)]
        for shingles in sets:
            size, node = len(shingles), _node(shingles)
            if not size or node in seen:
                continue
            if len(seen) >= _REMEMBERED:
                seen.clear()
            # Copies within a task are sent once.
            seen.add(node)
            views = []
            if size > SHORT_SHINGLES:
                views.append((0, shingles[shingles <= part]))
            if 100 * SHORT_SHINGLES >= percent * size:
                views.append((1, shingles ^ _SHORT_VIEW))
            for view, own in views:
                need = len(own) - (_prefix(size, percent) - 1)
                chosen.append(own)
                numbers.append(np.tile(np.array([[node, view, max(need, 1)]]), (len(own), 1)))
        numbers = np.concatenate(numbers)
        return [pa.array(np.concatenate(chosen).view(np.int64)), pa.array(numbers[:, 0].copy()), *(pa.array(numbers[:, i].astype(np.int32)) for i in (1, 2))]

    emitted, sample = (_map_sets(d, "shingle long, node long, view int, need int", rows) for d in (docs, docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)))
    # A shingle that very many texts share would make one long task, so it is dealt to several.
    dealt = emitted.join(F.broadcast(_frequent_shingles(sample)), "shingle", "left").withColumn("deal", F.pmod(F.xxhash64("node"), F.col("spread")))
    by_shingle = Window.partitionBy("shingle", "deal")
    others = F.col("deal").isNotNull() | (F.min("node").over(by_shingle) < F.max("node").over(by_shingle))
    counted = dealt.withColumn("others", others).withColumn("uses", F.coalesce("estimate", F.count("*").over(by_shingle)))
    # Copies of a set may come from several tasks.
    own = counted.where("others").dropDuplicates(["shingle", "deal", "node", "view"])
    by_set = Window.partitionBy("node", "view")
    ranked = own.withColumn("rank", F.row_number().over(by_set.orderBy("uses", "shingle"))).withColumn("common", F.count("*").over(by_set))
    meeting = ranked.where(F.col("rank") <= F.col("common") - F.col("need") + 1)

    # Nodes link to the least one of their deal, and that one to a node that stands for the shingle.
    least = F.min("node").over(by_shingle)
    to = F.when(F.col("node") != least, least).when(F.col("deal").isNotNull(), F.col("shingle"))
    return meeting.select(F.col("node").alias("a"), to.alias("b")).where("b IS NOT NULL").distinct()


def _bitmap(nodes: DataFrame) -> np.ndarray:
    """A map of fixed size that has a bit set for each node, and for some others."""
    word, bit = F.shiftrightunsigned("node", 64 - _MAP_WORD_BITS), F.col("node").bitwiseAND(F.lit(63)).cast("int")
    words = nodes.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits")).toPandas()
    found = np.zeros(1 << _MAP_WORD_BITS, np.uint64)
    found[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return found


def _sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The shingles of every given node, once, from the texts that have them."""
    workers.share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(nodes))
    seen: set[int] = set()

    def rows(batch: pa.RecordBatch, first: int, sets: list[np.ndarray]) -> list[pa.Array]:
        numbers, chosen = [], []
        for shingles in sets:
            node = _node(shingles)
            word = (node % 2**64) >> (64 - _MAP_WORD_BITS)
            if len(shingles) and node not in seen and int(shared.value[word]) >> (node & 63) & 1:
                if len(seen) >= _REMEMBERED:
                    seen.clear()
                seen.add(node)
                numbers.append(node)
                chosen.append(shingles)
        ends = np.concatenate([[0], np.cumsum([len(s) for s in chosen])]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.uint64), *chosen]).view(np.int64)
        return [pa.array(numbers, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]

    sets = _map_sets(docs, "node long, shingles array<long>", rows)
    return sets.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


class ShingleIndex:
    """Inverted lists from shingles to sets, searched for sets that share at least T of a query's shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate([np.zeros(0, np.uint64), *sets])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self._owners = owners[order]
        self._shingles, self._starts, self._lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        # One sorted array of (list, owner) lets all long lists be probed at once.
        self._entries = np.repeat(np.arange(len(self._shingles)), self._lengths) * max(len(sets), 1) + self._owners

    def search(self, query: np.ndarray, percent: int, wanted: np.ndarray) -> np.ndarray:
        """Sets among ``wanted`` (a mask) with at least ``percent`` of the union in common with ``query``."""
        least = -(-len(query) * percent // 100)
        if not len(self._shingles):
            return np.zeros(0, np.int64)
        lists = np.minimum(np.searchsorted(self._shingles, query), len(self._shingles) - 1)
        lists = lists[self._shingles[lists] == query]
        if len(lists) < least:
            return np.zeros(0, np.int64)
        lists = lists[np.argsort(self._lengths[lists], kind="stable")]
        # Lists set aside lower what the merged ones must reach; the longest gain the most.
        aside = min(least - 1, int(least / (0.01 * np.log2(self._lengths[lists[-1]] + 1) + 1)))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        merged = np.sort(np.concatenate([self._owners[self._starts[i] : self._starts[i] + self._lengths[i]] for i in short]), kind="stable")
        found, shared = np.unique(merged, return_counts=True)
        fit = wanted[found] & (shared >= least - aside) & (100 * self.sizes[found] >= percent * len(query)) & (100 * len(query) >= percent * self.sizes[found])
        found, shared = found[fit], shared[fit]
        if len(found) and aside:
            keys = long[:, None] * len(self.sizes) + found[None, :]
            at = np.minimum(np.searchsorted(self._entries, keys), len(self._entries) - 1)
            shared = shared + (self._entries[at] == keys).sum(axis=0)
        return found[100 * shared >= percent * (self.sizes[found] + len(query) - shared)]


def near_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect all near duplicates, numbering left's sets and then right's.

    Without ``right``, within ``left``; else only between the two.  A link
    between sets that others connect already may be left out.
    """
    index = ShingleIndex(left)
    queries = left if right is None else right
    shift = 0 if right is None else len(left)
    group, links = np.arange(len(left) + len(queries) * (right is not None)), []
    for i, query in enumerate(queries):
        own = i + shift
        wanted = group[: len(left)] != group[own]
        for other in index.search(query, percent, wanted).tolist() if wanted.any() else ():
            if group[other] != group[own]:
                links.append((own, other))
                group[group == group[own]] = group[other]
    return links


def _search_tasks(members: DataFrame, spread: int) -> DataFrame:
    """Deal the sets of each candidate group to searches of bounded size.

    Small groups share a search.  A group too large for one is dealt out
    twice, in different ways, and each part is searched within; that links a
    group of near copies as a whole.  ``side`` is 0.
    """
    turn = F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))
    part = F.pmod(F.xxhash64("node", "turn"), F.col("parts"))
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(spread))).otherwise(F.xxhash64("component", "turn", part))
    return members.withColumn("turn", turn).select("component", "node", task.alias("task"), F.lit(0).alias("side"))


def _remaining_tasks(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Searches for the links that a large group's first searches cannot have seen.

    The sets linked to each other most widely need no further search among
    themselves.  All others (side 1) are searched against the whole group
    (side 2), part by part.
    """
    large = members.where("parts > 1").join(linked.select("node", F.col("component").alias("class")), "node", "left")
    large = large.withColumn("class", F.coalesce("class", "node"))
    classes = large.groupBy("component", "class").agg(F.sum("n_shingles").alias("weight"))
    widest = classes.groupBy("component").agg(F.max(F.struct("weight", "class")).alias("widest"), F.sum("weight").alias("weight"))
    rest = F.ceil((F.col("weight") - F.col("widest.weight")) / SEARCH_SHINGLES).cast("int")
    open_groups = widest.select("component", F.col("widest.class").alias("widest"), rest.alias("rests")).where("rests > 0")
    rows = large.join(open_groups, "component")

    def dealt(rows: DataFrame, side: int, into: str, against: str) -> DataFrame:
        own, other = F.pmod(F.xxhash64("node"), F.col(into)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(against) - 1))
        pairs = rows.withColumn("own", own).withColumn("other", other)
        task = F.xxhash64("component", *(("own", "other") if side == 1 else ("other", "own")))
        return pairs.select("component", "node", task.alias("task"), F.lit(side).alias("side"))

    return dealt(rows.where("class != widest"), 1, "rests", "parts").unionByName(dealt(rows, 2, "parts", "rests"))


def _searched(tasks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Run the searches; returns the links (a, b) between nodes."""
    def search(frame: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, group in frame.sort_values(["component", "node"]).groupby("component", sort=False):
            nodes, side = group["node"].to_numpy(), group["side"].to_numpy()
            sets = [np.asarray(s).view(np.uint64) for s in group["shingles"]]
            if side.any():
                order = np.argsort(side, kind="stable")
                nodes, cut = nodes[order], int((side == 1).sum())
                sets = [sets[i] for i in order]
                found = near_links(sets[:cut], sets[cut:], percent)
            else:
                found = near_links(sets, None, percent)
            links += [(nodes[i], nodes[j]) for i, j in found]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return sets.join(tasks, "node").groupBy("task").applyInPandas(search, "a long, b long")


def near_duplicate_classes(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Give every document its class of near duplicates.

    Two documents link when their sets of distinct five-word shingles have at
    least ``percent`` of their union in common; ASCII letter case is ignored.
    Texts under five words are one shingle.  Null, empty and wordless texts
    have no shingles and link with nothing, not even with each other.

    Returns per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable by links, its own included).  Other columns of
    ``docs`` are ignored.  A null doc_id keeps a null component_id and links
    nothing; repeated rows come back as often as they came.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = rows.where("doc_id IS NOT NULL")
    session.checkpoint_dir(docs.sparkSession)
    sets = _sized_sets(rows).checkpoint()
    full = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = full.groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    groups = components.connected_components(_meeting_links(known, percent))
    likely = _sets_of(known, groups).checkpoint()
    members = groups.join(likely.select("node", F.size("shingles").alias("n_shingles")), "node")
    weights = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SEARCH_SHINGLES).cast("int").alias("parts"))
    members = members.join(weights, "component").checkpoint()

    shingles = likely.agg(F.sum(F.size("shingles"))).first()[0] or 0
    tasks = _search_tasks(members, -(-shingles // SEARCH_SHINGLES) * 4 or 1)
    linked = components.connected_components(_searched(tasks, likely, percent))
    remaining = _remaining_tasks(members, linked)
    if not remaining.isEmpty():
        known_links = linked.select(F.col("node").alias("a"), F.col("component").alias("b"))
        linked = components.connected_components(known_links.unionByName(_searched(remaining, likely, percent)))
    named = linked.join(nodes, "node")
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_node = nodes.select("node", "doc_id").join(named.select("node", "component").join(names, "component"), "node", "left")
    by_node = by_node.select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return sets.join(by_node, "node", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
