"""Adaptive context-mixing range coder for token ids.

Ids are cut into blocks that are coded in step: every numpy operation below
handles one id of each block.

All blocks of a segment learn together.  After each stretch of steps they add
what they have seen to one shared memory: order-2 and order-1 contexts each keep
an id that followed them, with how far to trust it, and order 0 gives every id
a share by how often it comes.  Weights, learned for each pair of confidences
that the two contexts can have, divide the range coder's values among the three:
the highest order that predicts an id codes it, and order 0 codes the others.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

MAGIC = b"TIDS3"
#: Blocks that are coded in step: the more, the less each step costs an id.
BLOCKS_TOGETHER = 4096
#: Fewest and most ids of a block, unless the caller says; short segments have short blocks.
BLOCK_IDS = 256, 1024
#: Ids must be below this.
MOST_IDS = 1 << 16

_CONTEXT_BITS = 18
#: Weights of the three orders sum to 2**10, order 0's shares to 2**20, so an id's probability has 30 bits.
_WEIGHT_BITS, _SHARE_BITS = 10, 20
_TOTAL_BITS = np.uint64(_WEIGHT_BITS + _SHARE_BITS)
_LAST_VALUE = np.uint64((1 << _WEIGHT_BITS + _SHARE_BITS) - 1)
#: Pairs of confidences (0 to 3 each), apart by whether the contexts predict different ids.
_STATES = 32
#: How many ids the first weights count for; the header's shares count for 2**16.
_FIRST_SEEN = 256
#: Order 0's counts are in parts of an id, as the header has one share for up to so many ids.
_PARTS = 512
#: Ids that are learned from at once.
_LEARNED_TOGETHER = 1 << 16
_WORD = np.uint64(32)
_WORD_END = np.uint64((1 << 32) - 1)


def _id_ranges() -> np.ndarray:
    """First ids of the ranges whose shares the header holds: single ids at first, wider ones for rarer ids."""
    starts = [np.arange(512)]
    for octave in range(9, 16):
        starts.append((1 << octave) + np.arange(64) * (1 << octave - 6))
    return np.concatenate([*starts, [MOST_IDS]])


_STARTS = _id_ranges()
_RANGES = len(_STARTS) - 1
_RANGE_OF = np.repeat(np.arange(_RANGES), np.diff(_STARTS))


def _first_hits() -> np.ndarray:
    """How many ids order 2 and order 1 are taken to have predicted by state, before any are known."""
    trust = np.array([2, 64, 128, 192])
    state = np.arange(_STATES)
    second = trust[state >> 2 & 3]
    return np.stack([second, np.where(state >= 16, (_FIRST_SEEN - second) * trust[state & 3] // _FIRST_SEEN, 0)])


class _Memory:
    """What all blocks of a segment have learned so far."""

    def __init__(self, usual: np.ndarray):
        # Predicted id and confidence of each context: id * 16 + confidence, times 4 for order 2.
        self.after_two, self.after_one = np.zeros(1 << _CONTEXT_BITS, np.int32), np.zeros(MOST_IDS, np.int32)
        self.seen, self.hits = np.full(_STATES, _FIRST_SEEN), _first_hits()
        self.counts = (usual.astype(np.int64) * _PARTS // np.diff(_STARTS) + 1)[_RANGE_OF]
        self.settle()

    def settle(self) -> None:
        """Turn the counts into weights and into order 0's shares, none of them empty."""
        whole = 1 << _WEIGHT_BITS
        second, first = np.maximum(self.hits * (whole - 3) // self.seen, 1)
        first[: _STATES // 2] = 0
        self.rest = whole - second - first
        self.second_end = second << _SHARE_BITS
        self.first_end = self.second_end + (first << _SHARE_BITS)
        sums = np.cumsum(self.counts)
        ends = sums * ((1 << _SHARE_BITS) - MOST_IDS) // sums[-1] + np.arange(1, MOST_IDS + 1)
        self.sizes = np.diff(ends, prepend=0)
        self.starts = ends - self.sizes

    def predict(self, second: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
        """Order 2's place, what both contexts hold, and the state that this makes."""
        at = second * 40_503 + last & (1 << _CONTEXT_BITS) - 1
        by_two, by_one = self.after_two.take(at), self.after_one.take(last)
        apart = (by_two ^ by_one) > 15
        return at, by_two, by_one, (by_two | by_one) & 15 | apart * np.int32(16)

    def learn(self, rows: np.ndarray) -> None:
        """Add steps of ids, after two rows with those before; of ids after the same context, the last one counts."""
        together, found = max(1, _LEARNED_TOGETHER // rows.shape[1]), []
        self.counts += _PARTS * np.bincount(rows[2:].ravel(), minlength=MOST_IDS)
        for i in range(2, len(rows), together):
            part = rows[i - 2 : i + together].astype(np.int64)
            own, last = part[2:].ravel(), part[1:-1].ravel()
            at, by_two, by_one, state = self.predict(part[:-2].ravel(), last)
            own = own.astype(np.int32)
            hit_two, hit_one = by_two >> 4 == own, by_one >> 4 == own
            self.after_two[at] = _next_held(by_two, hit_two, own, 4)
            self.after_one[last] = _next_held(by_one, hit_one, own, 1)
            # Where both predict the same id, order 2 codes it.
            found.append(np.bincount(state * 4 + hit_two * np.int32(2) + (hit_one > hit_two), minlength=4 * _STATES))
        by_state = np.sum(found, axis=0).reshape(_STATES, 4)
        self.seen += by_state.sum(axis=1)
        self.hits += by_state[:, 2], by_state[:, 1]
        self.settle()


def _next_held(held: np.ndarray, hit: np.ndarray, ids: np.ndarray, one: int) -> np.ndarray:
    """What a context holds after an id: more trust by ``one`` if it was right, else less, or the new id."""
    most = 3 * one
    return np.where(hit, np.minimum(held + one, held | most), np.where(held & most, held - one, ids << 4))


class _Model:
    """Predictions for blocks in step, from what their segment has learned."""

    def __init__(self, blocks: int, memory: _Memory):
        self.memory = memory
        self.last = self.second = np.zeros(blocks, np.int64)

    def predict(self) -> None:
        """Set both contexts' predictions, their ends among the values of the total, and order 0's weight."""
        _, by_two, by_one, state = self.memory.predict(self.second, self.last)
        self.by_two, self.by_one = by_two >> 4, by_one >> 4
        self.second_end, self.first_end = self.memory.second_end.take(state), self.memory.first_end.take(state)
        self.rest = self.memory.rest.take(state)

    def place(self, ids: np.ndarray, by_second: np.ndarray, by_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the ids among the values of the total, by the order that codes each."""
        start = self.memory.starts.take(ids) * self.rest + self.first_end
        size = self.memory.sizes.take(ids) * self.rest
        start = np.where(by_second, 0, np.where(by_first, self.second_end, start))
        return start, np.where(by_second, self.second_end, np.where(by_first, self.first_end - self.second_end, size))

    def go_on(self, ids: np.ndarray) -> None:
        self.second, self.last = self.last, ids


def _usual_shares(ids: np.ndarray) -> np.ndarray:
    """Share of each range of ids in a whole segment, of 2**16: where order 0 starts."""
    counts = np.add.reduceat(np.bincount(ids, minlength=MOST_IDS), _STARTS[:-1])
    return (counts * (MOST_IDS - 1) // len(ids)).astype("<u2")


def _periods(steps: int) -> Iterator[tuple[int, int]]:
    """Stretches of steps after which the blocks share what they have seen: short at first."""
    start, length = 0, 16
    while start < steps:
        yield start, min(start + length, steps)
        start, length = start + length, min(2 * length, 256)


class _Writer:
    def __init__(self, blocks: int, steps: int):
        self.low, self.width = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0))
        # Each word has room for carries, which are passed on at the end; the first one only takes a carry that never comes.
        self.words, self.used = np.zeros((blocks, steps + 3), np.uint64), np.ones(blocks, np.int64)

    def _add(self, amount: np.ndarray) -> None:
        self.low += amount
        over = np.flatnonzero(self.low < amount)
        self.words[over, self.used[over] - 1] += np.uint64(1)

    def _emit(self, blocks: np.ndarray) -> None:
        low = self.low[blocks]
        self.words[blocks, self.used[blocks]] = low >> _WORD
        self.used[blocks] += 1
        self.low[blocks] = low << _WORD

    def put(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each block to ``size`` values of the total from ``start`` on."""
        part = self.width >> _TOTAL_BITS
        self._add(part * start.view(np.uint64))
        self.width = part * size.view(np.uint64)
        small = np.flatnonzero(self.width <= _WORD_END)
        self._emit(small)
        self.width[small] <<= _WORD

    def end(self) -> list[bytes]:
        # One more word is enough: the next multiple of 2**32 lies within the width.
        self._add(np.full(len(self.low), _WORD_END))
        self._emit(np.arange(len(self.low)))
        words = self.words.ravel()
        over = np.flatnonzero(words > _WORD_END)
        while len(over):
            words[over] &= _WORD_END
            words[over - 1] += np.uint64(1)
            over = over[words[over - 1] > _WORD_END] - 1
        return [w[1:n].astype("<u4").tobytes() for w, n in zip(self.words, self.used)]


class _Reader:
    def __init__(self, payloads: list[bytes]):
        longest = max(map(len, payloads)) // 4 + 2
        self.words = np.zeros((len(payloads), longest), np.uint64)
        for row, data in enumerate(payloads):
            self.words[row, : len(data) // 4] = np.frombuffer(data, "<u4", len(data) // 4)
        self.width = np.full(len(payloads), ~np.uint64(0))
        self.code = (self.words[:, 0] << _WORD) | self.words[:, 1]
        self.used = np.full(len(payloads), 2)

    def look(self) -> np.ndarray:
        """The value of the total that each block holds next."""
        self.part = self.width >> _TOTAL_BITS
        return np.minimum(self.code // self.part, _LAST_VALUE).view(np.int64)

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        self.code -= self.part * start.view(np.uint64)
        self.width = self.part * size.view(np.uint64)
        small = np.flatnonzero(self.width <= _WORD_END)
        used = self.used[small]
        # Words past the end are zeros.
        self.code[small] = (self.code[small] << _WORD) | self.words[small, np.minimum(used, self.words.shape[1] - 1)]
        self.used[small] = used + 1
        self.width[small] <<= _WORD


def _groups(blocks: int) -> list[slice]:
    return [slice(i, min(i + BLOCKS_TOGETHER, blocks)) for i in range(0, blocks, BLOCKS_TOGETHER)]


def encode(ids: np.ndarray, block: int | None = None) -> bytes:
    """Code ids below 2**16 in blocks of ``block`` ids, each with its own checksum."""
    block = block or int(np.clip(-(-len(ids) // BLOCKS_TOGETHER), *BLOCK_IDS))
    if len(ids) and int(ids.max()) >= MOST_IDS:
        raise ValueError(f"ids must be below {MOST_IDS}")
    blocks = -(-len(ids) // block)
    head = struct.pack("<5sIIQ", MAGIC, block, blocks, len(ids))
    if not blocks:
        return head
    steps, usual = min(block, len(ids)), _usual_shares(ids)
    padded = np.zeros((blocks, block), np.uint16)
    padded.ravel()[: len(ids)] = ids
    # One row for each step, after two for what comes before the blocks.
    rows, memory = np.concatenate([np.zeros((2, blocks), np.uint16), padded.T]), _Memory(usual)
    groups = [(g, _Model(g.stop - g.start, memory), _Writer(g.stop - g.start, steps)) for g in _groups(blocks)]
    for first, end in _periods(steps):
        for group, model, writer in groups:
            for ids_of_step in rows[first + 2 : end + 2, group]:
                own = ids_of_step.astype(np.int64)
                model.predict()
                by_second = model.by_two == own
                writer.put(*model.place(own, by_second, model.by_one == own))
                model.go_on(own)
        memory.learn(rows[first : end + 2])
    payloads = [data for _, _, writer in groups for data in writer.end()]
    sums = [zlib.crc32(ids[i : i + block].astype("<u4").tobytes()) for i in range(0, len(ids), block)]
    index = b"".join(struct.pack("<II", len(p), s) for p, s in zip(payloads, sums))
    return head + usual.tobytes() + index + b"".join(payloads)


def decode(data: bytes) -> np.ndarray:
    """Read back what :func:`encode` wrote; damaged data raise ValueError."""
    magic, block, blocks, count = struct.unpack_from("<5sIIQ", data)
    if magic != MAGIC:
        raise ValueError("not a token-id segment")
    at = struct.calcsize("<5sIIQ")
    if not blocks:
        return np.zeros(0, np.uint32)
    usual = np.frombuffer(data, "<u2", _RANGES, at)
    at += usual.nbytes
    index = [struct.unpack_from("<II", data, at + 8 * i) for i in range(blocks)]
    ends = at + 8 * blocks + np.cumsum([0, *(size for size, _ in index)])
    payloads = [data[a:b] for a, b in zip(ends, ends[1:])]
    rows, memory = np.zeros((block + 2, blocks), np.uint16), _Memory(usual)
    groups = [(g, _Model(g.stop - g.start, memory), _Reader(payloads[g])) for g in _groups(blocks)]
    for first, end in _periods(min(block, count)):
        # The id that holds each of order 0's shares.
        id_at = np.repeat(np.arange(MOST_IDS, dtype=np.uint16), memory.sizes)
        for group, model, reader in groups:
            _decode_steps(model, reader, id_at, rows[first + 2 : end + 2, group])
        memory.learn(rows[first : end + 2])
    ids = np.ascontiguousarray(rows[2:].T).ravel()[:count].astype(np.uint32)
    for i, (_, checksum) in enumerate(index):
        if zlib.crc32(ids[i * block : (i + 1) * block].astype("<u4", copy=False)) != checksum:
            raise ValueError(f"a token-id segment is damaged in block {i} or in one that it learned from")
    return ids


def _decode_steps(model: _Model, reader: _Reader, id_at: np.ndarray, rows: np.ndarray) -> None:
    """Read the next ids of some blocks into ``rows``, one for each step."""
    for row in rows:
        model.predict()
        value = reader.look()
        by_second, by_first = value < model.second_end, value < model.first_end
        # Half a value more keeps the quotient clear of whole numbers, so it is exact.
        share = ((value - model.first_end + 0.5) / model.rest).astype(np.int64)
        own = np.where(by_second, model.by_two, np.where(by_first, model.by_one, id_at.take(share, mode="clip"))).astype(np.int64)
        reader.take(*model.place(own, by_second, by_first))
        model.go_on(own)
        row[:] = own
