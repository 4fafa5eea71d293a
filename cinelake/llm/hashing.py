"""Vectorised 64-bit hashes of the words of many texts at once.

Words are found and hashed straight on the UTF-8 bytes of an Arrow string
column, so a task never makes a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15

_SPACE, _WORD, _MARK = 0, 1, 2


def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def _byte_classes(marks: bool) -> np.ndarray:
    """Space for ``\\x09-\\x0D`` and ``\\x20``; with ``marks``, ASCII punctuation is a class of its own."""
    classes = np.full(256, _WORD, np.uint8)
    classes[[9, 10, 11, 12, 13, 32]] = _SPACE
    if marks:
        ascii_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
        classes[ascii_marks] = _MARK
    return classes


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_CLASSES = {marks: _byte_classes(marks) for marks in (False, True)}
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < size:
        inverse = pow(_ODD, -1, 2**64)
        for name, base in (("up", _ODD), ("down", inverse)):
            steps = np.full(max(size, SLICE_BYTES + 1), np.uint64(base))
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = hashes ^ (hashes >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``SLICE_BYTES``.

    Yields the row of the run's first text, the run's bytes, and the texts'
    offsets into them.  Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer and data_buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    # A reused worker would keep the memory that Arrow has set aside.
    pa.default_memory_pool().release_unused()


def _prefix_sums(data: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which any span's hash follows, and the powers to scale it with."""
    up, down = _power_tables(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_VALUES[lower][data] * up[: len(data)], out=sums[1:])
    return sums, down


def string_hashes(strings: pa.Array) -> np.ndarray:
    """One hash per string of the column; letter case counts."""
    found = [np.zeros(0, np.uint64)]
    for _, data, offsets in text_slices(strings):
        sums, down = _prefix_sums(data, lower=False)
        found.append(mix((sums[offsets[1:]] - sums[offsets[:-1]]) * down[offsets[:-1]]))
    return np.concatenate(found)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True, marks: bool = False,
                beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, ...]:
    """Hash the words of the texts in ``data``.

    A word is a run of bytes of one class; a text's end always ends it.
    Returns the hashes in text order and, per text, the offset of its first;
    then, for each of ``beginnings``, hashes of the words' first so many bytes.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), *(np.zeros(0, np.uint64) for _ in beginnings)
    kind = _CLASSES[marks][data]
    change = np.empty(size + 1, bool)
    change[0] = change[size] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:size])
    change[offsets] = True
    bounds = np.flatnonzero(change)
    is_word = kind[bounds[:-1]] != _SPACE
    starts, ends = bounds[:-1][is_word], bounds[1:][is_word]
    sums, down = _prefix_sums(data, lower)
    cuts = [ends, *(np.minimum(ends, starts + size) for size in beginnings)]
    hashes, *begun = (mix((sums[cut] - sums[starts]) * down[starts]) for cut in cuts)
    return hashes, np.searchsorted(starts, offsets), *begun


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, by first word; runs may span texts."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(_ODD) + words[i : i + count]
    return mix(total + np.uint64(n))
