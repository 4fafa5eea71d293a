"""Token ids of whole text columns, by a public tokenizer file.

Texts repeat their words, so a task encodes each distinct word once and
gathers the ids of whole texts from them.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm import hashing

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
#: Distinct words whose ids a task keeps, found by 64-bit hashes: at most about 120 MB.
CACHED_WORDS = 3_000_000
#: New words that are encoded as one text.
JOINED_WORDS = 500
#: Such texts given to the tokenizer at once: its results take far more memory than their ids.
TEXTS_TOGETHER = 64
#: Bytes of text encoded at once; a longer text is encoded alone.
SLICE_BYTES = 4_000_000


def default_tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


#: White space in any script; a space beside one of these is no place to cut.
_SPACES = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_UNEVEN = f" {_SPACES}|{_SPACES} "
_CUT = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder:
    """Encodes string columns with a byte-level BPE tokenizer.

    Such a tokenizer joins a single space to the word after it, and no token
    reaches across that place.  Texts can therefore be cut before each single
    space between two words, and the parts encoded on their own.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self._bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        # The vocabulary writes each byte as one character.
        self._bytes_of[list(vocabulary.values())] = list(map(len, vocabulary))
        self._clear()

    def _clear(self) -> None:
        """Forget all words: hashes in order, each one's row, and the rows' ids end to end."""
        self._hashes, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids, self._ends = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64)

    def _encode_words(self, words: list[str], spaced: bool) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, end to end, and the number of ids of each."""
        joined = [bool(w) and not w[0].isspace() and not w[-1].isspace() for w in words] if spaced else [False] * len(words)
        together = [f" {w}" for w, j in zip(words, joined) if j]
        alone = [" " * spaced + w for w, j in zip(words, joined) if not j]
        texts = ["".join(together[i : i + JOINED_WORDS]) for i in range(0, len(together), JOINED_WORDS)]
        texts, joined_texts = texts + alone, len(texts)
        coded = []
        for i in range(0, len(texts), TEXTS_TOGETHER):
            coded += [np.array(c.ids, np.int32) for c in self._tokenizer.encode_batch_fast(texts[i : i + TEXTS_TOGETHER], add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int32), *coded[:joined_texts]])
        word_ends = np.cumsum(np.fromiter((len(w.encode()) for w in together), np.int64, len(together)))
        id_ends = np.searchsorted(np.cumsum(self._bytes_of[ids]), word_ends) + 1
        parts = coded[joined_texts:]
        if not parts:
            return ids, np.diff(id_ends, prepend=0)
        lengths = np.empty(len(words), np.int64)
        joined = np.array(joined)
        lengths[joined], lengths[~joined] = np.diff(id_ends, prepend=0), list(map(len, parts))
        together_ids, rest = iter(np.split(ids, id_ends[:-1]) if together else ()), iter(parts)
        return np.concatenate([next(together_ids) if j else next(rest) for j in joined]), lengths

    def _rows_of(self, words: pa.Array, spaced: bool) -> np.ndarray:
        """Rows of the words in the id table; new words are encoded first."""
        hashes = hashing.string_hashes(words) ^ np.uint64(spaced)
        # Searched for in order, neighbours find the same part of the table in the processor's caches.
        order = np.argsort(hashes)
        hashes = hashes[order]
        at = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != hashes[inside]
        if new.any():
            places = np.flatnonzero(new)
            fresh, first = np.unique(hashes[places], return_index=True)
            ids, lengths = self._encode_words(words.take(pa.array(order[places[first]])).to_pylist(), spaced)
            row = len(self._hashes)
            end = int(self._ends[row])
            while end + len(ids) > len(self._ids):
                self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
            while row + len(fresh) >= len(self._ends):
                self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
            self._ids[end : end + len(ids)] = ids
            self._ends[row + 1 : row + 1 + len(fresh)] = end + np.cumsum(lengths)
            where = at[places[first]]
            self._hashes = np.insert(self._hashes, where, fresh)
            self._rows = np.insert(self._rows, where, np.arange(row, row + len(fresh), dtype=np.int32))
            at = np.searchsorted(self._hashes, hashes)
        rows = np.empty(len(order), np.int32)
        rows[order] = self._rows[at]
        return rows

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > CACHED_WORDS:
            self._clear()
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        any_uneven = pc.any(uneven).as_py()
        parts = pc.split_pattern(pc.if_else(uneven, "", texts) if any_uneven else texts, " ")
        offsets = parts.offsets.to_numpy().astype(np.int64)
        coded = parts.values.dictionary_encode()
        rows = self._rows_of(coded.dictionary, True)[coded.indices.to_numpy()]
        rows[offsets[:-1]] = self._rows_of(parts.values.take(pa.array(offsets[:-1])), False)
        counts = np.diff(offsets)
        if any_uneven:
            by_text = np.split(rows, offsets[1:-1])
            for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)):
                first, *others = _CUT.split(texts[int(i)].as_py())
                by_text[i] = np.concatenate([self._rows_of(pa.array([first], pa.large_string()), False), self._rows_of(pa.array(others, pa.large_string()), True)])
                counts[i] = len(by_text[i])
            rows = np.concatenate(by_text)
        starts = self._ends[rows]
        lengths = self._ends[rows + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat((starts - ends[:-1]).astype(np.int32), lengths)
        places += np.arange(ends[-1], dtype=np.int32)
        return self._ids[places].view(np.uint32), ends[np.concatenate([[0], np.cumsum(counts)])]

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Encode whole texts, some at a time.

        Yields the row of the first text of each run, the run's ids, and the
        texts' offsets into them.  Null and empty texts have no ids.
        """
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        first = 0
        while first < len(texts):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            ids, offsets = self._encode_slice(texts.slice(first, last - first))
            yield first, ids, offsets
            first = last
        # A reused worker would keep the memory that Arrow has set aside.
        pa.default_memory_pool().release_unused()


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> TextEncoder:
    """The task's encoder for a tokenizer definition; a reused worker keeps it."""
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's text, to hand to every task."""
    with open(path, encoding="utf-8") as file:
        return file.read()
