"""Token ids of whole texts, computed once per distinct stretch of text and worker.

The supported vocabularies never join symbols across certain boundaries (white space),
so the ids of a text are those of the stretches between them, one after another. Each
worker keeps the ids of the stretches it has met, up to a bounded number, in flat
arrays that are looked up for a whole chunk of documents at a time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np

from parkflow.llm import textops

CACHE_STRETCHES = 1_000_000


class IdCache:
    """Maps 64-bit hashes of stretches to their ids; forgets everything when it is full.

    ``learn`` takes the texts of unknown stretches and returns their ids, one list each.
    """

    def __init__(self, learn: Callable[[list[str]], list[list[int]]], limit: int = CACHE_STRETCHES):
        self.learn, self.limit = learn, limit
        self._clear()

    def _clear(self) -> None:
        self.slots = np.zeros(1 << 16, np.uint64)
        self.entries = np.zeros(1 << 16, np.int64)
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The entry of each key, or -1."""
        found = np.full(len(keys), -1)
        mask = np.uint64(len(self.slots) - 1)
        todo, slot = np.arange(len(keys)), keys & mask
        while len(todo):
            there = self.slots[slot]
            hit = there == keys[todo]
            found[todo[hit]] = self.entries[slot[hit]]
            on = ~hit & (there != 0)
            todo, slot = todo[on], (slot[on] + np.uint64(1)) & mask
        return found

    def _place(self, keys: np.ndarray, entries: np.ndarray) -> None:
        mask = np.uint64(len(self.slots) - 1)
        slot = keys & mask
        while len(keys):
            free = self.slots[slot] == 0
            self.slots[slot[free]] = keys[free]
            won = free & (self.slots[slot] == keys)
            self.entries[slot[won]] = entries[won]
            keys, entries, slot = keys[~won], entries[~won], (slot[~won] + np.uint64(1)) & mask

    def _add(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for one in ids for i in one), np.uint32, int(sizes.sum()))
        first = len(self.bounds) - 1
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, flat])
        entries = np.arange(first, first + len(keys))
        if 2 * (first + len(keys)) > len(self.slots):
            old = self.slots != 0
            keys, entries = np.concatenate([self.slots[old], keys]), np.concatenate([self.entries[old], entries])
            size = 1 << int(4 * len(keys) - 1).bit_length()
            self.slots, self.entries = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self._place(keys, entries)

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all stretches in order, and the number of ids before each stretch (and in all)."""
        keys = textops.word_hashes(data, starts, ends) | np.uint64(1)
        if len(self.bounds) > self.limit:
            self._clear()
        entries = self._find(keys)
        if (entries < 0).any():
            new, first = np.unique(keys[entries < 0], return_index=True)
            at = np.flatnonzero(entries < 0)[first]
            raw = data.tobytes()
            texts = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            self._add(new, self.learn(texts))
            entries[entries < 0] = self._find(keys[entries < 0])
        sizes = self.bounds[entries + 1] - self.bounds[entries]
        before = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.bounds[entries] - before[:-1], sizes) + np.arange(before[-1])
        return self.ids[source], before


# Byte classes for cutting inside words: ASCII letters (1) and ASCII digits and marks (2) never share a
# symbol. Apostrophes, the marks of special tokens and bytes of other characters (4) may bind to either.
_CLASS = np.full(256, 4, np.uint8)
_CLASS[33:127] = 2
_CLASS[[ord(c) for c in "'<|>"]] = 4
_CLASS[65:91] = _CLASS[97:123] = 1


def word_parts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes to encode, start and end of each part of a word, and the index of each text's first part.

    Parts are cut so that few distinct ones remain: at white space and between ASCII
    letters and marks, with ASCII letters in lower case, as the vocabulary has them.
    """
    if b"<|" not in data.tobytes():
        data = textops.LOWER[data]
    starts, ends, _ = textops.words(data, bounds)
    kinds = _CLASS[data]
    kinds[textops.SEPARATOR[data]] = 0
    cuts = np.flatnonzero((kinds[1:] ^ kinds[:-1]) == 3) + 1
    cuts = cuts[~np.isin(cuts, bounds)]
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    return data, starts, ends, np.searchsorted(starts, bounds)


_kept: dict = {}


def word_ids(model: bytes) -> IdCache:
    """The worker's cache of word ids for a ``tokenizers`` JSON model that drops white space."""
    key = ("words", hash(model))
    if key not in _kept:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode("utf-8"))
        _kept[key] = IdCache(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
    return _kept[key]


def kept(key, make: Callable):
    """A value made once per worker and key."""
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]
