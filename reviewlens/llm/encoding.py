"""Token ids of text, computed once per distinct stretch.

Words repeat far more often than they are new, so texts are cut into stretches at
word ends and only stretches not seen before are encoded. Ids of known ones are
copied by array operations. Stretches are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from reviewlens.llm.text import prefix_hashes, ragged_take, span_hashes

#: Turns texts into one array of ids and the number of ids of each text.
Encoder = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]

#: Distinct stretches that one process remembers before it starts afresh.
REMEMBERED = 1_000_000


class StretchEncoder:
    """Encodes stretches of a byte array, remembering those met before."""

    def __init__(self, encode: Encoder, remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.known = 0
        # Open addressing: hashes (0 is free) and the place of each one's ids.
        size = 1 << (4 * self.remembered).bit_length()
        self.hashes, self.places = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        self.ids, self.ends = np.empty(1 << 16, np.int32), np.zeros(1 << 14, np.int64)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        places, last = np.full(len(hashes), -1, np.int64), np.uint64(len(self.hashes) - 1)
        slots, todo = (hashes & last).astype(np.int64), np.arange(len(hashes))
        while len(todo):
            there = self.hashes[slots[todo]]
            hit = there == hashes[todo]
            places[todo[hit]] = self.places[slots[todo[hit]]]
            todo = todo[~hit & (there > 0)]
            slots[todo] = (slots[todo] + 1) & int(last)
        return places

    def _store(self, hashes: np.ndarray, places: np.ndarray) -> None:
        """Add distinct new hashes; of those that want one free slot, one gets it."""
        if 2 * (self.known + len(hashes)) > len(self.hashes):
            old = np.flatnonzero(self.hashes)
            hashes = np.concatenate([self.hashes[old], hashes])
            places = np.concatenate([self.places[old], places])
            size = 1 << (4 * len(hashes)).bit_length()
            self.hashes, self.places = np.zeros(size, np.uint64), np.zeros(size, np.int32)
        last = len(self.hashes) - 1
        slots, todo = (hashes & np.uint64(last)).astype(np.int64), np.arange(len(hashes))
        while len(todo):
            at = slots[todo]
            free = self.hashes[at] == 0
            self.hashes[at[free]] = hashes[todo[free]]
            won = self.hashes[at] == hashes[todo]
            self.places[at[won]] = places[todo[won]]
            todo = todo[~won]
            slots[todo] = (slots[todo] + 1) & last

    def _append(self, ids: np.ndarray, counts: np.ndarray) -> None:
        n = self.known
        total = int(self.ends[n]) + len(ids)
        if total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(total, np.int32)])
        if n + len(counts) >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros(n + len(counts), np.int64)])
        self.ids[self.ends[n] : total] = ids
        self.ends[n + 1 : n + 1 + len(counts)] = self.ends[n] + np.cumsum(counts)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all stretches in order, and the number of ids of each."""
        if self.known > self.remembered:
            self._forget()
        hashes = np.maximum(span_hashes(prefix_hashes(data), starts, ends), 1)
        kinds, first, kind = np.unique(hashes, return_index=True, return_inverse=True)
        places = self._find(kinds)
        new = np.flatnonzero(places < 0)
        if len(new):
            raw = data.tobytes()
            at = first[new]
            texts = [
                raw[a:b].decode("utf-8", "replace")
                for a, b in zip(starts[at].tolist(), ends[at].tolist())
            ]
            self._append(*self.encode(texts))
            places[new] = self.known + np.arange(len(new))
            self._store(kinds[new], places[new])
            self.known += len(new)
        rows = places[kind]
        return ragged_take(self.ids, self.ends, rows), self.ends[rows + 1] - self.ends[rows]

