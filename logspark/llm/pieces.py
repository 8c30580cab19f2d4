"""Encoding texts piece by piece, each distinct piece once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np


class Slots(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, piece) -> int:
        self.new.append(piece)
        slot = self[piece] = len(self)
        return slot


class PieceCache:
    """Token ids of texts that are given as pieces whose ids don't depend on their neighbours.

    ``encode`` maps a list of distinct pieces to a list of id sequences.  Most
    pieces of a text are common words, so most are found here.  The cache
    starts anew once it holds over ``most`` pieces, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list], list[Sequence[int]]], most: int = 1 << 20):
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.slots = Slots()
        self.flat, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def ids(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and the number of ids of each text."""
        if len(self.slots) > self.most:
            self._clear()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        slot = np.fromiter(map(self.slots.__getitem__, chain.from_iterable(texts)), np.int64, int(counts.sum()))
        if self.slots.new:
            found = self.encode(self.slots.new)
            self.slots.new = []
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        starts, sizes = self.ends[slot], self.ends[slot + 1] - self.ends[slot]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])]
        per_text = np.diff(upto[np.concatenate([[0], np.cumsum(counts)])])
        return ids, per_text
