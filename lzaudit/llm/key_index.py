"""A minimal perfect hash index from integer keys to the numbers 0 to n-1.

Keys are hashed into a bit array; those alone in their place are settled
there, the others go on to a smaller array with another hash. A key's number
is the count of settled places before its own, so a look-up takes a few hashes,
whatever the number of keys. ``arrays`` takes three to four bits a key and a
fingerprint of 32 bits, which tells strangers apart; counts held in memory take
more.
"""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _hash(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for multiplier, shift in zip(_MIX, (30, 27), strict=True):
        x = (x ^ (x >> np.uint64(shift))) * multiplier
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Numbers of distinct keys. ``find`` gives -1 for a key that was not indexed (but for one stranger in 2**32)."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        rest = np.asarray(keys, np.int64)
        while len(rest):
            size = max(8, 2 * len(rest))
            place = (_hash(rest, len(self.levels)) % np.uint64(size)).astype(np.int64)
            settled = np.bincount(place, minlength=size) == 1
            self.levels.append(settled)
            rest = rest[~settled[place]]
        self._count()
        self.prints = np.zeros(len(keys), np.uint32)
        self.prints[self._number(np.asarray(keys, np.int64))] = self._print(keys)

    def _count(self) -> None:
        first = np.cumsum([0, *(int(x.sum()) for x in self.levels)])
        self.ranks = [np.cumsum(x) - 1 + at for x, at in zip(self.levels, first, strict=False)]

    @staticmethod
    def _print(keys: np.ndarray) -> np.ndarray:
        return (_hash(np.asarray(keys, np.int64), 1 << 20) >> np.uint64(32)).astype(np.uint32)

    def _number(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        for level, (settled, rank) in enumerate(zip(self.levels, self.ranks, strict=True)):
            open_ = np.flatnonzero(out < 0)
            place = (_hash(keys[open_], level) % np.uint64(len(settled))).astype(np.int64)
            hit = settled[place]
            out[open_[hit]] = rank[place[hit]]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        keys = np.asarray(keys, np.int64)
        number = self._number(keys)
        if len(self.prints):
            number[(number >= 0) & (self.prints[number] != self._print(keys))] = -1
        return number

    def arrays(self) -> dict[str, np.ndarray]:
        """What a file needs to hold."""
        return {"bits": np.packbits(np.concatenate([*self.levels, np.zeros(0, bool)])), "sizes": np.array([len(x) for x in self.levels], np.int64), "prints": self.prints}

    @classmethod
    def of(cls, bits: np.ndarray, sizes: np.ndarray, prints: np.ndarray) -> KeyIndex:
        self = cls.__new__(cls)
        self.levels = np.split(np.unpackbits(bits)[: sizes.sum()].astype(bool), np.cumsum(sizes)[:-1]) if len(sizes) else []
        self._count()
        self.prints = prints
        return self
