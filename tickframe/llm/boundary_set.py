"""A compressed set of positions that finds its k-th member quickly.

Positions are kept in containers of 65,536 places. Each container takes the
smallest of three forms: an array of its members, a bitmap, or runs of
neighbouring members. The members counted before each container lead a search
to the right one, and a select within it gives the position.
"""

from __future__ import annotations

import numpy as np

from tickframe.functions.shipping import ship_by_value

ship_by_value(__name__)

PLACES = 1 << 16
WORD = 64


class ArrayContainer:
    """Members one by one; two bytes each."""

    def __init__(self, members: np.ndarray) -> None:
        self.members = members.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks].astype(np.int64)


class RunContainer:
    """First place of each run and the members counted before it."""

    def __init__(self, members: np.ndarray, heads: np.ndarray) -> None:
        self.first = members[heads].astype(np.uint16)
        self.before = heads.astype(np.int32)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, "right") - 1
        return self.first[run].astype(np.int64) + ranks - self.before[run]


class BitmapContainer:
    """One bit for each place, and the members counted before each 64 places."""

    def __init__(self, members: np.ndarray) -> None:
        bits = np.zeros(PLACES, bool)
        bits[members] = True
        self.words = np.packbits(bits).reshape(-1, WORD // 8)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words).sum(1, dtype=np.int32))[:-1]]

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.before, ranks, "right") - 1
        seen = np.cumsum(np.unpackbits(self.words[word], axis=1), axis=1, dtype=np.int32)
        return word * WORD + np.argmax(seen > (ranks - self.before[word])[:, None], axis=1)


def container(members: np.ndarray) -> ArrayContainer | RunContainer | BitmapContainer:
    """The smallest form for ascending ``members`` from 0 to 65,535."""
    heads = np.flatnonzero(np.r_[True, members[1:] != members[:-1] + 1])
    sizes = {RunContainer: 6 * len(heads), ArrayContainer: 2 * len(members), BitmapContainer: PLACES // 8 + PLACES // 16}
    best = min(sizes, key=sizes.get)
    return RunContainer(members, heads) if best is RunContainer else best(members)


class BoundarySet:
    """The set of places where ``mask`` is true."""

    def __init__(self, mask: np.ndarray) -> None:
        self.containers, self.bases, counts = [], [], []
        for base in range(0, len(mask), PLACES):
            members = np.flatnonzero(mask[base:base + PLACES])
            if len(members):
                self.containers.append(container(members))
                self.bases.append(base)
                counts.append(len(members))
        self.before = np.r_[0, np.cumsum(counts, dtype=np.int64)]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members of the given 0-based ranks."""
        home = np.searchsorted(self.before, ranks, "right") - 1
        out = np.empty(len(ranks), np.int64)
        for c in np.unique(home).tolist():
            own = home == c
            out[own] = self.bases[c] + self.containers[c].select(ranks[own] - self.before[c])
        return out
