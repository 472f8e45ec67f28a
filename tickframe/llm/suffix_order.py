"""Two-stage suffix sorting with NumPy, and shared prefixes of neighbours."""

from __future__ import annotations

import numpy as np

from tickframe.functions.shipping import ship_by_value

ship_by_value(__name__)


def rises(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a place later.

    The first place where a character differs from its successor decides. The
    last suffix, a sentinel smaller than all else, counts as rising.
    """
    up = np.ones(len(text), bool)
    turn = np.flatnonzero(text[1:] != text[:-1])
    if len(turn):
        nearest = turn[np.minimum(np.searchsorted(turn, np.arange(len(text) - 1)), len(turn) - 1)]
        up[:-1] = text[nearest] < text[nearest + 1]
    return up


def next_bytes(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight characters from each place on as one number; zeros follow the end."""
    padded = np.r_[text, np.zeros(depth + 16, np.uint8)].astype(np.uint64)
    joined = padded[:-7].copy()
    for k in range(1, 8):
        joined <<= np.uint64(8)
        joined |= padded[k:len(padded) - 7 + k]
    return joined


def sort_directly(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of their suffixes' first ``depth`` characters."""
    ahead = next_bytes(text, depth)
    rank = np.zeros(len(places), np.uint64)
    done = 0
    while done < depth and len(places):
        # As many characters as fit beside the rank of what is sorted so far.
        room = min(8, (64 - int(rank[-1]).bit_length()) // 8)
        key = ahead[places + done] >> np.uint64(64 - 8 * room)
        if done:
            key |= rank << np.uint64(8 * room)
        order = np.argsort(key)
        places, key = places[order], key[order]
        rank = np.r_[np.uint64(0), np.cumsum(key[1:] != key[:-1], dtype=np.uint64)]
        done += room
        if int(rank[-1]) == len(places) - 1:
            break
    return places


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``depth`` characters.

    ``text`` is an array of bytes that ends with its only 0. Suffixes smaller than
    their successors are sorted directly. The others follow from these: scanning
    the buckets of first characters in ascending order, each suffix met sends its
    predecessor, if that is a larger one, to the next place of its own bucket.
    """
    up = rises(text)
    direct = sort_directly(text, np.flatnonzero(up), depth)
    edges = np.searchsorted(text[direct], np.arange(257))
    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def send(batch: np.ndarray) -> None:
        before = batch[batch > 0] - 1
        before = before[~up[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]]) if len(first) else []
        for begin, end in zip(cuts, [*cuts[1:], len(first)]):
            larger[first[begin]].append(before[begin:end])

    for c in range(256):
        taken = 0
        while taken < len(larger[c]):  # a run of one character feeds its own bucket
            batch = np.concatenate(larger[c][taken:])
            taken = len(larger[c])
            out.append(batch)
            send(batch)
        same = direct[edges[c]:edges[c + 1]]
        if len(same):
            out.append(same)
            send(same)
    return np.concatenate(out)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it, up to ``depth``."""
    ahead = next_bytes(text, depth)
    shared = np.zeros(len(order), np.int64)
    alive = np.arange(1, len(order))
    for done in range(0, depth, 8):
        differs = ahead[order[alive] + done] ^ ahead[order[alive - 1] + done]
        shared[alive] += sum((differs < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(8))
        alive = alive[differs == 0]
    return np.minimum(shared, depth)
