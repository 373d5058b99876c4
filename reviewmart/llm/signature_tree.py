"""Links between similar sets, found with a signature tree.

Every set has a bitmap with a bit for each of its elements' hashes. The sets are ordered by
size and cut into leaves; a node above combines its children's bitmaps by OR and keeps the
range of their sizes. A dual traversal starts with the root against itself and opens only
pairs of nodes whose sets could overlap enough: the common bits, plus the elements that
share a bit with another, bound the overlap from above. Sets that are already linked through
others are not compared again, so the work stays near linear in a group of similar sets.
"""

from __future__ import annotations

import numpy as np

LEAF = 8
FAN_OUT = 4


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    words = 1 << max(0, int(np.ceil(np.log2(max(2 * np.median([len(s) for s in sets]) / 64, 1)))))
    words = min(words, 256)
    maps = np.zeros((len(sets), words), dtype=np.uint64)
    for row, elements in enumerate(sets):
        bits = elements % np.uint64(64 * words)
        np.bitwise_or.at(maps[row], (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
    return maps


class SignatureTree:
    """Levels of nodes over sets in size order; level 0 holds the leaves."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        maps = _bitmaps(sets)
        spare = sizes - np.bitwise_count(maps).sum(axis=1).astype(np.int64)
        #: Per level: first and last set, OR-combined bitmap, least and largest size, most elements without a bit of their own.
        self.levels = []
        step = LEAF
        while True:
            cuts = np.arange(0, len(sets), step)
            ends = np.minimum(cuts + step, len(sets))
            self.levels.append((cuts, ends, np.bitwise_or.reduceat(maps, cuts, axis=0), np.minimum.reduceat(sizes, cuts),
                                np.maximum.reduceat(sizes, cuts), np.maximum.reduceat(spare, cuts)))
            if len(cuts) == 1:
                break
            step *= FAN_OUT

    def may_link(self, level: int, a: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of the nodes ``others`` can hold a set similar to one of node ``a``."""
        _, _, maps, least, largest, spare = self.levels[level]
        common = np.bitwise_count(maps[a] & maps[others]).sum(axis=1).astype(np.int64)
        overlap = np.minimum(common + np.minimum(spare[a], spare[others]), np.minimum(largest[a], largest[others]))
        enough = (100 + percent) * overlap >= percent * (least[a] + least[others])
        return enough & (100 * largest[a] >= percent * least[others]) & (100 * largest[others] >= percent * least[a])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """True if the intersection has at least ``percent`` hundredths of the union's size."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked_groups(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """A label per set; sets have the same label if a chain of links joins them. ``known``
    marks sets that are known to be joined with each other. Sets must not be empty."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ordered = [sets[i] for i in order]
    label = np.arange(len(sets))
    if known is not None and known.any():
        label[known[order]] = np.flatnonzero(known[order])[0]
    tree = SignatureTree(ordered)
    todo = [(len(tree.levels) - 1, 0, 0)]
    while todo:
        level, a, b = todo.pop()
        first, last, *_ = tree.levels[level]
        own, other = slice(first[a], last[a]), slice(first[b], last[b])
        if (label[own] == label[first[b]]).all() and (label[other] == label[first[b]]).all():
            continue
        if level:
            below = len(tree.levels[level - 1][0])
            mine = np.arange(a * FAN_OUT, min((a + 1) * FAN_OUT, below))
            theirs = np.arange(b * FAN_OUT, min((b + 1) * FAN_OUT, below))
            for child in mine:
                partners = theirs[theirs >= child] if a == b else theirs
                if len(partners):
                    fits = tree.may_link(level - 1, child, partners, percent)
                    todo += [(level - 1, child, partner) for partner in partners[fits]]
            continue
        for i in range(own.start, own.stop):
            for j in range(max(i + 1, other.start), other.stop):
                if label[i] != label[j] and similar(ordered[i], ordered[j], percent):
                    label[label == label[j]] = label[i]
    result = np.empty_like(label)
    result[order] = label
    return result
