"""Two-stage suffix sorting of a block of bytes, down to a fixed depth.

Only suffixes smaller than their successors are sorted directly.  The others
follow from one scan over the buckets of the first byte: the suffix before
each sorted one goes to the next free place of its own bucket.
"""

from __future__ import annotations

import numpy as np


def byte_words(data: np.ndarray, pad: int) -> np.ndarray:
    """At every position the next eight bytes as one big-endian number; ``pad`` zero bytes follow the data."""
    words = np.concatenate([data, np.zeros(pad + 8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    return words


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """True where the suffix is smaller than the one after it; the end counts as the smallest."""
    step = np.append(np.sign(np.diff(data.astype(np.int16))), -1)
    changes = np.flatnonzero(step)
    return step[changes[np.searchsorted(changes, np.arange(len(data)))]] > 0


def _sort_directly(suffixes: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` bytes, eight at a time, ties only from the second step on."""
    first = words[suffixes]
    order = np.argsort(first, kind="stable")
    out, first = suffixes[order], first[order]
    group = np.cumsum(np.append(True, first[1:] != first[:-1])) if len(out) else first
    tied = np.arange(len(out))
    for at in range(8, depth, 8):
        equal = group[1:] == group[:-1]
        same = np.zeros(len(group), bool)
        same[1:] = equal
        same[:-1] |= equal
        tied, group = tied[same], group[same]
        if not len(tied):
            break
        key = words[out[tied] + at]
        order = np.lexsort((key, group))
        out[tied] = out[tied[order]]
        key, group = key[order], group[order]
        group = np.cumsum(np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1])))
    return out


def suffix_order(data: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``data`` in the order of their first ``depth`` bytes; equal ones in any order."""
    if not len(data):
        return np.zeros(0, np.int64)
    sorted_directly = _sort_directly(np.flatnonzero(_smaller_than_next(data)), words, depth)
    bounds = np.searchsorted(data[sorted_directly], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([len(data) - 1]))
    out = []
    for byte in range(256):
        induced = waiting[byte]
        front = np.concatenate(induced) if induced else np.zeros(0, np.int64)
        while len(front):
            front = front[front > 0] - 1
            front = front[data[front] == byte]
            induced.append(front)
        bucket = np.concatenate([*induced, sorted_directly[bounds[byte]:bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        own = data[before]
        before = before[np.argsort(own, kind="stable")]
        ends = np.cumsum(np.bincount(own, minlength=256))
        for b in np.unique(own):
            waiting[b].append(before[ends[b - 1] if b else 0:ends[b]])
    return np.concatenate(out)


def equal_neighbours(order: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """For every suffix in ``order``, whether it shares its first ``length`` (8 or more) bytes with the one before it."""
    shared = np.zeros(len(order), bool)
    alive = np.arange(1, len(order))
    for at in [*range(0, length - 8, 8), length - 8]:
        alive = alive[words[order[alive] + at] == words[order[alive - 1] + at]]
    shared[alive] = True
    return shared
