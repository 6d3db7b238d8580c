"""A run-compressed suffix index over a block of short texts, for finding long repeats."""

from __future__ import annotations

import numpy as np


def _suffix_order(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Sort all suffixes, each ending with its own text, and return the ranks by their first 7, 14, 28, ... bytes.

    Equal suffixes of different texts keep the order of the texts, as if each text ended with a mark of its own.
    """
    size, at = len(text), np.arange(len(text))

    def after(values: np.ndarray, step: int) -> np.ndarray:
        """The value ``step`` places on, plus one; 0 beyond the end of a text."""
        moved = np.zeros(size, np.int64)
        moved[:max(0, size - step)] = values[step:] + np.int64(1)
        return np.where(at + step < ends, moved, 0)

    key, depth, ranks = np.zeros(size, np.int64), 7, []
    for step in range(depth):
        key = key * 257 + after(text, step)
    longest = int((ends - at).max(initial=0))
    while True:
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], sorted_key[1:] != sorted_key[:-1]]))
        ranks.append((depth, rank))
        if depth >= longest:
            return order, ranks
        key = rank * (size + 1) + after(rank, depth)
        depth *= 2


def longest_repeats(texts: list[bytes]) -> np.ndarray:
    """For each byte of the texts laid end to end, the length of the longest string that starts there and elsewhere too.

    The suffix order gives the Burrows-Wheeler transform. Inside a run of equal letters, a suffix matches its neighbour by
    one byte less than the suffix before it in the text does, so only matches at the ends of runs are measured. They are
    the index's samples, and one pass over the text streams all other lengths from them. Repetitive texts have few runs.
    """
    sizes = np.array([len(t) for t in texts])
    text = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    if not len(text):
        return np.zeros(0, np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    order, ranks = _suffix_order(text, ends)
    letter = np.where(order > 0, text[order - 1], -1)
    is_start = np.zeros(len(text), bool)
    is_start[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    breaks = (letter[1:] != letter[:-1]) | is_start[order[1:]] | is_start[order[:-1]]
    one, other = order[:-1][breaks], order[1:][breaks]

    length = np.zeros(len(one), np.int64)
    for depth, rank in reversed(ranks):
        x, y = one + length, other + length
        inside = (x + depth <= ends[one]) & (y + depth <= ends[other])
        same = inside & (rank[np.where(inside, x, 0)] == rank[np.where(inside, y, 0)])
        length += np.where(same, depth, 0)
    for _ in range(ranks[0][0]):
        x, y = one + length, other + length
        inside = (x < ends[one]) & (y < ends[other])
        length += inside & (text[np.where(inside, x, 0)] == text[np.where(inside, y, 0)])

    reach = np.arange(len(text))
    np.maximum.at(reach, one, one + length)
    np.maximum.at(reach, other, other + length)
    return np.maximum.accumulate(reach) - np.arange(len(text))
