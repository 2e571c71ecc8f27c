"""A run-length index: long repeats in a repetitive text from its Burrows-Wheeler transform.

In such a text the transform has few runs of equal characters.  Only where a run begins does a
suffix have to be compared with the one sorted before it; for every other suffix the length of
its longest earlier-sorted match is one less than that of the suffix starting a character
sooner.  So matching statistics of the whole text follow from samples at the run heads in one
pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_order(symbols: np.ndarray, top: int) -> np.ndarray:
    """Starts of all suffixes in sorted order, for symbols below ``top``; by prefix doubling."""
    n, width = len(symbols), max(1, int(top).bit_length())
    reach = max(1, 62 // width)
    key = np.zeros(n, dtype=np.int64)
    for i in range(reach):
        key <<= width
        key[:max(n - i, 0)] |= symbols[i:]
    while True:
        order = np.argsort(key)
        changes = np.diff(key[order]) != 0
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(changes)])
        if changes.all():
            return order
        key = rank * (n + 1)
        key[:max(n - reach, 0)] += rank[reach:]
        reach *= 2


def long_matches(texts: Sequence[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, start) of every ``length``-byte string that also starts elsewhere in the texts."""
    sizes = np.array([len(t) + 1 for t in texts])
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8).astype(np.int64) + len(texts)
    ends = np.cumsum(sizes) - 1
    symbols[ends] = np.arange(len(texts))  # each text ends in a symbol of its own
    order = suffix_order(symbols, len(texts) + 256)
    transform = symbols[order - 1]
    heads = np.flatnonzero(np.diff(transform, prepend=-1))
    heads = heads[heads > 0]
    here, above = order[heads], order[heads - 1]
    common, open_ = np.zeros(len(heads), dtype=np.int64), np.arange(len(heads))
    while len(open_):  # a text's own end symbol stops every comparison
        open_ = open_[symbols[here[open_] + common[open_]] == symbols[above[open_] + common[open_]]]
        common[open_] += 1
    reach = np.zeros(len(symbols), dtype=np.int64)
    reach[here] = here + common
    statistics = np.maximum.accumulate(reach) - np.arange(len(symbols))
    repeated = statistics[order] >= length
    repeated[:-1] |= repeated[1:] & (statistics[order[1:]] >= length)
    starts = np.sort(order[repeated])
    text = np.searchsorted(ends, starts)
    return text, starts - (ends - sizes + 1)[text]
