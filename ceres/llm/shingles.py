"""Word shingles and MinHash signatures of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORDS = 5
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; no two values meet."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(raw: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of bytes above the space) and the number of words of each text."""
    data = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
    edges = np.flatnonzero(np.diff((data > 32).view(np.int8), prepend=np.int8(0)))
    begin, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data * _powers(_BASE, len(data)), dtype=np.uint64)])
    hashes = mixed((sums[end] - sums[begin]) * _powers(_INVERSE, len(data))[begin])
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    return hashes, np.diff(np.searchsorted(begin, text_ends), prepend=0)


def shingle_sets(texts: Sequence[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle is one shingle; one without words (null, empty, white
    space) has none.
    """
    raw = [(t or "").encode() for t in texts]
    start = 0
    while start < len(raw):
        stop, held = start + 1, len(raw[start])
        while stop < len(raw) and held + len(raw[stop]) <= SLICE_BYTES:
            held += len(raw[stop])
            stop += 1
        hashes, counts = word_hashes(raw[start:stop])
        rolled = np.zeros(len(hashes), dtype=np.uint64)
        for i in range(words):
            rolled[:max(len(hashes) - words + 1, 0)] += hashes[i:len(hashes) - words + 1 + i] * np.uint64(2 * i + 3)
        rolled, at = mixed(rolled), 0
        for n in counts:
            if n >= words:
                yield np.unique(rolled[at:at + n - words + 1])
            else:
                yield mixed(np.cumsum(hashes[at:at + n] * np.uint64(5), dtype=np.uint64)[-1:])
            at += n
        start = stop


def signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """MinHash values (32 bits) for odd multipliers ``seeds``; for a set that is not empty."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(shingles), 2048):
        part = (shingles[i:i + 2048, None] ^ (seeds >> np.uint64(7))) * seeds
        least = np.minimum(least, part.min(axis=0))
    return (least >> np.uint64(32)).astype(np.uint32)


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` random odd numbers."""
    return np.random.default_rng(seed).integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
