"""Word shingles of a text as sets of 64-bit hashes, and min-max sketches of such sets.

Hashes depend on the text alone: the same words give the same numbers on every
executor and in every run.
"""

from __future__ import annotations

import functools

import numpy as np
import xxhash

SHINGLE_WORDS = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A hash per window of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    out = np.full(count, np.uint64(length))
    for i in range(length):
        out = mix(out * MULTIPLIER + hashes[i : i + count])
    return out


def shingle_set(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingles of a text; A-Z and a-z count as equal.

    Words are runs of characters other than space and 0x09-0x0D.  A text with fewer
    words than a shingle gives its whole word sequence as one shingle; a text without
    words, or no text, gives the empty set.
    """
    words = (text or "").encode().lower().split()
    return np.unique(window_hashes(words, min(length, max(len(words), 1))))


@functools.cache
def _permutations(count: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * MULTIPLIER)
    low = (seeds & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    return low[:count] | np.uint32(1), low[count:]


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """``shingle_set`` of many texts at once: all members in a row, and how many belong to each text."""
    split = [(text or "").encode().lower().split() for text in texts]
    counts = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    windows = window_hashes([word for words in split for word in words], SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(split)), counts)[: len(windows)]
    inside = np.cumsum(counts)[owner] - np.arange(len(windows)) >= SHINGLE_WORDS
    windows, owner = windows[inside], owner[inside]
    short = [i for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))]
    whole = [window_hashes(split[i], len(split[i])) for i in short]
    windows, owner = np.concatenate([windows, *whole]), np.concatenate([owner, np.array(short, dtype=owner.dtype)])
    if short:
        order = np.argsort(owner, kind="stable")
        windows, owner = windows[order], owner[order]
    ends = np.cumsum(np.bincount(owner, minlength=len(split))).tolist()
    for start, end in zip([0, *ends], ends):  # much faster than one sort by text and value
        windows[start:end].sort()
    first = np.ones(len(windows), dtype=bool)
    first[1:] = (windows[1:] != windows[:-1]) | (owner[1:] != owner[:-1])
    return windows[first], np.bincount(owner[first], minlength=len(split))


def min_max_sketches(members: np.ndarray, counts: np.ndarray, permutations: int) -> np.ndarray:
    """The smallest and the largest values of non-empty sets under each permutation, one row for each set.

    The sets lie in a row, ``counts`` members each.  Both ends of one permutation are kept,
    so a signature of 2k values takes k hash evaluations a member.  Two sets agree in a
    value with a chance equal to their Jaccard similarity.
    """
    starts = np.cumsum(counts) - counts
    upper = (members >> np.uint64(32)).astype(np.uint32)
    signatures = np.empty((2 * permutations, len(counts)), dtype=np.uint32)
    for i, (a, b) in enumerate(zip(*_permutations(permutations))):
        values = (upper ^ b) * a
        np.minimum.reduceat(values, starts, out=signatures[i])
        np.maximum.reduceat(values, starts, out=signatures[permutations + i])
    return np.ascontiguousarray(signatures.T)
