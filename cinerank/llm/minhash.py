"""Word-shingle sets and their circulant MinHash signatures, for many texts at once."""

from __future__ import annotations

import numpy as np

from cinerank.llm.text_blocks import mix, starts_of, word_hashes

BANDS, ROWS = 32, 5
_ROTATE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words of each text, and where each text's start.

    A text of fewer words is one shingle; a text without words has none.
    """
    hashes, first = word_hashes(texts)
    sizes = np.diff(first)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(texts)), counts)
    start = np.repeat(first[:-1] - starts_of(counts)[:-1], counts) + np.arange(counts.sum())
    length = np.minimum(sizes, words)[owner]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    shingles = np.zeros(len(owner), np.uint64)
    for k in range(words):
        shingles = np.where(k < length, mix(shingles * _ROTATE + padded[start + k]), shingles)
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    keep = np.ones(len(owner), bool)
    keep[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[keep], starts_of(np.bincount(owner[keep], minlength=len(texts)))


def _permuted(x: np.ndarray) -> np.ndarray:
    """A permutation of the 32-bit integers."""
    x = x * np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_keys(shingles: np.ndarray, starts: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key per band and non-empty text (texts x bands).

    A first permutation scatters the shingles over the 32-bit universe.  One
    second permutation, shifted round the circle by one more place each time,
    gives all coordinates of the signature as the smallest value of each text.
    """
    begin = starts[:-1][np.diff(starts) > 0]
    scattered = _permuted((shingles >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    keys = np.empty((len(begin), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(begin), band + 1, np.uint64)
        for row in range(rows):
            shifted = scattered + np.uint32(band * rows + row)
            key = mix(key * _ROTATE + np.minimum.reduceat(_permuted(shifted), begin))
        keys[:, band] = key
    return keys
