"""Log-frequency Bloom filter: approximate n-gram counts in a few bits each.

A count is rounded down to a level of a fixed scale, and the n-gram is entered
once for every level up to its own.  Asking for level 1, 2, 3 and so on until
one is missing gives the count back.  The filter is made of segments, one per
range of hashes, so each can be built by a task of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cinerank.llm.text_blocks import starts_of

BITS_PER_ENTRY, PROBES = 10, 6
# Counts at which a new level begins: each of the small ones, then steps of half a doubling.
LEVELS = np.unique(np.floor(2 ** (np.arange(0, 100) / 2)).astype(np.int64))
# What a level stands for: the middle of its counts, on a logarithmic scale.
MEANING = np.concatenate([[0.0], np.sqrt(LEVELS[:-1] * (LEVELS[1:] - 1.0))])


def _walk(keys: np.ndarray, level: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Where a key's probes for a level begin, and the step between them, as 32-bit fractions of the segment."""
    mixed = keys * np.uint64(0x9E3779B97F4A7C15) + np.asarray(level).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF) | np.uint64(1)


def _place(first: np.ndarray, step: np.ndarray, probe: int, bits: np.ndarray | np.uint64) -> np.ndarray:
    return (((first + np.uint64(probe) * step) & np.uint64(0xFFFFFFFF)) * bits >> np.uint64(32)).view(np.int64)


def segment(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The bits of one segment for distinct 32-bit keys and their counts."""
    levels = np.searchsorted(LEVELS, counts, side="right")
    entries = int(levels.sum())
    bits = max(64, -(-entries * BITS_PER_ENTRY // 8) * 8)
    level = np.arange(entries) - np.repeat(starts_of(levels)[:-1], levels) + 1
    first, step = _walk(np.repeat(keys, levels).astype(np.uint64), level)
    out = np.zeros(bits, bool)
    for probe in range(PROBES):
        out[_place(first, step, probe, np.uint64(bits))] = True
    return np.packbits(out, bitorder="little").tobytes()


@dataclass
class CountFilter:
    """Segments in order of the hashes' leading bits."""

    lead_bits: int
    data: np.ndarray
    begins: np.ndarray

    @classmethod
    def empty(cls, lead_bits: int, parts: np.ndarray, sizes: np.ndarray) -> CountFilter:
        """A filter with room for segments ``parts`` of these ``sizes`` in bytes."""
        every = np.zeros(1 << lead_bits, np.int64)
        every[parts] = sizes
        begins = starts_of(every)
        return cls(lead_bits, np.zeros(begins[-1], np.uint8), begins)

    def fill(self, part: int, bits: bytes) -> None:
        self.data[self.begins[part] : self.begins[part + 1]] = np.frombuffer(bits, np.uint8)

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """The level of each hashed n-gram's count, 0 where it is unknown or its segment is not held; MEANING has the counts."""
        part, keys = lead(hashes, self.lead_bits), hashes & np.uint64(0xFFFFFFFF)
        begin, bits = self.begins[part] * 8, (np.diff(self.begins)[part] * 8).astype(np.uint64)
        found = np.zeros(len(hashes), np.uint8)
        left = np.flatnonzero(bits)
        keys, begin, bits = keys[left], begin[left], bits[left]
        for level in range(1, len(LEVELS)):
            first, step = _walk(keys, level)
            alive = np.arange(len(left))
            for probe in range(PROBES):
                at = begin[alive] + _place(first[alive], step[alive], probe, bits[alive])
                alive = alive[(self.data[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            left, keys, begin, bits = left[alive], keys[alive], begin[alive], bits[alive]
            if not len(left):
                break
            found[left] = level
        return found


def lead(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The segment of each hash."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)
