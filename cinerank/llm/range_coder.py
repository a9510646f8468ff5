"""Static range asymmetric numeral system (rANS) coder for arrays of token ids.

One table of symbol frequencies is shared by all blocks.  Within a block the
ids are dealt in turn to many lanes, each with a coder state of its own, so
NumPy advances all lanes at once.  A block holds everything that its decoding
needs besides the shared table, so blocks can be decoded in any order.
"""

from __future__ import annotations

import numpy as np

SCALE_BITS = 20
LOW = 1 << 31  # a lane's state stays in [2**31, 2**63)
MOST_LANES = 8192
IDS_PER_LANE = 128


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Shares of 2**SCALE_BITS in proportion to ``counts``; every symbol that occurs keeps at least one."""
    total, whole = int(counts.sum()), 1 << SCALE_BITS
    if not total:
        return np.zeros(len(counts), np.int64)
    present = counts > 0
    spare = whole - int(present.sum())
    if spare < 0:
        raise ValueError(f"{present.sum()} symbols exceed the coder's {whole} slots")
    scaled = np.floor(counts / total * spare).astype(np.int64) + present
    scaled[np.argmax(scaled)] += whole - scaled.sum()
    return scaled


class RangeCoder:
    """Encodes and decodes blocks under one table of ``scaled_frequencies``."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.begin = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.intp), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """(final lane states, emitted 32-bit words in the order in which decoding reads them)."""
        lanes = min(MOST_LANES, max(1, len(ids) // IDS_PER_LANE))
        state = np.full(lanes, LOW, np.uint64)
        at_symbol = ids.astype(np.intp)
        frequency, begin = self.frequency.take(at_symbol), self.begin.take(at_symbol)
        words = []
        for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes) if len(ids) else ():
            f, b = frequency[at : at + lanes], begin[at : at + lanes]
            x = state[: len(f)]
            full = x >= f << np.uint64(63 - SCALE_BITS)
            words.append(x[full].astype("<u4"))
            x = np.where(full, x >> np.uint64(32), x)
            share = x // f
            state[: len(f)] = (share << np.uint64(SCALE_BITS)) + (x - share * f) + b
        return state.astype("<u8").tobytes(), b"".join(w.tobytes() for w in reversed(words))

    def decode(self, n: int, states: bytes, words: bytes) -> np.ndarray:
        """The ``n`` ids that ``encode`` was given."""
        state, stream = np.frombuffer(states, "<u8").copy(), np.frombuffer(words, "<u4").astype(np.uint64)
        lanes, read, mask = len(state), 0, np.uint64((1 << SCALE_BITS) - 1)
        out = np.empty(n, np.uint32)
        for at in range(0, n, lanes):
            x = state[: min(lanes, n - at)]
            slot = x & mask
            ids = self.symbol.take(slot.view(np.int64))
            out[at : at + lanes] = ids
            x = self.frequency.take(ids) * (x >> np.uint64(SCALE_BITS)) + slot - self.begin.take(ids)
            low = np.flatnonzero(x < LOW)
            x[low] = (x[low] << np.uint64(32)) | stream[read : read + len(low)]
            read += len(low)
            state[: len(x)] = x
        return out
