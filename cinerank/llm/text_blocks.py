"""NumPy helpers that cut many whole texts at once into words or tokenizer pieces.

Arrow hands a Python worker some thousand texts at a time.  The functions here
join them into blocks of bounded size and find every boundary of a block with a
few array operations, so the cost per word is that of array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

BLOCK_CHARS = 2_000_000

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]

_MULTIPLIER = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def blocks(texts: Sequence[str | None], most: int = BLOCK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(index of the first text, texts) for runs of texts of about ``most`` characters; null reads as empty."""
    start, size, part = 0, 0, []
    for i, text in enumerate(texts):
        text = text or ""
        if part and size + len(text) > most:
            yield start, part
            start, size, part = i, 0, []
        part.append(text)
        size += len(text)
    if part:
        yield start, part


def starts_of(lengths: np.ndarray) -> np.ndarray:
    """Offsets of consecutive runs of these lengths, with the total at the end."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather_runs(values: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[first[i] : first[i] + lengths[i]] for every i, one after another."""
    ends = starts_of(lengths)
    return values[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]


@lru_cache(maxsize=1)
def char_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point, as the tokenizers library tells them apart.

    The library's byte-level split of texts that hold all code points in order
    gives the runs of one kind; a probe of each run's first character tells
    which kind it is.  Short texts keep the library's memory small.
    """
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    first, step = 0x80, 0x800
    kinds = np.full(0x110000, OTHER, np.uint8)
    for start in (first, *range(step, 0xD800, step), *range(0xE000, 0x110000, step)):
        every = "".join(map(chr, range(start, start // step * step + step)))
        for _, (begin, end) in split(every):
            joins_letter, joins_number = (len(split(f"{a}{every[begin]}")) == 1 for a in "a1")
            if joins_letter or joins_number:
                kinds[ord(every[begin]) : ord(every[end - 1]) + 1] = LETTER if joins_letter else NUMBER
    for c in range(first):
        kinds[c] = LETTER if chr(c).isalpha() else NUMBER if chr(c).isdigit() else OTHER
    kinds[WHITE_SPACE] = SPACE
    return kinds


def split_pieces(texts: list[str], spaces_join: bool) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Cut texts where a BPE tokenizer's split pattern does.

    Letters, digits and other marks form separate pieces, and the English
    endings 's 't 're 've 'm 'll 'd stand alone.  With ``spaces_join`` (byte-level
    vocabularies) a single blank belongs to the piece after it; without it
    (word vocabularies) every digit is a piece and white space is left apart.

    Returns the pieces, whether each is more than white space, and each text's
    first piece, with the total at the end.
    """
    joined = "".join(texts)
    firsts = starts_of(np.fromiter(map(len, texts), np.int64, len(texts)))
    code = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    n = len(code)
    if not n:
        return pa.array([], pa.string()), np.zeros(0, bool), np.zeros(len(texts) + 1, np.int64)
    kind = np.take(char_kinds(), code)
    opens = np.zeros(n + 4, bool)
    opens[firsts] = True
    run = opens[:n].copy()
    run[1:] |= kind[1:] != kind[:-1]
    cut = np.zeros(n + 4, bool)
    cut[:n] = run
    if spaces_join:
        after = np.flatnonzero(run[1:] & (kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~opens[1:n]) + 1
        cut[after - 1] = True
        cut[after] = code[after - 1] != 32
    else:
        cut[:n] |= kind == NUMBER
    quote = np.flatnonzero((code == 39) & cut[:n])
    if len(quote):
        padded = np.concatenate([code, np.zeros(3, code.dtype)])
        one, two = padded[quote + 1], padded[quote + 2]
        inside = ~opens[quote + 1]
        short = quote[inside & np.isin(one, [ord(c) for c in "stmd"])]
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        long = quote[inside & ~opens[quote + 2] & np.logical_or.reduce(pairs)]
        cut[short + 1] = cut[long + 1] = False
        cut[short + 2] = cut[long + 3] = True
    at = np.flatnonzero(cut[:n])
    data = joined.encode()
    if len(data) == n:
        offsets = np.append(at, n).astype(np.int32)
    else:
        width = 1 + (code >= 0x80).astype(np.int8) + (code >= 0x800) + (code >= 0x10000)
        offsets = np.append(np.cumsum(width, dtype=np.int32)[at] - width[at], len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(data))
    return pieces, kind[at] != SPACE, np.searchsorted(at, firsts)


_power_tables = [np.ones(1, np.uint64)] * 2


def _powers(least: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, at least so many; a worker holds no more than its largest block takes."""
    if len(_power_tables[0]) < least:
        for i, factor in enumerate((_MULTIPLIER, _INVERSE)):
            table = np.full(1 << least.bit_length(), factor, np.uint64)
            table[0] = 1
            _power_tables[i] = np.multiply.accumulate(table, out=table)
    return _power_tables


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    lower = np.arange(256)
    lower[65:91] += 32
    blank = np.zeros(256, bool)
    blank[[32, *range(9, 14)]] = True
    return mix((lower.astype(np.uint64) + np.uint64(1)) * np.uint64(_MULTIPLIER)), blank


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, in order, and each text's first word, with the total at the end.

    Words are what stands between ASCII white space, with A-Z in lower case.
    """
    parts = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
    firsts = starts_of(np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts)))
    values, blank = _byte_values()
    gap = blank[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edge = np.concatenate([[0], edge])
    begin, end = edge[0::2], edge[1::2]
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin]), np.searchsorted(begin, firsts)
