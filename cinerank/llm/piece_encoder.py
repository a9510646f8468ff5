"""Token ids of whole texts through the tokenizers library, one encoding per distinct piece.

A BPE vocabulary never merges across the pieces of its split pattern.  A block
of texts is therefore cut into pieces, the library encodes each piece that this
Python worker has not met before, and the ids of a text are looked up piece by
piece.  Texts that contain a special token's string go to the library whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cinerank.llm.text_blocks import blocks, gather_runs, split_pieces, starts_of

# At this number a worker forgets the pieces that it met least, so its memory stays bounded.
MOST_PIECES = 800_000


def read_tokenizer(path: str) -> tuple[str, str]:
    """The tokenizer file's JSON text and the SHA-256 digest that names its version."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return text, hashlib.sha256(text.encode()).hexdigest()


class PieceTable:
    """Ids of the pieces met so far, in flat arrays that a block's pieces are looked up in."""

    def __init__(self, encode_new: Callable[[list[str]], Iterable[Sequence[int]]]):
        self.encode_new = encode_new
        self.rows: dict[str, int] = {}  # in the order of the rows
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)
        self.met = np.zeros(1 << 16, np.int32)  # blocks in which each piece was looked up

    def _forget(self) -> None:
        """Keep the pieces met in several blocks, at most half of the table."""
        size = len(self.rows)
        met = self.met[:size]
        kept = np.flatnonzero(met > max(1, np.partition(met, size // 2)[size // 2]))
        starts, lengths = self.ends[kept], self.ends[kept + 1] - self.ends[kept]
        ids, ends = gather_runs(self.ids, starts, lengths), starts_of(lengths)
        self.ids[: len(ids)], self.ends[: len(ends)] = ids, ends
        self.met[: len(kept)], self.met[len(kept) :] = met[kept] // 2, 0
        pieces = list(self.rows)
        self.rows = {pieces[at]: row for row, at in enumerate(kept.tolist())}

    def _append(self, pieces: list[str]) -> None:
        encoded = list(self.encode_new(pieces))
        size, at = len(self.rows), self.ends[len(self.rows)]
        ends = at + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), ends[-1]), np.uint32)])
        if size + len(encoded) >= len(self.ends):
            more = max(len(self.ends), len(encoded))
            self.ends, self.met = np.concatenate([self.ends, np.zeros(more, np.int64)]), np.concatenate([self.met, np.zeros(more, np.int32)])
        self.ids[at : ends[-1]] = np.fromiter(chain.from_iterable(encoded), np.uint32, int(ends[-1] - at))
        self.ends[size + 1 : size + 1 + len(encoded)] = ends
        self.rows.update(zip(pieces, range(size, size + len(encoded)), strict=True))

    def look_up(self, pieces: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and the number of ids of each piece."""
        if len(self.rows) > MOST_PIECES:
            self._forget()
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [piece for piece in distinct if piece not in self.rows]:
            self._append(new)
        rows = np.fromiter(map(self.rows.__getitem__, distinct), np.int64, len(distinct))
        self.met[rows] += 1
        at = coded.indices.to_numpy()
        starts, lengths = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        return gather_runs(self.ids, starts[at], lengths[at]), lengths[at]


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, as ``encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.table = PieceTable(lambda new: (e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(index of the first text, ids of a block of texts in a row, number of ids of each text)."""
        for first, block in blocks(texts):
            whole = {i: self.tokenizer.encode(t, add_special_tokens=False).ids for i, t in enumerate(block) if any(s in t for s in self.special)}
            pieces, _, begins = split_pieces(["" if i in whole else t for i, t in enumerate(block)], spaces_join=True)
            out, lengths = self.table.look_up(pieces)
            counts = np.diff(starts_of(lengths)[begins])
            if whole:
                parts = np.split(out, np.cumsum(counts)[:-1])
                for i, own in whole.items():
                    parts[i], counts[i] = np.array(own, np.uint32), len(own)
                out = np.concatenate(parts)
            yield first, out, counts


@lru_cache(maxsize=1)
def encoder_of(tokenizer_json: str) -> PieceEncoder:
    """This worker's encoder; tasks that follow one another keep its pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(tokenizer_json)
