"""BPE encoding and decoding with a word vocabulary, by speculation and verification.

For every new word a greedy longest match proposes tokens.  The proposal is the
BPE encoding exactly when no merge would have joined two neighbouring tokens
across their border, which one vectorised check decides for all pairs of
neighbours at once.  Only the words of failing pairs go through merging.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.piece_encoder import PieceTable, read_tokenizer
from cinerank.llm.text_blocks import blocks, split_pieces, starts_of

WORD_END = "\n"  # stands for the vocabulary's end-of-word mark inside this module
NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """A lower-case word vocabulary with an end-of-word mark, given as a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        self.vocabulary = {token.replace(suffix, WORD_END): i for token, i in model["vocab"].items()}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        size = max(*model["vocab"].values(), *self.special.values()) + 1
        tokens = [""] * size
        for token, i in (*model["vocab"].items(), *self.special.items()):
            tokens[i] = token
        self.tokens = pa.array(tokens)
        self.longest = max(map(len, self.vocabulary))
        self.letters = dict(zip(range(256), byte_letters(), strict=True))

        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.made = np.full(size, -1, np.int64)  # rank of the merge that makes a token; -1 for single letters
        for rank, (a, b) in enumerate(model["merges"]):
            a, b = a.replace(suffix, WORD_END), b.replace(suffix, WORD_END)
            pair, token = (self.vocabulary[a], self.vocabulary[b]), self.vocabulary[a + b]
            self.merges.setdefault(pair, (rank, token))
            if self.made[token] < 0:
                self.made[token] = rank
                self.left[token], self.right[token] = pair
        keys = np.array([a * size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.table = PieceTable(self.encode_words)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, NEVER where there is none."""
        keys = a * len(self.made) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between tokens ``a`` and ``b`` alone, for each pair.

        Merges happen in order of rank, so both tokens can be taken apart from
        their last merge backwards.  At each moment only the symbols next to
        the border could have merged across it, and they did if that merge
        ranks before the ones that in fact used them up.
        """
        fine = np.ones(len(a), bool)
        rows, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        x_until, y_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            across = self._rank(x, y)
            # Of two equal merges in a row the left one happens first.
            joined = (across < x_until) & (across <= y_until) & (across < NEVER)
            fine[rows[joined]] = False
            made_x, made_y = self.made[x], self.made[y]
            keep = ~joined & ((made_x >= 0) | (made_y >= 0))
            split_x = made_x > made_y
            x_until, y_until = np.where(split_x, made_x, x_until)[keep], np.where(split_x, y_until, made_y)[keep]
            rows, x, y = rows[keep], np.where(split_x, self.right[x], x)[keep], np.where(split_x, y, self.left[y])[keep]
        return fine

    def propose(self, word: str) -> list[int]:
        """Tokens of a greedy longest match; the last letter keeps its end-of-word mark."""
        found, at, n, get = [], 0, len(word), self.vocabulary.get
        while at < n:
            end = min(n, at + self.longest)
            while (token := get(word[at:end])) is None or end == n - 1:
                end -= 1
            found.append(token)
            at = end
        return found

    def merge(self, word: str) -> list[int]:
        """Exact BPE: the pair of the lowest rank, leftmost first, until no pair merges."""
        ids = [self.vocabulary[c] for c in word[:-2]] + [self.vocabulary[word[-2:]]]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i]
            if j < n and (found := self.merges.get((ids[i], ids[j]))):
                heap.append((found[0], i, ids[i], ids[j], found[1]))

        for i in range(n):
            offer(i)
        heapq.heapify(heap)
        while heap:
            _, i, a, b, token = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = token, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n and (found := self.merges.get((ids[k], ids[after[k]]))):
                    heapq.heappush(heap, (found[0], k, ids[k], ids[after[k]], found[1]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of single words (runs of letters, digits or marks in lower case)."""
        shown = [word.encode().decode("latin-1").translate(self.letters) + WORD_END for word in words]
        proposed = list(map(self.propose, shown))
        sizes = np.fromiter(map(len, proposed), np.int64, len(proposed))
        flat = np.fromiter((i for ids in proposed for i in ids), np.int64, int(sizes.sum()))
        inner = np.ones(len(flat), bool)
        inner[starts_of(sizes)[1:] - 1] = False
        at = np.flatnonzero(inner)
        bad = at[~self.compatible(flat[at], flat[at + 1])]
        for i in np.unique(np.repeat(np.arange(len(words)), sizes)[bad]):
            proposed[i] = self.merge(shown[i])
        return proposed

    @staticmethod
    def normal(text: str) -> str:
        if text.isascii():
            return text.lower()
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # a final sigma counts as any other

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids of a block of texts in a row, number of ids of each text)."""
        for _, block in blocks(texts):
            # Strings of special tokens cut a text; what stands between is encoded by itself.
            parts = [self.special_pattern.split(t) if "<|" in t else [t] for t in block]
            flat = [part for split in parts for part in split]
            fixed = {i: self.special[part] for i, part in enumerate(flat) if part in self.special}
            pieces, wanted, begins = split_pieces(["" if i in fixed else self.normal(t) for i, t in enumerate(flat)], spaces_join=False)
            ids, lengths = self.table.look_up(pieces.filter(pa.array(wanted)))
            counts = np.diff(starts_of(lengths)[starts_of(wanted)[begins]])
            if fixed:
                at = np.array(list(fixed))
                ids = np.insert(ids, starts_of(counts)[at], list(fixed.values()))
                counts[at] = 1
            yield ids, np.diff(starts_of(counts)[starts_of(np.fromiter(map(len, parts), np.int64, len(parts)))])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts that the library decodes from runs of ids: the tokens, with blanks between them."""
        runs = pa.ListArray.from_arrays(starts_of(counts).astype(np.int32), self.tokens.take(pa.array(ids)))
        return pc.binary_join(runs, " ")


@lru_cache(maxsize=1)
def codec_of(tokenizer_json: str) -> WordBpe:
    """This worker's codec; tasks that follow one another keep its words."""
    return WordBpe(tokenizer_json)


def _per_text(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, names: dict[str, str], describe) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path)[0])  # one file of a few MB
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        codec = codec_of(shared.value)
        for batch in batches:
            at = 0
            for ids, counts in codec.encode(batch["text"].to_pylist()):
                own = batch["id"].slice(at, len(counts))
                at += len(counts)
                yield pa.RecordBatch.from_arrays([own, pa.array(counts), *describe(codec, ids.astype("<u4"), counts)], [id_col, "n_tokens", *names])

    schema = ", ".join([f"`{id_col}` {id_type}", "n_tokens bigint", *(f"{n} {t}" for n, t in names.items())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's token ids (``ids``, ``n_tokens``) and the text decoded from them (``decoded``).

    A null text counts as empty and has no ids.  Strings of special tokens
    become these tokens.  Rows are handled one by one: repeated rows stay, and
    columns besides id and text are not read.
    """

    def whole(codec, ids, counts):
        return pa.ListArray.from_arrays(starts_of(counts).astype(np.int32), pa.array(ids.astype(np.int32))), codec.decode(ids, counts)

    return _per_text(docs, tokenizer_path, id_col, text_col, {"ids": "array<int>", "decoded": "string"}, whole)


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document and return digests of its ids and of the decoded text."""

    def digests(codec, ids, counts):
        ends = np.cumsum(counts)
        of_ids = [hashlib.sha256(ids[end - n : end]).hexdigest() for n, end in zip(counts, ends, strict=True)]
        return pa.array(of_ids), pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in codec.decode(ids, counts)])

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return _per_text(docs, tokenizer, "doc_id", "text", {"ids_sha256": "string", "decoded_sha256": "string"}, digests)
