"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts holds how often a byte followed the
bytes before it.  A text's code length under a language adds up, byte by byte,
the bits of the longest known context and of the escapes that led to it.  The
statistics are frozen after training, so all code lengths are tabled once and
scoring a text is a lookup per byte.  The shortest code names the language.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.text_blocks import blocks, starts_of

ORDER = 2  # bytes of context
SAMPLE_PER_LANGUAGE = 1000
UNDETERMINED = "und"


class ByteAlphabet:
    """Maps bytes to symbols: letters in lower case, bytes of other scripts, and one symbol for all the rest."""

    def __init__(self, texts: list[str]):
        seen = np.zeros(256, bool)
        for _, block in blocks(texts):
            seen |= np.bincount(np.frombuffer("".join(block).encode(), np.uint8), minlength=256) > 0
        self.symbols = np.zeros(256, np.int32)
        letters = range(97, 123)
        self.symbols[letters] = range(1, 27)
        self.symbols[range(65, 91)] = range(1, 27)
        high = [b for b in range(128, 256) if seen[b]]
        self.symbols[high] = range(27, 27 + len(high))
        self.symbols[[b for b in range(128, 256) if not seen[b]]] = 27 + len(high)
        self.size = 28 + len(high)

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of all texts in a row, runs of marks and blanks cut to one, and each text's first symbol.

        Every text starts with ORDER such marks as context.
        """
        parts = [text.encode() for text in texts]
        lead = b" " * ORDER
        symbols = self.symbols[np.frombuffer(lead + lead.join(parts), np.uint8)] if parts else np.zeros(0, np.int32)
        firsts = starts_of(np.fromiter((len(p) + ORDER for p in parts), np.int64, len(parts)))
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
        for k in range(ORDER):
            keep[firsts[:-1] + k] = True
        return symbols[keep], starts_of(keep)[firsts]


class LanguageModel:
    """Code lengths in bits of each byte after its context, for every language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        self.alphabet = ByteAlphabet([t for own in texts.values() for t in own])
        self.bits = np.stack([self._code_lengths(texts[name]) for name in self.languages], -1)

    def _grams(self, symbols: np.ndarray, order: int) -> np.ndarray:
        """Number of each symbol with the ``order`` symbols before it; the first ORDER positions are context only."""
        n = len(symbols)
        return reduce(lambda code, k: code * self.alphabet.size + symbols[ORDER - k : n - k], range(order, -1, -1), 0)

    def _code_lengths(self, texts: list[str]) -> np.ndarray:
        size = self.alphabet.size
        symbols, firsts = self.alphabet.read(texts)
        inside = np.ones(len(symbols), bool)
        for k in range(ORDER):
            inside[firsts[:-1] + k] = False
        share = np.full(size, 1 / size)
        for order in range(ORDER + 1):
            counts = np.bincount(self._grams(symbols, order)[inside[ORDER:]], minlength=size ** (order + 1)).reshape(-1, size)
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            shorter = np.tile(share.reshape(-1, size), (len(counts) // max(1, share.size // size), 1))
            share = np.where(counts > 0, counts / np.maximum(total + kinds, 1), escape * shorter)
        return -np.log2(share).ravel().astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of the shortest code and its share of probability; UNDETERMINED and 0 without any letter."""
        names, scores = [], []
        for _, block in blocks(texts):
            symbols, firsts = self.alphabet.read(block)
            grams = self._grams(symbols, ORDER)
            ends = firsts[1:] - ORDER
            sizes = np.diff(firsts) - ORDER
            for text, end, size in zip(block, ends, sizes, strict=True):
                if not self.languages or not any(map(str.isalpha, text)):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                bits = self.bits[grams[end - size : end]].sum(0, dtype=np.float64)
                best = int(np.argmin(bits))
                names.append(self.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
        return names, scores


def labelled_sample(docs: DataFrame, most: int = SAMPLE_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, list[str]]:
    """Whole texts of at most ``most`` documents of each language, chosen by a hash of their ids."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    # Of a common language only ids with low hashes, about twice as many as needed, reach the ordering.
    sizes = labelled.groupBy(lang_col).agg(F.count(F.lit(1)).alias("_size"))  # one row per language
    share = F.xxhash64(id_col) / 2.0**64 + 0.5
    low = labelled.select(id_col, lang_col).join(F.broadcast(sizes), lang_col).where(share * F.col("_size") < 2 * most + 100)
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), F.col(id_col))
    chosen = low.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= most)
    rows = labelled.select(id_col, lang_col, text_col).join(F.broadcast(chosen.select(id_col).distinct()), id_col, "left_semi")
    texts: dict[str, list[str]] = {}
    for _, name, text in sorted(map(tuple, rows.collect()), key=lambda r: r[:2]):
        texts.setdefault(name, []).append(text)
    return texts


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), read from the whole text alone.

    Texts that are null, empty or without any letter are UNDETERMINED with
    score 0, as is every text when no language was learned.  Other columns and
    repeated rows pass through; a column already named ``lang_pred`` or
    ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*(F.col(f"`{c}`") for c in kept))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size per language

    def run(batches):
        for batch in batches:
            texts = batch[text_col].to_pylist()
            names, scores = shared.value.predict(texts) if shared.value else ([UNDETERMINED] * len(texts), [0.0] * len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(run, schema)


def learned_model(docs: DataFrame) -> LanguageModel | None:
    """The model of the training share of ``docs``: ids whose CRC-32 does not leave 1 when divided by 3."""
    texts = labelled_sample(docs.where(~held_out("doc_id")))
    return LanguageModel(texts) if texts else None


def held_out(id_col: str):
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), learned_model(docs))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
