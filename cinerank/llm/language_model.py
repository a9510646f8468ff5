"""Scores of texts under an n-gram model whose counts live in a broadcast log-frequency Bloom filter.

Counts are gathered from the whole training corpus, and every word and pair of
words enters the filter.  Workers read the smoothed probability of a token from
repeated membership probes.  A filter too large for one worker is sent out in
several rounds, each with the segments of one range of hashes, and what the
rounds find is put together per text.  Beside it, each text gets the exact score
of a plain unigram model.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.count_filter import MEANING, CountFilter, lead, segment
from cinerank.llm.text_blocks import blocks, mix, starts_of, word_hashes
from cinerank.session import materialize

PAIR_WEIGHT = 0.2  # share of a token's probability that depends on the token before it
SMOOTHING = 0.1
SEGMENT_TOKENS = 1 << 20
# Tokens with more than this share of all tokens are sent to every worker; there are at most as many as its inverse.
FREQUENT_SHARE = 2.0**-21
ROUND_BYTES = 1 << 27  # of the filter that a worker holds at a time
PENDING = 1 << 22
END = np.uint64(0x6A09E667F3BCC909)


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words with one END after them, and each text's first token."""
    words, first = word_hashes(texts)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def _pairs(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token (END before the first of a text) and the hash of both."""
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = END
    return before, mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def _tally(values) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of a stream of arrays and how often each occurs."""
    keys, counts, pending, size = np.zeros(0, np.uint64), np.zeros(0, np.int64), [], 0

    def merged():
        new, times = np.unique(np.concatenate(pending), return_counts=True) if pending else (keys[:0], counts[:0])
        both, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
        return both, np.bincount(at, np.concatenate([counts, times]), len(both)).astype(np.int64)

    for part in values:
        pending.append(part)
        size += len(part)
        if size > PENDING:
            keys, counts = merged()
            pending, size = [], 0
    return merged()


def _count_tokens(batches):
    keys, counts = _tally(_tokens(texts)[0] for batch in batches for _, texts in blocks(batch["text"].to_pylist()))
    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["token", "n"])


def _count_pairs(bits: int):
    """Pair counts of a task, as one row of sorted 32-bit keys and one of counts for each segment."""

    def run(batches):
        keys, counts = _tally(_pairs(*_tokens(texts))[1] for batch in batches for _, texts in blocks(batch["text"].to_pylist()))
        cuts = np.flatnonzero(np.diff(lead(keys, bits), prepend=-1))
        for a, b in zip(cuts, [*cuts[1:], len(keys)], strict=False):
            row = [[int(lead(keys[a : a + 1], bits)[0])], [keys[a:b].astype("<u4").tobytes()], [counts[a:b].astype("<u4").tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int32()), pa.array(row[1], pa.binary()), pa.array(row[2], pa.binary())], ["part", "keys", "counts"])

    return run


def _segment_row(table: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    keys, at = np.unique(keys, return_inverse=True)
    bits = segment(keys, np.bincount(at, counts).astype(np.int64))
    return pa.table({"part": table["part"][:1], "bits": pa.array([bits], pa.binary())})


def _pair_segment(table: pa.Table) -> pa.Table:
    return _segment_row(table, *(np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table[c]]) for c in ("keys", "counts")))


def _token_segment(table: pa.Table) -> pa.Table:
    return _segment_row(table, table["token"].to_numpy().view(np.uint64).astype(np.uint32), table["n"].to_numpy())


def _log_chances(token: np.ndarray, pair: np.ndarray, first: np.ndarray, n_texts: int, whole: float, pair_weight: float) -> np.ndarray:
    """log10 probability of each text from the levels of its tokens and pairs; END was seen ``n_texts`` times."""
    seen = MEANING[token]
    context = np.empty(len(seen))
    context[1:] = seen[:-1]
    context[first[:-1]] = n_texts
    alone = (seen + SMOOTHING) / whole
    chance = np.where(context > 0, (1 - pair_weight) * alone + pair_weight * np.minimum(MEANING[pair], context) / np.maximum(context, 1), alone)
    return np.add.reduceat(np.log10(chance), first[:-1])


def _found_levels(shared):
    """For each text, where its tokens and, after all of these, its pairs are in this round's segments, and their levels."""

    def run(batches):
        tokens, pairs = shared.value
        for batch in batches:
            for at, block in blocks(batch["text"].to_pylist()):
                token, first = _tokens(block)
                distinct, place = np.unique(token, return_inverse=True)
                both = tokens.levels(distinct)[place], pairs.levels(_pairs(token, first)[1])
                rows = [np.concatenate([x[a:b] for x in both]) for a, b in zip(first[:-1], first[1:], strict=True)]
                places = [np.flatnonzero(x) for x in rows]
                columns = [pa.array([p.astype("<i8").tobytes() for p in places], pa.binary()), pa.array([x[p].tobytes() for x, p in zip(rows, places, strict=True)], pa.binary())]
                yield pa.RecordBatch.from_arrays([batch["row"].slice(at, len(block)), pa.array(np.diff(first)), *columns], ["row", "size", "places", "levels"])

    return run


def _joined_levels(n_texts: int, whole: float, pair_weight: float):
    """Scores of texts from what all rounds found."""

    def run(batches):
        for batch in batches:
            scores = []
            for size, rounds in zip(batch["size"].to_pylist(), batch["rounds"].to_pylist(), strict=True):
                both = np.zeros(2 * size, np.uint8)
                for found in rounds:
                    both[np.frombuffer(found["places"], "<i8")] = np.frombuffer(found["levels"], np.uint8)
                scores.append(_log_chances(both[:size], both[size:], np.array([0, size]), n_texts, whole, pair_weight)[0])
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(scores, pa.float64())], ["row", "score"])

    return run


def _collected(segments: DataFrame, bits: int) -> tuple[CountFilter, CountFilter]:
    """Filters of tokens and of pairs; ``segments`` are those of one round, fetched one partition after another."""
    sizes = segments.select("pairs", "part", F.length("bits").alias("size")).toPandas()  # two rows a segment number at most
    filters = []
    for pairs in (False, True):
        own = sizes[sizes["pairs"] == pairs]
        filters.append(CountFilter.empty(bits, own["part"].to_numpy(np.int64), own["size"].to_numpy(np.int64)))
    for row in segments.toLocalIterator():
        filters[row.pairs].fill(row.part, row.bits)
    return tuple(filters)


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", pair_weight: float = PAIR_WEIGHT, round_bytes: int = ROUND_BYTES
) -> DataFrame:
    """One row per row of ``docs``, scored under a model of the rows where ``training`` holds.

    ``n_tokens`` counts the words between white space (A-Z in lower case) and
    one end token; ``n_known`` those that occur in training; ``train_tokens``
    all training tokens.  ``base_score`` is the log10 probability under exact,
    smoothed token counts, and ``score`` under the filter's token and pair
    counts.  A null or empty text is its end token alone.  Tokens are told apart
    by 64-bit hashes.  Ids may be null or repeated.  Workers hold about ``round_bytes``
    of the filter at a time; the scores do not depend on it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    train = docs.where(training).select(F.col(text_col).alias("text"))

    counts = materialize(train.mapInArrow(_count_tokens, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n")))
    total, kinds, n_texts = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("token") == int(END), F.col("n")))).first())
    whole = max(total + SMOOTHING * (kinds + 1), SMOOTHING)
    bits = max(1, (total // SEGMENT_TOKENS).bit_length())

    part = F.shiftrightunsigned("token", 64 - bits).cast("int").alias("part")
    tokens = counts.select(part, "token", "n").groupBy("part").applyInArrow(_token_segment, "part int, bits binary")
    by_part = train.mapInArrow(_count_pairs(bits), "part int, keys binary, counts binary").groupBy("part")
    pairs = by_part.applyInArrow(_pair_segment, "part int, bits binary")
    segments = materialize(tokens.withColumn("pairs", F.lit(False)).union(pairs.withColumn("pairs", F.lit(True))))
    size = segments.agg(F.sum(F.length("bits"))).first()[0] or 0
    rounds = min(max(1, -(-size // round_bytes)), 1 << bits)
    if rounds > 1:
        texts, found_levels = materialize(texts), []  # stored, so that every round meets the same row numbers
        for nth in range(rounds):
            held = segments.where(F.shiftright(F.col("part").cast("long") * rounds, bits) == nth)
            sent = spark.sparkContext.broadcast(_collected(held, bits))
            found_levels.append(materialize(texts.select("row", "text").mapInArrow(_found_levels(sent), "row bigint, size bigint, places binary, levels binary")))
            sent.destroy()
        by_row = reduce(DataFrame.union, found_levels).groupBy("row").agg(F.first("size").alias("size"), F.collect_list(F.struct("places", "levels")).alias("rounds"))
        joined = by_row.mapInArrow(_joined_levels(n_texts, whole, pair_weight), "row bigint, score double")

    is_frequent = F.col("n") > total * FREQUENT_SHARE
    rows = counts.where(is_frequent).toPandas().sort_values("token")  # fewer than 1 / FREQUENT_SHARE
    filters = _collected(segments, bits) if rounds == 1 else None
    shared = spark.sparkContext.broadcast((filters, rows["token"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)))

    def scored(batches):
        filters, frequent, times = shared.value
        for batch in batches:
            for at, block in blocks(batch["text"].to_pylist()):
                token, first = _tokens(block)
                distinct, place = np.unique(token, return_inverse=True)
                score = np.zeros(len(block))
                if filters:
                    tokens, pairs = filters
                    score = _log_chances(tokens.levels(distinct)[place], pairs.levels(_pairs(token, first)[1]), first, n_texts, whole, pair_weight)

                where = np.minimum(np.searchsorted(frequent, distinct.view(np.int64)), max(len(frequent) - 1, 0))
                exact = np.where(frequent[where] == distinct.view(np.int64), times[where], 0) if len(frequent) else np.zeros(len(distinct), np.int64)
                rare = exact[place] == 0
                base = np.where(rare, 0.0, np.log10((exact[place] + SMOOTHING) / whole))
                begin = first[:-1]
                sizes = np.diff(first)
                others = pa.ListArray.from_arrays(starts_of(np.add.reduceat(rare.astype(np.int64), begin)).astype(np.int32), pa.array(token[rare].view(np.int64)))
                columns = [pa.array(sizes), pa.array(np.add.reduceat(base, begin)), pa.array(score), others]
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(block)), batch["row"].slice(at, len(block)), *columns], ["id", "row", "n_tokens", "base", "score", "rare"])

    id_type = docs.schema[id_col].dataType.simpleString()
    known = materialize(texts.mapInArrow(scored, f"id {id_type}, row bigint, n_tokens bigint, base double, score double, rare array<bigint>"))
    if rounds > 1:
        known = known.drop("score").join(joined, "row")
    rare = known.select("row", F.explode("rare").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times"))
    found = rare.join(counts.where(~is_frequent), "token").groupBy("row").agg(F.sum("times").alias("n_found"), F.sum(F.col("times") * F.log10((F.col("n") + SMOOTHING) / whole)).alias("of_found"))
    n_found, of_found = F.coalesce("n_found", F.lit(0)), F.coalesce("of_found", F.lit(0.0))
    unknown = F.size("rare") - n_found
    return known.join(found, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_tokens") - unknown).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + of_found + unknown * F.log10(F.lit(SMOOTHING / whole))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
