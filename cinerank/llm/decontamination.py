"""Benchmark passages in training documents, found by winnowing.

Of every window of neighbouring k-grams a text keeps the one with the smallest
hash.  Two texts that share a passage as long as such a window keep the same
k-gram there, so joining the kept fingerprints misses no shared passage.  Each
joint fingerprint is then extended: the windows of words around it are compared
word by word with the benchmark's.

Everything here is DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 4
PLACE_BITS = 30  # of a packed fingerprint; the other 33 bits are its hash
WORD = r"[0-9A-Za-z[^\x00-\x7F]]+"
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all signs beyond ASCII, with A-Z in lower case."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lower, WORD_GAP), ""), F.array().cast("array<string>"))


def _pairs(values: str, step: int, combine) -> Column:
    """combine(values[i], values[i + step]) for every i that has both."""
    n = F.greatest(F.size(values) - step, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(step + 1), n), combine)


def _gram_words(length: int) -> int:
    """Words of a fingerprint for windows of ``length`` words: a power of two, at most GRAM_WORDS."""
    return 1 << (min(length, GRAM_WORDS).bit_length() - 1)


def _winnowed(rows: DataFrame, length: int) -> DataFrame:
    """``rows`` with ``prints`` for shared passages of ``length`` words instead of ``words``.

    A packed print is the gram's hash above its place among the words, so the
    smallest of a window is found with plain minima.  A column that is used
    twice is a step of its own, which Spark then computes once.  (Explode the
    result with the outer form: the plain one filters on the array's size below
    all these steps, which would repeat them many times over.)
    """
    rows = rows.withColumn("_v", F.transform("words", lambda w: F.xxhash64(w)))
    size = 1
    while size < _gram_words(length):
        rows = rows.withColumn("_v", _pairs("_v", size, lambda a, b: F.xxhash64(a, b)))
        size *= 2
    pack = F.transform("_v", lambda v, i: F.shiftleft(F.shiftrightunsigned(v, 64 - 33), PLACE_BITS).bitwiseOR(i.cast("long")))
    rows = rows.withColumn("_v", pack)
    window, span = length - size + 1, 1
    while span < window:
        step = min(span, window - span)
        rows = rows.withColumn("_v", _pairs("_v", step, lambda a, b: F.least(a, b)))
        span += step
    return rows.withColumn("prints", F.array_distinct("_v")).drop("_v", "words")


def _benchmark_windows(items: DataFrame, length: int) -> DataFrame:
    """(item_id, n_words, passage) for every window of each item; a shorter item is one window."""
    n = F.least(F.size("words"), F.lit(length))
    starts = F.sequence(F.lit(1), F.size("words") - n + 1)
    passages = F.transform(starts, lambda s: F.array_join(F.slice("words", s, n), " "))
    return items.where(F.size("words") > 0).select("item_id", n.alias("n_words"), F.explode(passages).alias("passage"))


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_words``, ``n_hit`` and ``items``.

    ``n_hit`` counts the words of the document that lie inside any run of
    ``length`` consecutive words of a benchmark item (of the whole item, if it
    is shorter), and ``items`` lists the ids of these items as sorted strings.
    Null and empty texts have no words and hit nothing.  Ids can be missing or
    repeated; rows with equal texts get equal results.  Other columns are not read.
    """
    # Rows meet by hashes, which exist for missing ids and texts too.
    texts = docs.select(F.col(id_col).alias("own_id"), F.xxhash64(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    counted = texts.select("own_id", "id", "digest", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    docs = texts.select("id", "digest", words_of(F.col("text")).alias("words"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), words_of(F.col(item_text_col)).alias("words"))
    windows = materialize(_benchmark_windows(items, length).distinct())
    lengths = [r.n_words for r in windows.select("n_words").distinct().collect()]  # at most ``length`` numbers

    hash_of = F.shiftright("print", PLACE_BITS)
    near = []
    for n in lengths:
        passages = windows.where(F.col("n_words") == n).select(F.split("passage", " ").alias("words"))
        wanted = _winnowed(passages, n).select(F.explode_outer("prints").alias("print")).select(hash_of.alias("hash")).distinct()
        own = _winnowed(docs, n).select("id", "digest", F.explode_outer("prints").alias("print"))
        place = F.col("print").bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
        found = own.withColumn("hash", hash_of).join(wanted, "hash").select("id", "digest", place.alias("place"))
        # A window that holds the gram starts at most so many words before it.
        near.append(found.select("id", "digest", F.struct(F.lit(n).alias("n"), (F.col("place") - n + _gram_words(n)).alias("first"), F.col("place").alias("last")).alias("near")))
    if not near:
        return counted.select(F.col("own_id").alias(id_col), "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    joint = near[0]
    for more in near[1:]:
        joint = joint.unionByName(more)
    candidates = materialize(joint.groupBy("id", "digest").agg(F.collect_set("near").alias("near")))

    def windows_near(c: Column) -> Column:
        first, last = F.greatest(c["first"], F.lit(0)), F.least(c["last"], F.size("words") - c["n"])
        starts = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda s: F.struct(c["n"].alias("n"), s.alias("start")))

    # The candidates grow with the documents, so they are never a side to broadcast.
    near_hits = texts.join(candidates.hint("merge"), ["id", "digest"]).select("id", "digest", "near", words_of(F.col("text")).alias("words"))
    places = near_hits.withColumn("places", F.array_distinct(F.flatten(F.transform("near", windows_near))))
    read = F.transform("places", lambda p: F.struct(p["n"].alias("n"), p["start"].alias("start"), F.array_join(F.slice("words", p["start"] + 1, p["n"]), " ").alias("passage")))
    passages = windows.select("passage").distinct()
    hits = materialize(places.select("id", "digest", F.inline_outer(read)).join(passages, "passage"))

    covered = F.array_distinct(F.flatten(F.transform(F.collect_set(F.struct("start", "n")), lambda h: F.sequence(h["start"], h["start"] + h["n"] - 1))))
    words_hit = hits.groupBy("id", "digest").agg(F.size(covered).cast("long").alias("n_hit"))
    by_item = hits.select("id", "digest", "passage").distinct().join(windows.select("passage", "item_id"), "passage")
    items_hit = by_item.groupBy("id", "digest").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    result = counted.join(words_hit.join(items_hit, ["id", "digest"]), ["id", "digest"], "left")
    return result.select(F.col("own_id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_benchmark_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
