"""Fingerprints of documents from the content words that follow common words.

Common words such as "the" or "und" are anchors.  An anchor and the content
words after it form one signature, so headings, links and lists, which hold few
common words, hardly count, and an edit touches only the signatures around it.
The set of a text's signatures is its fingerprint.

Fingerprints are compared by the Jaccard similarity of their sets.  Sets whose
sizes differ too much cannot be similar enough, so a search for similar
documents deals the sets to ranges of sizes and compares a range with itself
and the next one only.
"""

from __future__ import annotations

import base64
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm.components import connected_components
from cinerank.llm.near_duplicates import tile_links
from cinerank.llm.text_blocks import blocks, mix, word_hashes
from cinerank.session import materialize

# The most common words of English, German, French and Spanish prose.
ANCHORS = """
a an and are as at be by for from has have in is it its of on or that the this to was were which with
als am auf aus bei das dem den der des die ein eine einen er es für im ist mit nicht sich sie sind und von war zu zum
au aux avec ce dans de du elle en est et il la le les leur ne par pas pour qu que qui se son sur un une
al como con del el era ha las lo los más no para pero por si su sus una y
"""
CHAIN = 2
# A word is an anchor too if none of this many words before it is common.
REACH = 8
LEAST_PERCENT = 80
TILE_DOCS = 512

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# ASCII characters that are neither letters nor digits separate words.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))


def signature_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted signatures of every text; only an empty text has none.

    Where common words are missing, as in lists, in other languages or at the
    start of a text, every word is an anchor.  A text without any signature is
    one itself.
    """
    words, firsts = word_hashes([text.encode().translate(_WORD_BYTES).decode() for text in texts])
    own = np.repeat(np.arange(len(texts)), np.diff(firsts))
    common = np.isin(words, word_hashes([ANCHORS])[0])
    place = np.arange(len(words))
    last = np.concatenate([[-1], np.maximum.accumulate(np.where(common, place, -1))])[:-1] if len(words) else place
    anchors = np.flatnonzero(common | (last < firsts[own]) | (place - last > REACH))
    content = words[~common]
    passed = np.concatenate([[0], np.cumsum(~common)])
    at, end = passed[anchors + 1], passed[firsts[own[anchors] + 1]]
    open_ended = common[anchors] & (at == end)
    anchors, at, end = anchors[~open_ended], at[~open_ended], end[~open_ended]
    signatures = words[anchors]
    for i in range(CHAIN if len(content) else 0):
        follow = np.where(at + i < end, content[np.minimum(at + i, len(content) - 1)], np.uint64(i))
        signatures = mix(signatures * _MULTIPLIER + follow)
    ends = np.concatenate([[0], np.cumsum(np.bincount(own[anchors], minlength=len(texts)))])
    sets = [np.unique(signatures[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return [s if len(s) or not text else word_hashes([text.encode().hex()])[0] for s, text in zip(sets, texts, strict=True)]


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets, or 0 where it is below ``least``; two empty sets are equal.

    The sizes alone bound it from above, so sets too unlike in size are not compared.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    found = common / (small + large - common)
    return found if found >= least else 0.0


def _printed(signatures: np.ndarray) -> str:
    return base64.b64encode(signatures.astype("<u8").tobytes()).decode()


def with_fingerprints(docs: DataFrame, text_cols: dict[str, str], compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` without the texts, but with their fingerprints and how alike these are.

    ``text_cols`` names the fingerprint column of each text column.
    ``compared`` names columns with the likeness, from 0 to 1, of two text
    columns each.  A fingerprint holds the sorted 64-bit signatures in base64;
    equal texts have equal ones.  Null reads as the empty text, whose
    fingerprint is empty.  Columns of ``docs`` with a name of a new one are
    replaced.  No row meets another one, so nothing is shuffled.
    """
    compared = compared or {}
    used = list(dict.fromkeys([*text_cols, *(c for pair in compared.values() for c in pair)]))
    kept = [c for c in docs.columns if c not in used and c not in text_cols.values() and c not in compared]
    rows = docs.select(*kept, *[F.col(c).cast("string").alias(f"text {i}") for i, c in enumerate(used)])
    schema = T.StructType([*rows.select(*kept).schema.fields, *(T.StructField(c, T.StringType()) for c in text_cols.values()),
                           *(T.StructField(c, T.DoubleType()) for c in compared)])

    def fingerprinted(batches):
        for batch in batches:
            sets = {}
            for i, name in enumerate(used):
                texts = batch.column(len(kept) + i).to_pylist()
                sets[name] = [s for _, part in blocks(texts) for s in signature_sets(part)]
            columns = [pa.array(map(_printed, sets[c]), pa.string()) for c in text_cols]
            columns += [pa.array(map(likeness, sets[a], sets[b]), pa.float64()) for a, b in compared.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names=schema.names)

    return rows.mapInArrow(fingerprinted, schema)


def _tiles(percent: int):
    def rows(batches):
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("family", "one", "two", "id", "signatures")), strict=True)

    def run(batches):
        for _, tile in groupby(rows(batches), key=lambda r: r[:3]):
            members = list(tile)
            links = tile_links(np.array([m[3] for m in members], np.int64), [np.array(m[4], np.int64) for m in members], percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])

    return run


def similar_documents(docs: DataFrame, percent: int = LEAST_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, group_id)`` of every document: the smallest id that a chain of similar fingerprints reaches.

    Two fingerprints are similar at a likeness of ``percent`` or more.  Equal
    ones count once.  Sets are dealt to ranges of sizes, each ``100 / percent``
    times as wide as the one before, so similar sets lie in one range or in two
    next to each other.  Of each set only its rarest signatures are looked up
    in a range: as many as it takes for similar sets to share one of them.  Sets
    that share one form families, which are compared in tiles of bounded size.
    Empty texts and rows without an id are similar to nothing; rows that share
    an id share its group.
    """

    def listed(batches):
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                sets = pa.array([s.view(np.int64) for s in signature_sets(texts)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(texts)), sets], ["id", "signatures"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sets = materialize(texts.mapInArrow(listed, "id bigint, signatures array<bigint>"))
    distinct = materialize(sets.where(F.col("id").isNotNull() & (F.size("signatures") > 0)).groupBy("signatures").agg(F.min("id").alias("id")))

    size = F.size("signatures")
    each = distinct.select("id", size.alias("size"), F.explode("signatures").alias("signature"))
    common = each.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    rarest = F.array_sort(F.collect_list(F.struct("n", "signature")))
    # Signatures of a single set are the rarest of all and match nothing, so only their number counts.
    shared = each.join(common, "signature").groupBy("id", "size").agg(rarest.alias("shared"))
    looked_up = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - (F.col("size") - F.size("shared"))
    own = F.floor(F.log(F.col("size")) / F.log(F.lit(100 / percent)) + 1e-9)
    keys = shared.where(looked_up > 0).select("id", F.explode(F.array(own, own + 1)).alias("range"), F.slice("shared", F.lit(1), looked_up.cast("int")).alias("rarest"))
    keys = keys.select("id", "range", F.explode("rarest.signature").alias("signature"))
    lowest = keys.groupBy("range", "signature").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    families = connected_components(keys.join(lowest, ["range", "signature"]).select(F.col("id").alias("a"), F.col("low").alias("b")))
    families = materialize(families.select("id", F.col("component").alias("family")))

    spread = families.groupBy("family").agg(F.ceil(F.count("*") / TILE_DOCS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("one"), F.greatest(p, "part").alias("two")))
    tiles = distinct.join(families, "id").join(spread, "family").withColumn("part", part).select("family", "id", "signatures", F.inline(others))
    tiles = tiles.repartition("family", "one", "two").sortWithinPartitions("family", "one", "two")
    linked = connected_components(tiles.mapInArrow(_tiles(percent), "a bigint, b bigint"))
    groups = distinct.select("signatures", F.col("id").alias("first")).join(linked.withColumnRenamed("id", "first"), "first", "left")
    groups = groups.select("signatures", F.coalesce("component", "first").alias("group_id"))
    return sets.join(groups, "signatures", "left").select(F.col("id").alias(id_col), F.coalesce("group_id", "id").alias("group_id"))
