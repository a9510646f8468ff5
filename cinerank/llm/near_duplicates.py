"""Near-duplicate documents: circulant MinHash proposes, exact Jaccard similarity decides.

Documents with equal shingle sets count once.  The others that share a band of
their signatures form families; only inside a family are full sets compared,
in tiles of bounded size, and a tile reports a spanning set of its links.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components
from cinerank.llm.member_filter import MemberFilter, slot_of
from cinerank.llm.minhash import BANDS, band_keys, shingle_sets
from cinerank.llm.text_blocks import blocks
from cinerank.session import materialize

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
TILE_DOCS = 512
TILE_COLUMNS = 4096
# Hashing takes some fifty bytes a character, in every task at once.
SKETCH_CHARS = 400_000


def _sketch(words: int):
    def run(batches):
        for batch in batches:
            ids = batch["id"]
            for first, texts in blocks(batch["text"].to_pylist(), SKETCH_CHARS):
                shingles, starts = shingle_sets(texts, words)
                sizes = np.diff(starts)
                used = np.flatnonzero(sizes)
                sets = [hashlib.blake2b(shingles[starts[i] : starts[i + 1]], digest_size=16).digest() if sizes[i] else None for i in range(len(texts))]
                keys = band_keys(shingles, starts).view(np.int64).ravel() if len(used) else np.zeros(0, np.int64)
                offsets = np.insert(np.cumsum(np.where(sizes > 0, BANDS, 0)), 0, 0).astype(np.int32)
                columns = [ids.slice(first, len(texts)), pa.array(sizes), pa.array(sets, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(keys))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set", "keys"])

    return run


def _full_sets(words: int, members):
    """The shingle sets of the texts whose ids may be among the broadcast ``members``."""

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(members.value.may_hold(batch["slot"].to_numpy())))
            for first, texts in blocks(batch["text"].to_pylist(), SKETCH_CHARS):
                shingles, starts = shingle_sets(texts, words)
                sets = pa.array([shingles[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(texts)), sets], ["id", "shingles"])

    return run


def tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int = LEAST_PERCENT) -> list[tuple[int, int]]:
    """(id, smallest id it is linked with inside the tile), from the exact similarities of all sets of a tile."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    joint = np.zeros((len(sets), len(sets)), np.float64)
    last = int(column[-1]) + 1 if len(column) else 0
    for begin in range(0, last, TILE_COLUMNS):
        a, b = np.searchsorted(column, (begin, begin + TILE_COLUMNS))
        present = np.zeros((len(sets), min(TILE_COLUMNS, last - begin)), np.float32)
        present[owner[a:b], column[a:b] - begin] = 1
        joint += present @ present.T
    linked = 100 * joint >= percent * (sizes[:, None] + sizes[None, :] - joint)
    np.fill_diagonal(linked, True)
    low = ids.copy()
    while True:
        new = np.where(linked, low[None, :], np.iinfo(np.int64).max).min(1)
        if (new == low).all():
            return [(int(i), int(j)) for i, j in zip(ids, low, strict=True) if i != j]
        low = new


def _tiles(percent: int):
    def rows(batches):
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("family", "one", "two", "id", "shingles")), strict=True)

    def run(batches):
        for _, tile in groupby(rows(batches), key=lambda r: r[:3]):
            members = list(tile)
            links = tile_links(np.array([m[3] for m in members], np.int64), [np.frombuffer(m[4], np.uint64) for m in members], percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], ["a", "b"])

    return run


def group_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    id that a chain of links reaches, and ``kept`` marks the document that has
    it.  A text of fewer words is one shingle.  Null, empty and blank texts
    have none and are linked with nothing.  Ids are integers; rows that share
    an id share its component.  A row without an id joins equal texts that have
    one, and is linked with nothing else.  Other columns are not read.

    The bands find a pair at the limit of 80 % but for 3 in a million.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = materialize(texts.mapInArrow(_sketch(words), "id bigint, n_shingles bigint, set binary, keys array<bigint>"))

    distinct = sketch.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set").agg(F.min(F.struct("id", "keys")).alias("one"))
    distinct = materialize(distinct.select("set", "one.id", "one.keys"))
    banded = distinct.select("id", F.explode("keys").alias("key"))
    lowest = banded.groupBy("key").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = connected_components(banded.join(lowest, "key").select(F.col("id").alias("a"), F.col("low").alias("b")))
    families = materialize(near.select("id", F.col("component").alias("family")))

    # Most texts belong to no family, and stay where they are.
    members = docs.sparkSession.sparkContext.broadcast(MemberFilter.of(families, "id"))
    sets = texts.select("id", "text", slot_of(F.col("id")).alias("slot")).mapInArrow(_full_sets(words, members), "id bigint, shingles binary")
    sets = materialize(sets.join(families, "id"))
    spread = families.groupBy("family").agg(F.ceil(F.count("*") / TILE_DOCS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "own").alias("one"), F.greatest(p, "own").alias("two")))
    tiles = sets.join(spread, "family").withColumn("own", own).select("family", "id", "shingles", F.inline(others))
    tiles = tiles.repartition("family", "one", "two").sortWithinPartitions("family", "one", "two")
    linked = connected_components(tiles.mapInArrow(_tiles(percent), "a bigint, b bigint"))

    groups = distinct.select("set", "id").join(linked, "id", "left").select("set", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    result = sketch.drop("keys").join(groups, "set", "left")
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by their four-word shingles."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4)
