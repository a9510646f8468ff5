"""Token-id files: a corpus as one long run of ids in document order, compressed in independent blocks.

Layout of a folder written by ``write_token_files``::

    frequencies/            symbol, frequency: the coder's shared table
    blocks/part=N/          one row per block, ascending by (part, start)
        start               ids of all blocks before this one
        doc_ids, doc_tokens the documents of the block and their numbers of ids
        states, words       output of the range coder
        checksum            CRC-32 of the ids as little-endian 32-bit integers

A block holds whole documents.  Its ``start`` and lane states are the
checkpoint from which any task decodes it without the others.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.piece_encoder import encoder_of, read_tokenizer
from cinerank.llm.range_coder import RangeCoder, scaled_frequencies
from cinerank.llm.text_blocks import starts_of
from cinerank.session import fresh_location

BLOCK_TOKENS = 1 << 19
STAGED = pa.schema([("part", pa.int32()), ("offset", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("ids", pa.binary()), ("symbol_counts", pa.binary())])
STAGED_SQL = "part int, offset bigint, doc_ids array<bigint>, doc_tokens array<bigint>, ids binary, symbol_counts binary"
BLOCK_SQL = "part int, start bigint, doc_ids array<bigint>, doc_tokens array<bigint>, states binary, words binary, checksum bigint"


def _one(schema: pa.Schema, *values) -> pa.RecordBatch:
    """A single row; Arrow arrays are its lists."""
    row = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) if isinstance(v, pa.Array) else pa.array([v], f.type) for v, f in zip(values, schema, strict=True)]
    return pa.RecordBatch.from_arrays(row, schema=schema)


def _stage(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str, text_col: str, path: str) -> None:
    """Write the ids of all documents in order, as blocks that know their place within their part."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # one file of a few MB

    def encoded(batches):
        encoder, part, offset = encoder_of(shared.value), None, 0
        held, size = [], 0

        def block():
            ids = np.concatenate([x for _, _, x in held])
            doc_ids, doc_tokens = pa.concat_arrays([d for d, _, _ in held]), pa.array(np.concatenate([n for _, n, _ in held]))
            return _one(STAGED, part, offset, doc_ids, doc_tokens, ids.tobytes(), np.bincount(ids).astype("<u4").tobytes())

        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch["part"][0].as_py()
            for first, ids, counts in encoder.encode(batch["text"].to_pylist()):
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                held.append((batch["doc_id"].slice(first, len(counts)), counts + 1, ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    yield block()
                    offset, held, size = offset + size, [], 0
        if held:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    rows.mapInArrow(encoded, STAGED_SQL).write.option("compression", "zstd").parquet(path)


def _symbol_counts(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for counts in batch["symbol_counts"]:
            own = np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)
            if len(own) > len(total):
                total, own = own, total
            total[: len(own)] += own
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["symbol", "n"])


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts, append ``end_id`` to each, and write all ids in ascending document order to ``path``.

    A null text holds the end id alone.  Rows without an id come first, and
    rows that share an id follow one another by text.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    staged_path = fresh_location(spark, "token-ids")
    _stage(docs, read_tokenizer(tokenizer_path)[0], end_id, id_col, text_col, staged_path)
    staged = spark.read.schema(STAGED_SQL).parquet(staged_path)

    counted = staged.select("symbol_counts").mapInArrow(_symbol_counts, "symbol bigint, n bigint").groupBy("symbol").agg(F.sum("n").alias("n"))
    found = np.array([tuple(r) for r in counted.collect()], np.int64).reshape(-1, 2)  # one row per symbol of the vocabulary
    counts = np.zeros(int(found[:, 0].max(initial=0)) + 1, np.int64)
    counts[found[:, 0]] = found[:, 1]
    frequency = scaled_frequencies(counts)
    table = [(int(s), int(frequency[s])) for s in np.flatnonzero(frequency)]
    spark.createDataFrame(table, "symbol bigint, frequency bigint").coalesce(1).write.parquet(f"{path}/frequencies")

    sizes = staged.select("part", F.expr("aggregate(doc_tokens, 0L, (a, n) -> a + n)").alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    by_part = sorted(tuple(r) for r in sizes.collect())  # one row per task of the stage before
    begins = dict(zip((p for p, _ in by_part), starts_of(np.array([n for _, n in by_part], np.int64)).tolist(), strict=False))

    def packed(batches):
        coder = RangeCoder(frequency)
        schema = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("states", pa.binary()), ("words", pa.binary()), ("checksum", pa.int64())])
        for batch in batches:
            for i in range(batch.num_rows):
                part, offset, doc_ids, doc_tokens, ids = (column[i] for column in batch.columns)
                states, words = coder.encode(np.frombuffer(ids.as_buffer(), "<u4"))
                yield _one(schema, part.as_py(), begins[part.as_py()] + offset.as_py(), doc_ids.values, doc_tokens.values, states, words, zlib.crc32(ids.as_buffer()))

    staged.drop("symbol_counts").mapInArrow(packed, BLOCK_SQL).write.partitionBy("part").option("compression", "none").parquet(f"{path}/blocks")


def decoded_documents(spark: SparkSession, path: str, describe, schema: str) -> DataFrame:
    """Decode the blocks at ``path`` and hand each block's documents to ``describe``.

    ``describe(doc_ids, starts, ids, ends)`` gets the documents' ids, the global
    position of each document's first token, the block's token ids, and where
    each document ends among them; it returns columns of ``schema``.  A block
    whose ids do not match its checksum stops the job.
    """
    table = spark.read.schema("symbol bigint, frequency bigint").parquet(f"{path}/frequencies").collect()  # one row per symbol
    frequency = np.zeros(max((r.symbol for r in table), default=0) + 1, np.int64)
    for row in table:
        frequency[row.symbol] = row.frequency

    def unpacked(batches):
        coder = RangeCoder(frequency)
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, doc_tokens, states, words, checksum = (batch[c][i] for c in ("start", "doc_ids", "doc_tokens", "states", "words", "checksum"))
                sizes = starts_of(doc_tokens.values.to_numpy())
                ids = coder.decode(int(sizes[-1]), states.as_buffer(), words.as_buffer()).astype("<u4")
                if zlib.crc32(ids) != checksum.as_py():
                    raise ValueError(f"damaged block at token {start}")
                yield pa.RecordBatch.from_pydict(describe(doc_ids.values, start.as_py() + sizes[:-1], ids, sizes[1:]))

    return spark.read.schema(BLOCK_SQL).parquet(f"{path}/blocks").drop("part").mapInArrow(unpacked, schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token-file folder with its ``start`` and its ``ids``."""

    def whole(doc_ids, starts, ids, ends):
        return {"doc_id": doc_ids, "start": starts, "ids": pa.ListArray.from_arrays(np.insert(ends, 0, 0).astype(np.int32), pa.array(ids.astype(np.int32)))}

    return decoded_documents(spark, path, whole, "doc_id bigint, start bigint, ids array<int>")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and report, from the files, where each document lies and its checksum."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = fresh_location(spark, "token-files")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)

    def summary(doc_ids, starts, ids, ends):
        sizes = np.diff(ends, prepend=0)
        sums = [zlib.crc32(ids[end - n : end]) for n, end in zip(sizes, ends, strict=True)]
        return {"doc_id": doc_ids, "start": starts, "n_tokens": sizes, "ids_crc32": pa.array(sums, pa.int64())}

    return decoded_documents(spark, path, summary, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
