"""Token counts of texts through a stored cache keyed by content and tokenizer version.

Counting tokens is the costly step, and corpora repeat themselves within and
between releases.  Each text is reduced to the digest of its content; a stored
table maps (tokenizer digest, content digest) to a count.  Only distinct texts
that the table lacks are encoded, and their counts are appended to it.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.piece_encoder import encoder_of, read_tokenizer
from cinerank.session import fresh_location
from cinerank.sources.snapshots import path_exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
TOKEN_LIMIT = 1024


def _cached(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    if path_exists(spark, cache_path):
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    else:
        table = spark.createDataFrame([], CACHE_SCHEMA)
    # A stopped run may have appended some rows that its repetition appends again.
    return table.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Texts are counted whole, without begin, end or other added tokens; strings
    of special tokens inside a text count as the tokenizer reads them by
    default.  A null text counts as empty (0 bytes, 0 tokens).  Repeated rows
    stay, each with its count; other columns of ``docs`` are not read.

    ``cache_path`` is a folder on shared storage; it is created when missing
    and only ever appended to.
    """
    spark = docs.sparkSession
    tokenizer_json, version = read_tokenizer(tokenizer_path)
    shared = spark.sparkContext.broadcast(tokenizer_json)  # one file of a few MB
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col), text.alias("_text"), F.unhex(F.sha2(text, 256)).alias("digest"))

    def counted(batches):
        encoder = encoder_of(shared.value)
        for batch in batches:
            counts = [int(n) for _, _, part in encoder.encode(batch["_text"].to_pylist()) for n in part]
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    misses = keyed.join(_cached(spark, cache_path, version), "digest", "left_anti").groupBy("digest").agg(F.first("_text").alias("_text"))
    found = misses.mapInArrow(counted, "digest binary, n_tokens bigint")
    found.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)
    rows = keyed.select(id_col, F.octet_length("_text").cast("long").alias("n_bytes"), "digest")
    return rows.join(_cached(spark, cache_path, version), "digest", "left").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, and whether they exceed a model's window.

    The run starts with an empty cache of its own, so its result and cost
    depend on the documents alone.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(docs, tokenizer, fresh_location(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
