"""From raw documents to token ids: the stages that clean a training corpus.

Each stage is a function of (spark, docs, tables_dir).  ``run`` writes what a
stage returns to shared storage and hands the stored table to the next one, so
a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.bpe_codec import encode_and_decode
from cinerank.llm.decontamination import find_benchmark_passages
from cinerank.llm.language_id import UNDETERMINED, identify_languages, learned_model
from cinerank.llm.near_duplicates import group_near_duplicates
from cinerank.llm.pii import mask_personal_data
from cinerank.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any recognisable language, null and empty ones among them; fill in missing ``lang``.

    Where no document tells its language, none can be learned: all texts with a letter stay, and ``lang`` stays as it is.
    """
    model = learned_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model)
    columns = [F.coalesce("doc.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns]
    return found.where(F.col("lang_pred") != UNDETERMINED).select(*columns)


# Rows that one file may have, so that a file's number and a row's place in it make one number.
MOST_ROWS_IN_A_FILE = 1 << 36


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``(row, doc)`` with a number for every row of a stored table, made of its file and its place in it."""
    place = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    files = place.select("file").distinct()
    files = materialize(files.withColumn("number", F.row_number().over(Window.orderBy("file"))))  # one row a file
    return place.join(files, "file").select((F.col("number") * MOST_ROWS_IN_A_FILE + F.col("place")).alias("row"), "doc")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that of the smallest id, any one of them if several rows share it.

    ``docs`` is a stored table.  Its rows are told apart by their place, as ids can be missing or repeated.
    """
    rows = numbered_rows(docs)
    groups = materialize(group_near_duplicates(rows.select("row", F.col("doc.text").alias("text")), id_col="row").select("row", "component_id"))
    shared = groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").select("component_id")
    members = groups.join(shared, "component_id").join(rows.select("row", F.col("doc.doc_id").alias("id")), "row")
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    gone = materialize(members.select("row").join(first, "row", "left_anti"))
    return rows.join(gone, "row", "left_anti").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; equal texts share a result, whatever their ids."""
    digest = F.xxhash64("text")
    found = find_benchmark_passages(docs.select(digest.alias("digest"), "text"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col="digest")
    hit = found.where("n_hit > 0").select(F.col("digest").alias("_digest"))
    return docs.join(hit, digest == F.col("_digest"), "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and keep ``n_chars`` true."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", without_personal_data),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the token table of the last one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
