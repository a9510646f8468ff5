"""Bulk conversion of table rows to and from JSON documents (JSON Lines files)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank import schemas


def to_documents(df: DataFrame, kind: str) -> DataFrame:
    """``(kind, json)``: one JSON object per row holding its non-null columns.

    NaN doubles are written as the string "NaN"; text keeps its Unicode.
    """
    return df.select(F.lit(kind).alias("kind"), F.to_json(F.struct(*df.columns)).alias("json"))


def documents_to_rows(docs: DataFrame, schema: T.StructType, column: str = "json") -> DataFrame:
    """Typed rows from JSON documents with the members named in ``schema``.

    Members may come in any order; unknown members are ignored and missing
    ones become null.  Numbers written as the strings "NaN" or "Infinity" read
    back as those doubles.
    """
    parsed = docs.select(F.from_json(F.col(column), schema, {"allowNonNumericNumbers": "true"}).alias("d"))
    return parsed.select([F.col(f"d.{f.name}").alias(f.name) for f in schema.fields])


def user_documents_to_rows(docs: DataFrame, column: str = "json") -> DataFrame:
    """Typed user rows from user documents; unknown members are ignored, missing genres become empty."""
    schema = T.StructType([f for f in schemas.USERS.fields])
    parsed = docs.select(F.from_json(F.col(column), schema).alias("u"))
    return parsed.select(
        F.col("u.uid").alias("uid"),
        F.col("u.username").alias("username"),
        F.col("u.is_first").alias("is_first"),
        F.coalesce(F.col("u.genres"), F.array().cast("array<string>")).alias("genres"),
    )


def write_json_lines(docs: DataFrame, folder: str) -> str:
    """Write the ``json`` column as a JSON Lines folder (one document per line)."""
    docs.select(F.col("json").alias("value")).write.mode("errorifexists").text(folder)
    return folder
