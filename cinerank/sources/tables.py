"""Typed scans of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared column order and types.

    The projection is a plain select of casts, so column pruning and filter
    pushdown still reach the file scan underneath.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read table ``name`` stored under ``tables_dir`` with its declared schema."""
    schema = schema or schemas.TABLES[name]
    path = f"{tables_dir.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{tables_dir.rstrip('/')}/{name}"
    return conform(spark.read.format(fmt).load(path), schema)


def scan_ratings(spark: SparkSession, tables_dir: str, view_name: str = "ratings") -> DataFrame:
    """Ratings with the declared schema, also registered as the SQL view ``view_name``."""
    ratings = read_table(spark, tables_dir, "ratings")
    ratings.createOrReplaceTempView(view_name)
    return ratings


class Tables:
    """Lazily reads the stored tables of one folder, each at most once per object."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
