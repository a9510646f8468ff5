"""Result tables stored as immutable snapshots.

A publish writes a brand-new folder ``<table_root>/v=<version>``; Spark's
commit protocol marks it complete with ``_SUCCESS`` only when every task has
committed.  Readers take the newest complete version, so a run that stops
half-way leaves nothing visible, a rerun never doubles rows, and a job may
publish a table it is reading from.  Old versions are left for retention
policies to expire.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(
    df: DataFrame,
    table_root: str,
    sort_keys: Sequence[str] = (),
    fmt: str = "parquet",
    version: str | None = None,
    partitions: int | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``table_root``; return its folder.

    With ``sort_keys`` the rows are range-partitioned and sorted by those keys,
    so each file covers a narrow key range and a point lookup reads few row
    groups (file-level min/max statistics prune the rest).
    """
    path = f"{table_root.rstrip('/')}/v={version or new_version()}"
    out = df
    if sort_keys:
        out = (out.repartitionByRange(partitions, *sort_keys) if partitions else out.repartitionByRange(*sort_keys))
        out = out.sortWithinPartitions(*sort_keys)
    out.write.mode("errorifexists").format(fmt).save(path)
    return path


def publish_together(tables: dict[str, tuple[DataFrame, Sequence[str]]], root: str) -> dict[str, str]:
    """Write several tables, each with its sort keys, as one new version of ``root``; return their folders.

    The version counts as complete only after the last table is written, so
    readers see all of its tables or none.
    """
    folder = f"{root.rstrip('/')}/v={new_version()}"
    paths = {}
    for name, (df, keys) in tables.items():
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
        out.write.parquet(f"{folder}/{name}")
        paths[name] = f"{folder}/{name}"
    fs, mark = _fs(df.sparkSession, f"{folder}/_SUCCESS")
    fs.create(mark).close()
    return paths


def read_together(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest complete version that ``publish_together`` wrote to ``root``."""
    return read_latest(spark, root, table=name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, as Spark names the files under it."""
    fs, jpath = _fs(spark, path)
    return fs.getFileStatus(jpath).getPath().toString()


def complete_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Folders of the complete versions under ``table_root``, oldest first."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(status.getPath().toString())
    return sorted(found)


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    versions = complete_versions(spark, table_root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table_root: str, fmt: str = "parquet", schema=None, table: str = "") -> DataFrame:
    """The newest complete version of the table at ``table_root``, or of its member ``table``."""
    path = latest_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path}/{table}" if table else path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` unless it exists."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)
