"""Session construction and the shared work folder used for checkpoints and snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every cinerank job relies on: UTC calendar arithmetic, adaptive
# execution (runtime broadcast conversion by measured size, partition
# coalescing and skew-join splitting) and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cinerank", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Jobs keep intermediate tables, stream checkpoints and snapshots under it,
    so it must be storage that every executor and the Spark driver can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # Unset: fall back to the session's warehouse, which a cluster keeps on
        # shared storage, and record it as the checkpoint folder.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_cinerank_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def materialize(df):
    """Write ``df`` as a Parquet table under the checkpoint folder and continue from it.

    Used for intermediates that several branches of one plan read (postings,
    similarity pairs, parsed events): they are computed once, and a lost
    executor re-reads them instead of recomputing their lineage.
    """
    spark = df.sparkSession
    path = fresh_location(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)


def fresh_location(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/cinerank/{job}/run-{uuid.uuid4().hex}"
