"""Erasure of users: the stored tables written anew without the rows of those who asked to be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.columns import jtrim, strict_long
from cinerank.operators.realtime import log_payload
from cinerank.session import fresh_location
from cinerank.sources import snapshots
from cinerank.sources.tables import Tables

BY_NAME = ["users", "api_requests"]
BY_UID = ["ratings", "tags", "user_factors"]


def erased_users(users: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The names to erase, and the uids whose names are all among them.

    A name counts only if a user has exactly it.  Users whose names share a uid
    cannot be told apart by it, so it stays while one of them does.
    """
    asked = requests.select("username").where(F.col("username").isNotNull()).distinct().withColumn("asked", F.lit(True))
    people = users.select("username", "uid").distinct().join(asked, "username", "left")
    names = people.where("asked").select("username").distinct()
    uids = people.groupBy("uid").agg(F.every(F.coalesce("asked", F.lit(False))).alias("gone")).where("gone").select("uid")
    return names, uids


def without_users(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The six tables that hold users' data, without the rows of those named in ``requests``; all other rows unchanged.

    Lines of the rating log go by the first field of their payload, whatever follows it.
    """
    names, uids = erased_users(tables["users"], requests)
    kept = {name: tables[name].join(names, "username", "left_anti").select(tables[name].columns) for name in BY_NAME}
    kept |= {name: tables[name].join(uids, "uid", "left_anti").select(tables[name].columns) for name in BY_UID}
    logged_uid = strict_long(jtrim(F.split_part(log_payload("value"), F.lit("|"), F.lit(1))))
    log = tables["rating_log"]
    gone = uids.withColumnRenamed("uid", "gone_uid")
    kept["rating_log"] = log.withColumn("logged_uid", logged_uid).join(gone, F.col("logged_uid") == F.col("gone_uid"), "left_anti").select(log.columns)
    return kept


def forget_users_job(tables: dict[str, DataFrame], requests: DataFrame, target: str) -> dict[str, str]:
    """Write the tables without the forgotten users to ``target``, where they become visible together.

    ``target`` must hold no earlier version, as that could still hold removed
    rows; a run that stopped half-way leaves none, so it can be repeated.
    Nothing else is written.  The old tables are for the caller to delete, once
    readers have moved to ``target``.
    """
    spark = requests.sparkSession
    if snapshots.complete_versions(spark, target):
        raise FileExistsError(f"{target} already holds tables; name a new location")
    return snapshots.publish_together({name: (rows, []) for name, rows in without_users(tables, requests).items()}, target)


def tables_of_users(t: Tables) -> dict[str, DataFrame]:
    return {name: getattr(t, name) for name in [*BY_NAME, *BY_UID, "rating_log"]}


def forget_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erases the users named in history requests; returns how many rows each table lost and kept."""
    tables = tables_of_users(Tables(spark, tables_dir))
    requests = spark.read.parquet(f"{tables_dir}/history_requests.parquet")
    paths = forget_users_job(tables, requests, fresh_location(spark, "forget_users"))
    counts = None
    for name, path in paths.items():
        kept = spark.read.parquet(path).agg(F.count("*").alias("n_kept"))
        row = tables[name].agg(F.count("*").alias("n")).join(F.broadcast(kept)).select(
            F.lit(name).alias("table_name"), (F.col("n") - F.col("n_kept")).alias("n_removed"), "n_kept")
        counts = row if counts is None else counts.unionByName(row)
    return counts


_ASKED = "(SELECT username FROM history_requests WHERE username IS NOT NULL)"
_GONE = f"(SELECT uid FROM users GROUP BY uid HAVING bool_and(coalesce(username IN {_ASKED}, false)))"
_PAYLOAD = "CASE WHEN contains(value, 'USER_RATING_LOG_PREFIX') THEN split_part(value, 'USER_RATING_LOG_PREFIX', 2) END"
_LOG_UID = f"regexp_replace(split_part({_PAYLOAD}, '|', 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_REMOVED = {
    **{name: f"coalesce(username IN {_ASKED} AND username IN (SELECT username FROM users), false)" for name in BY_NAME},
    **{name: f"coalesce(uid IN {_GONE}, false)" for name in BY_UID},
    "rating_log": f"coalesce(regexp_full_match({_LOG_UID}, '[+-]?[0-9]+') AND TRY_CAST({_LOG_UID} AS BIGINT) IN {_GONE}, false)",
}
FORGET_USERS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE {gone}) AS n_removed, count(*) FILTER (WHERE NOT {gone}) AS n_kept FROM {name}"
    for name, gone in _REMOVED.items())
