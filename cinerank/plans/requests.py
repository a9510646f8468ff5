"""Queries and jobs over the server's request log: lookups, write submissions, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.operators import catalog, stats, users as users_ops
from cinerank.session import fresh_location, materialize
from cinerank.sources import json_docs, snapshots
from cinerank.sources.tables import Tables


def resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return users_ops.resolve_users(t.api_requests, t.users).select(
        "request_id", "route", "username", "uid", F.col("user_genres").alias("genres")
    )


_USERS1 = "(SELECT DISTINCT ON (username) * FROM users)"
RESOLVE_USERS_SQL = f"""
SELECT r.request_id, r.route, r.username, u.uid, u.genres
FROM api_requests r LEFT JOIN {_USERS1} u ON u.username = r.username WHERE r.username IS NOT NULL
"""


def _previously_applied(spark: SparkSession, table_root: str) -> DataFrame | None:
    versions = snapshots.complete_versions(spark, table_root)
    if not versions:
        return None
    return spark.read.parquet(*versions).select("request_id")


def append_submissions(spark: SparkSession, rows: DataFrame, rejected: DataFrame, table_root: str,
                       quarantine_root: str) -> str | None:
    """Append accepted submissions as a new increment of ``table_root``; quarantine the rest.

    Each increment keeps the ``request_id`` of its rows, and requests already
    present in a complete increment are skipped, so a rerun after a stop
    appends every request at most once and never rewrites earlier rows.
    """
    seen = _previously_applied(spark, table_root)
    new = rows if seen is None else rows.join(seen, "request_id", "left_anti")
    version = snapshots.new_version()
    snapshots.publish(rejected, quarantine_root, version=version)
    return snapshots.publish(new, table_root, version=version)


def read_increments(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.parquet(*snapshots.complete_versions(spark, table_root))


def append_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the logged rating submissions to a ratings increment table and returns the appended rows."""
    t = Tables(spark, tables_dir)
    root = fresh_location(spark, "append_ratings")
    rows = users_ops.accepted_ratings(t.api_requests, t.users)
    rejected = users_ops.rejected_requests(t.api_requests.where(F.col("route") == users_ops.RATE_ROUTE), t.users)
    append_submissions(spark, rows, rejected, f"{root}/ratings_increments", f"{root}/quarantine")
    return read_increments(spark, f"{root}/ratings_increments").select("uid", "mid", "score", "timestamp")


ACCEPTED_RATINGS_SQL = f"""FROM api_requests r JOIN {_USERS1} u ON u.username = r.username
WHERE r.route = 'movies/rate/{{mid}}' AND r.mid IS NOT NULL AND r.score IS NOT NULL"""
APPEND_RATINGS_SQL = f"""
SELECT u.uid, r.mid, r.score, CAST(floor(epoch(r.received_at)) AS BIGINT) AS "timestamp"
{ACCEPTED_RATINGS_SQL}
"""


def append_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the logged tag submissions to a tags increment table and returns the appended rows."""
    t = Tables(spark, tables_dir)
    root = fresh_location(spark, "append_tags")
    rows = users_ops.accepted_tags(t.api_requests, t.users)
    rejected = users_ops.rejected_requests(t.api_requests.where(F.col("route") == users_ops.TAG_ROUTE), t.users)
    append_submissions(spark, rows, rejected, f"{root}/tags_increments", f"{root}/quarantine")
    return read_increments(spark, f"{root}/tags_increments").select("uid", "mid", "tag", "timestamp")


APPEND_TAGS_SQL = f"""
SELECT u.uid, r.mid, r.tagname AS tag, CAST(floor(epoch(r.received_at)) AS BIGINT) AS "timestamp"
FROM api_requests r JOIN {_USERS1} u ON u.username = r.username
WHERE r.route = 'movies/addtag/{{mid}}' AND r.mid IS NOT NULL AND r.tagname IS NOT NULL
"""


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return users_ops.rejected_requests(t.api_requests, t.users)


def publish_rating_log(lines: DataFrame, folder: str) -> None:
    """Append the server's log lines ``(request_id, value)`` to the folder that the log filter reads.

    A line's number is that of its request, so lines stay in order however they are spread over files.
    """
    rows = lines.select(F.col("request_id").alias("offset"), F.current_timestamp().alias("logged_at"), "value")
    rows.write.mode("append").parquet(folder)


def request_rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends the lines of the logged rating submissions to a log folder and returns that folder's lines."""
    t = Tables(spark, tables_dir)
    folder = fresh_location(spark, "request_rating_log")
    publish_rating_log(users_ops.request_rating_log(t.api_requests, t.users), folder)
    return spark.read.parquet(folder).select(F.col("offset").alias("request_id"), "value")


JAVA_SCORE_SQL = ("CASE WHEN (CAST(score AS VARCHAR) ILIKE '%nan') THEN 'NaN' WHEN score = floor(score) AND abs(score) < 1e7 "
               "THEN CAST(CAST(score AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(score AS VARCHAR) END")
REQUEST_RATING_LOG_SQL = f"""
SELECT request_id, 'USER_RATING_LOG_PREFIX' || uid || '|' || mid || '|' || ({JAVA_SCORE_SQL}) || '|' || "timestamp" AS value
FROM (SELECT r.request_id, u.uid, r.mid, r.score, CAST(floor(epoch(r.received_at)) AS BIGINT) AS "timestamp"
      {ACCEPTED_RATINGS_SQL})
"""


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes a new users snapshot with the logged registrations and returns it."""
    t = Tables(spark, tables_dir)
    root = fresh_location(spark, "register_users")
    path = snapshots.publish(users_ops.register_users(t.users, t.api_requests), f"{root}/users")
    return spark.read.parquet(path)


def update_user_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes a new users snapshot with the logged genre choices applied and returns it."""
    t = Tables(spark, tables_dir)
    root = fresh_location(spark, "update_user_genres")
    path = snapshots.publish(users_ops.update_user_genres(t.users, t.api_requests), f"{root}/users")
    return spark.read.parquet(path)


UPDATE_USER_GENRES_SQL = """
WITH latest AS (
  SELECT username, genres AS choice FROM (
    SELECT username, genres, row_number() OVER (PARTITION BY username ORDER BY received_at DESC, request_id DESC) AS k
    FROM api_requests WHERE route = 'users/genres' AND username IS NOT NULL AND genres IS NOT NULL) WHERE k = 1)
SELECT u.uid, u.username,
  CASE WHEN l.choice IS NULL THEN u.is_first ELSE false END AS is_first,
  CASE WHEN l.choice IS NULL THEN u.genres
       WHEN l.choice = '' THEN ['']
       WHEN regexp_replace(l.choice, '\\|+$', '') = '' THEN []::VARCHAR[]
       ELSE string_split(regexp_replace(l.choice, '\\|+$', ''), '|') END AS genres
FROM users u LEFT JOIN latest l ON l.username = u.username
"""


def apply_writes(requests: DataFrame, users: DataFrame, root: str) -> str:
    """Apply a request log's registrations, genre choices, ratings and tags as one new version of ``root``.

    A version holds the added ``ratings`` and ``tags``, the whole ``users``
    table, and the outcome of every request, with those not applied in
    ``quarantine``.  Its tables become visible together.  Requests that an
    earlier version decided are skipped, so a log can be given again.  One job
    at a time may write to a ``root``.
    """
    spark = requests.sparkSession
    if versions := snapshots.complete_versions(spark, root):
        users = snapshots.read_together(spark, root, "users")
        decided = spark.read.parquet(*[f"{v}/outcomes" for v in versions]).select("request_id")
        requests = requests.join(decided, "request_id", "left_anti")
    outcomes = materialize(users_ops.write_outcomes(requests, users))
    applied = outcomes.where("applied").withColumn("timestamp", F.unix_seconds("received_at"))
    everyone = users_ops.register_users(users, applied)
    snapshots.publish_together({
        "ratings": (applied.where(F.col("route") == users_ops.RATE_ROUTE).select("request_id", "uid", "mid", "score", "timestamp"), []),
        "tags": (applied.where(F.col("route") == users_ops.TAG_ROUTE).select(
            "request_id", "uid", "mid", F.col("tagname").alias("tag"), "timestamp"), []),
        "users": (users_ops.update_user_genres(everyone, applied), []),
        "quarantine": (outcomes.where(~F.col("applied")), []),
        "outcomes": (outcomes.select("request_id", "route", "applied", "uid"), []),
    }, root)
    return root


def with_applied(stored: DataFrame, root: str, name: str) -> DataFrame:
    """The ``stored`` ratings or tags together with those that ``apply_writes`` added under ``root``."""
    spark = stored.sparkSession
    versions = snapshots.complete_versions(spark, root)
    if not versions:
        return stored
    return stored.unionByName(spark.read.parquet(*[f"{v}/{name}" for v in versions]).select(stored.columns))


def apply_logged_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the whole request log to the stored tables and returns what became of each write request."""
    t = Tables(spark, tables_dir)
    root = apply_writes(t.api_requests, t.users, fresh_location(spark, "logged_writes"))
    return snapshots.read_together(spark, root, "outcomes")


APPLY_LOGGED_WRITES_SQL = """
WITH w AS (SELECT * FROM api_requests
           WHERE route IN ('users/register', 'users/genres', 'movies/rate/{mid}', 'movies/addtag/{mid}')),
reg AS (SELECT username, min((received_at, request_id)) AS since FROM w
        WHERE route = 'users/register' AND username NOT IN (SELECT username FROM users) GROUP BY username)
SELECT request_id, route, coalesce(CASE
  WHEN route = 'users/register' THEN reg.since = (received_at, request_id)
  ELSE (w.username IN (SELECT username FROM users) OR reg.since < (received_at, request_id)) AND CASE route
    WHEN 'users/genres' THEN genres IS NOT NULL
    WHEN 'movies/rate/{mid}' THEN mid IS NOT NULL AND score IS NOT NULL
    ELSE mid IS NOT NULL AND tagname IS NOT NULL END END, false) AS applied
FROM w LEFT JOIN reg ON reg.username = w.username
"""


def serve_movie_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    details = catalog.movie_details(t.movies, stats.average_scores(t.ratings))
    asks = t.api_requests.where("route = 'movies/info/{mid}'").select("request_id", "mid")
    return asks.join(details, "mid").select("request_id", "mid", "name", "genres", "issue", "score")


def serve_movie_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    asks = t.api_requests.where("route = 'movies/tags/{mid}'").select("request_id", "mid")
    return asks.join(t.tags, "mid").select("request_id", "uid", "tag", "timestamp")


SERVE_MOVIE_TAGS_SQL = """
SELECT r.request_id, t.uid, t.tag, t."timestamp" FROM api_requests r JOIN tags t ON t.mid = r.mid
WHERE r.route = 'movies/tags/{mid}'
"""


def export_documents(t: Tables) -> dict[str, DataFrame]:
    return {
        "movie": json_docs.to_documents(t.movies, "movie"),
        "rating": json_docs.to_documents(t.ratings, "rating"),
        "tag": json_docs.to_documents(t.tags, "tag"),
        "user": json_docs.to_documents(t.users.select("uid", "username", "is_first", "genres"), "user"),
    }


def export_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one JSON Lines folder per kind and returns all documents as ``(kind, json)``."""
    root = fresh_location(spark, "export_json_documents")
    docs = export_documents(Tables(spark, tables_dir))
    out = None
    for kind, df in docs.items():
        json_docs.write_json_lines(df, f"{root}/{kind}")
        back = spark.read.text(f"{root}/{kind}").select(F.lit(kind).alias("kind"), F.col("value").alias("json"))
        out = back if out is None else out.unionByName(back)
    return out


def import_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the users as JSON documents, then reads them back into typed rows."""
    root = fresh_location(spark, "import_json_documents")
    docs = export_documents(Tables(spark, tables_dir))["user"]
    json_docs.write_json_lines(docs, f"{root}/user")
    return json_docs.user_documents_to_rows(spark.read.text(f"{root}/user"), "value")


IMPORT_JSON_DOCUMENTS_SQL = "SELECT uid, username, is_first, genres FROM users"


def user_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history page: every rating row of each user named in a history request, newest first.

    Names match exactly; unknown names and users without ratings give no rows.
    """
    t = Tables(spark, tables_dir)
    asked = spark.read.parquet(f"{tables_dir}/history_requests.parquet").select("username").distinct()
    named = t.users.select("username", "uid").distinct().join(asked, "username", "left_semi")
    newest = Window.partitionBy("username").orderBy(F.desc("timestamp"), "mid", F.desc("score"))
    rows = named.join(t.ratings, "uid").withColumn("rank", F.row_number().over(newest))
    return rows.select("username", "rank", "uid", "mid", "score", "timestamp")


USER_RATING_HISTORY_SQL = """
SELECT username, CAST(row_number() OVER (PARTITION BY username ORDER BY timestamp DESC, mid, score DESC) AS INTEGER) AS rank,
       uid, mid, score, timestamp
FROM (SELECT DISTINCT username, uid FROM users WHERE username IN (SELECT username FROM history_requests)) JOIN ratings USING (uid)
"""
