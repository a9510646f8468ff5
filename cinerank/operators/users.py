"""User profiles and the write requests the service logs against them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import java_double_text, java_string_hash

RATE_ROUTE = "movies/rate/{mid}"
TAG_ROUTE = "movies/addtag/{mid}"
GENRES_ROUTE = "users/genres"
REGISTER_ROUTE = "users/register"
# Marker that the server writes in front of every rating it logs.
USER_RATING_LOG_PREFIX = "USER_RATING_LOG_PREFIX"


def user_keys(users: DataFrame) -> DataFrame:
    """One row per username (rows equal in username are copies of each other)."""
    return users.dropDuplicates(["username"])


def resolve_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every request naming a user, with that user's ``uid`` and ``user_genres`` (null when unknown).

    Matching is exact: case and spaces are significant.
    """
    named = requests.where(F.col("username").isNotNull())
    found = user_keys(users).select("username", "uid", F.col("genres").alias("user_genres"))
    return named.join(found, "username", "left")


def _submissions(requests: DataFrame, users: DataFrame, route: str, required: list[str]) -> DataFrame:
    """Requests of ``route`` with a ``valid`` flag and a ``reason`` for those that cannot apply."""
    rows = resolve_users(requests.where(F.col("route") == route), users)
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
    reason = F.coalesce(
        F.when(F.col("uid").isNull(), F.lit("unknown user")),
        *missing,
    )
    return rows.withColumn("reason", reason)


def _with_missing_username(requests: DataFrame, route: str) -> DataFrame:
    return requests.where((F.col("route") == route) & F.col("username").isNull()).withColumn(
        "reason", F.lit("missing username")
    )


def accepted_ratings(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Rating submissions of known users with a movie and a score, double submits kept."""
    rows = _submissions(requests, users, RATE_ROUTE, ["mid", "score"]).where(F.col("reason").isNull())
    return rows.select(
        "request_id", "uid", "mid", "score", F.unix_seconds("received_at").alias("timestamp")
    )


def accepted_tags(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Tag submissions of known users with a movie and a tag, the text kept exactly as sent."""
    rows = _submissions(requests, users, TAG_ROUTE, ["mid", "tagname"]).where(F.col("reason").isNull())
    return rows.select(
        "request_id", "uid", "mid", F.col("tagname").alias("tag"), F.unix_seconds("received_at").alias("timestamp")
    )


def rejected_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Write requests that cannot be applied: missing or unknown user, or a missing parameter."""
    parts = []
    for route, required in ((RATE_ROUTE, ["mid", "score"]), (TAG_ROUTE, ["mid", "tagname"]),
                            (GENRES_ROUTE, ["genres"])):
        named = _submissions(requests, users, route, required).where(F.col("reason").isNotNull())
        parts.append(named.select("request_id", "route", "username", "reason"))
        parts.append(_with_missing_username(requests, route).select("request_id", "route", "username", "reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rating_log_text(uid, mid, score, ts, marker: str = USER_RATING_LOG_PREFIX):
    """The server's log line for one rating: marker then ``uid|mid|score|timestamp``."""
    return F.concat(
        F.lit(marker),
        F.concat_ws("|", uid.cast("string"), mid.cast("string"), java_double_text(score), ts.cast("string")),
    )


def request_rating_log(requests: DataFrame, users: DataFrame, marker: str = USER_RATING_LOG_PREFIX) -> DataFrame:
    """The log line the server emits for every accepted rating submission."""
    rows = accepted_ratings(requests, users)
    return rows.select(
        "request_id",
        rating_log_text(F.col("uid"), F.col("mid"), F.col("score"), F.col("timestamp"), marker).alias("value"),
    )


def register_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """The users table plus one first-time row per new registered name, keyed by its Java string hash."""
    names = (
        requests.where((F.col("route") == REGISTER_ROUTE) & F.col("username").isNotNull())
        .select("username")
        .distinct()
        .join(users.select("username"), "username", "left_anti")
    )
    new = names.select(
        java_string_hash("username").alias("uid"),
        "username",
        F.lit(True).alias("is_first"),
        F.array().cast("array<string>").alias("genres"),
    )
    return users.select("uid", "username", "is_first", "genres").unionByName(new)


def write_outcomes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every write request with ``applied``, the user's ``uid`` and, where it is not applied, the ``reason``.

    Requests count in order of arrival: a name is known from its first
    registration on, and only that registration applies.  Requests of other
    routes are left out.
    """
    arrival = F.struct("received_at", "request_id")
    writes = requests.where(F.col("route").isin(REGISTER_ROUTE, GENRES_ROUTE, RATE_ROUTE, TAG_ROUTE))
    stored = user_keys(users).select("username", F.col("uid").alias("stored_uid"))
    registered = writes.where((F.col("route") == REGISTER_ROUTE) & F.col("username").isNotNull()).groupBy("username").agg(
        F.min(arrival).alias("since"))
    rows = writes.join(stored, "username", "left").join(registered, "username", "left")
    is_new, route = F.col("stored_uid").isNull(), F.col("route")
    complete = (
        F.when(route == GENRES_ROUTE, F.col("genres").isNotNull())
        .when(route == RATE_ROUTE, F.col("mid").isNotNull() & F.col("score").isNotNull())
        .otherwise(F.col("mid").isNotNull() & F.col("tagname").isNotNull())
    )
    reason = (
        F.when(F.col("username").isNull(), "missing username")
        .when(route == REGISTER_ROUTE, F.when(~is_new | (F.col("since") < arrival), "name is taken"))
        .when(is_new & ~F.coalesce(F.col("since") < arrival, F.lit(False)), "unknown user")
        .when(~complete, "missing parameter")
    )
    rows = rows.withColumn("reason", reason).withColumn("applied", F.col("reason").isNull())
    uid = F.when(F.col("applied"), F.coalesce("stored_uid", java_string_hash("username")))
    return rows.withColumn("uid", uid).drop("stored_uid", "since")


def split_genre_choice(text):
    """Split a pipe-joined genre choice as Java's ``String.split`` does.

    Inner empty parts stay, trailing empty parts go, and the empty string is
    one empty element.
    """
    stripped = F.regexp_replace(text, r"\|+\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, r"\|", -1))
    )


def update_user_genres(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Users with the genres of their latest genre choice; those users are no longer first-time."""
    latest = (
        requests.where(
            (F.col("route") == GENRES_ROUTE) & F.col("username").isNotNull() & F.col("genres").isNotNull()
        )
        .groupBy("username")
        .agg(F.max_by("genres", F.struct("received_at", "request_id")).alias("choice"))
    )
    joined = users.join(latest, "username", "left")
    chosen = F.col("choice").isNotNull()
    return joined.select(
        "uid",
        "username",
        F.when(chosen, F.lit(False)).otherwise(F.col("is_first")).alias("is_first"),
        F.when(chosen, split_genre_choice(F.col("choice"))).otherwise(F.col("genres")).alias("genres"),
    )
