"""Declared schemas of the stored tables and of the ranked-list types."""

from __future__ import annotations

from pyspark.sql import types as T

MOVIE_TEXT_COLUMNS = [
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
]

MOVIES = T.StructType(
    [T.StructField("mid", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS]
)

RATINGS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("is_first", T.BooleanType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ]
)

ITEM_FACTORS = T.StructType(
    [
        T.StructField("mid", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

USER_FACTORS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("features", T.ArrayType(T.FloatType())),
    ]
)

API_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("mid", T.LongType()),
        T.StructField("num", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("tagname", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

RATING_LOG = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

IMPORT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

RATING_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

REC = T.StructType([T.StructField("rid", T.LongType()), T.StructField("r", T.DoubleType())])
RECS = T.ArrayType(REC)

RECENT_ENTRY = T.StructType(
    [T.StructField("mid", T.LongType()), T.StructField("score", T.DoubleType())]
)
RECENT = T.ArrayType(RECENT_ENTRY)

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "tags": TAGS,
    "users": USERS,
    "item_factors": ITEM_FACTORS,
    "user_factors": USER_FACTORS,
    "api_requests": API_REQUESTS,
    "rating_log": RATING_LOG,
    "import_lines": IMPORT_LINES,
}
