"""Parsers for the raw delimited import files.

Input is a DataFrame of physical lines ``(line_id, path, line_no, value)``.
Each parser returns every line of its file group with the parsed columns and
a ``reason`` that is null for valid lines, so one scan feeds both the typed
table and the quarantine of rejected lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions.columns import decimal_double, jtrim, strict_long
from cinerank.schemas import MOVIE_TEXT_COLUMNS
from cinerank.session import materialize
from cinerank.sources.snapshots import qualified

MOVIES_PREFIX = "import/movies/"
RATINGS_PREFIX = "import/ratings/"
TAGS_PREFIX = "import/tags/"
LINE_COLUMNS = ["line_id", "path", "line_no", "value"]


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files under ``folder`` as ``(line_id, path, line_no, value)``.

    ``path`` is relative to ``folder``; ``line_no`` counts from 1 within the
    file.  A line feed, a carriage return, or both in a row end a line; the
    text is kept as it is, but for a byte order mark that opens a file.  Large
    files are read in many tasks: each numbers the lines of its part, and the
    counts of the parts before it are added.
    """
    found = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"), "value")
    lines = materialize(found)
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.min("line_id").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    inside = F.substring(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), len(qualified(spark, folder)) + 2, 2**31 - 1)
    return lines.join(parts, ["file", "part"]).select(
        "line_id", inside.alias("path"), (F.col("line_id") + F.col("shift")).alias("line_no"), "value")


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The message of the first failed check, or null when all pass."""
    expr = None
    for ok, message in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)).otherwise(expr)
    return expr


def parse_movie_lines(lines: DataFrame, prefix: str = MOVIES_PREFIX) -> DataFrame:
    """Lines split on '^' (empty fields kept); valid with ten or more fields and an integer id."""
    fields = F.split(F.col("value"), r"\^", -1)
    mid = strict_long(jtrim(F.get(fields, 0)))
    parsed = lines.where(F.col("path").startswith(prefix)).select(
        *LINE_COLUMNS,
        mid.alias("mid"),
        *[jtrim(F.get(fields, i + 1)).alias(c) for i, c in enumerate(MOVIE_TEXT_COLUMNS)],
        _first_failure(
            (F.size(fields) >= 10, "fewer than 10 '^'-separated fields"),
            (mid.isNotNull(), "movie id is not a 64-bit integer"),
        ).alias("reason"),
    )
    return parsed


def parse_rating_lines(lines: DataFrame, prefix: str = RATINGS_PREFIX) -> DataFrame:
    """Lines split on ','; valid with four or more fields, integer ids and time, decimal score."""
    fields = F.split(F.col("value"), ",", -1)
    uid, mid, ts = strict_long(F.get(fields, 0)), strict_long(F.get(fields, 1)), strict_long(F.get(fields, 3))
    score = decimal_double(jtrim(F.get(fields, 2)), allow_nan=True)
    return lines.where(F.col("path").startswith(prefix)).select(
        *LINE_COLUMNS,
        uid.alias("uid"),
        mid.alias("mid"),
        score.alias("score"),
        ts.alias("timestamp"),
        _first_failure(
            (F.size(fields) >= 4, "fewer than 4 ','-separated fields"),
            (uid.isNotNull(), "user id is not a 64-bit integer"),
            (mid.isNotNull(), "movie id is not a 64-bit integer"),
            (score.isNotNull(), "score is not a decimal number"),
            (ts.isNotNull(), "timestamp is not a 64-bit integer"),
        ).alias("reason"),
    )


def parse_tag_lines(lines: DataFrame, prefix: str = TAGS_PREFIX) -> DataFrame:
    """Lines split on ','; valid with four or more fields and integer ids and time; the tag is trimmed."""
    fields = F.split(F.col("value"), ",", -1)
    uid, mid, ts = strict_long(F.get(fields, 0)), strict_long(F.get(fields, 1)), strict_long(F.get(fields, 3))
    return lines.where(F.col("path").startswith(prefix)).select(
        *LINE_COLUMNS,
        uid.alias("uid"),
        mid.alias("mid"),
        jtrim(F.get(fields, 2)).alias("tag"),
        ts.alias("timestamp"),
        _first_failure(
            (F.size(fields) >= 4, "fewer than 4 ','-separated fields"),
            (uid.isNotNull(), "user id is not a 64-bit integer"),
            (mid.isNotNull(), "movie id is not a 64-bit integer"),
            (ts.isNotNull(), "timestamp is not a 64-bit integer"),
        ).alias("reason"),
    )


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def store_parsed(parsed: DataFrame) -> DataFrame:
    """``parsed`` as a stored table, for jobs that read valid and rejected lines; only rejected ones keep their text."""
    return materialize(parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))))


MOVIE_COLUMNS = ["mid", *MOVIE_TEXT_COLUMNS]
RATING_COLUMNS = ["uid", "mid", "score", "timestamp"]
TAG_COLUMNS = ["uid", "mid", "tag", "timestamp"]


def load_movies(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_movie_lines(lines), MOVIE_COLUMNS)


def load_ratings(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_rating_lines(lines), RATING_COLUMNS)


def load_tags(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_tag_lines(lines), TAG_COLUMNS)


def import_rejects(lines: DataFrame, groups: Sequence[DataFrame] = ()) -> DataFrame:
    """Every line that its file group's parser rejects, and every line of an unknown group.

    ``groups`` are the parsed lines of the three file groups, where a job has them already.
    """
    groups = groups or [parse_movie_lines(lines), parse_rating_lines(lines), parse_tag_lines(lines)]
    rejected = [g.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason") for g in groups]
    known = (
        F.col("path").startswith(MOVIES_PREFIX)
        | F.col("path").startswith(RATINGS_PREFIX)
        | F.col("path").startswith(TAGS_PREFIX)
    )
    unknown = lines.where(~known).select(*LINE_COLUMNS, F.lit("file is in no known import folder").alias("reason"))
    out = rejected[0]
    for part in rejected[1:] + [unknown]:
        out = out.unionByName(part)
    return out


def catalog_from_lines(movie_rows: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Valid movie rows with the sorted, pipe-joined distinct tags of their id."""
    from cinerank.operators.catalog import tag_sets

    tags = tag_sets(tag_rows.join(movie_rows.select("mid").distinct(), "mid", "left_semi"))
    return movie_rows.join(tags, "mid", "left").select("mid", *MOVIE_TEXT_COLUMNS, "tags")
