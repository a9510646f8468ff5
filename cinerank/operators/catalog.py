"""Catalog enrichment: tag strings, searchable catalog, movie details and hydration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.schemas import MOVIE_TEXT_COLUMNS


def tag_sets(tags: DataFrame) -> DataFrame:
    """Distinct tag strings per movie, exactly as stored, sorted by code point and pipe-joined.

    Rows are de-duplicated on ``(mid, tag)`` first, which aggregates map-side,
    so a hot movie ships each of its distinct tags once per map task.
    """
    distinct = tags.select("mid", "tag").distinct()
    return distinct.groupBy("mid").agg(
        F.concat_ws("|", F.array_sort(F.collect_list("tag"))).alias("tags")
    )


def movies_with_tags(movies: DataFrame, tag_strings: DataFrame) -> DataFrame:
    """Every movie with its tag string attached, null when untagged."""
    return movies.join(tag_strings, "mid", "left").select("mid", *MOVIE_TEXT_COLUMNS, "tags")


def movie_details(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Catalog rows plus ``score``: the mean score, 0.0 when the movie has no rating row."""
    return movies.join(averages, "mid", "left").select(
        "mid", *MOVIE_TEXT_COLUMNS, F.coalesce(F.col("avg_score"), F.lit(0.0)).alias("score")
    )


def hydrate_recs(recs: DataFrame, details: DataFrame, key: str = "uid") -> DataFrame:
    """Replace recommended ids by movie detail rows, keeping each entry's rank.

    A movie listed twice under one key keeps its best rank; ids missing from
    the catalog are dropped and ranks are not renumbered.
    """
    best = recs.groupBy(key, "rid").agg(F.min_by(F.struct("rank", "r"), F.col("rank")).alias("e"))
    return best.join(details, F.col("rid") == F.col("mid")).select(
        key, F.col("e.rank").alias("rank"), "mid", F.col("e.r").alias("r"), "name", "genres", "issue", "score"
    )


def tags_for_movies(tags: DataFrame, mids: DataFrame) -> DataFrame:
    """All raw tag rows of the given movies, repeats kept."""
    return tags.join(mids.select("mid").where(F.col("mid").isNotNull()).distinct(), "mid", "left_semi").select(
        "uid", "mid", "tag", "timestamp"
    )
