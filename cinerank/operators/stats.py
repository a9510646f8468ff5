"""Popularity statistics and leaderboards over the ratings table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.functions.columns import epoch_year_month, zone_year_month
from cinerank.operators.ranking import rank_within, top_n

# Genres that get a leaderboard, matched as case-insensitive substrings of a
# movie's genre text.  The stock list of the service, with its "Ccrime" typo
# corrected to "Crime".
DEFAULT_GENRES = [
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family",
    "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery", "Romance", "Science", "Tv",
    "Thriller", "War", "Western",
]


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie (not distinct users), catalogued or not."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("n_ratings"))


def monthly_rating_counts(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rating rows per movie and calendar month; the month is the int ``yyyyMM``."""
    month = epoch_year_month("timestamp") if tz == "UTC" else zone_year_month("timestamp", tz)
    return (
        ratings.select("mid", month.alias("year_month"))
        .groupBy("mid", "year_month")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .select("mid", "year_month", "n_ratings")
    )


def average_scores(ratings: DataFrame) -> DataFrame:
    """Plain mean score per movie over all its rows; a NaN score makes the mean NaN."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg_score"))


def rating_sums(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie and the sum of their scores, which add up over parts of the ratings."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("score").alias("score_sum"))


def mean_scores(sums: DataFrame) -> DataFrame:
    """The mean score per movie from its :func:`rating_sums`."""
    return sums.select("mid", (F.col("score_sum") / F.col("n_ratings")).alias("avg_score"))


def genre_table(spark, genres: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    return spark.createDataFrame([(g,) for g in genres], T.StructType([T.StructField("genre", T.StringType())]))


def movie_genres(movies: DataFrame, genres: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """Catalogue movies paired with every listed genre found in their genre text.

    The genre list is a parameter of a few dozen names, so it is broadcast and
    the substring test runs as a nested-loop join on the map side.
    """
    listed = F.broadcast(genre_table(movies.sparkSession, genres).withColumn("genre_lc", F.lower("genre")))
    texts = movies.select("mid", F.lower("genres").alias("genres_lc"))
    return texts.join(listed, F.instr(F.col("genres_lc"), F.col("genre_lc")) > 0).select("genre", "mid")


def genre_members(movies: DataFrame, averages: DataFrame, genres: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """Rated catalogue movies paired with every listed genre found in their genre text."""
    return movie_genres(movies, genres).join(averages, "mid").select("genre", "mid", "avg_score")


def user_charts(users: DataFrame, ratings: DataFrame, movies: DataFrame, genres: Sequence[str] = DEFAULT_GENRES) -> DataFrame:
    """Ratings and mean score of every registered user per month and per genre: ``(username, chart, label, n_ratings, avg_score)``.

    A rating counts under each listed genre of its movie.  Ratings are summed
    up per uid before names join them, as usernames can share a uid.
    """
    people = users.select("username", "uid").distinct()
    # Partial sums per user, month and movie: both charts add them up.
    own = ratings.join(people.select("uid").distinct(), "uid", "left_semi")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")]
    months = own.groupBy("uid", epoch_year_month("timestamp").cast("string").alias("label")).agg(*sums)
    rated = own.groupBy("uid", "mid").agg(*sums).join(movie_genres(movies, genres), "mid")
    per_genre = rated.groupBy("uid", F.col("genre").alias("label")).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    both = months.withColumn("chart", F.lit("month")).unionByName(per_genre.withColumn("chart", F.lit("genre")))
    return people.join(both, "uid").select("username", "chart", "label", F.col("n").alias("n_ratings"), (F.col("s") / F.col("n")).alias("avg_score"))


def genre_top_movies(members: DataFrame, k: int = 10) -> DataFrame:
    """Best ``k`` members per genre by mean score (NaN above every number), ties by id."""
    ranked = rank_within(members, ["genre"], [F.col("avg_score").desc(), F.col("mid").asc()], k)
    return ranked.select("genre", "rank", F.col("mid").alias("rid"), F.col("avg_score").alias("r"))


def hot_movies_order():
    return [F.col("year_month").desc(), F.col("n_ratings").desc(), F.col("mid").asc()]


def most_rated_order():
    return [F.col("n_ratings").desc(), F.col("mid").asc()]


def newest_key(date_format: str | None = None):
    if date_format is None:
        return F.col("issue")
    return F.expr(f"try_to_timestamp(issue, '{date_format}')")


def newest_order(date_format: str | None = None):
    return [newest_key(date_format).desc_nulls_last(), F.col("mid").asc()]


def hot_movies(monthly: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` monthly count rows: latest month first, then most rated, then id."""
    return top_n(monthly, hot_movies_order(), n).select("rank", "mid", "year_month", "n_ratings")


def most_rated_movies(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` movies with the most rating rows."""
    return top_n(counts, most_rated_order(), n).select("rank", "mid", "n_ratings")


def newest_movies(movies: DataFrame, n: int = 100, date_format: str | None = None) -> DataFrame:
    """The ``n`` movies with the greatest release text (or parsed date with ``date_format``)."""
    return top_n(movies.select("mid", "issue"), newest_order(date_format), n).select("rank", "mid", "issue")
