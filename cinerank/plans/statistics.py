"""Statistics and catalog queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog, lists, stats
from cinerank.operators import users as users_ops
from cinerank.plans.requests import APPEND_RATINGS_SQL
from cinerank.session import fresh_location, materialize
from cinerank.sources import snapshots
from cinerank.sources.tables import Tables, scan_ratings as _scan_ratings


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rating_counts(Tables(spark, tables_dir).ratings)


RATING_COUNTS_SQL = """
SELECT mid, count(*) AS n_ratings FROM ratings GROUP BY mid
"""


def monthly_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_rating_counts(Tables(spark, tables_dir).ratings)


MONTHLY_RATING_COUNTS_SQL = """
SELECT mid,
       CAST(year(to_timestamp("timestamp")) * 100 + month(to_timestamp("timestamp")) AS INTEGER) AS year_month,
       count(*) AS n_ratings
FROM ratings GROUP BY 1, 2
"""


def average_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.average_scores(Tables(spark, tables_dir).ratings)


AVERAGE_SCORES_SQL = """
SELECT mid, CASE WHEN bool_or((CAST(score AS VARCHAR) ILIKE '%nan')) THEN 'NaN'::DOUBLE ELSE avg(score) END AS avg_score
FROM ratings GROUP BY mid
"""

# Views reused by several SQL statements below.
_AVG = f"(SELECT * FROM ({AVERAGE_SCORES_SQL}))"
_GENRES = "(SELECT unnest(['" + "', '".join(stats.DEFAULT_GENRES) + "']) AS genre)"
_MEMBERS = f"""(SELECT g.genre, m.mid, a.avg_score
  FROM movies m JOIN {_AVG} a ON a.mid = m.mid
  JOIN {_GENRES} g ON strpos(lower(m.genres), lower(g.genre)) > 0)"""
_TOP = f"""(SELECT genre, rank, rid, r FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY
      CASE WHEN (CAST(avg_score AS VARCHAR) ILIKE '%nan') THEN 1 ELSE 0 END DESC, avg_score DESC, mid) AS INTEGER) AS rank,
    mid AS rid, avg_score AS r FROM {_MEMBERS}) WHERE rank <= 10)"""


def genre_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stats.genre_members(t.movies, stats.average_scores(t.ratings))


GENRE_MEMBERS_SQL = f"SELECT * FROM {_MEMBERS}"


def genre_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.genre_top_movies(genre_members(spark, tables_dir), k=10)


GENRE_TOP_MOVIES_SQL = f"SELECT * FROM {_TOP}"


def hot_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.hot_movies(monthly_rating_counts(spark, tables_dir), n=100)


HOT_MOVIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY year_month DESC, n_ratings DESC, mid) AS INTEGER) AS rank,
         mid, year_month, n_ratings FROM ({MONTHLY_RATING_COUNTS_SQL})) WHERE rank <= 100
"""


def most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.most_rated_movies(rating_counts(spark, tables_dir), n=100)


MOST_RATED_MOVIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, mid) AS INTEGER) AS rank, mid, n_ratings
  FROM ({RATING_COUNTS_SQL})) WHERE rank <= 100
"""


def newest_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.newest_movies(Tables(spark, tables_dir).movies, n=100)


NEWEST_MOVIES_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY issue COLLATE "binary" DESC NULLS LAST, mid) AS INTEGER) AS rank, mid, issue
  FROM movies) WHERE rank <= 100
"""


def tag_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.tag_sets(Tables(spark, tables_dir).tags)


TAG_SETS_SQL = """
SELECT mid, array_to_string(list_sort(list(DISTINCT tag)), '|') AS tags FROM tags GROUP BY mid
"""


def movies_with_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.movies_with_tags(t.movies, catalog.tag_sets(t.tags))


MOVIES_WITH_TAGS_SQL = f"""
SELECT m.*, t.tags FROM movies m LEFT JOIN ({TAG_SETS_SQL}) t ON t.mid = m.mid
"""


def movie_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.movie_details(t.movies, stats.average_scores(t.ratings))


MOVIE_DETAILS_SQL = f"""
SELECT m.*, coalesce(a.avg_score, 0.0) AS score FROM movies m LEFT JOIN {_AVG} a ON a.mid = m.mid
"""


def genre_top_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = genre_top_movies(spark, tables_dir)
    details = movie_details(spark, tables_dir)
    return top.join(details, top.rid == details.mid).select(
        "genre", "rank", "mid", "name", "genres", "issue", "score"
    )


GENRE_TOP_DETAILS_SQL = f"""
SELECT t.genre, t.rank, d.mid, d.name, d.genres, d.issue, d.score
FROM {_TOP} t JOIN ({MOVIE_DETAILS_SQL}) d ON d.mid = t.rid
"""


def tags_for_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    requested = t.api_requests.where("route = 'movies/tags/{mid}'").select("mid")
    return catalog.tags_for_movies(t.tags, requested)


TAGS_FOR_MOVIES_SQL = """
SELECT uid, mid, tag, "timestamp" FROM tags
WHERE mid IN (SELECT mid FROM api_requests WHERE route = 'movies/tags/{mid}' AND mid IS NOT NULL)
"""


def scan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scan_ratings(spark, tables_dir, "ratings")


SCAN_RATINGS_SQL = "SELECT uid, mid, score, \"timestamp\" FROM ratings"


def _publish_statistics(sums: DataFrame, monthly: DataFrame, movies: DataFrame, applied: DataFrame, out_root: str, k: int) -> dict[str, str]:
    sums = materialize(sums)
    averages = stats.mean_scores(sums)
    top = stats.genre_top_movies(stats.genre_members(movies, averages), k=k)
    return snapshots.publish_together({
        "rating_sums": (sums, ["mid"]),
        "rating_counts": (sums.select("mid", "n_ratings"), ["mid"]),
        "monthly_rating_counts": (monthly, ["mid", "year_month"]),
        "average_scores": (averages, ["mid"]),
        "genre_top_movies": (lists.nest_ranked(top, "genre"), ["genre"]),
        "applied": (applied, []),
    }, out_root)


def statistics_job(ratings: DataFrame, movies: DataFrame, out_root: str, k: int = 10) -> dict[str, str]:
    """Nightly statistics job: publish rating counts, monthly counts, mean scores and genre top lists.

    All tables form one new version of ``out_root`` (see
    :mod:`cinerank.sources.snapshots`) that replaces the previous one for
    readers at once; a stopped run shows nothing.  The genre lists
    are stored as one ``(genre, recs)`` row per genre.
    """
    nothing = ratings.sparkSession.createDataFrame([], "request_id bigint")
    return _publish_statistics(stats.rating_sums(ratings), stats.monthly_rating_counts(ratings), movies, nothing, out_root, k)


def refresh_statistics_job(new_ratings: DataFrame, movies: DataFrame, out_root: str, k: int = 10) -> dict[str, str]:
    """Add newly submitted ratings to the statistics that :func:`statistics_job` stored at ``out_root``.

    Counts and sums of scores add up, so only the stored statistics, the new
    ratings and the catalog are read.  Every version keeps the ``request_id``
    of the ratings it added, and those are skipped from then on: batches can
    come in any order, overlap, or be applied again after a stop.  One job at a
    time may write to ``out_root``.
    """
    spark = new_ratings.sparkSession
    versions = snapshots.complete_versions(spark, out_root)
    if not versions:
        raise FileNotFoundError(f"no statistics under {out_root}")
    applied = spark.read.parquet(*[f"{v}/applied" for v in versions])
    new = materialize(new_ratings.dropDuplicates(["request_id"]).join(applied, "request_id", "left_anti"))
    sums = spark.read.parquet(f"{versions[-1]}/rating_sums").unionByName(stats.rating_sums(new))
    monthly = spark.read.parquet(f"{versions[-1]}/monthly_rating_counts").unionByName(stats.monthly_rating_counts(new))
    return _publish_statistics(
        sums.groupBy("mid").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("score_sum").alias("score_sum")),
        materialize(monthly.groupBy("mid", "year_month").agg(F.sum("n_ratings").alias("n_ratings"))),
        movies, new.select("request_id"), out_root, k)


def refresh_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores statistics of the ratings, adds the logged submissions, and returns each movie's count and mean."""
    t = Tables(spark, tables_dir)
    root = fresh_location(spark, "refresh_statistics")
    statistics_job(t.ratings, t.movies, root)
    paths = refresh_statistics_job(users_ops.accepted_ratings(t.api_requests, t.users), t.movies, root)
    counts, means = (spark.read.parquet(paths[name]) for name in ("rating_counts", "average_scores"))
    return counts.join(means, "mid")


_ALL_RATINGS = f"(SELECT * FROM ratings UNION ALL {APPEND_RATINGS_SQL})"
REFRESH_STATISTICS_SQL = f"""
SELECT mid, count(*) AS n_ratings, CASE WHEN bool_or(CAST(score AS VARCHAR) ILIKE '%nan') THEN 'NaN'::DOUBLE ELSE avg(score) END AS avg_score
FROM {_ALL_RATINGS} GROUP BY mid
"""


def user_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stats.user_charts(t.users, t.ratings, t.movies)


USER_CHARTS_SQL = f"""
WITH own AS (SELECT username, mid, score, "timestamp" AS rated_at FROM (SELECT DISTINCT username, uid FROM users) JOIN ratings USING (uid)),
rows AS (
  SELECT username, 'month' AS chart, CAST(year(to_timestamp(rated_at)) * 100 + month(to_timestamp(rated_at)) AS VARCHAR) AS label, score FROM own
  UNION ALL
  SELECT username, 'genre', g.genre, score FROM own JOIN movies m USING (mid) JOIN {_GENRES} g ON strpos(lower(m.genres), lower(g.genre)) > 0)
SELECT username, chart, label, count(*) AS n_ratings,
       CASE WHEN bool_or(CAST(score AS VARCHAR) ILIKE '%nan') THEN 'NaN'::DOUBLE ELSE avg(score) END AS avg_score
FROM rows GROUP BY ALL
"""


def compute_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the statistics job into a fresh folder and returns the stored genre lists."""
    t = Tables(spark, tables_dir)
    paths = statistics_job(t.ratings, t.movies, fresh_location(spark, "statistics"))
    return spark.read.parquet(paths["genre_top_movies"])


COMPUTE_STATISTICS_SQL = f"""
SELECT genre, list({{'rid': rid, 'r': r}} ORDER BY rank) AS recs FROM {_TOP} GROUP BY genre
"""


def publish_average_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the mean scores as a new table version ordered by movie id and reads it back."""
    root = f"{fresh_location(spark, 'average_scores')}/average_scores"
    snapshots.publish(average_scores(spark, tables_dir), root, sort_keys=["mid"])
    return snapshots.read_latest(spark, root)


PUBLISH_AVERAGE_SCORES_SQL = AVERAGE_SCORES_SQL
