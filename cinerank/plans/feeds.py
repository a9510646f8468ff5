"""Feed queries and the served answers to logged feed, chart and similar-movie requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.operators import catalog, collaborative as cf, feeds, lists, search, stats
from cinerank.operators import users as users_ops
from cinerank.operators.ranking import rank_within, top_n
from cinerank.plans.realtime import stream_lists
from cinerank.plans.search import postings_of
from cinerank.session import materialize
from cinerank.sources.tables import Tables


def _details(t: Tables) -> DataFrame:
    return catalog.movie_details(t.movies, stats.average_scores(t.ratings))


def _genre_top(t: Tables) -> DataFrame:
    return stats.genre_top_movies(stats.genre_members(t.movies, stats.average_scores(t.ratings)), k=10)


def _user_recs(t: Tables, people: DataFrame) -> DataFrame:
    """Model lists of the raters among ``people``, stored once: feeds read them in several branches."""
    raters = t.ratings.join(people.select("uid").distinct(), "uid", "left_semi")
    return materialize(cf.user_recommendations(raters, t.user_factors, t.item_factors, t.movies, k=20))


def _ranked_similarity(t: Tables, asked: DataFrame | None = None, n: int | None = None) -> DataFrame:
    """The first ``n`` similar movies of every movie, or the first ``most`` of those ``asked`` for, as ranked lists."""
    sims, order = cf.item_similarity(t.item_factors, 0.6), [F.col("r").desc(), F.col("rid").asc()]
    if asked is None:
        return materialize(rank_within(sims, ["mid"], order, n))
    return materialize(rank_within(sims.join(asked, "mid"), ["mid"], order).where(F.col("rank") <= F.col("most")).drop("most"))


def hybrid_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    content = materialize(search.more_like_this(postings_of(t), n=20))
    return feeds.hybrid_similar(_ranked_similarity(t, n=20), content, n=20, cf_share=0.5).select(
        "mid", "rank", "rid", "r", "source")


def offline_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feeds.home_feed(t.users, _user_recs(t, t.users), "als", _genre_top(t), _details(t), n=20)


def _stream_entries(t: Tables, people: DataFrame | None = None) -> DataFrame:
    return materialize(lists.unnest_ranked(stream_lists(t, people), "uid"))


def realtime_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feeds.home_feed(t.users, _stream_entries(t), "stream", _genre_top(t), _details(t), n=20)


def cold_start_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return feeds.cold_start_users(t.users, _user_recs(t, t.users), _genre_top(t))


def _serve_feed(t: Tables, route: str, source: str, entries_of) -> DataFrame:
    """The feeds of the users who asked for one, each cut to the requested size; nobody else's is made."""
    asks = t.api_requests.where((F.col("route") == route) & (F.col("num") > 0)).select("request_id", "username", "num")
    people = materialize(t.users.join(asks, "username", "left_semi"))
    feed = feeds.home_feed(people, entries_of(t, people), source, _genre_top(t), _details(t), n=None)
    return asks.join(feed, "username").where(F.col("rank") <= F.col("num")).select(
        "request_id", "rank", "source", "mid", "name", "score")


def serve_offline_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serve_feed(Tables(spark, tables_dir), "movies/offline", "als", _user_recs)


def serve_stream_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _serve_feed(Tables(spark, tables_dir), "movies/stream", "stream", _stream_entries)


def serve_similar_movies(spark: SparkSession, tables_dir: str, cf_share: float = 0.5) -> DataFrame:
    """Every logged similar-movies request with the hybrid list cut to its ``num``."""
    t = Tables(spark, tables_dir)
    asks = t.api_requests.where((F.col("route") == "movies/same/{mid}") & (F.col("num") > 0)).select(
        "request_id", "mid", "num")
    seeds = asks.where("mid IS NOT NULL").groupBy("mid").agg(F.max("num").alias("most"))
    cf_list = _ranked_similarity(t, seeds).select("mid", "rank", "rid", "r")
    content = materialize(search.more_like_this(postings_of(t), n=None, seeds=seeds))
    totals = (
        cf_list.groupBy("mid").agg(F.count(F.lit(1)).alias("n_cf"))
        .join(content.groupBy("mid").agg(F.count(F.lit(1)).alias("n_ct")), "mid", "full")
    )
    sized = asks.join(totals, "mid").select(
        "request_id", "mid",
        feeds.quota(F.least(F.coalesce("n_cf", F.lit(0)), F.col("num")), cf_share).alias("q_cf"),
        feeds.quota(F.least(F.coalesce("n_ct", F.lit(0)), F.col("num")), 1.0 - cf_share).alias("q_ct"),
    )
    take_cf = sized.join(cf_list, "mid").where(F.col("rank") <= F.col("q_cf")).select(
        "request_id", "rank", "rid", F.lit("cf").alias("source"))
    take_ct = sized.join(content, "mid").where(F.col("rank") <= F.col("q_ct")).select(
        "request_id", (F.col("q_cf") + F.col("rank")).alias("rank"), "rid", F.lit("content").alias("source"))
    entries = take_cf.unionByName(take_ct)
    details = _details(t).select(F.col("mid").alias("rid"), "name", "score")
    return entries.join(details, "rid").select("request_id", "rank", "rid", "source", "name", "score")


CHART_ROUTES = {"movies/host": "hot", "movies/rate": "most_rated", "movies/new": "newest"}


def serve_charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged chart request with the first ``num`` rows of its chart.

    Each chart is ranked only as deep as the largest ``num`` asked of it, and
    a request is expanded into its rank numbers and equi-joined to the chart.
    """
    t = Tables(spark, tables_dir)
    asks = t.api_requests.where(F.col("route").isin(list(CHART_ROUTES)) & (F.col("num") > 0)).select(
        "request_id", "route", "num")
    depth = {r["route"]: r["m"] for r in asks.groupBy("route").agg(F.max("num").alias("m")).collect()}
    monthly = stats.monthly_rating_counts(t.ratings)
    counts = stats.rating_counts(t.ratings)
    charts = []
    if "movies/host" in depth:
        charts.append(top_n(monthly, stats.hot_movies_order(), depth["movies/host"]).select(
            F.lit("movies/host").alias("route"), "rank", "mid", "n_ratings"))
    if "movies/rate" in depth:
        charts.append(top_n(counts, stats.most_rated_order(), depth["movies/rate"]).select(
            F.lit("movies/rate").alias("route"), "rank", "mid", "n_ratings"))
    if "movies/new" in depth:
        charts.append(top_n(t.movies.select("mid", "issue"), stats.newest_order(), depth["movies/new"]).select(
            F.lit("movies/new").alias("route"), "rank", "mid", F.lit(None).cast("bigint").alias("n_ratings")))
    if not charts:
        return spark.createDataFrame([], "request_id bigint, rank int, mid bigint, n_ratings bigint")
    chart = charts[0]
    for c in charts[1:]:
        chart = chart.unionByName(c)
    sizes = chart.groupBy("route").agg(F.max("rank").alias("size"))
    wanted = asks.join(F.broadcast(sizes), "route").select(
        "request_id", "route", F.explode(F.sequence(F.lit(1), F.least("num", "size"))).alias("rank"))
    return wanted.join(chart, ["route", "rank"]).select("request_id", "rank", "mid", "n_ratings")


# SQL statements of the same results, composed from the statements of their inputs.
def _sql_parts():
    from cinerank.plans import collaborative as c, realtime as rt, search as se, statistics as st

    return {
        "recs": c.USER_RECOMMENDATIONS_SQL,
        "top": st.GENRE_TOP_MOVIES_SQL,
        "details": st.MOVIE_DETAILS_SQL,
        "sims": c.UNNEST_RECS_SQL,
        "mlt": se.MORE_LIKE_THIS_SQL,
        "mlt_all": se.more_like_this_sql("true"),
        "stream": rt.UPSERT_STREAM_RECS_SQL,
        "hot": st.MONTHLY_RATING_COUNTS_SQL,
        "counts": st.RATING_COUNTS_SQL,
    }


_P = _sql_parts()
_USERS1 = "(SELECT DISTINCT ON (username) * FROM users)"
_PICK = "CASE WHEN len(u.genres) > 0 THEN u.genres[((u.uid % len(u.genres)) + len(u.genres)) % len(u.genres) + 1] END"

HYBRID_SIMILAR_SQL = f"""
WITH cf AS (SELECT * FROM ({_P['sims']}) WHERE rank <= 20), ct AS ({_P['mlt']}),
lens AS (SELECT coalesce(a.mid, b.mid) AS mid, CAST(floor(coalesce(a.n, 0) * 0.5 + 0.5) AS INTEGER) AS q_cf,
                CAST(floor(coalesce(b.n, 0) * 0.5 + 0.5) AS INTEGER) AS q_ct
         FROM (SELECT mid, count(*) AS n FROM cf GROUP BY mid) a FULL JOIN (SELECT mid, count(*) AS n FROM ct GROUP BY mid) b
         ON a.mid = b.mid)
SELECT cf.mid, cf.rank, cf.rid, cf.r, 'cf' AS source FROM cf JOIN lens USING (mid) WHERE cf.rank <= lens.q_cf
UNION ALL
SELECT ct.mid, CAST(lens.q_cf + ct.rank AS INTEGER), ct.rid, ct.r, 'content' FROM ct JOIN lens USING (mid) WHERE ct.rank <= lens.q_ct
"""


def _home_feed_sql(personal: str, source: str, cut: str) -> str:
    return f"""
WITH people AS (SELECT username, uid, genres FROM {_USERS1}),
mine AS (SELECT uid, rank, rid FROM ({personal})),
warm AS (SELECT p.username, p.uid, m.rank, m.rid, '{source}' AS source FROM people p JOIN mine m ON m.uid = p.uid),
cold AS (SELECT u.username, u.uid, {_PICK} AS genre FROM people u WHERE u.uid NOT IN (SELECT uid FROM mine)),
fb AS (SELECT c.username, c.uid, t.rank, t.rid, 'genre' AS source FROM cold c JOIN ({_P['top']}) t ON t.genre = c.genre),
e AS (SELECT * FROM warm UNION ALL SELECT * FROM fb)
SELECT e.username, e.uid, e.rank, e.source, d.mid, d.name, d.score FROM e JOIN ({_P['details']}) d ON d.mid = e.rid
WHERE {cut}
"""


_STREAM_ENTRIES = f"""SELECT uid, CAST(generate_subscripts(recs, 1) AS INTEGER) AS rank, unnest(recs).rid AS rid
  FROM ({_P['stream']})"""
OFFLINE_FEED_SQL = _home_feed_sql(_P["recs"], "als", "e.rank <= 20")
REALTIME_FEED_SQL = _home_feed_sql(_STREAM_ENTRIES, "stream", "e.rank <= 20")

COLD_START_USERS_SQL = f"""
SELECT u.username, u.uid, {_PICK} AS fallback_genre,
  coalesce(({_PICK}) IN (SELECT genre FROM ({_P['top']})), false) AS has_list
FROM users u WHERE u.uid NOT IN (SELECT uid FROM ({_P['recs']}))
"""


def _serve_feed_sql(route: str, feed_sql: str) -> str:
    return f"""
SELECT r.request_id, f.rank, f.source, f.mid, f.name, f.score
FROM api_requests r JOIN {_USERS1} u ON u.username = r.username JOIN ({feed_sql}) f ON f.username = r.username
WHERE r.route = '{route}' AND r.num > 0 AND f.rank <= r.num
"""


SERVE_OFFLINE_FEEDS_SQL = _serve_feed_sql("movies/offline", _home_feed_sql(_P["recs"], "als", "true"))
SERVE_STREAM_FEEDS_SQL = _serve_feed_sql("movies/stream", _home_feed_sql(_STREAM_ENTRIES, "stream", "true"))

SERVE_SIMILAR_MOVIES_SQL = f"""
WITH asks AS (SELECT request_id, mid, num FROM api_requests WHERE route = 'movies/same/{{mid}}' AND num > 0),
cf AS ({_P['sims']}), ct AS ({_P['mlt_all']}),
tot AS (SELECT coalesce(a.mid, b.mid) AS mid, coalesce(a.n, 0) AS n_cf, coalesce(b.n, 0) AS n_ct
        FROM (SELECT mid, count(*) AS n FROM cf GROUP BY mid) a FULL JOIN (SELECT mid, count(*) AS n FROM ct GROUP BY mid) b
        ON a.mid = b.mid),
q AS (SELECT a.request_id, a.mid, CAST(floor(least(t.n_cf, a.num) * 0.5 + 0.5) AS INTEGER) AS q_cf,
             CAST(floor(least(t.n_ct, a.num) * 0.5 + 0.5) AS INTEGER) AS q_ct FROM asks a JOIN tot t ON t.mid = a.mid),
e AS (SELECT q.request_id, cf.rank, cf.rid, 'cf' AS source FROM q JOIN cf ON cf.mid = q.mid WHERE cf.rank <= q.q_cf
      UNION ALL
      SELECT q.request_id, CAST(q.q_cf + ct.rank AS INTEGER), ct.rid, 'content' FROM q JOIN ct ON ct.mid = q.mid
      WHERE ct.rank <= q.q_ct)
SELECT e.request_id, e.rank, e.rid, e.source, d.name, d.score FROM e JOIN ({_P['details']}) d ON d.mid = e.rid
"""

SERVE_CHARTS_SQL = f"""
WITH asks AS (SELECT request_id, route, num FROM api_requests
              WHERE route IN ('movies/host', 'movies/rate', 'movies/new') AND num > 0),
chart AS (
  SELECT 'movies/host' AS route, CAST(row_number() OVER (ORDER BY year_month DESC, n_ratings DESC, mid) AS INTEGER) AS rank,
         mid, n_ratings FROM ({_P['hot']})
  UNION ALL
  SELECT 'movies/rate', CAST(row_number() OVER (ORDER BY n_ratings DESC, mid) AS INTEGER), mid, n_ratings FROM ({_P['counts']})
  UNION ALL
  SELECT 'movies/new', CAST(row_number() OVER (ORDER BY issue COLLATE "binary" DESC NULLS LAST, mid) AS INTEGER), mid,
         CAST(NULL AS BIGINT) FROM movies)
SELECT a.request_id, c.rank, c.mid, c.n_ratings FROM asks a JOIN chart c ON c.route = a.route AND c.rank <= a.num
"""

LOOKUP_RECS_SQL = f"""
SELECT r.request_id, x.rank, x.rid, x.r FROM api_requests r JOIN {_USERS1} u ON u.username = r.username
JOIN ({_P['recs']}) x ON x.uid = u.uid WHERE r.route = 'movies/offline' AND r.num > 0 AND x.rank <= r.num
"""
LOOKUP_STREAM_RECS_SQL = f"""
SELECT r.request_id, x.rank, x.rid, x.r FROM api_requests r JOIN {_USERS1} u ON u.username = r.username
JOIN (SELECT uid, CAST(generate_subscripts(recs, 1) AS INTEGER) AS rank, unnest(recs).rid AS rid, unnest(recs).r AS r
      FROM ({_P['stream']})) x ON x.uid = u.uid
WHERE r.route = 'movies/stream' AND r.num > 0 AND x.rank <= r.num
"""
HYDRATE_RECS_SQL = f"""
SELECT b.uid, b.rank, d.mid, b.r, d.name, d.genres, d.issue, d.score FROM (
  SELECT uid, rid, min(rank) AS rank, arg_min(r, rank) AS r FROM ({_P['recs']}) GROUP BY uid, rid) b
JOIN ({_P['details']}) d ON d.mid = b.rid
"""
SERVE_MOVIE_INFO_SQL = f"""
SELECT r.request_id, d.mid, d.name, d.genres, d.issue, d.score FROM api_requests r JOIN ({_P['details']}) d ON d.mid = r.mid
WHERE r.route = 'movies/info/{{mid}}'
"""


def stream_feed_as_of_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged real-time-feed request with the list the live system held when it arrived.

    A request received at time T sees the rating lines logged at or before T.
    The user's list is the one computed after the last of those lines: its
    latest event (by event time, then id), the 20 latest ratings and the seen
    movies among the events arrived so far, plus the stored ratings.  Users
    without a non-empty list get their genre fallback, as in the live feed.
    """
    from cinerank.operators import realtime as rt
    from cinerank.operators.slices import states_after_arrivals
    from cinerank.plans.realtime import events_of, similarities

    t = Tables(spark, tables_dir)
    log = t.rating_log.select(F.col("offset").alias("event_id"), "logged_at")
    events = events_of(t).join(log, "event_id").withColumn("arrived_at", F.col("logged_at"))
    sims = similarities(t)
    states = states_after_arrivals(events, 20)
    # Seen movies after an arrival: stored ratings plus every event arrived by then.
    latest = states.select(F.col("event_id").alias("state_id"), "uid", F.col("latest_event_id"),
                           F.col("latest_mid").alias("mid"))
    arrived = events.select("event_id", "arrived_at")
    latest = latest.join(arrived.select(F.col("event_id").alias("state_id"), F.col("arrived_at").alias("state_at")),
                         "state_id")
    ranked = rank_within(sims.select("mid", "rid", "r"), ["mid"], [F.col("r").desc(), F.col("rid").asc()])
    neighbours = latest.join(ranked, "mid")
    stored = t.ratings.select("uid", F.col("mid").alias("rid")).distinct()
    unseen = neighbours.join(stored, ["uid", "rid"], "left_anti")
    earlier = events.select(F.col("uid").alias("s_uid"), F.col("mid").alias("s_mid"),
                            F.col("arrived_at").alias("s_at"), F.col("event_id").alias("s_id"))
    cond = ((unseen.uid == earlier.s_uid) & (unseen.rid == earlier.s_mid)
            & rt.at_or_before(unseen.state_at, unseen.state_id, earlier.s_at, earlier.s_id))
    unseen = unseen.join(earlier, cond, "left_anti")
    candidates = rank_within(unseen.withColumnRenamed("state_id", "event_id"), ["event_id"],
                             [F.col("r").desc(), F.col("rid").asc()], 20)
    scores = rt.realtime_scores(candidates.select("event_id", "uid", "rank", "rid", "r"),
                                states.select("event_id", "recent"), sims)
    # Each request takes the state of the user's last line logged at or before it
    # arrived: requests and arrivals merged in time order, arrivals first on ties.
    asks = users_ops.resolve_users(
        t.api_requests.where((F.col("route") == "movies/stream") & (F.col("num") > 0)), t.users
    ).where(F.col("uid").isNotNull()).select("request_id", "uid", "user_genres", "num", "received_at")
    marks = events.select("uid", F.col("arrived_at").alias("at"), F.lit(0).alias("kind"),
                          F.col("event_id").alias("state_id"), F.lit(None).cast("bigint").alias("request_id")
                          ).unionByName(
        asks.select("uid", F.col("received_at").alias("at"), F.lit(1).alias("kind"),
                    F.lit(None).cast("bigint").alias("state_id"), "request_id"))
    timeline = Window.partitionBy("uid").orderBy("at", "kind", "state_id", "request_id").rowsBetween(
        Window.unboundedPreceding, 0)
    as_of = marks.withColumn("state_id", F.last("state_id", ignorenulls=True).over(timeline)).where(
        F.col("kind") == 1).select("request_id", "state_id")
    entries = asks.join(as_of, "request_id").join(
        scores.select(F.col("event_id").alias("state_id"), "rank", "rid"), "state_id").where(
        F.col("rank") <= F.col("num")).select("request_id", "rank", "rid", F.lit("stream").alias("source"))
    cold = asks.join(entries.select("request_id").distinct(), "request_id", "left_anti").select(
        "request_id", "num", feeds.pick_genre(F.col("user_genres"), F.col("uid")).alias("genre")).where(
        F.col("genre").isNotNull())
    fallback = cold.join(F.broadcast(_genre_top(t)), "genre").where(F.col("rank") <= F.col("num")).select(
        "request_id", "rank", "rid", F.lit("genre").alias("source"))
    details = _details(t).select(F.col("mid").alias("rid"), "name", "score")
    return entries.unionByName(fallback).join(details, "rid").select(
        "request_id", "rank", "source", F.col("rid").alias("mid"), "name", "score")
