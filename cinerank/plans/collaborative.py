"""Collaborative-filtering queries and the offline training and tuning jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators import catalog, collaborative as cf, evaluation, fold_in, lists, realtime, stats
from cinerank.operators import users as users_ops
from cinerank.plans.realtime import RATING_EVENTS_SQL
from cinerank.session import fresh_location, materialize
from cinerank.sources import snapshots
from cinerank.sources.tables import Tables


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    pairs = t.ratings.select("uid", "mid").distinct()
    return cf.predict_ratings(pairs, t.user_factors, t.item_factors)


_DOT = "list_inner_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[]))"
PREDICT_RATINGS_SQL = f"""
SELECT p.uid, p.mid, {_DOT} AS prediction
FROM (SELECT DISTINCT uid, mid FROM ratings) p JOIN user_factors u ON u.uid = p.uid JOIN item_factors i ON i.mid = p.mid
"""


def rating_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cf.rating_rmse(t.ratings, t.user_factors, t.item_factors)


RATING_RMSE_SQL = f"""
SELECT sqrt(avg((score - prediction) * (score - prediction))) AS rmse, count(*) AS n FROM (
  SELECT r.score, {_DOT} AS prediction FROM ratings r
  JOIN user_factors u ON u.uid = r.uid JOIN item_factors i ON i.mid = r.mid WHERE NOT (CAST(r.score AS VARCHAR) ILIKE '%nan'))
WHERE NOT (CAST(prediction AS VARCHAR) ILIKE '%nan')
"""


def user_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cf.user_recommendations(t.ratings, t.user_factors, t.item_factors, t.movies, k=20)


USER_RECOMMENDATIONS_SQL = f"""
SELECT uid, rank, rid, r FROM (
  SELECT u.uid, i.mid AS rid, {_DOT} AS r,
         CAST(row_number() OVER (PARTITION BY u.uid ORDER BY {_DOT} DESC, i.mid) AS INTEGER) AS rank
  FROM (SELECT * FROM user_factors WHERE uid IN (SELECT uid FROM ratings)) u,
       (SELECT * FROM item_factors WHERE mid IN (SELECT mid FROM movies)) i
  WHERE {_DOT} > 0 AND NOT (CAST({_DOT} AS VARCHAR) ILIKE '%nan'))
WHERE rank <= 20
"""


def item_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cf.item_similarity(Tables(spark, tables_dir).item_factors, threshold=0.6)


_USABLE = """(SELECT mid, CAST(features AS DOUBLE[]) AS f FROM item_factors
  WHERE NOT list_bool_or(list_transform(features, lambda x: (CAST(x AS VARCHAR) ILIKE '%nan')))
    AND list_bool_or(list_transform(features, lambda x: x <> 0)))"""
ITEM_SIMILARITY_SQL = f"""
SELECT a.mid, b.mid AS rid,
  list_inner_product(a.f, b.f) / (sqrt(list_inner_product(a.f, a.f)) * sqrt(list_inner_product(b.f, b.f))) AS r
FROM {_USABLE} a JOIN {_USABLE} b ON a.mid <> b.mid
WHERE list_inner_product(a.f, b.f) / (sqrt(list_inner_product(a.f, a.f)) * sqrt(list_inner_product(b.f, b.f))) > 0.6
"""
_RANKED_SIMS = f"""(SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY r DESC, rid) AS INTEGER) AS rank,
  rid, r FROM ({ITEM_SIMILARITY_SQL}))"""


def nest_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes the similarity lists as the movie similarity table and returns it."""
    root = fresh_location(spark, "movie_similarity")
    path = snapshots.publish(lists.nest_by_score(item_similarity(spark, tables_dir), "mid"), f"{root}/movie_recs",
                             sort_keys=["mid"])
    return spark.read.parquet(path)


NEST_RECS_SQL = f"""
SELECT mid, list({{'rid': rid, 'r': r}} ORDER BY rank) AS recs FROM {_RANKED_SIMS} GROUP BY mid
"""


def unnest_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lists.unnest_ranked(nest_recs(spark, tables_dir), "mid")


UNNEST_RECS_SQL = f"SELECT * FROM {_RANKED_SIMS}"


def hydrate_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    details = catalog.movie_details(t.movies, stats.average_scores(t.ratings))
    return catalog.hydrate_recs(user_recommendations(spark, tables_dir), details)


def lookup_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ``num`` entries of the requesting user's list, for every logged offline-list request."""
    t = Tables(spark, tables_dir)
    asks = users_ops.resolve_users(
        t.api_requests.where((F.col("route") == "movies/offline") & (F.col("num") > 0)), t.users
    ).where(F.col("uid").isNotNull())
    # Only those who ask are scored.
    raters = t.ratings.join(asks.select("uid").distinct(), "uid", "left_semi")
    recs = cf.user_recommendations(raters, t.user_factors, t.item_factors, t.movies, k=20)
    return asks.join(recs, "uid").where(F.col("rank") <= F.col("num")).select("request_id", "rank", "rid", "r")


def train_als(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    model = cf.train_als(Tables(spark, tables_dir).ratings, rank=50, iterations=5, reg=0.01, seed=seed)
    return cf.model_factors(model)


def offline_recommendations(ratings: DataFrame, movies: DataFrame, out_root: str, rank: int = 50,
                            iterations: int = 5, reg: float = 0.01, seed: int = 42, k: int = 20,
                            threshold: float = 0.6) -> dict[str, str]:
    """Offline job: fit ALS on all ratings, publish user lists and movie similarity lists.

    ``user_recs`` holds the best ``k`` catalogue movies per rater with a
    positive prediction; ``movie_recs`` every trained movie's neighbours by
    factor cosine above ``threshold``.  Both form one new version of
    ``out_root``, so readers never mix the lists of two models.
    """
    model = cf.train_als(ratings, rank=rank, iterations=iterations, reg=reg, seed=seed)
    users, items = cf.user_factor_table(model), cf.item_factor_table(model)
    recs = cf.user_recommendations(users, users, items, movies, k=k)
    sims = cf.item_similarity(items, threshold)
    return snapshots.publish_together({
        "user_recs": (lists.nest_ranked(recs, "uid"), ["uid"]),
        "movie_recs": (lists.nest_by_score(sims, "mid"), ["mid"]),
    }, out_root)


def train_offline_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the offline job into a fresh folder and returns the published user lists."""
    t = Tables(spark, tables_dir)
    out = offline_recommendations(t.ratings, t.movies, fresh_location(spark, "offline_recommendations"))
    return spark.read.parquet(out["user_recs"])


TUNE_RANKS = (30, 40, 50, 60, 70)
TUNE_REGS = (1.0, 0.1, 0.001)


def tune_grid(spark: SparkSession, ratings: DataFrame, ranks: Sequence[int] = TUNE_RANKS,
              regs: Sequence[float] = TUNE_REGS, iterations: int = 5, seed: int = 42,
              validation: DataFrame | None = None) -> DataFrame:
    """One row per grid point with its RMSE; ``is_best`` marks the lowest, earliest on ties.

    The RMSE is over the training rows unless ``validation`` rows are given.
    """
    results = cf.grid_rmse(ratings, ranks, regs, iterations, seed, validation)
    best = min(range(len(results)), key=lambda i: (results[i][2] if results[i][2] == results[i][2] else float("inf"), i))
    rows = [(r, g, e, i == best) for i, (r, g, e) in enumerate(results)]
    schema = T.StructType([
        T.StructField("als_rank", T.IntegerType()), T.StructField("reg", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()), T.StructField("is_best", T.BooleanType()),
    ])
    return spark.createDataFrame(rows, schema)


def tune_als(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tune_grid(spark, Tables(spark, tables_dir).ratings)


def als_holdout_rmse(spark: SparkSession, tables_dir: str, seed: int = 7, train_share: float = 0.8) -> DataFrame:
    """Train on a random share of the rating rows and measure the error on the rest."""
    rows = cf.training_rows(Tables(spark, tables_dir).ratings)
    cf.check_int_ids(rows)
    split = rows.withColumn("is_train", F.rand(seed) < train_share).persist()
    try:
        train = split.where("is_train")
        model = cf.als_estimator(50, 5, 0.01, seed, cf.als_blocks(train)).fit(cf.als_input(train))
        factors = cf.user_factor_table(model), cf.item_factor_table(model)
        train_stats = cf.rating_rmse(train, *factors).first()
        test_stats = cf.rating_rmse(split.where(~F.col("is_train")), *factors).first()
        counts = split.agg(F.count_if("is_train").alias("tr"), F.count_if(~F.col("is_train")).alias("te")).first()
        row = (int(counts["tr"]), int(counts["te"]), int(test_stats["n"]), float(train_stats["rmse"]),
               float(test_stats["rmse"]) if test_stats["rmse"] is not None else None)
    finally:
        split.unpersist()
    schema = "n_train bigint, n_test bigint, n_scored bigint, train_rmse double, test_rmse double"
    return spark.createDataFrame([row], schema)


def fold_in_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best 20 movies for raters whom the stored model does not know yet, without training it again."""
    t = Tables(spark, tables_dir)
    newcomers = t.ratings.join(t.user_factors.select("uid"), "uid", "left_anti")
    items = fold_in.finite_items(t.item_factors)
    users = materialize(fold_in.fold_in_users(newcomers, items, reg=0.01))
    return cf.user_recommendations(users, users, items, t.movies, k=20)


def recommendation_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many recommended movies users later liked, for the stored model and for the most-rated chart."""
    t = Tables(spark, tables_dir)
    events = realtime.rating_events(realtime.extract_rating_log(t.rating_log))
    liked = materialize(evaluation.newly_liked(events, t.ratings))
    raters = t.ratings.join(liked, "uid", "left_semi")
    recs = materialize(cf.user_recommendations(raters, t.user_factors, t.item_factors, t.movies, k=20))
    chart = stats.most_rated_movies(stats.rating_counts(t.ratings), n=20)
    return evaluation.hit_rates(liked, recs, chart, k=20)


RECOMMENDATION_HIT_RATES_SQL = f"""
WITH recs AS ({USER_RECOMMENDATIONS_SQL}),
liked AS (SELECT DISTINCT uid, mid FROM ({RATING_EVENTS_SQL}) e
          WHERE score > 3 AND NOT EXISTS (SELECT 1 FROM ratings x WHERE x.uid = e.uid AND x.mid = e.mid)),
judged AS (SELECT uid, count(*) AS n FROM liked WHERE uid IN (SELECT uid FROM recs) GROUP BY uid),
chart AS (SELECT mid, row_number() OVER (ORDER BY count(*) DESC, mid) AS rank FROM ratings GROUP BY mid),
entries AS (SELECT 'als' AS source, uid, rid AS mid, rank FROM recs
            UNION ALL SELECT 'popular', uid, mid, rank FROM judged, chart WHERE rank <= 20),
hit AS (SELECT source, uid, rank, n FROM entries JOIN liked USING (uid, mid) JOIN judged USING (uid)),
grid AS (SELECT source, CAST(k AS INTEGER) AS k FROM (VALUES ('als'), ('popular')) s(source), range(1, 21) r(k)),
total AS (SELECT count(*) AS users FROM judged)
SELECT g.source, g.k, count(h.uid) AS hits, count(DISTINCT h.uid) AS users_hit,
  count(h.uid) / (g.k * any_value(users)) AS precision, coalesce(sum(1.0::DOUBLE / h.n), 0) / any_value(users) AS recall
FROM grid g JOIN total ON users > 0 LEFT JOIN hit h ON h.source = g.source AND h.rank <= g.k GROUP BY g.source, g.k
"""
