"""Properties of the matrix-factorisation jobs, whose exact factors depend on the solver."""

import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import collaborative as cf
from cinerank.plans import collaborative as plans


@pytest.fixture(scope="module")
def planted(spark):
    """Scores generated from a rank-3 matrix on a random half of a 60 x 40 grid."""
    rng = np.random.default_rng(11)
    u, v = rng.normal(size=(60, 3)), rng.normal(size=(40, 3))
    full = u @ v.T
    rows = [(i, 1000 + j, float(full[i, j]), 0) for i in range(60) for j in range(40) if rng.random() < 0.5]
    return spark.createDataFrame(rows, "uid bigint, mid bigint, score double, timestamp bigint"), full


def test_als_recovers_a_planted_low_rank_matrix(spark, planted):
    ratings, full = planted
    model = cf.train_als(ratings, rank=3, iterations=15, reg=0.001, seed=1)
    users, items = cf.user_factor_table(model), cf.item_factor_table(model)
    everything = spark.createDataFrame([(i, 1000 + j) for i in range(60) for j in range(40)], "uid bigint, mid bigint")
    pred = {(r.uid, r.mid): r.prediction for r in cf.predict_ratings(everything, users, items).collect()}
    err = [(pred[(i, 1000 + j)] - full[i, j]) ** 2 for i in range(60) for j in range(40)]
    assert math.sqrt(sum(err) / len(err)) < 0.25 * full.std()


def test_train_als_factors(spark, tiny_dir):
    factors = plans.train_als(spark, tiny_dir)
    ratings = spark.read.parquet(f"{tiny_dir}/ratings.parquet").where(~F.isnan("score"))
    assert factors.where(F.size("features") != 50).count() == 0
    assert factors.where(F.exists("features", lambda x: F.isnan(x))).count() == 0
    assert factors.where("side = 'user'").count() == ratings.select("uid").distinct().count()
    assert factors.where("side = 'item'").count() == ratings.select("mid").distinct().count()
    u = factors.where("side = 'user'").select(F.col("id").alias("uid"), "features")
    i = factors.where("side = 'item'").select(F.col("id").alias("mid"), "features")
    rmse = cf.rating_rmse(ratings, u, i).first().rmse
    std = ratings.agg(F.stddev_pop("score")).first()[0]
    assert rmse < std
    again = plans.train_als(spark, tiny_dir)
    assert factors.exceptAll(again).count() == 0


def test_offline_job_lists(spark, tiny_dir):
    recs = plans.train_offline_recommendations(spark, tiny_dir)
    movies = spark.read.parquet(f"{tiny_dir}/movies.parquet").select("mid")
    flat = recs.select("uid", F.posexplode("recs").alias("pos", "e"))
    assert flat.groupBy("uid").count().where("count > 20").count() == 0
    assert flat.where("e.r <= 0").count() == 0
    assert flat.select(F.col("e.rid").alias("mid")).join(movies, "mid", "left_anti").count() == 0
    ordered = recs.select(F.transform("recs", lambda e: F.struct((-e["r"]).alias("k"), e["rid"])).alias("keys"))
    assert ordered.where(F.col("keys") != F.array_sort("keys")).count() == 0


def test_tuning_grid(spark, tiny_dir):
    ratings = spark.read.parquet(f"{tiny_dir}/ratings.parquet")
    grid = plans.tune_grid(spark, ratings, ranks=(4, 8), regs=(1.0, 0.001), iterations=5).collect()
    assert len(grid) == 4 and sum(r.is_best for r in grid) == 1
    best = min(grid, key=lambda r: r.rmse)
    assert [r for r in grid if r.is_best][0].rmse == best.rmse
    for rank in (4, 8):
        by_reg = {r.reg: r.rmse for r in grid if r.als_rank == rank}
        assert by_reg[0.001] <= by_reg[1.0] + 0.05


def test_holdout_error(spark, tiny_dir):
    row = plans.als_holdout_rmse(spark, tiny_dir).first()
    total = row.n_train + row.n_test
    assert abs(row.n_test / total - 0.2) <= 0.02
    assert 0 < row.n_scored <= row.n_test
    assert math.isfinite(row.train_rmse) and math.isfinite(row.test_rmse) and row.train_rmse < row.test_rmse


def test_more_ratings_do_not_mean_more_copies_of_every_vector():
    rows = lambda n: SimpleNamespace(count=lambda: n)
    assert cf.als_blocks(rows(55_000_000)) == cf.als_blocks(rows(1_000)) == cf.LEAST_ALS_BLOCKS
    assert cf.als_blocks(rows(1_000_000_000)) == 20


def test_ratings_do_not_carry_vectors_through_a_shuffle(spark, tiny_dir):
    plan = plans.rating_rmse(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # users with their lists; no join of single ratings with items
