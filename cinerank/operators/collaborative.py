"""Collaborative filtering: matrix factorisation, predictions, recommendations, item similarity."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.columns import all_zero, dot, has_nan
from cinerank.operators.blocked import similar_pairs, squared_errors, top_k_products
from cinerank.session import materialize

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def training_rows(ratings: DataFrame) -> DataFrame:
    """Rating rows usable for training: every row with a non-NaN score, repeats included."""
    return ratings.where(~F.isnan("score")).select("uid", "mid", "score")


def check_int_ids(rows: DataFrame) -> None:
    """Matrix factorisation keys are 32-bit; fail loudly instead of silently wrapping ids."""
    bounds = rows.agg(F.min("uid"), F.max("uid"), F.min("mid"), F.max("mid")).first()
    if any(b is not None and not (INT_MIN <= b <= INT_MAX) for b in bounds):
        raise ValueError(f"user or movie ids outside the 32-bit range: {tuple(bounds)}")


# Each iteration sends a vector once to every block that needs it, so more
# blocks mean more to shuffle; a block keeps some ten bytes a row in memory.
ROWS_PER_ALS_BLOCK = 50_000_000
LEAST_ALS_BLOCKS = 8


def als_blocks(rows: DataFrame) -> int:
    """Blocks per side for a fit on ``rows``.

    They follow the number of rows alone: the blocks order the sums of a fit,
    so equal input gives equal factors on any cluster.
    """
    return max(LEAST_ALS_BLOCKS, -(-rows.count() // ROWS_PER_ALS_BLOCK))


def als_estimator(rank: int = 50, iterations: int = 5, reg: float = 0.01, seed: int = 42,
                  blocks: int = LEAST_ALS_BLOCKS):
    """Explicit-feedback ALS with ``blocks`` user blocks and item blocks (see ``als_blocks``)."""
    from pyspark.ml.recommendation import ALS

    return ALS(
        rank=rank, maxIter=iterations, regParam=reg, seed=seed, implicitPrefs=False,
        userCol="user", itemCol="item", ratingCol="score", coldStartStrategy="drop",
        numUserBlocks=blocks, numItemBlocks=blocks,
    )


def als_input(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("uid").cast("int").alias("user"), F.col("mid").cast("int").alias("item"), "score")


def train_als(ratings: DataFrame, rank: int = 50, iterations: int = 5, reg: float = 0.01, seed: int = 42):
    """Explicit-feedback ALS over all non-NaN rating rows; returns the fitted model."""
    rows = training_rows(ratings)
    check_int_ids(rows)
    return als_estimator(rank, iterations, reg, seed, als_blocks(rows)).fit(als_input(rows))


def model_factors(model) -> DataFrame:
    """``(side, id, features)`` rows of a fitted model's user and item factors."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("long").alias("id"), "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), F.col("id").cast("long").alias("id"), "features")
    return users.unionByName(items)


def user_factor_table(model) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("long").alias("uid"), "features")


def item_factor_table(model) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("long").alias("mid"), "features")


def predict_ratings(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Dot product of user and item factors for each ``(uid, mid)``; pairs lacking a side give no row."""
    u = user_factors.select("uid", F.col("features").alias("uf"))
    i = item_factors.select("mid", F.col("features").alias("itf"))
    return pairs.join(u, "uid").join(i, "mid").select("uid", "mid", dot("uf", "itf").alias("prediction"))


def rated_lists(ratings: DataFrame) -> DataFrame:
    """Each user's movies and scores that are not NaN, repeats included, as one row ``(uid, rated)``."""
    return training_rows(ratings).groupBy("uid").agg(F.collect_list(F.struct("mid", "score")).alias("rated"))


def model_error(rated: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Root-mean-square error of a model over ``rated_lists`` and the number of predictions; one row.

    Ratings that lack a factor or have a NaN prediction do not count.
    """
    users = rated.join(user_factors.select("uid", "features"), "uid")
    totals = squared_errors(users, item_factors, "mid").agg(F.sum("sse").alias("sse"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return totals.select(F.sqrt(F.try_divide("sse", "n")).alias("rmse"), "n")


def rating_rmse(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Root-mean-square error over rating rows that have a non-NaN score and prediction; one row."""
    return model_error(rated_lists(ratings), user_factors, item_factors)


def user_recommendations(raters: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
                         catalog: DataFrame, k: int = 20) -> DataFrame:
    """Best ``k`` catalogue movies per rater by predicted score, keeping only scores above zero.

    Already-rated movies stay in.  The catalogue filter is applied before the top-k.
    """
    users = user_factors.join(raters.select("uid").distinct(), "uid", "left_semi")
    items = item_factors.join(catalog.select("mid").distinct(), "mid", "left_semi")
    best = top_k_products(users, "uid", items, "mid", k=k, threshold=0.0)
    return best.select(F.col("left_id").alias("uid"), "rank", F.col("right_id").alias("rid"), "r")


def usable_items(item_factors: DataFrame) -> DataFrame:
    """Item vectors that define a cosine: no NaN entry and not all zero."""
    return item_factors.where(~has_nan("features") & ~all_zero("features"))


def item_similarity(item_factors: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Every ordered pair of different items whose factor cosine is strictly above ``threshold``."""
    pairs = similar_pairs(usable_items(item_factors), "mid", threshold)
    return pairs.select(F.col("left_id").alias("mid"), F.col("right_id").alias("rid"), "r")


FITS_AT_ONCE = 4


def grid_rmse(ratings: DataFrame, ranks: Sequence[int], regs: Sequence[float], iterations: int = 5,
              seed: int = 42, validation: DataFrame | None = None) -> list[tuple[int, float, float]]:
    """RMSE of one ALS fit per grid point, rank outer and reg inner, in the order given.

    The error is measured on the training rows themselves unless
    ``validation`` rows are given; pairs the model has not seen are skipped.
    """
    rows = training_rows(ratings)
    check_int_ids(rows)
    rated = materialize(rated_lists(ratings if validation is None else validation))
    data = als_input(rows).persist()
    try:
        blocks = als_blocks(rows)

        def error(point: tuple[int, float]) -> tuple[int, float, float]:
            rank, reg = point
            model = als_estimator(rank, iterations, reg, seed, blocks).fit(data)
            rmse = model_error(rated, user_factor_table(model), item_factor_table(model)).first().rmse
            return int(rank), float(reg), float(rmse) if rmse is not None else float("nan")

        # A fit is many short stages; others fill the cores that it leaves idle.
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            return list(pool.map(inheritable_thread_target(rows.sparkSession)(error), [(rank, reg) for rank in ranks for reg in regs]))
    finally:
        data.unpersist()
