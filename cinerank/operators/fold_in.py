"""Factors for new users from a fitted model: one regularised least-squares step with the movies held fixed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct movies of one user that one group of the first step holds.
SLICE_MOVIES = 4096


def _finite(x):
    return ~F.isnan(x) & (F.abs(x) < float("inf"))


def finite_items(item_factors: DataFrame) -> DataFrame:
    """Movies whose factor entries are all finite."""
    return item_factors.where(F.forall("features", _finite))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _sums(table: pa.Table) -> pa.Table:
    """What the normal equations need from some movies of one user."""
    items, n, score = _matrix(table["features"]), table["n"].to_numpy(), table["score"].to_numpy()
    return pa.table({"uid": table["uid"][:1], "n": [int(n.sum())], "gram": [((items.T * n) @ items).ravel()], "target": [score @ items]})


def _solver(reg: float):
    def solve(table: pa.Table) -> pa.Table:
        gram, target, n = _matrix(table["gram"]).sum(axis=0), _matrix(table["target"]).sum(axis=0), table["n"].to_numpy().sum()
        size = len(target)
        return pa.table({"uid": table["uid"][:1], "features": [np.linalg.solve(gram.reshape(size, size) + reg * n * np.eye(size), target)]})
    return solve


def fold_in_users(ratings: DataFrame, items: DataFrame, reg: float = 0.01) -> DataFrame:
    """``(uid, features)`` minimising squared error plus ``reg * n * |x|^2`` over each user's ``n`` usable ratings.

    Usable are rows with a finite score and a movie in ``items``; repeats
    count each time.  Users without any get no row.  A busy user's movies are
    summed in slices, so no task holds all of their vectors.
    """
    rows = ratings.where(_finite(F.col("score"))).groupBy("uid", "mid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("uid").orderBy("mid"))
    rows = rows.withColumn("slice", F.floor(place / SLICE_MOVIES))
    vectors = items.select("mid", F.col("features").cast("array<double>").alias("features"))
    sums = rows.join(vectors, "mid").groupBy("uid", "slice").applyInArrow(
        _sums, "uid bigint, n bigint, gram array<double>, target array<double>")
    return sums.groupBy("uid").applyInArrow(_solver(reg), "uid bigint, features array<double>")
