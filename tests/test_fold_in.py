"""Folded-in users against least squares in NumPy, and neighbour recall on trained factors."""

import numpy as np
import pytest

from cinerank.operators import collaborative as cf, fold_in


@pytest.mark.parametrize("slice_movies", [4096, 3])
def test_folded_in_users_solve_least_squares(spark, monkeypatch, slice_movies):
    monkeypatch.setattr(fold_in, "SLICE_MOVIES", slice_movies)
    rng = np.random.default_rng(1)
    vectors = {m: rng.normal(size=4).astype(np.float32) for m in range(12)}
    vectors[11][2] = np.inf
    ratings = [(u, int(m), float(s)) for u in (1, 2) for m, s in zip(rng.integers(0, 13, 30), rng.integers(1, 6, 30))]
    ratings += [(1, 3, float("nan")), (3, 11, 4.0), (4, 3, float("inf"))]
    items = fold_in.finite_items(spark.createDataFrame([(m, v.tolist()) for m, v in vectors.items()], "mid bigint, features array<float>"))
    found = {r.uid: r.features for r in fold_in.fold_in_users(spark.createDataFrame(ratings, "uid bigint, mid bigint, score double"), items).collect()}
    assert set(found) == {1, 2}
    for uid, got in found.items():
        rows = [(vectors[m].astype(float), s) for u, m, s in ratings if u == uid and m < 11 and np.isfinite(s)]
        y, s = np.array([v for v, _ in rows]), np.array([s for _, s in rows])
        assert np.allclose(got, np.linalg.solve(y.T @ y + 0.01 * len(s) * np.eye(4), y.T @ s))
