"""cinerank: a movie recommendation analytics engine on Apache Spark.

From a movie catalog, rating rows, tag rows and a users table it computes
popularity statistics and genre leaderboards, matrix-factorisation
recommendations and item similarity, content similarity and fuzzy search,
hybrid and cold-start feeds, and a per-user list re-ranked as ratings stream
in.  Every operator is a function from DataFrames to a DataFrame; jobs that
store results live in :mod:`cinerank.plans` and :mod:`cinerank.streaming`.
"""

__all__ = ["schemas"]
