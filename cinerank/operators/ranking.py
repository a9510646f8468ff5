"""Ranking helpers: per-group top-k and numbered global top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    k: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, ... within each group of ``keys`` by ``order``; keep ranks up to ``k``.

    Filtering directly on ``row_number`` lets Spark plan a partial group limit
    before the shuffle, so a hot group reaches its reducer already cut to ``k``
    rows per map task.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


SCORE_DIGITS = 9


def score_desc(c: str = "r") -> Column:
    """Descending order on a summed score, rounded to 9 decimals first.

    Sums of the same terms in a different order differ in their last bits;
    rounding lets mathematically equal scores tie, so the id tie-break decides.
    """
    return F.round(F.col(c), SCORE_DIGITS).desc()


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed take-ordered), numbered from 1."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
