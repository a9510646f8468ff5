"""Logs stored as folders, line ends after numbers, and times far from now."""

import os

import pytest
from pyspark.sql import functions as F

from cinerank.functions.columns import decimal_double, epoch_year_month, jtrim, strict_long
from cinerank.operators.users import split_genre_choice
from cinerank.plans import requests


def test_numbers_end_where_the_text_ends(spark):
    texts = ["12", "12\r", "12\n", "12 ", " 12"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_long("t"), decimal_double("t")).collect()
    assert [tuple(r) for r in rows] == [(12, 12.0)] + [(None, None)] * 4


def test_trim_and_genre_parts_keep_line_separators(spark):
    row = spark.createDataFrame([("x  ", "a|b|\n")], "t string, g string").select(jtrim("t"), split_genre_choice(F.col("g"))).first()
    assert tuple(row) == ("x  ", ["a", "b", "\n"])


def test_month_of_far_times(spark):
    times = [0, -1, 1_700_000_000, 32_503_680_000, 1_700_000_000_000_000]
    rows = spark.createDataFrame([(t,) for t in times], "t bigint").select(epoch_year_month("t")).collect()
    assert [r[0] for r in rows] == [197001, 196912, 202311, 300001, None]


def test_rating_history_of_asked_names(spark, tmp_path):
    tables = {
        "users": ([(1, "ann", True, []), (1, "Bob", True, []), (2, "cy", True, [])], "uid bigint, username string, is_first boolean, genres array<string>"),
        "ratings": ([(1, 7, 3.0, 10), (1, 7, float("nan"), 10), (1, 5, 1.0, 20), (2, 5, 1.0, 20)], "uid bigint, mid bigint, score double, timestamp bigint"),
        "history_requests": ([("ann",), ("ann",), ("bob",), (None,)], "username string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = requests.user_rating_history(spark, str(tmp_path)).orderBy("rank").collect()
    assert [(r.username, r.rank, r.mid, str(r.score)) for r in found] == [("ann", 1, 5, "1.0"), ("ann", 2, 7, "nan"), ("ann", 3, 7, "3.0")]
