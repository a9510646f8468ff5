"""Approximate statistics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import approx
from cinerank.sources.tables import Tables


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_raters(Tables(spark, tables_dir).ratings)


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_users(Tables(spark, tables_dir).ratings)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_score_quantiles(Tables(spark, tables_dir).ratings)


def approx_item_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_item_neighbors(Tables(spark, tables_dir).item_factors, k=20, threshold=0.6)
