"""Joins: membership filters and top-k restrictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_matching(df: DataFrame, keys: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Rows of ``df`` whose ``left_on`` equals some ``right_on`` of ``keys``; null never matches.
    Repeated rows of ``df`` all stay, repeated keys add nothing (a left semi join)."""
    return df.join(keys.select(F.col(right_on).alias("_key")),
                   F.col(left_on) == F.col("_key"), "left_semi")


def drop_matching(df: DataFrame, keys: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Rows of ``df`` whose ``left_on`` is null or equals no ``right_on`` (a null-aware anti
    join written as a plain left anti join)."""
    return df.join(keys.select(F.col(right_on).alias("_key")),
                   F.col(left_on) == F.col("_key"), "left_anti")


def top_keys_filter(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among the keys of a top-k result. The top-k side has at
    most k rows by construction, so broadcasting it is safe."""
    return df.join(F.broadcast(top.select(key).distinct()), key, "left_semi")
