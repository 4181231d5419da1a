"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def at_most(rows: DataFrame, limit: int, *key: Column) -> DataFrame:
    """All rows if there are at most ``limit``, else about ``limit`` of them.

    Rows are chosen by a hash of ``key``, so every run picks the same ones, and the
    choice is a filter: nothing is sorted or gathered.
    """
    share = limit / max(limit, rows.count())
    return rows if share == 1 else rows.where(F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(1_000_000)) < int(share * 1_000_000))


def at_most_each(rows: DataFrame, limit: int, group: str, *key: Column) -> DataFrame:
    """Like ``at_most``, for each value of ``group`` on its own: small groups stay whole."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("_size"))
    chance = F.pmod(F.xxhash64(F.lit("sample"), *key), F.lit(1_000_000))
    return rows.join(F.broadcast(sizes), group).where(chance * F.col("_size") < limit * 1_000_000).drop("_size")
