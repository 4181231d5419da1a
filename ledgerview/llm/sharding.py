"""Sharding with the same mixture of sources in every shard.

Rows are shuffled within their source by a seeded hash and ranked; the rank over the
source's size is a row's place between 0 and 1. Each source's places are shifted by a
fraction of their distance, also from a seeded hash, so that sources of a single row or
a few spread over the whole sequence. Sorted by place, all sources are interleaved in
proportion, so any equal cut of the sequence holds each source's share. Ranks come from
bucket counts and the order inside a bucket: neither a source nor the whole table is ever
sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.session import checkpoint_dir

# Buckets that a source's rows and the interleaved sequence are ranked in.
SOURCE_BUCKETS = 4096
PLACE_BUCKETS = 16_384


def position(rows: DataFrame, group: list[str], bucket: str, order: list[str | Column], name: str, size: str) -> DataFrame:
    """``rows`` with their position from 0 within ``group`` and the group's ``size``, for an
    order that ``bucket`` agrees with."""
    counts = rows.groupBy(*group, bucket).agg(F.count("*").alias("_n"))
    every = Window.partitionBy(*group)
    before = F.sum("_n").over(every.orderBy(bucket)) - F.col("_n")
    offsets = counts.select(*group, bucket, before.alias("_before"), F.sum("_n").over(every).alias(size))
    inside = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order)) - 1
    return rows.withColumn("_inside", inside).join(offsets, [*group, bucket]).withColumn(
        name, F.col("_before") + F.col("_inside")).drop("_inside", "_before")


def interleave(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each.

    Shards differ by one row at most, and a source's rows in them by about two; among many
    small sources, which fall into shards by chance, by about the root of their number in a
    shard. NULL is a source of its own. The hash of ``key`` and ``seed`` decides the order; rows that share
    a key are ordered by their other columns. Columns of these two names are replaced.
    Text is best left out here and joined by key where shards are written.
    """
    checkpoint_dir(rows.sparkSession)
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    named = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    shuffled = rows.select(*columns, named.alias("_source"), F.xxhash64(F.lit(seed), key).alias("_shuffled"),
                           F.xxhash64(*columns).alias("_row"))
    shuffled = shuffled.withColumn("_bucket", F.floor(F.col("_shuffled") / (2.0 ** 64 / SOURCE_BUCKETS)))
    ranked = position(shuffled, ["_source"], "_bucket", ["_shuffled", "_row"], "_rank", "_size")
    shift = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("shift"), "_source"), 11) / 2.0 ** 53
    placed = ranked.withColumn("_place", (F.col("_rank") + shift) / F.col("_size"))
    placed = placed.select(*columns, "_source", "_row", "_place", F.lit(0).alias("_all"),
                           F.floor(F.col("_place") * PLACE_BUCKETS).alias("_cell")).checkpoint()
    # A bounded table of cells is all that is counted through in one task.
    at = position(placed, ["_all"], "_cell", ["_place", "_source", "_row"], "_at", "_total")
    shard = F.expr(f"(_at * {shards}) div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (at.withColumn("shard", shard).withColumn("slot", F.col("_at") - first)
            .select(*columns, F.col("shard").cast("int").alias("shard"), "slot"))
