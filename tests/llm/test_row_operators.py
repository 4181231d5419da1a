"""Sharding and top-k search against what they promise."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from ledgerview.llm import jobs, sharding, top_k
from tests.conftest import data_dir


def test_every_shard_has_the_mixture(spark):
    source = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 == 1, None).otherwise(F.concat(F.lit("s"), F.col("id") % 7))
    rows = spark.range(5003).select(F.col("id").alias("doc_id"), source.alias("source"), F.lit(9).alias("slot"))
    found = sharding.interleave(rows, 16).cache()
    sizes = found.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert len(sizes) == 16 and {r.n for r in sizes} <= {312, 313}
    assert all(r.last == r.n - 1 == r.slots - 1 for r in sizes)
    spread = found.groupBy("source").pivot("shard").count().fillna(0).collect()
    assert all(max(r[1:]) - min(r[1:]) <= 2 for r in spread)
    assert sharding.interleave(rows.limit(0), 16).count() == 0


def test_sources_of_one_row_spread_over_all_shards(spark):
    source = F.when(F.col("id") % 3 == 0, F.concat(F.lit("page"), "id")).otherwise("large")
    rows = spark.range(12_000).select(F.col("id").alias("doc_id"), source.alias("source"))
    found = sharding.interleave(rows, 16).where("source = 'large'").groupBy("shard").count().collect()
    assert len(found) == 16 and all(400 < r["count"] < 600 for r in found)  # 500 on average


def test_top_k_equals_brute_force_on_odd_vectors(spark):
    root = data_dir("odd")
    rows = spark.read.parquet(os.path.join(root, "embeddings.parquet")).collect()
    good = sorted((r.vec_id, [int(np.floor(64 * x)) for x in r.embedding]) for r in rows
                  if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding))
    want = set()
    for q, v in good:
        if q % 20 == 0:
            scored = sorted((-int(np.dot(v, w)), i) for i, w in good if i != q)[:20]
            want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    assert {tuple(r) for r in jobs.nearest_vectors(spark, root).collect()} == want


def test_top_k_with_ties_short_vectors_and_few_rows(spark):
    rows = [(i, [1, 2]) for i in range(50)] + [(50, [3]), (51, None), (None, [9, 9]), (52, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_k.search(vectors, F.col("vec_id").isin(7, 52), 5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 7] == [0, 1, 2, 3, 4]
    assert [(r.vec_id, r.score) for r in found if r.query_id == 52] == [(i, 0) for i in range(5)]
    few = top_k.search(vectors.where("vec_id < 3"), F.col("vec_id") == 0, 5).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert top_k.search(vectors.limit(0), F.lit(True), 5).count() == 0
