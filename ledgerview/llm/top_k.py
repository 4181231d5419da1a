"""Exact top-k search by inner product, for many queries at once.

Every query is scored against every vector. Instead of keeping candidates, tasks count
scores in histograms, and a few rounds of finer ones locate each query's k-th best score.
A last scan returns what lies above it, and ties by smallest id.

Queries are dealt into blocks and vectors into groups. Each block meets each group in one
sorted stream, queries first, so a task holds one block and one batch of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.session import checkpoint_dir, shuffle_partitions

QUERY_BLOCK = 8192
BINS = 1024


def quantize(vector: Column, levels: int = 64) -> Column:
    """Components as whole numbers, ``floor(levels * x)``. NULL for a vector that is NULL
    or holds a NULL, infinite or not-a-number component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * levels)))


def matrix(values: pa.ListArray, width: int, exact: type) -> np.ndarray:
    """One row per vector; shorter ones are filled up with zeros."""
    lengths = values.value_lengths().to_numpy()
    flat = values.flatten().to_numpy().astype(exact)
    if len(lengths) and (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width), exact)
    out[np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths])] = flat
    return out


class Histogram:
    """Counts a block's scores from each query's ``low`` up to ``low + reach`` in bins of
    ``step``; ``above`` scores are known to lie higher."""

    def __init__(self, queries: dict[str, np.ndarray], k: int, step: int, reach: int):
        self.q, self.k, self.step, self.reach = queries, k, step, reach
        self.counts = np.zeros((len(queries["id"]), BINS), np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        height = scores - self.q["low"][:, None]
        counted = (height >= 0) & (height < self.reach) & (ids != self.q["id"][:, None])
        flat = (height // self.step + np.arange(len(scores))[:, None] * BINS)[counted].astype(np.int64)
        self.counts += np.bincount(flat, minlength=self.counts.size).reshape(self.counts.shape)

    def rows(self) -> list[np.ndarray]:
        """``id, bin, n``. The k-th best of all can't lie below the k-th best counted here,
        so the bins below that one are left out."""
        better = self.counts[:, ::-1].cumsum(axis=1)[:, ::-1] - self.counts
        row, found = np.nonzero((self.counts > 0) & (better < (self.k - self.q["above"])[:, None]))
        return [self.q["id"][row], found, self.counts[row, found]]


class Best:
    """Collects scores above each query's k-th best, ``low``, and as many ties as it needs."""

    def __init__(self, queries: dict[str, np.ndarray], k: int):
        self.q, self.k = queries, k
        self.found = [np.zeros((0, 3), np.int64)]

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        ids, scores = ids[order], scores[:, order]
        own, low = ids == self.q["id"][:, None], self.q["low"][:, None]
        tied = (scores == low) & ~own
        tied &= tied.cumsum(axis=1) <= (self.k - self.q["above"])[:, None]
        row, at = np.nonzero(tied | (scores > low) & ~own)
        self.found.append(np.stack([self.q["id"][row], ids[at], scores[row, at].astype(np.int64)], axis=1))

    def rows(self) -> list[np.ndarray]:
        return list(np.concatenate(self.found).T)


def scan(batches: Iterator[pa.RecordBatch], collector: Callable, names: list[str], width: int, exact: type
         ) -> Iterator[pa.RecordBatch]:
    """Feeds each block's scores to a ``collector`` and yields its rows. The stream is sorted
    by ``block, share, candidate``: a block's queries, then the vectors that they meet."""
    pair, held, collected, block = None, [], None, None
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("block", "share", "candidate")], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            part = batch.slice(a, b - a)
            if pair != (now := tuple(keys[a, :2])):
                if collected:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in collected.rows()], names)
                pair, held, collected = now, [], None
            if not keys[a, 2]:
                held.append(part)
            elif held or collected:
                if held:
                    queries = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    collected = collector({c: queries[c].to_numpy() for c in ("id", "low", "above")})
                    block, held = matrix(queries["values"], width, exact), []
                step = max(1, 4_000_000 // len(block))
                for start in range(0, len(part), step):
                    some = part.slice(start, step)
                    collected.add(some["id"].to_numpy(), block @ matrix(some["values"], width, exact).T)
    if collected:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in collected.rows()], names)


def search(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row with ``is_query`` the ``k`` other rows
    with the highest inner product, ties to the smaller id; all rows, if there are fewer.

    ``vector`` is an array of whole numbers. Rows with a NULL key or vector take no part,
    and missing components of shorter vectors count as 0. Of rows that share a key one, with
    the largest vector, is searched and found.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = (vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
            .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("values"),
                    F.coalesce(is_query, F.lit(False)).alias("asks"))
            .groupBy("id").agg(F.max("values").alias("values"), F.max("asks").alias("asks")).checkpoint())
    squares = F.aggregate("values", F.lit(0).cast("double"), lambda total, x: total + x.cast("double") * x)
    n, n_queries, width, bound = rows.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("values")), F.max(squares)).first()
    bound = int(bound or 0) + 1
    exact = np.float64 if bound < 1 << 53 else np.int64
    blocks = max(1, ceil(n_queries / QUERY_BLOCK))
    # Enough pairs to keep all tasks busy, but no share much smaller than a block.
    shares = max(1, min(ceil(shuffle_partitions(spark) / blocks), ceil(n / QUERY_BLOCK)))

    def dealt(to: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(to)).cast("int")

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    none = F.lit(0).cast("long")
    candidates = rows.select(all_of(blocks).alias("block"), dealt(shares).alias("share"), F.lit(1).alias("candidate"),
                             "id", "values", none.alias("low"), none.alias("above"))

    def scanned(state: DataFrame, collector: Callable, schema: str) -> DataFrame:
        queries = (rows.where("asks").join(state, "id")
                   .select(dealt(blocks).alias("block"), all_of(shares).alias("share"), F.lit(0).alias("candidate"),
                           "id", "values", "low", "above"))
        order = ["block", "share", "candidate"]
        names = [field.split()[0] for field in schema.split(", ")]
        return (queries.unionByName(candidates).repartition("block", "share").sortWithinPartitions(*order)
                .mapInArrow(partial(scan, collector=collector, names=names, width=width or 0, exact=exact), schema))

    state = rows.where("asks").select("id", F.lit(-bound).cast("long").alias("low"), none.alias("above"))
    step = 2 * bound + 1
    while step > 1:
        reach, step = step, ceil(step / BINS)
        counts = scanned(state, partial(Histogram, k=k, step=step, reach=reach), "id long, bin long, n long")
        counts = counts.groupBy("id", "bin").agg(F.sum("n").alias("n"))
        better = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin"))) - F.col("n")
        # The lowest bin with fewer than k scores above it holds the k-th best.
        at = (counts.select("id", "bin", better.alias("better")).join(state, "id")
              .where(F.col("above") + F.col("better") < k).groupBy("id")
              .agg(F.min(F.struct("bin", "better")).alias("at")))
        state = state.join(at, "id").select(
            "id", (F.col("low") + F.col("at.bin") * step).alias("low"), (F.col("above") + F.col("at.better")).alias("above")
        ).checkpoint()
    best = scanned(state, partial(Best, k=k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
