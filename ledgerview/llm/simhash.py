"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint has 64 bits, each the majority vote of the hashes of all word shingles.
Equal fingerprints are joined first, so copies count once from then on. To link the
others, the bits are cut into six blocks: fingerprints that differ in at most four bits
agree in two whole blocks at least. Those that agree in a pair of blocks form a shard, and
each shard gets a BK-tree, whose children are keyed by their Hamming distance to the
parent; a search with radius r at distance d follows only the edges d-r to d+r. Trees are
built where their shard's searches run, so nothing that grows with the corpus is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.columns import utf8_values
from ledgerview.operators.components import connected_components
from ledgerview.session import checkpoint_dir

SEED = 42
# First bit and width of the blocks.
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
MOST_BITS = len(BLOCKS) - 2
# Members of a shard that one tree holds; larger shards are cut into several.
TREE_SIZE = 20_000


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 of every ``width`` consecutive words, or of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = list(accumulate(map(len, words), lambda total, n: total + n + 1))
    starts = [0] + [e + 1 for e in ends[:len(words) - width]]
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[width - 1:])]


def majority(hashes: list[int]) -> int:
    """The bits that are set in more than half of the hashes."""
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 18):
        part = np.array(hashes[start:start + (1 << 18)], ">u8")
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprint_column(text: Column, width: int) -> Column:
    """A text's fingerprint as a bigint of the same 64 bits; 0 if it has no word or is NULL."""

    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [majority(shingle_hashes(t, width)) for t in utf8_values(batch)]
            yield pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprint(text)


def grow_trees(prints: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One BK-tree for each distinct value of ``roots``, the position of each member's
    first fellow. Returns each member's parent (its own position for a root) and its
    distance to it. All trees grow level by level together."""
    parent, distance = roots.copy(), np.zeros(len(prints), np.int64)
    going = np.flatnonzero(roots != np.arange(len(prints)))
    at = roots[going]
    while len(going):
        d = np.bitwise_count(prints[going] ^ prints[at]).astype(np.int64)
        order = np.argsort(at * 65 + d, kind="stable")
        going, at, d = going[order], at[order], d[order]
        first = np.ones(len(going), bool)
        first[1:] = (at[1:] != at[:-1]) | (d[1:] != d[:-1])
        child = going[first]
        parent[child], distance[child] = at[first], d[first]
        at = child[np.cumsum(first) - 1][~first]
        going = going[~first]
    return parent, distance


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a[i]`` and ``b[i]``; each position names its set's smallest one."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(nearer := root[root], root):
            root = nearer


def link_members(prints: np.ndarray, roots: np.ndarray, most_bits: int, at_once: int = 2_000_000) -> np.ndarray:
    """For each member the first one it is linked to, directly or over others of its tree.

    ``at_once`` bounds how many pairs of a search and a tree node are held in memory.
    """
    parent, distance = grow_trees(prints, roots)
    child = np.flatnonzero(parent != np.arange(len(prints)))
    edge = parent[child] * 65 + distance[child]
    order = np.argsort(edge, kind="stable")
    child, edge = child[order], edge[order]
    linked = np.arange(len(prints))
    sizes = np.bincount(roots, minlength=len(prints))[roots]
    share = np.cumsum(sizes) // at_once
    for searches in np.split(np.arange(len(prints)), np.flatnonzero(np.diff(share)) + 1):
        node = roots[searches]
        while len(searches):
            d = np.bitwise_count(prints[searches] ^ prints[node]).astype(np.int64)
            near = d <= most_bits
            linked = unite(linked, searches[near], node[near])
            low = np.searchsorted(edge, node * 65 + np.maximum(d - most_bits, 0))
            high = np.searchsorted(edge, node * 65 + np.minimum(d + most_bits, 64), "right")
            n = high - low
            searches = np.repeat(searches, n)
            node = child[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(searches))]
    return linked


def shard_links(most_bits: int):
    """Reads ``shard, part, print, node`` sorted by the first two; yields ``node, other``
    for members that their tree links, as few as connect them."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: np.ndarray) -> pa.RecordBatch:
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
            roots = np.flatnonzero(new)[np.cumsum(new) - 1]
            first = link_members(rows[:, 2].astype(np.uint64), roots, most_bits)
            found = first != np.arange(len(rows))
            return pa.RecordBatch.from_arrays([pa.array(rows[found, 3]), pa.array(rows[first[found], 3])], ["node", "other"])

        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
            if sum(map(len, held)) < 100_000:
                continue
            rows = np.concatenate(held)
            last = int((rows[:, :2] != rows[-1, :2]).any(axis=1).nonzero()[0].max(initial=-1)) + 1
            held = [rows[last:]]
            if last:
                yield linked(rows[:last])
        if held and len(rows := np.concatenate(held)):
            yield linked(rows)

    return link


def fingerprint_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links that connect all nodes of ``prints`` (``print, node``, distinct fingerprints)
    whose fingerprints differ in at most ``most_bits`` bits."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"fingerprints can be linked at 0 to {MOST_BITS} bits")
    block = [F.shiftrightunsigned("print", first).bitwiseAND((1 << width) - 1) for first, width in BLOCKS]
    shards = [F.lit(k << 32) + block[i] * 2048 + block[j] for k, (i, j) in enumerate(combinations(range(len(BLOCKS)), 2))]
    members = prints.select(F.explode(F.array(*shards)).alias("shard"), "print", "node")
    # Most shards have one member; the others are cut into parts of about half a tree, and
    # each tree holds two of them, so that any two members meet in one.
    crowded = members.groupBy("shard").count().where("count > 1").select(
        "shard", F.when(F.col("count") <= TREE_SIZE, 1).otherwise(F.ceil(F.col("count") * 2 / TREE_SIZE)).alias("parts"))
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    met = (members.join(crowded, "shard").withColumn("own", own)
           .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
           .where("parts = 1 OR met != own"))
    part = F.least("own", "met") * F.col("parts") + F.greatest("own", "met")
    trees = met.select("shard", part.alias("part"), "print", "node")
    return (trees.repartition("shard", "part").sortWithinPartitions("shard", "part", "node")
            .mapInArrow(shard_links(most_bits), "node long, other long"))


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4,
                          most_bits: int = 4) -> DataFrame:
    """``key, fingerprint, component_id`` for every row of ``docs``.

    Two documents are linked if their fingerprints over ``width``-word shingles differ in
    at most ``most_bits`` bits; a component is what links connect, and its id the smallest
    key in it. Texts without a word share the fingerprint 0. Rows with a NULL key keep
    their fingerprint and get no component.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(key).alias("node"), fingerprint_column(F.col(text), width).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("node").alias("node")).where("node IS NOT NULL").checkpoint()
    components = connected_components(fingerprint_links(distinct, most_bits))
    named = (distinct.join(components, "node", "left")
             .select("print", F.coalesce("component", "node").alias("component_id")))
    return prints.join(named, "print", "left").select(
        F.col("node").alias(key), F.col("print").alias("fingerprint"),
        F.when(F.col("node").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4, most_bits: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each component the row with the smallest key
    stays, as do rows with a NULL key."""
    groups = group_near_duplicates(docs, key, text, width, most_bits)
    repeats = groups.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(repeats, key, "left_anti").select(docs.columns)
