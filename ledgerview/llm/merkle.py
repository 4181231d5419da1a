"""A Merkle tree over the rows of a dataset, with a proof for each row.

Each group of rows, such as a source, has a tree of its own, and the groups' roots are the
leaves of a tree above them. A node is the digest of up to ``FANOUT`` consecutive children.
Whoever holds the root can check a single row by its proof: the digests beside the row's
path, level by level.

Trees grow from the leaves by grouping. Proofs come from pointer jumping: every node holds
the digests beside its own path up to some ancestor, at first its parent. A self-join appends
what that ancestor holds and moves on to the ancestor's ancestor, so the distance doubles each
time and a few joins reach the root. Only nodes high enough to be pointed at take part on the
other side, which shrinks it as the number of rows that share an ancestor grows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerview.session import checkpoint_dir, shuffle_partitions

FANOUT = 16
# The tree above the groups' own trees, whose names are not empty.
TOP = ""
PROOF = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hex digits."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(values: list[Column]) -> Column:
    """A row's digest. Each value goes in as its length in bytes, a colon and itself, NULL as
    ``-``, so no two different rows look alike."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to. It equals the true root only if the leaf is
    the one that the proof was made for."""
    return F.aggregate(proof, leaf, lambda d, beside: digest(F.concat(beside["before"], d, beside["after"])))


def proof_digest(proof: Column) -> Column:
    """One digest for all digests in a proof, from the leaf's level up, left to right."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``at``, their place from 0 within ``tree``, and the tree's ``size``.

    Rows are sorted in ranges, so a large tree is spread over many tasks. A tree's first row
    in each range and its rows before that range come from a table of counts.
    """
    sorted_rows = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), "tree", *order)
    slot = F.monotonically_increasing_id()
    placed = (sorted_rows.sortWithinPartitions("tree", *order).withColumn("_slot", slot)
              .withColumn("_range", F.shiftright("_slot", 33)).checkpoint())
    counts = placed.groupBy("tree", "_range").agg(F.min("_slot").alias("_first"), F.count("*").alias("_n"))
    every = Window.partitionBy("tree")
    starts = counts.select(
        "tree", "_range", (F.sum("_n").over(every.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(every).alias("size"))
    return placed.join(starts, ["tree", "_range"]).withColumn("at", F.col("_slot") + F.col("_shift")).drop(
        "_slot", "_range", "_shift")


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The levels above ``leaves`` (``tree, at, size, digest, height``), lowest first. A node
    lists its ``children``; a tree ends where a level has one node of it."""
    levels = []
    below, largest = leaves, leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        parent = F.expr(f"at div {FANOUT}")
        children = F.transform(F.array_sort(F.collect_list(F.struct("at", "digest"))), lambda c: c["digest"])
        below = (below.where("size > 1").groupBy("tree", parent.alias("at"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"))
                 .agg(children.alias("children"), (F.max("height") + 1).alias("height"))
                 .withColumn("digest", digest(F.array_join("children", "")))
                 .withColumn("level", F.lit(len(levels) + 1)).checkpoint())
        levels.append(below)
        largest = -(-largest // FANOUT)
    return levels


def beside(children: Column, place: Column) -> Column:
    """The digests before and after one of a node's children."""
    return F.struct(F.array_join(F.slice(children, 1, place), "").alias("before"),
                    F.array_join(F.slice(children, place + 2, FANOUT), "").alias("after"))


def node(tree: Column, level: Column, at: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), at.cast("long").alias("at"))


def steps_up(levels: list[DataFrame]) -> list[DataFrame]:
    """One step of a path for each child of these nodes: from ``node`` ``up`` to its parent."""
    return [parents.select("tree", "level", "at", "children", "height", F.posexplode("children").alias("place", "child")).select(
        node(F.col("tree"), F.col("level") - 1, F.col("at") * FANOUT + F.col("place")).alias("node"),
        node(F.col("tree"), F.col("level"), F.col("at")).alias("up"),
        F.array(beside(F.col("children"), F.col("place"))).alias("proof"),
        F.lit(None).cast("string").alias("subroot"), F.lit(None).cast("string").alias("root"),
        (F.col("height") - 1).alias("height")) for parents in levels]


def prove(rows: DataFrame, leaf: str, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds the rows' digests. A tree takes the rows of one value of ``group`` by
    ``order``, then by digest, so rows that repeat each other may change places but not the
    root. NULL is a group of its own, and the first. ``proof`` has one entry for each level, with
    the digests ``before`` and ``after`` the path. Other columns are kept, except those of
    these three names, which are replaced. No rows have no root. Leave out texts here; their
    digests are enough.
    """
    checkpoint_dir(rows.sparkSession)
    columns = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    packed = rows.select(tree.alias("tree"), F.col(leaf).alias("digest"), F.lit(0).alias("height"),
                         F.struct(*columns).alias("row"), *[F.col(c).alias(f"_order{i}") for i, c in enumerate(order)])
    packed = packed.checkpoint()
    leaves = numbered(packed, [f"_order{i}" for i in range(len(order))] + ["digest"]).checkpoint()
    levels = grow(leaves.select("tree", "at", "size", "digest", "height"))

    # Each group's root, in order of the groups, is a leaf of the tree above them.
    ends = [level.where("size = 1").select("tree", "level", "digest", "height") for level in
            [leaves.withColumn("level", F.lit(0)), *levels]]
    roots = reduce(DataFrame.unionByName, ends).select(
        F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "level", "digest", (F.col("height") + 1).alias("height"))
    roots = numbered(roots, ["group"]).checkpoint()
    top = grow(roots)
    entered = roots.select(
        node(F.col("group"), F.col("level"), F.lit(0)).alias("node"), node(F.lit(TOP), F.lit(0), F.col("at")).alias("up"),
        F.array().cast(PROOF).alias("proof"),
        F.col("digest").alias("subroot"), F.lit(None).cast("string").alias("root"), (F.col("height") - 1).alias("height"))
    root = [level.where("size = 1").select(
        node(F.lit(TOP), F.col("level"), F.lit(0)).alias("node"), F.lit(None).cast(entered.schema["up"].dataType).alias("up"),
        F.array().cast(PROOF).alias("proof"), F.lit(None).cast("string").alias("subroot"),
        F.col("digest").alias("root"), "height") for level in [roots.drop("level").withColumn("level", F.lit(0)), *top]]
    # The lowest level of the groups' trees has as many steps as there are rows; they join last.
    nodes = reduce(DataFrame.unionByName, [entered, *root, *steps_up(levels[1:]), *steps_up(top)]).checkpoint()

    distance, height = 1, nodes.agg(F.max("height")).first()[0] or 0
    while distance <= height:
        held = nodes.where(F.col("height") >= distance).select(
            F.col("node").alias("up"), F.col("up").alias("_up"), F.col("proof").alias("_proof"),
            F.col("subroot").alias("_subroot"), F.col("root").alias("_root"))
        nodes = nodes.join(held, "up", "left").select(
            "node", F.col("_up").alias("up"), F.concat("proof", F.coalesce("_proof", F.array().cast(PROOF))).alias("proof"),
            F.coalesce("subroot", "_subroot").alias("subroot"), F.coalesce("root", "_root").alias("root"), "height").checkpoint()
        distance *= 2

    # A row's parent, or the row itself where it is alone in its group, knows the way from there.
    alone = F.col("size") == 1
    parent = node(F.col("tree"), F.when(alone, 0).otherwise(1), F.expr(f"at div {FANOUT}"))
    paths = nodes.select("node", "proof", "subroot", "root")
    if levels:
        runs = levels[0].select(node(F.col("tree"), F.col("level"), F.col("at")).alias("node"), "children")
        paths = paths.join(runs, "node", "left")
    else:
        paths = paths.withColumn("children", F.array().cast("array<string>"))
    found = leaves.withColumn("node", parent).join(paths, "node")
    own = F.when(~alone, F.array(beside(F.col("children"), (F.col("at") % FANOUT).cast("int")))).otherwise(F.array().cast(PROOF))
    return found.select("row.*", "subroot", "root", F.concat(own, "proof").alias("proof"))
