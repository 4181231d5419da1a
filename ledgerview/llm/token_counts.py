"""Token counts that follow edits.

A document's pre-tokens are kept as the leaves of a segment tree, 32 to a leaf, with the
characters and tokens below each node. After an edit only the leaves it touches are cut
into pre-tokens and encoded again, from the leaf before the edit, whose last pre-token may
have changed, until a new pre-token ends where an old leaf began. All other leaves are
taken over, and the root has the new count.

A tree is stored as one binary value next to its document: two rows of unsigned 32-bit
integers, characters and tokens, in heap order (the root at 1, the children of i at 2i and
2i+1, the leaves last).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.bpe import SPLIT_PATTERN, Encoder, Vocabulary, load_vocabulary
from ledgerview.llm.columns import text_slices, text_values

LEAF = 32


def grow(leaves: np.ndarray) -> np.ndarray:
    """The tree over ``leaves``, two rows: characters and tokens."""
    width = 1 << max(0, leaves.shape[1] - 1).bit_length()
    tree = np.zeros((2, 2 * width), np.uint32)
    tree[:, width:width + leaves.shape[1]] = leaves
    while width > 1:
        width //= 2
        tree[:, width:2 * width] = tree[:, 2 * width:4 * width:2] + tree[:, 2 * width + 1:4 * width:2]
    return tree


def leaves_of(tree: np.ndarray) -> np.ndarray:
    """The leaves that hold characters."""
    own = tree[:, tree.shape[1] // 2:]
    return own[:, :int(np.count_nonzero(own[0]))]


def update(tree: np.ndarray, first: int, leaves: np.ndarray) -> None:
    """Put ``leaves`` in place from leaf ``first`` on, and sum up what stands above them."""
    low = tree.shape[1] // 2 + first
    high = low + leaves.shape[1] - 1
    tree[:, low:high + 1] = leaves
    while low > 1:
        low, high = low // 2, high // 2
        tree[:, low:high + 1] = tree[:, 2 * low:2 * high + 1:2] + tree[:, 2 * low + 1:2 * high + 2:2]


class WordEncoder(Encoder):
    """An encoder that merges many new words at once: each round joins every word's lowest
    pair, so that numpy does the work. Long or few pre-tokens are merged one by one."""

    LONGEST, FEWEST, BLOCK = 32, 64, 4096

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        pairs = np.fromiter(vocabulary.joins, np.int64, len(vocabulary.joins))
        order = np.argsort(pairs)
        self.none = len(vocabulary.tokens)  # no token; sorts behind all ranks
        self.pairs = pairs[order]
        self.ranks = np.fromiter(vocabulary.joins.values(), np.int64, len(pairs))[order]
        self.byte_ids = np.array(vocabulary.byte_ids, np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], self.none)

    def merged(self, keys: list[bytes]) -> list[bytes]:
        words = sorted((i for i, key in enumerate(keys) if len(key) <= self.LONGEST), key=lambda i: len(keys[i]))
        if len(words) < self.FEWEST or not len(self.pairs):
            return list(super().merged(keys))
        out = dict(zip(rest := [i for i, key in enumerate(keys) if len(key) > self.LONGEST],
                       super().merged([keys[i] for i in rest])))
        for start in range(0, len(words), self.BLOCK):
            block = words[start:start + self.BLOCK]
            out.update(zip(block, self.merge_words([keys[i] for i in block])))
        return [out[i] for i in range(len(keys))]

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        lengths = np.array([len(w) for w in words])
        # A word a row, with an empty place at both ends.
        ids = np.full((len(words), lengths.max() + 2), self.none, np.int64)
        ids[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.ranks_of(ids[:, :-1], ids[:, 1:])
        number, out = np.arange(len(words)), [b""] * len(words)
        while True:
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), at]
            if (done := lowest == self.none).any():
                held = ids[done] != self.none
                packed, ends = ids[done][held].astype("<u4").tobytes(), 4 * np.cumsum(held.sum(axis=1))
                for i, a, b in zip(number[done].tolist(), [0, *ends.tolist()], ends.tolist()):
                    out[i] = packed[a:b]
                if done.all():
                    break
                number, ids, ranks, at, lowest = (x[~done] for x in (number, ids, ranks, at, lowest))
            row = np.arange(len(at))
            ids[row, at] = lowest
            stays = np.ones(ids.shape, bool)
            stays[row, at + 1] = False
            ids = ids[stays].reshape(len(at), -1)
            stays = np.ones(ranks.shape, bool)
            stays[row, at] = False
            ranks = ranks[stays].reshape(len(at), -1)
            ranks[row, at - 1] = self.ranks_of(ids[row, at - 1], lowest)
            ranks[row, at] = self.ranks_of(lowest, ids[row, at + 1])
        return out


class Counter:
    """Builds and updates trees in a task."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.matches = regex.compile(SPLIT_PATTERN).finditer

    def leaves(self, pieces: list[str]) -> np.ndarray:
        """Characters and tokens of each ``LEAF`` pre-tokens. The encoder must know them."""
        if not pieces:
            return np.zeros((2, 0), np.uint32)
        sizes = np.empty((2, len(pieces)), np.uint32)
        sizes[0] = np.fromiter(map(len, pieces), np.uint32, len(pieces))
        sizes[1] = np.fromiter(map(len, map(self.encoder.known.__getitem__, pieces)), np.uint32, len(pieces)) // 4
        return np.add.reduceat(sizes, np.arange(0, len(pieces), LEAF), axis=1)

    def build(self, texts: list[str]) -> list[np.ndarray]:
        """A tree for each text."""
        split = [self.encoder.split(t) for t in texts]
        self.encoder.learn(chain.from_iterable(split))
        trees = [grow(self.leaves(pieces)) for pieces in split]
        self.encoder.forget()
        return trees

    def edit(self, tree: np.ndarray, text: str, edits: list[tuple[int, int, int]]) -> tuple[np.ndarray, int]:
        """The tree of ``text``, which the edits made from the text of ``tree``, and how many
        pre-tokens were encoded for it."""
        old = leaves_of(tree)
        ends = np.cumsum(old[0], dtype=np.int64)
        starts = ends - old[0]
        boundary = {int(s): i for i, s in enumerate(starts)} | {int(ends[-1]) if len(ends) else 0: len(ends)}
        changes: list[tuple[int, int, np.ndarray]] = []
        moved, encoded, todo = 0, 0, sorted(edits)[::-1]
        while todo:
            start, removed, inserted = todo.pop()
            # A pre-token that ends one character before the edit can depend on it: blanks
            # leave the last one to a word that follows.
            first = min(int(np.searchsorted(ends, start - 1)), max(0, len(ends) - 1))
            after, moves = start + removed, moved + inserted - removed
            pieces, until = [], len(ends)
            for match in self.matches(text, int(starts[first]) + moved if len(starts) else 0):
                pieces.append(match[0])
                while todo and todo[-1][0] - 1 <= match.end() - moves:
                    start, removed, inserted = todo.pop()
                    after, moves = start + removed, moves + inserted - removed
                at = match.end() - moves
                if at >= after and at in boundary:
                    until = boundary[at]
                    break
            else:
                todo = []
            moved, encoded = moves, encoded + len(pieces)
            self.encoder.learn(pieces)
            changes.append((first, until, self.leaves(pieces)))
            self.encoder.forget()
        if all(new.shape[1] == until - first for first, until, new in changes):
            tree = tree.copy()
            for first, _, new in changes:
                if new.shape[1]:
                    update(tree, first, new)
            return tree, encoded
        parts, at = [], 0
        for first, until, new in changes:
            parts += [old[:, at:first], new]
            at = until
        return grow(np.concatenate([*parts, old[:, at:]], axis=1)), encoded


def _pack(trees: list[np.ndarray]) -> pa.Array:
    return pa.array([t.astype("<u4").tobytes() for t in trees], pa.binary())


def _unpack(tree: bytes) -> np.ndarray:
    return np.frombuffer(tree, "<u4").reshape(2, -1)


def count_tokens(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_tree`` and ``n_tokens``. NULL and empty texts count 0 tokens;
    columns of these two names are replaced."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(load_vocabulary(spark, rank_file))

    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(WordEncoder(shared.value))
        for batch in batches:
            trees = [tree for texts in text_slices(batch) for tree in counter.build(texts)]
            yield pa.StructArray.from_arrays([_pack(trees), pa.array([int(t[1, 1]) for t in trees], pa.int64())],
                                             names=["tree", "n"])

    built = docs.withColumn("_built", F.arrow_udf(build, "tree binary, n long")(text))
    return built.withColumns({"token_tree": F.col("_built.tree"), "n_tokens": F.col("_built.n")}).drop("_built")


def recount_tokens(docs: DataFrame, rank_file: str, text: str = "text", edits: str = "edits", tree: str = "token_tree") -> DataFrame:
    """``docs`` with ``token_tree`` and ``n_tokens`` brought up to date, and ``n_encoded``,
    the number of pre-tokens that had to be encoded.

    ``tree`` is the tree of the text before the ``edits``, and ``text`` the text after them.
    An edit is ``start, removed, inserted``: where in the old text it begins, how many
    characters it took out and put in; edits don't overlap. Rows without edits (NULL or
    none) keep their tree. A NULL tree is built anew.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(load_vocabulary(spark, rank_file))

    def recount(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        counter = Counter(WordEncoder(shared.value))
        for new, made, old in batches:
            trees, encoded = [], []
            for value, changes, stored in zip(text_values(new), made.to_pylist(), old.to_pylist()):
                if stored is None:
                    found, n = counter.edit(grow(np.zeros((2, 0), np.uint32)), value, [(0, 0, len(value))])
                else:
                    found, n = counter.edit(_unpack(stored), value, [tuple(c.values()) for c in changes or []])
                trees.append(found)
                encoded.append(n)
            yield pa.StructArray.from_arrays(
                [_pack(trees), pa.array([int(t[1, 1]) for t in trees], pa.int64()), pa.array(encoded, pa.int64())],
                names=["tree", "n", "encoded"])

    counted = F.arrow_udf(recount, "tree binary, n long, encoded long")(text, edits, tree)
    return docs.withColumn("_new", counted).withColumns(
        {"token_tree": F.col("_new.tree"), "n_tokens": F.col("_new.n"), "n_encoded": F.col("_new.encoded")}).drop("_new")
