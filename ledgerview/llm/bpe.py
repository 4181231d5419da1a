"""Byte-level BPE: texts to token ids and back, by a public rank file.

A text is cut into pre-tokens by the split pattern, and each pre-token is encoded on
its own. Encoding has two tiers. A minimal perfect hash over the vocabulary finds the
pre-tokens that are one token as they stand. The others start as single bytes in a
linked list, and a heap yields the pair with the lowest rank (leftmost on ties) until no
pair can be joined, which takes n log n steps for n bytes.

Token ids are kept packed, four bytes each (unsigned, little-endian): a Parquet column of
them is as small as the ids are, and ``numpy.frombuffer(ids, "<u4")`` reads them.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.llm.columns import slices, text_slices

# The pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pre-tokens that a task remembers between texts, in bytes.
MEMORY_BYTES = 48_000_000


class PerfectHash:
    """A minimal perfect hash: n keys fill the slots 0 to n-1 without gaps.

    Keys are dealt into buckets by one hash. Each bucket, the largest first, gets the
    first displacement that puts all its keys into free slots; a bucket of one key simply
    notes its slot, as ``-1 - slot``.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 4)
        self.displacement = np.zeros(self.buckets, np.int64)
        self.key_at = np.zeros(self.size, np.int64)
        bucket, mixed = self._hashes(keys)
        taken = np.zeros(self.size, bool)
        order = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        counts = np.diff(starts)
        for b in np.argsort(-counts, kind="stable")[:int((counts > 1).sum())]:
            members = order[starts[b]:starts[b + 1]]
            tried, fits = 0, np.zeros(1, bool)
            while not fits.any():
                slots = self._slots(mixed[members], np.arange(tried, tried + 256)[:, None])
                ordered = np.sort(slots, axis=1)
                fits = ~taken[slots].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                tried += 256
            row = int(fits.argmax())
            self.displacement[b] = tried - 256 + row
            taken[slots[row]] = True
            self.key_at[slots[row]] = members
        single, free = np.flatnonzero(counts == 1), np.flatnonzero(~taken)
        self.displacement[single] = -1 - free
        self.key_at[free] = order[starts[single]]

    def _hashes(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        wide = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), ">u8").astype(np.uint64).reshape(-1, 2)
        return (wide[:, 0] % np.uint64(self.buckets)).astype(np.int64), wide[:, 1]

    def _slots(self, mixed: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        x = (mixed ^ (displacement.astype(np.uint64) << np.uint64(20))) * np.uint64(0x9E3779B97F4A7C15)
        return ((x ^ (x >> np.uint64(32))) % np.uint64(self.size)).astype(np.int64)

    def positions(self, keys: list[bytes]) -> np.ndarray:
        """For each key the one position in the key list at which it can stand."""
        bucket, mixed = self._hashes(keys)
        moved = self.displacement[bucket]
        return self.key_at[np.where(moved < 0, -1 - moved, self._slots(mixed, np.maximum(moved, 0)))]


@dataclass
class Vocabulary:
    """Token bytes by id, with what the two encoding tiers look up."""

    tokens: list[bytes]
    index: PerfectHash
    byte_ids: list[int]
    joins: dict[int, int]

    @classmethod
    def from_ranks(cls, lines: Iterable[str]) -> Vocabulary:
        """From the lines of a rank file: a token in base64, a space, its id."""
        ranks = {base64.b64decode(t): int(i) for t, i in (x.split() for x in lines if x.strip())}
        tokens = sorted(ranks, key=ranks.__getitem__)
        if [ranks[t] for t in tokens] != list(range(len(tokens))):
            raise ValueError("token ids must run from 0 without gaps")
        joins = {}
        for token, i in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    joins[left << 32 | right] = i
        return cls(tokens, PerfectHash(tokens), [ranks[bytes([b])] for b in range(256)], joins)


def merge(piece: bytes, byte_ids: list[int], joins: dict[int, int]) -> list[int]:
    """Token ids of one pre-token: the joinable pair of lowest rank is joined first.

    A heap entry is ``rank * n + position``. An entry counts only while the pair at its
    position still has that rank.
    """
    n, rank_of, pop, push = len(piece), joins.get, heapq.heappop, heapq.heappush
    ids = [byte_ids[b] for b in piece]
    ranks = [rank_of(a << 32 | b) for a, b in zip(ids, ids[1:])]
    heap = [rank * n + i for i, rank in enumerate(ranks) if rank is not None]
    heapq.heapify(heap)
    after, before = [*range(1, n + 1)], [*range(-1, n)]
    while heap:
        first = pop(heap)
        i = first % n
        rank = first // n
        if ranks[i] != rank:
            continue
        j = after[i]
        k = after[i] = after[j]
        ids[i], ids[j], ranks[i] = rank, -1, None
        if k < n:
            before[k], ranks[j] = i, None
            if (joined := rank_of(rank << 32 | ids[k])) is not None:
                ranks[i] = joined
                push(heap, joined * n + i)
        if i:
            h = before[i]
            joined = ranks[h] = rank_of(ids[h] << 32 | rank)
            if joined is not None:
                push(heap, joined * n + h)
    return [x for x in ids if x >= 0]


class Encoder:
    """Encodes texts in a task. It remembers pre-tokens in two generations of
    ``MEMORY_BYTES`` each: those in use move to the newer one, and the older one goes when
    that is full."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.packed = [i.to_bytes(4, "little") for i in range(len(vocabulary.tokens))]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.known_bytes = 0

    def learn(self, pieces: Iterable[str]) -> None:
        """Make sure that ``known`` holds every one of these pre-tokens."""
        new = []
        for piece in set(pieces).difference(self.known):
            if (ids := self.older.get(piece)) is None:
                new.append(piece)
            else:
                self.known[piece] = ids
                self.known_bytes += len(piece) + len(ids) + 200
        if not new:
            return
        v = self.vocabulary
        keys = [p.encode("utf-8") for p in new]
        found = [self.packed[i] if v.tokens[i] == key else None for key, i in zip(keys, v.index.positions(keys).tolist())]
        merged = iter(self.merged([key for key, ids in zip(keys, found) if ids is None]))
        for piece, key, ids in zip(new, keys, found):
            ids = next(merged) if ids is None else ids
            self.known[piece] = ids
            self.known_bytes += len(key) + len(ids) + 200

    def merged(self, keys: list[bytes]) -> Iterable[bytes]:
        """Packed token ids of pre-tokens that aren't one token."""
        v = self.vocabulary
        return (b"".join([self.packed[x] for x in merge(key, v.byte_ids, v.joins)]) for key in keys)

    def forget(self) -> None:
        if self.known_bytes > MEMORY_BYTES:
            self.older, self.known, self.known_bytes = self.known, {}, 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        split = [self.split(t) for t in texts]
        self.learn(chain.from_iterable(split))
        ids = [b"".join([self.known[p] for p in pieces]) for pieces in split]
        self.forget()
        return ids


def load_vocabulary(spark: SparkSession, rank_file: str) -> Vocabulary:
    """Read a rank file through Spark, so it may lie in any store. A vocabulary has a
    fixed size, a few MB, whatever the corpus."""
    return Vocabulary.from_ranks(r.value for r in spark.read.text(rank_file).collect())


def encode_column(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """Packed token ids of a text column; NULL and the empty text have none."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            yield pa.concat_arrays([pa.array(encoder.encode(texts), pa.binary()) for texts in text_slices(batch)])

    return encode(text)


def joined_tokens(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    """For each value of packed ids the bytes of its tokens, one after the other."""
    packed = [x or b"" for x in ids.to_pylist()]
    found = tokens.take(pa.array(np.frombuffer(b"".join(packed), "<u4")))
    # The tokens already lie end to end; only the borders between values are new.
    _, offsets, data = found.buffers()
    borders = np.frombuffer(offsets, np.int32, len(found) + 1)[np.cumsum([0, *map(len, packed)]) // 4]
    return pa.BinaryArray.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(borders.tobytes()), data])


def decode_column(spark: SparkSession, vocabulary: Vocabulary, ids: Column) -> Column:
    """The bytes that packed token ids stand for; NULL ids decode to no bytes."""
    shared = spark.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(shared.value, pa.binary())
        for batch in batches:
            yield pa.concat_arrays([joined_tokens(tokens, part) for part in slices(batch)])

    return decode(ids)


def tokenize(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``n_tokens``.

    Every row stays and whole texts are encoded, without special tokens. NULL and empty
    texts get no ids and a count of 0. Columns of these two names are replaced.
    """
    spark = docs.sparkSession
    ids = encode_column(spark, load_vocabulary(spark, rank_file), F.col(text))
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def detokenize(tokens: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the UTF-8 bytes of the encoded text."""
    spark = tokens.sparkSession
    return tokens.withColumn("decoded", decode_column(spark, load_vocabulary(spark, rank_file), F.col(ids)))
