"""Packing documents into training sequences of a fixed window.

Whole windows of long documents are sequences as they stand. What is left of them, and
every shorter document, is a remnant shorter than the window. Remnants are packed in three
steps, block by block of documents, so no task holds more than a block:

1. Their lengths, in 32nds of the window, give a histogram. Combinations of up to four
   lengths that fill a window are listed, and non-negative least squares solves how often
   each must be used to use the histogram up.
2. The counts are rounded down and carried out with whole documents. The last place of a
   combination goes to the longest remnant that still fits, so gaps are small.
3. The remnants that rounding leaves over fill the gaps and further windows greedily: the
   longest that fits whole first, then a piece cut to measure.

The tokens left at the end of a block, fewer than a window, are cut into sequences whose
lengths are powers of two. No sequence needs padding.
"""

from __future__ import annotations

import base64
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerview.llm.bpe import SPLIT_PATTERN
from ledgerview.llm.columns import text_slices
from ledgerview.llm.words import parts

UNITS = 32
MOST_PARTS = 4
BLOCK_TOKENS = 4_000_000

Piece = tuple[int, int, int]  # length, document, first token


@cache
def combinations(units: int = UNITS, most_parts: int = MOST_PARTS) -> list[tuple[int, ...]]:
    """All ways to write ``units`` as a sum of up to ``most_parts`` numbers, largest first."""
    def below(total: int, largest: int, left: int) -> Iterator[tuple[int, ...]]:
        if total == 0:
            yield ()
        elif left:
            for first in range(min(total, largest), 0, -1):
                yield from ((first, *rest) for rest in below(total - first, first, left - 1))
    return list(below(units, units, most_parts))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x`` without negative values for which ``a @ x`` comes closest to ``b``.

    Columns join the solution one at a time, the one that reduces the error most first. A
    column whose value would turn negative leaves it again.
    """
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= small:
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            negative = used & (best <= small)
            if not negative.any():
                break
            # As far towards the best values as all stay positive.
            step = (x[negative] / np.maximum(x[negative] - best[negative], small)).min()
            x += min(step, 1.0) * (best - x)
            used &= ~(negative & (x <= small))
            x[~used] = 0
        x = best
    return x


def repeats(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """How often to use each combination, for a histogram of lengths 1 to ``UNITS``."""
    ways = combinations()
    uses = np.array([np.bincount(way, minlength=UNITS + 1)[1:] for way in ways], float).T
    counts = np.floor(non_negative_least_squares(uses, histogram.astype(float)) + 1e-6).astype(int)
    return [(way, n) for way, n in zip(ways, counts.tolist()) if n]


class Remnants:
    """Pieces still to be placed, in order of length."""

    def __init__(self, pieces: list[Piece]):
        self.pieces = sorted(pieces)
        self.tokens = sum(p[0] for p in pieces)

    def fill(self, room: int) -> list[Piece]:
        """Pieces that fill ``room`` exactly, which must not exceed the tokens left."""
        out = []
        while room:
            fits = bisect_right(self.pieces, (room + 1,)) - 1
            length, document, start = self.pieces.pop(fits)  # the longest one, if none fits
            if length > room:
                insort(self.pieces, (length - room, document, start + room))
                length = room
            out.append((length, document, start))
            room -= length
            self.tokens -= length
        return out

    def put_back(self, pieces: list[Piece]) -> None:
        for piece in pieces:
            insort(self.pieces, piece)
            self.tokens += piece[0]


def unit_length(tokens: int, window: int) -> int:
    """A length in units, rounded up."""
    return -(-tokens * UNITS // window)


def longest_that_fits(by_length: list[list[Piece]], room: int, window: int) -> Piece | None:
    """Takes the longest remnant of at most ``room`` tokens, or none if all are longer."""
    for units in range(unit_length(room, window), 0, -1):
        if fits := bisect_right(by_length[units], (room + 1,)):
            return by_length[units].pop(fits - 1)
    return None


def carry_out(ways: list[tuple[tuple[int, ...], int]], by_length: list[list[Piece]], window: int
              ) -> list[tuple[int, list[Piece]]]:
    """``(room left, pieces)`` of each sequence made of whole remnants. ``by_length`` holds
    them in order for each unit length, and loses those that are used."""
    made = []
    for way, n in ways:
        for _ in range(n):
            pieces = [by_length[units].pop() for units in way[:-1] if by_length[units]]
            room = window - sum(p[0] for p in pieces)
            if last := longest_that_fits(by_length, room, window):
                made.append((room - last[0], [*pieces, last]))
            elif pieces:
                made.append((room, pieces))
    return made


def plan(lengths: list[int], window: int = 2048) -> list[list[Piece]]:
    """Sequences of pieces that together hold each token of documents of these ``lengths``
    once. Each sequence has ``window`` tokens or a power of two of them, none more."""
    full = [[(window, doc, start)] for doc, n in enumerate(lengths) for start in range(0, n - window + 1, window)]
    by_length: list[list[Piece]] = [[] for _ in range(UNITS + 1)]
    for doc, n in enumerate(lengths):
        if rest := n % window:
            by_length[unit_length(rest, window)].append((rest, doc, n - rest))
    for held in by_length:
        held.sort()
    ways = repeats(np.array([len(held) for held in by_length[1:]]))
    made = sorted(carry_out(ways, by_length, window), key=lambda m: m[0])
    left = Remnants([piece for held in by_length for piece in held])
    # If nothing is left for the gaps, the sequences with the largest ones are taken apart.
    gaps = sum(room for room, _ in made)
    while gaps > left.tokens:
        room, pieces = made.pop()
        gaps -= room
        left.put_back(pieces)
    full += [pieces + left.fill(room) for room, pieces in made]
    while left.tokens >= window:
        full.append(left.fill(window))
    while left.tokens:
        full.append(left.fill(1 << left.tokens.bit_length() - 1))
    return full


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token ids by their bytes, from a public rank file that the driver can open. A
    vocabulary takes a few MB, whatever the corpus."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, filter(bytes.strip, lines))}


def encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pack(docs: DataFrame, rank_file: str, window: int = 2048, end_id: int = 1, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """The pieces of all documents: ``key``, ``start`` (the document's tokens before it),
    ``length``, ``token_ids`` (packed, four bytes each), ``doc_tokens``, ``sequence_id`` and
    ``offset``, its place in that sequence.

    ``end_id`` closes every document; a NULL or empty text is that id alone. Every row is
    packed, also one that repeats another or has a NULL key, and whole texts are encoded,
    without special tokens. Other columns are left out. No rows give no pieces.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    key_type = docs.schema[key].dataType
    schema = T.StructType([T.StructField(key, key_type)] + [
        T.StructField(name, kind()) for name, kind in [
            ("start", T.LongType), ("length", T.LongType), ("token_ids", T.BinaryType), ("doc_tokens", T.LongType),
            ("sequence_id", T.LongType), ("offset", T.LongType)]])
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks.value).encode_ordinary
        keys: list[pa.Array] = []
        ids: list[bytes] = []
        # Numbers of a task's sequences follow one another; tasks lie far apart.
        first = TaskContext.get().partitionId() << 40

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal first, keys, ids
            sequences = plan([len(x) // 4 for x in ids], window)
            rows = [(doc, start, length, 4 * start, 4 * (start + length), len(ids[doc]) // 4, first + number, offset)
                    for number, pieces in enumerate(sequences)
                    for (length, doc, start), offset in zip(pieces, np.cumsum([0] + [p[0] for p in pieces]).tolist())]
            held = pa.concat_arrays(keys)
            for at in range(0, len(rows), 2000):
                doc, start, length, begin, stop, tokens, sequence, offset = zip(*rows[at:at + 2000])
                cut = [ids[d][a:b] for d, a, b in zip(doc, begin, stop)]
                yield pa.RecordBatch.from_arrays(
                    [held.take(pa.array(doc)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(cut, pa.binary()),
                     pa.array(tokens, pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                    schema.names)
            first, keys, ids = first + len(sequences), [], []

        held_bytes = 0
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                keys.append(batch.column(0).slice(at, len(texts)))
                at += len(texts)
                ids += [b"".join([*(np.array(encode(part), "<u4").tobytes() for part in parts(t)), end]) for t in texts]
                held_bytes += sum(map(len, ids[-len(texts):]))
                if held_bytes >= 4 * BLOCK_TOKENS:
                    yield from placed()
                    held_bytes = 0
        if ids:
            yield from placed()

    return docs.select(key, text).mapInArrow(packed, schema)
