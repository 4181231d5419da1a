"""Aligning the tokens that two tokenizers make of the same text.

Tokens are compared by the bytes they stand for. For each tokenizer a dictionary leads from
the byte at which a token ends to the number of tokens up to there. Bytes in both
dictionaries are common ends, and in order they cut both id lists into groups that cover the
same bytes. Inside a group each end of either side closes one link, a pair of tokens that
overlap.

No token of either vocabulary reaches over a single blank between two words, so texts are
aligned word by word, and a task remembers the words that it has aligned.

How often a pair of ids is linked in all documents is counted in two exchanges. Blocks of
documents send each of their pairs once, with its count, and get the totals of just these
pairs back. Neither documents nor a table of all pairs are ever held in one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerview.llm.columns import text_slices
from ledgerview.llm.packing import encoding, read_ranks
from ledgerview.llm.words import BORDER
from ledgerview.session import checkpoint_dir

# Aligned words that a task remembers, by their size in characters and a fixed share each.
MEMORY_CHARACTERS = 25_000_000
# Documents that share one exchange of pairs.
BLOCK_ROWS = 1024

Aligned = tuple[int, int, int, str, bytes]
NOTHING: Aligned = (0, 0, 0, "", b"")


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where both token lists can be cut at the same byte: the number of tokens up to there in
    each. ``ends_a`` and ``ends_b`` are the bytes at which tokens end."""
    up_to_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    up_to_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(up_to_a.keys() & up_to_b.keys())
    return tuple(np.array([up_to[end] for end in common], np.int64) for up_to in (up_to_a, up_to_b))


class GroupText:
    """Writes groups as text, ``a1,a2|b1;`` each, for many tokens at once."""

    def __init__(self, ids: int):
        self.ids = ids
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(ids)], pa.binary())

    def write(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The text, and for each number of tokens, in the order written, where they end."""
        marks_a, marks_b = np.zeros_like(a), np.zeros_like(b)
        marks_a[cuts_a - 1], marks_b[cuts_b - 1] = self.ids, 2 * self.ids
        # A group's tokens of one side are written after all earlier ones of the other.
        before_a = np.repeat(np.concatenate([[0], cuts_b[:-1]]), np.diff(cuts_a, prepend=0))
        before_b = np.repeat(cuts_a, np.diff(cuts_b, prepend=0))
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_a] = a + marks_a
        order[np.arange(len(b)) + before_b] = b + marks_b
        _, offsets, data = self.written.take(pa.array(order)).buffers()
        return data.to_pybytes(), np.frombuffer(offsets, np.int32, len(order) + 1)


class WordAligner:
    """Aligns texts in a task, with a blank before each, and remembers their words."""

    def __init__(self, encode_a: Callable[[str], list[int]], bytes_a: list[bytes],
                 encode_b: Callable[[list[str]], list[list[int]]], bytes_b: list[bytes]):
        self.encode_a, self.bytes_a, self.sizes_a = encode_a, bytes_a, np.array([len(t) for t in bytes_a])
        self.encode_b, self.bytes_b, self.sizes_b = encode_b, bytes_b, np.array([len(t) for t in bytes_b])
        self.text = GroupText(max(len(bytes_a), len(bytes_b)))
        self.known: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}
        self.size = 0

    def align_words(self, words: list[str]) -> Iterator[tuple[str, Aligned | None]]:
        """Each word's alignment, or None if one side's tokens don't stand for its own bytes.

        The words are aligned in one go, one after the other: both sides end with each word.
        """
        found_a, found_b, whole = [], [], []
        for word, b in zip(words, self.encode_b(words)):
            a = self.encode_a(" " + word)
            spaced = b" " + word.encode()
            if b"".join([self.bytes_a[i] for i in a]) == spaced == b"".join([self.bytes_b[i] for i in b]):
                found_a.append(a)
                found_b.append(b)
                whole.append(word)
            else:
                yield word, None
        if not whole:
            return
        a, b = (np.fromiter(chain.from_iterable(found), np.int64) for found in (found_a, found_b))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        cuts_a, cuts_b = common_cuts(ends_a, ends_b)
        text, written = self.text.write(a, b, cuts_a, cuts_b)
        # Inside a group, each end of either side closes one link.
        ends = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]).tobytes()
        n_a, n_b = np.array([len(x) for x in found_a]), np.array([len(x) for x in found_b])
        up_to_a, up_to_b = np.cumsum(n_a), np.cumsum(n_b)
        groups = np.searchsorted(cuts_a, up_to_a) + 1
        closed = 8 * (np.searchsorted(ends, ends_a[up_to_a - 1]) + 1)
        shown = written[up_to_a + up_to_b]
        columns = [n_a, n_b, np.diff(groups, prepend=0), np.concatenate([[0], shown[:-1]]), shown - 1,
                   np.concatenate([[0], closed[:-1]]), closed]
        for word, x, y, n, start, stop, first, last in zip(whole, *(c.tolist() for c in columns)):
            yield word, (x, y, n, text[start:stop].decode(), links[first:last])

    def learn(self, words: set[str]) -> None:
        """Make sure that ``known`` holds these words. It starts anew when it is full, and
        words still in use move on from the older one."""
        if self.size > MEMORY_CHARACTERS:
            self.known, self.older, self.size = {}, self.known, 0
        missing = words.difference(self.known)
        new = [w for w in missing if w not in self.older]
        self.known.update((w, self.older[w]) for w in missing if w in self.older)
        self.known.update(self.align_words(new))
        self.size += sum(map(len, missing)) * 8 + 100 * len(missing)

    def align(self, texts: list[str]) -> Iterator[Aligned]:
        split = [BORDER.split(t) if t else [] for t in texts]
        self.learn(set().union(*split))
        for words in split:
            found = [self.known[w] for w in words]
            if not found or None in found:
                yield NOTHING
            else:
                n_a, n_b, n_groups, shown, links = zip(*found)
                yield sum(n_a), sum(n_b), sum(n_groups), ";".join(shown), b"".join(links)


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece of a vocabulary stands for."""
    def one(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
    return [one(i) for i in range(pieces.get_piece_size())]


def align(docs: DataFrame, rank_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, and with the alignment of each whole text.

    ``n_a`` and ``n_b`` count the tokens by the rank file and by the piece model, without
    special tokens. ``groups`` lists the ids of each group, as in ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` holds the different linked pairs of ids in order, packed as eight bytes
    ``a << 32 | b`` each, and ``repeats`` how often each is linked, in four bytes.

    Both sides read a text with a blank before it. A text has no tokens, and so counts of 0
    and empty values, if it is NULL or empty or if one side's tokens don't stand for its
    bytes, as when characters were normalised. Every row stays; columns of these names are
    replaced.
    """
    spark = docs.sparkSession
    model = sentencepiece.SentencePieceProcessor(model_file=piece_file).serialized_model_proto()
    shared = spark.sparkContext.broadcast((read_ranks(rank_file), model))
    counts, texts_of = ["n_a", "n_b", "n_groups"], {"groups": T.StringType(), "pairs": T.BinaryType(), "repeats": T.BinaryType()}
    new = [T.StructField(c, T.LongType()) for c in counts] + [T.StructField(c, kind) for c, kind in texts_of.items()]
    kept = [f for f in docs.schema if f.name not in (text, *counts, *texts_of)]
    kinds = [pa.int64()] * 3 + [pa.string(), pa.binary(), pa.binary()]
    schema = T.StructType(kept + new)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, proto = shared.value
        pieces = sentencepiece.SentencePieceProcessor(model_proto=proto)
        aligner = WordAligner(encoding(ranks).encode_ordinary, sorted(ranks, key=ranks.__getitem__),
                              lambda words: pieces.encode(words, num_threads=1), piece_bytes(pieces))
        for batch in batches:
            at = 0
            # Groups take several times a text's size, so a few texts are sent back at a time.
            for texts in text_slices(batch.column(len(kept))):
                rows = []
                for *found, links in aligner.align(texts):
                    pairs, repeats = np.unique(np.frombuffer(links, "<u8"), return_counts=True)
                    rows.append((*found, pairs.tobytes(), repeats.astype("<u4").tobytes()))
                columns = zip(*rows) if rows else [()] * len(new)
                own = batch.slice(at, len(texts)).columns[:len(kept)]
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(c, kind) for c, kind in zip(columns, kinds))], schema.names)
                at += len(texts)

    return docs.select(*[f.name for f in kept], text).mapInArrow(aligned, schema)


def count_links(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Adds ``n_links``, ``n_best`` and ``count_sum`` to aligned documents.

    The count of a pair of ids is how many links in all documents hold it. ``count_sum`` adds
    the counts of a document's links; ``n_best`` counts those links whose pair has the highest
    count of all pairs with its second id, ties included. Documents without links get 0.
    ``pairs`` and ``repeats`` are used up.
    """
    spark = aligned.sparkSession
    # Consecutive rows of a task form a block; the numbering is written, so it can't change.
    folder = f"{checkpoint_dir(spark)}/aligned-{uuid.uuid4().hex}"
    block = F.floor(F.monotonically_increasing_id() / BLOCK_ROWS)
    aligned.withColumn("_block", block).write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["_block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for start, stop in zip(cuts, cuts[1:]):
                if start < stop:
                    part = batch.slice(start, stop - start)
                    pairs, repeats = (np.frombuffer(b"".join(part[c].to_pylist()), kind)
                                      for c, kind in (("pairs", "<i8"), ("repeats", "<u4")))
                    found, at = np.unique(pairs, return_inverse=True)
                    n = np.bincount(at, repeats, len(found)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), blocks[start])), pa.array(found), pa.array(n)], ["_block", "pair", "n"])

    asked = stored.select("_block", "pairs", "repeats").mapInArrow(sums, "_block long, pair long, n long")
    asked = asked.groupBy("_block", "pair").agg(F.sum("n").alias("n")).checkpoint()
    totals = asked.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF))
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))
    answers = asked.join(
        totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best")), "pair"
    ).select("_block", "pair", "total", "best")

    kept = [f for f in stored.schema if f.name not in ("_block", "pairs", "repeats", "n_links", "n_best", "count_sum")]
    schema = T.StructType(kept + [T.StructField(c, T.LongType()) for c in ("n_links", "n_best", "count_sum")])

    def answered(rows: pa.Table, totals: pa.Table) -> pa.Table:
        order = np.argsort(totals["pair"].to_numpy())
        known, total, best = (totals[c].to_numpy()[order] for c in ("pair", "total", "best"))
        pairs, repeats = rows["pairs"].to_pylist(), rows["repeats"].to_pylist()
        sizes = np.cumsum([0, *(len(p) // 8 for p in pairs)])
        at = np.searchsorted(known, np.frombuffer(b"".join(pairs), "<i8"))
        n = np.frombuffer(b"".join(repeats), "<u4").astype(np.int64)
        columns = [n, n * best[at], n * total[at]] if len(known) else [n, n, n]
        running = [np.concatenate([[0], np.cumsum(c)])[sizes] for c in columns]
        return pa.Table.from_arrays([rows[f.name] for f in kept] + [pa.array(np.diff(r).astype(np.int64)) for r in running],
                                    schema.names)

    return stored.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(answered, schema)
