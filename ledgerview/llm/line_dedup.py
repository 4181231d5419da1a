"""Line dedup: a line that several documents share stays only in the first of them.

Lines are hashed where their texts are, and only hashes move. They are range-partitioned
and sorted by hash, document and position, so each task streams over them and sees the
first document of a line before all others. The range bounds include the document: a line
that a third of all documents share is spread over many tasks, and each learns from a
table with one row per task which document came first. The result is a compressed bitmap
of kept lines per document, and texts are only touched to apply it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.columns import utf8_values
from ledgerview.session import checkpoint_dir, shuffle_partitions

MARGIN = b" \t\n\x0b\x0c\r"
ORDER = ["high", "low", "doc", "version", "line"]


def line_key(line: bytes, least_length: int) -> bytes | None:
    """What makes two lines equal: no white space around, A-Z in lower case. None if the
    key has fewer than ``least_length`` characters."""
    key = line.strip(MARGIN).lower()
    if len(key) >= 4 * least_length or len(key.decode("utf-8", "replace")) >= least_length:
        return key
    return None


def hash_lines(texts: DataFrame, least_length: int) -> DataFrame:
    """``high, low, doc, version, line``: the 128-bit hash of each line of ``doc, version,
    text`` that is long enough, with its position."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, at, owner = [], [], []
            for row, text in enumerate(utf8_values(batch["text"])):
                for i, line in enumerate(text.split(b"\n")):
                    if (key := line_key(line, least_length)) is not None:
                        hashes.append(xxhash.xxh3_128_digest(key))
                        at.append(i)
                        owner.append(row)
            wide = np.frombuffer(b"".join(hashes), ">i8").astype(np.int64).reshape(-1, 2)
            owner = pa.array(owner, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(wide[:, 0]), pa.array(wide[:, 1]), batch["doc"].take(owner), batch["version"].take(owner),
                 pa.array(at, pa.int32())], ORDER)

    return texts.mapInArrow(lines, "high long, low long, doc long, version long, line int")


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``doc, version, line`` of every line whose hash a smaller ``doc`` holds too."""
    spark = lines.sparkSession
    ranges = (lines.repartitionByRange(shuffle_partitions(spark), *ORDER).sortWithinPartitions(*ORDER)
              .checkpoint())
    # The last hash of a task may go on in the next ones. One row per task tells them where
    # it began: the largest hash with the smallest document, whose complement is the largest.
    ends = (ranges.groupBy(F.spark_partition_id().alias("task"))
            .agg(F.max(F.struct("high", "low", F.bitwise_not("doc").alias("doc"))).alias("end")).collect())
    began: dict[tuple[int, int], int] = {}
    for _, (high, low, doc) in ends:
        began[high, low] = min(~doc, began.get((high, low), ~doc))
    shared = spark.sparkContext.broadcast(began)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            high, low, doc = (batch[c].to_numpy() for c in ("high", "low", "doc"))
            new = np.ones(len(doc), bool)
            new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
            starts = np.flatnonzero(new)
            firsts = doc[starts]
            opening = int(high[0]), int(low[0])
            firsts[0] = first if opening == last else shared.value.get(opening, doc[0])
            firsts[0] = min(firsts[0], doc[0])
            last, first = (int(high[-1]), int(low[-1])), int(firsts[-1])
            again = pa.array(doc != firsts[np.cumsum(new) - 1])
            yield pa.RecordBatch.from_arrays([batch[c].filter(again) for c in ORDER[2:]], ORDER[2:])

    return ranges.mapInArrow(repeats, "doc long, version long, line int")


def keep_bitmap(dropped: pa.Array) -> pa.Array:
    """A compressed bitmap from the positions of dropped lines: a bit per line, 1 to keep
    it. Lines after its end stay."""
    out = []
    for positions in dropped:
        positions = positions.values.to_numpy()
        keep = np.ones(int(positions.max()) // 8 * 8 + 8, bool)
        keep[positions] = False
        out.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes(), 1))
    return pa.array(out, pa.binary())


def version(text: Column) -> Column:
    """Tells rows apart that share a key but not the text."""
    return F.xxhash64(text)


def keep_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 10) -> DataFrame:
    """``doc, version, keep`` for the documents that lose lines: those of at least
    ``least_length`` characters that a document with a smaller key holds too.

    ``version`` is a hash of the text. Rows with a NULL key take no part. Rows that share a
    key count as one document, so they don't take lines from each other.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc"), version(F.col(text)).alias("version"), F.col(text).alias("text"))
    dropped = repeated_lines(hash_lines(texts, least_length))
    return dropped.groupBy("doc", "version").agg(F.collect_set("line").alias("dropped")).select(
        "doc", "version", F.arrow_udf(keep_bitmap, "binary")("dropped").alias("keep"))


def apply_bitmap(text: pa.Array, keep: pa.Array) -> pa.Array:
    """The text without the lines whose bit is 0, and how many lines it had and lost."""
    texts, n_lines, n_dropped = [], [], []
    for value, bits in zip(utf8_values(text), keep.to_pylist()):
        lines = value.count(b"\n") + 1
        dropped = 0
        if bits is not None:
            flags = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), bitorder="little")[:lines]
            kept = [line for line, stays in zip(value.split(b"\n"), [*flags.tolist(), *[1] * (lines - len(flags))]) if stays]
            value, dropped = b"\n".join(kept), lines - len(kept)
        texts.append(value)
        n_lines.append(lines)
        n_dropped.append(dropped)
    return pa.StructArray.from_arrays(
        [pa.array(texts, pa.binary()).cast(pa.string(), safe=False), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
        names=["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 10) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` (before) and
    ``n_dropped``. Every row stays. NULL and the empty text are one empty line; a text that
    loses all its lines becomes empty. Columns of these two names are replaced."""
    bitmaps = keep_bitmaps(docs, key, text, least_length).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("keep").alias("_keep"))
    joined = docs.join(bitmaps, (F.col(key) == F.col("_doc")) & (version(F.col(text)) == F.col("_version")), "left")
    applied = F.arrow_udf(apply_bitmap, "text string, n_lines long, n_dropped long")
    kept = joined.withColumn("_kept", applied(F.col(text), F.col("_keep")))
    return kept.withColumns({text: F.col("_kept.text"), "n_lines": F.col("_kept.n_lines"), "n_dropped": F.col("_kept.n_dropped")}
                            ).drop("_doc", "_version", "_keep", "_kept")
