"""Language identification: multinomial naive Bayes over hashed character n-grams.

Text is lower-cased and everything but letters becomes a space, so that digits, markup
and punctuation say nothing about the language. Sequences of one to three characters are
hashed into a fixed number of buckets. The model is one matrix of log-probabilities,
buckets by languages, a few MB however large the corpus is; tasks look up each n-gram's
row and add the rows up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.columns import text_slices
from ledgerview.llm.sampling import at_most_each

BUCKETS = 1 << 16
UNKNOWN = "und"
PAD = "  "


def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for c in range(0x33480):  # above lie no letters
        letter = chr(c)
        if letter.isalpha():
            table[c] = ord(letter.lower()[0])
    return table


def ngrams(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of every n-gram as rows of three (one per length), where each text's rows
    begin, and which texts hold a letter. Each text is padded in front, so no n-gram
    spans two texts; n-grams that end in the padding get the bucket ``BUCKETS``."""
    if not texts:
        return np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    codes = table[np.frombuffer("".join([PAD + t for t in texts]).encode("utf-32-le", "replace"), np.uint32)]
    starts = np.cumsum([0] + [len(t) + len(PAD) for t in texts[:-1]])
    one = codes.astype(np.uint64)
    two, three = one.copy(), one.copy()
    two[1:] += one[:-1] << np.uint64(21)
    three[2:] += (one[1:-1] << np.uint64(21)) + (one[:-2] << np.uint64(42))
    grams = np.stack([one, two + np.uint64(1 << 63), three], axis=1)
    grams = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
    grams[codes == 32, 0] = BUCKETS
    grams[starts] = grams[starts + 1] = BUCKETS
    return grams, starts, np.logical_or.reduceat(codes != 32, starts)


@dataclass
class LanguageModel:
    """``weights`` has a row per bucket, and a last one of zeros for what doesn't count."""

    languages: list[str]
    weights: np.ndarray


def fit(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
        max_documents: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the rows with a language. Of more than ``max_documents`` rows of
    one language about as many are used, chosen by a hash of ``key``. Without any, every text is
    ``und``."""
    labelled = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    labelled = at_most_each(labelled, max_documents, language, F.col(key)).select(
        F.col(language).alias("language"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = letter_table(), {}
        for batch in batches:
            languages = iter(batch["language"].to_pylist())
            for texts in text_slices(batch["text"]):
                grams, starts, _ = ngrams(texts, table)
                # The shortest list comes first: zip takes no language too many.
                for a, b, name in zip(starts, [*starts[1:], len(grams)], languages):
                    own = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    seen, times = np.unique(grams[a:b], return_counts=True)
                    own[seen] += times
        for name, own in counts.items():
            seen = np.flatnonzero(own[:BUCKETS])
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(own[seen], pa.int64())],
                ["language", "bucket", "n"])

    counted = (labelled.mapInArrow(count, "language string, bucket int, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["language"].unique())
    totals = np.zeros((BUCKETS, len(languages)))
    totals[counted["bucket"], counted["language"].map(languages.index)] = counted["n"]
    weights = np.log(totals + smoothing) - np.log(totals.sum(axis=0) + smoothing * BUCKETS)
    return LanguageModel(languages, np.vstack([weights, np.zeros(len(languages))]).astype(np.float32))


def predict_column(docs: DataFrame, model: LanguageModel, text: Column) -> Column:
    """``struct<language string, score double>``: the likeliest language and its posterior
    probability; ``und`` and 0 for NULL and for texts without a letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m, table = shared.value, letter_table()
        for batch in batches:
            names, scores = [], []
            for texts in text_slices(batch):
                grams, starts, lettered = ngrams(texts, table)
                if not m.languages or not texts:
                    names += [UNKNOWN] * len(starts)
                    scores += [0.0] * len(starts)
                    continue
                each = m.weights[grams[:, 0]]
                for n in (1, 2):
                    each += m.weights[grams[:, n]]
                sums = np.add.reduceat(each, starts, axis=0, dtype=np.float64)
                odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                best = odds.argmax(axis=1)
                score = 1 / odds.sum(axis=1)
                names += [m.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                scores += np.where(lettered, score, 0.0).tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["language", "score"])

    return predict(text)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; every row stays, whole texts are read, and
    columns of these two names are replaced."""
    found = predict_column(docs, model, F.col(text))
    return (docs.withColumn("_found", found)
            .withColumns({"lang_pred": F.col("_found.language"), "score": F.col("_found.score")}).drop("_found"))
