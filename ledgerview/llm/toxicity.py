"""Toxicity by maximum-scoring passages.

Every word has a score: how much more often toxic documents hold it than others do, as a
log-odds ratio under a Dirichlet prior that follows the word's overall frequency. Words
that are too rare to judge are judged by how they begin, which catches inflected forms,
and all others cost a little. A linear scan then finds every passage whose summed
score can't be raised by lengthening or cutting it. How high a passage of ordinary text
scores by chance follows an extreme-value law; what a document's passages score above
that, added up, is its evidence, and a logistic curve turns it into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.columns import text_values
from ledgerview.llm.sampling import at_most

WORD = re.compile(r"\w+")
# Lengths of the beginnings that rare words are judged by.
STEM_LENGTHS = range(4, 8)
# What a word without a score of its own takes from a passage.
COST = 0.25


def stems(word: str) -> list[str]:
    """The beginnings of a longer word, marked so that no word equals them."""
    return [word[:n] + "*" for n in STEM_LENGTHS if n < len(word)]


@dataclass
class ToxicityModel:
    """``scores`` holds words and stems that tell the classes apart. ``decay`` and
    ``scale`` are the extreme-value law's: by chance, a text of n words holds
    ``scale * n * exp(-decay * s)`` passages that score s or more."""

    scores: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0


def passages(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as ``(first, end, score)``, in linear time.

    Candidates are kept with the running total before and after them, and with the nearest
    earlier candidate that starts lower. A new one is joined to that candidate if the total
    has risen since its end; what lies between joins too.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, low, lower = i, before, len(found) - 1
        while lower >= 0 and found[lower][2] >= low:
            lower = found[lower][4]
        while lower >= 0 and found[lower][3] < total:
            first, _, low, _, next_lower = found[lower]
            del found[lower:]
            lower = next_lower
        found.append((first, i + 1, low, total, lower))
    return [(first, end, high - low) for first, end, low, high, _ in found]


class Scorer:
    """Finds the passages of texts in a task."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.known: dict[str, float] = {}

    def word_scores(self, text: str) -> list[float]:
        """A score for each word of the text."""
        known, scores = self.known, self.model.scores
        words = WORD.findall(text.lower())
        for w in set(words).difference(known):
            known[w] = max([scores[x] for x in (w, *stems(w)) if x in scores], default=-COST)
        found = [known[w] for w in words]
        if len(known) > 200_000:
            known.clear()
        return found

    def toxic_passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and the passages that beat chance: first word, word after
        the last, evidence."""
        scores = self.word_scores(text)
        if not scores or max(scores) <= 0:
            return len(scores), []
        m, chance = self.model, log(self.model.scale * len(scores))
        return len(scores), [(a, b, e) for a, b, s in passages(scores) if (e := m.decay * s - chance) > 0]


def document_frequencies(labelled: DataFrame) -> DataFrame:
    """``token, toxic_docs, other_docs`` over ``text, toxic``: how many documents of each
    class hold each word and stem. Tasks count before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(text_values(batch["text"]), batch["toxic"].to_pylist()):
                words = set(WORD.findall(text.lower()))
                words.update([s for w in words for s in stems(w)])
                counts[toxic].update(words)
            for toxic in (0, 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts[toxic].keys(), pa.string()), pa.array([toxic] * len(counts[toxic]), pa.int32()),
                     pa.array(counts[toxic].values(), pa.int64())], ["token", "toxic", "n"])

    return (labelled.mapInArrow(count, "token string, toxic int, n long").groupBy("token")
            .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic_docs"),
                 F.sum(F.col("n") * (1 - F.col("toxic"))).alias("other_docs")))


def word_model(labelled: DataFrame, least_z: float = 3.5) -> ToxicityModel:
    """Scores for all words and stems whose log-odds are ``least_z`` standard deviations
    above zero."""
    counts = document_frequencies(labelled).where(F.col("toxic_docs") + F.col("other_docs") > 1).checkpoint()
    toxic, other = counts.agg(F.sum("toxic_docs"), F.sum("other_docs")).first()
    if not toxic or not other:
        return ToxicityModel({})
    # The prior weighs as much as all that is known of the toxic class.
    prior = (F.col("toxic_docs") + F.col("other_docs")) * F.lit(toxic / (toxic + other))
    in_toxic, in_other = F.col("toxic_docs") + prior, F.col("other_docs") + prior
    odds = F.log(in_toxic / (2 * toxic)) - F.log(in_other / (other + toxic))
    kept = (counts.select("token", "other_docs", odds.alias("odds"), prior.alias("prior"),
                          (odds / F.sqrt(1 / in_toxic + 1 / in_other)).alias("z"))
            .where(F.col("z") >= least_z).collect())
    scores = {r.token: r.odds for r in kept}
    # decay solves sum(p * exp(decay * score)) = 1 over the words of ordinary text.
    share = np.array([(r.other_docs + 0.01 * r.prior) / other for r in kept])
    odds_of, low, high = np.array([r.odds for r in kept]), 0.0, 4.0
    for _ in range(50):
        mid = (low + high) / 2
        grows = (share * np.exp(mid * odds_of)).sum() + (1 - share.sum()) * exp(-mid * COST) > 1
        low, high = (low, mid) if grows else (mid, high)
    return ToxicityModel(scores, decay=max(low, 0.05))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
        max_documents: int = 20_000) -> ToxicityModel:
    """Learn from ``labels`` (``key``, ``label`` 0 or 1) of ``docs``.

    Of more than ``max_documents`` labelled documents about as many are used. Their keys
    are broadcast, so texts aren't shuffled. Four fifths teach the word scores, and the
    rest, unseen by these, the curve from evidence to probability.
    """
    chosen = at_most(labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()), max_documents, F.col(key))
    chosen = chosen.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic"))
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    teaches = F.pmod(F.xxhash64(F.lit("curve"), "key"), F.lit(5)) > 0
    model = word_model(labelled.where(teaches).select("text", "toxic"))
    held = (labelled.where(~teaches).select("toxic", F.round(evidence_column(docs, model, F.col("text")), 1).alias("x"))
            .groupBy("toxic", "x").count().collect())
    # One more text without evidence that isn't toxic: with no labels, no text is called so.
    x, y, n = (np.array([r[i] for r in held] + [more], float) for i, more in ((1, 0), (0, 0), (2, 1)))
    model.slope, model.offset = logistic_curve(np.log1p(x), y, n)
    return model


def logistic_curve(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(y=1) over x for rows seen n times, by Newton's method; the
    slope is never negative, and a small penalty keeps it finite for separable classes."""
    w = np.zeros(2)
    design = np.stack([x, np.ones(len(x))], axis=1) if len(x) else np.zeros((0, 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (n * (y - p)) - 0.1 * w
        hessian = (design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        w += np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return max(float(w[0]), 0.0), float(w[1])


def evidence_column(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """What a text's passages score above chance, added up; 0 for NULL and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        for batch in batches:
            yield pa.array([sum(e for *_, e in scorer.toxic_passages(t)[1]) for t in text_values(batch)], pa.float64())

    return evidence(text)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a reader would mark the text as toxic.
    Every row stays; a column of that name is replaced."""
    raised = F.log1p(evidence_column(docs, model, F.col(text)))
    return docs.withColumn("score", 1 / (1 + F.exp(-(F.lit(model.slope) * raised + F.lit(model.offset)))))


def find_passages(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxic_passages``: for each passage that beats chance its first
    character, the one after its last, and its evidence, in text order."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<start:int,end:int,evidence:double>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(shared.value)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())]))
        for batch in batches:
            out = []
            for t in text_values(batch):
                _, found = scorer.toxic_passages(t)
                at = [m.span() for m in WORD.finditer(t)] if found else []
                out.append([{"start": at[a][0], "end": at[min(b, len(at)) - 1][1], "evidence": e}
                            for a, b, e in found if a < len(at)])
            yield pa.array(out, kind)

    return docs.withColumn("toxic_passages", spans(F.col(text)))
