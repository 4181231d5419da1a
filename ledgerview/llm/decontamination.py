"""Benchmark decontamination: passages of documents that repeat a benchmark item.

Each document is read through windows as long as the items. Windows that share too few
shingles with items of their length to reach the wanted similarity are passed over by a
running count. The others get a SimHash fingerprint, and an index over seven blocks of its bits
returns every item within ``RADIUS`` bits: of that many differing bits, one block at least
has two or fewer. What it returns is verified by the exact similarity of the two bags of
shingles, in which a shingle weighs as often as it occurs. Items too short for a shingle
are looked up by their whole sequence of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerview.llm.columns import text_values

# Thai to Lao, Myanmar, Khmer, kana and Han: scripts without blanks between words.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
            "\uf900-\ufaff\uff66-\uff9d\U00020000-\U0003347f")
# Each character of such a script counts as a word.
WORD = re.compile(rf"[^\W{UNSPACED}]+|\w")
WIDTH = 5
# Two bags of shingles with a similarity of 0.8 differ in 10 of 64 bits on average, and in
# more than 20 less than once in a thousand times.
RADIUS = 20
BLOCKS = [(0, 10), (10, 9), (19, 9), (28, 9), (37, 9), (46, 9), (55, 9)]
BLOCK_RADIUS = RADIUS // len(BLOCKS)
FILTER_BITS = 20
# Items whose index is sent to the tasks at once; larger benchmarks take several passes.
ITEMS_AT_ONCE = 10_000


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word, whatever its case."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in WORD.findall(text.lower())], np.uint64)


def shingles(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words. Shorter texts have none."""
    n = max(0, len(words) - width + 1)
    hashes = np.zeros(n, np.uint64)
    for i in range(width):
        hashes = (hashes ^ words[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def votes(hashes: np.ndarray) -> np.ndarray:
    """Running totals of the bits of ``hashes``: row i counts the first i."""
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    return np.vstack([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])


def fingerprints(counts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints from bit counts over ``size`` shingles each."""
    return np.packbits(counts * 2 > size, axis=1).view(">u8").ravel().astype(np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles of two bags."""
    left, right = Counter(a.tolist()), Counter(b.tolist())
    return (left & right).total() / (left | right).total()


@dataclass
class ItemIndex:
    """Benchmark items by fingerprint. ``known`` holds the shingles of the items of each
    size, and ``filter`` a bit for each value of their lowest bits, which most others fail.
    ``short`` has the items of fewer than ``WIDTH`` words, by their number of words and the
    hash of all of them."""

    ids: list[int]
    bags: list[np.ndarray]
    known: dict[int, np.ndarray]
    filter: np.ndarray
    prints: np.ndarray
    blocks: list[tuple[np.ndarray, np.ndarray]]
    near: list[np.ndarray]
    short: dict[int, dict[int, list[int]]]

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        worded = [(i, word_hashes(text or "")) for i, text in items]
        pairs = [(i, shingles(words)) for i, words in worded if len(words) >= WIDTH]
        short: dict[int, dict[int, list[int]]] = {}
        for i, words in worded:
            if 0 < len(words) < WIDTH:
                short.setdefault(len(words), {}).setdefault(int(shingles(words, len(words))[0]), []).append(i)
        ids, bags = [i for i, _ in pairs], [bag for _, bag in pairs]
        known = {size: np.unique(np.concatenate([b for b in bags if len(b) == size]))
                 for size in sorted({len(b) for b in bags})}
        lowest = np.zeros(1 << FILTER_BITS, bool)
        for hashes in bags:
            lowest[hashes & np.uint64((1 << FILTER_BITS) - 1)] = True
        prints = np.array([fingerprints(votes(b)[-1:], len(b))[0] for b in bags], np.uint64)
        blocks = []
        for first, width in BLOCKS:
            value = (prints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
            order = np.argsort(value, kind="stable")
            blocks.append((value[order], order))
        near = [np.array([sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1)
                          for bits in combinations(range(width), n)]) for _, width in BLOCKS]
        return cls(ids, bags, known, lowest, prints, blocks, near, short)

    def windows(self, hashes: np.ndarray, least: float) -> Iterator[tuple[int, np.ndarray]]:
        """For each size of items the length and the starts of the windows that can reach
        the similarity ``least``."""
        maybe = np.flatnonzero(self.filter[hashes & np.uint64((1 << FILTER_BITS) - 1)])
        for size, known in self.known.items():
            # A shorter text is one window. Two bags of these sizes with the wanted
            # similarity share so many shingles.
            span = min(size, len(hashes))
            shared = ceil(least / (1 + least) * (size + span) - 1e-9)
            if len(maybe) < shared:
                continue
            at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
            running = np.zeros(len(hashes) + 1, np.int64)
            running[maybe[known[at] == hashes[maybe]] + 1] = 1
            running = running.cumsum()
            starts = np.flatnonzero(running[span:] - running[:-span] >= shared)
            for some in np.array_split(starts, len(starts) // 1000 + 1):
                if len(some):
                    yield span, some

    def candidates(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window's fingerprint and an item's within ``RADIUS`` bits."""
        pairs = []
        for (first, width), (values, order), near in zip(BLOCKS, self.blocks, self.near):
            own = (windows >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
            probe = (own[:, None] ^ near).ravel()
            low, high = np.searchsorted(values, probe), np.searchsorted(values, probe, "right")
            n = high - low
            item = order[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            pairs.append(np.repeat(np.arange(len(probe)) // len(near), n) * len(self.ids) + item)
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        close = np.bitwise_count(windows[window] ^ self.prints[item]) <= RADIUS
        return window[close], item[close]

    def find_short(self, words: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """Each short item whose words the text holds in a row, where it does so first."""
        for n, known in self.short.items():
            held, first = np.unique(shingles(words, n), return_index=True)
            for value, start in zip(held.tolist(), first.tolist()):
                for i in known.get(value, ()):
                    yield i, 1.0, start, n

    def find(self, text: str, least: float) -> list[dict]:
        """For each item that the text repeats its best window."""
        words = word_hashes(text)
        hashes = shingles(words)
        best: dict[int, tuple[float, int, int]] = {}
        for size, starts in self.windows(hashes, least):
            counts = votes(hashes[starts[0]:starts[-1] + size])
            prints = fingerprints(counts[starts - starts[0] + size] - counts[starts - starts[0]], size)
            for w, i in zip(*map(np.ndarray.tolist, self.candidates(prints))):
                start = int(starts[w])
                s = similarity(hashes[start:start + size], self.bags[i])
                if s >= least and s > best.get(i, (0,))[0]:
                    best[i] = s, start, size + WIDTH - 1
        found = [(self.ids[i], *window) for i, window in sorted(best.items())]
        return [{"item_id": i, "similarity": s, "first_word": start, "n_words": n}
                for i, s, start, n in [*found, *self.find_short(words)]]


LEAK = "array<struct<item_id:long,similarity:double,first_word:int,n_words:int>>"


def leak_column(docs: DataFrame, items: DataFrame, least: float, text: Column) -> Column:
    """The items, all within one index, that a text repeats."""
    shared = docs.sparkSession.sparkContext.broadcast(ItemIndex.build([tuple(r) for r in items.collect()]))

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                                   ("first_word", pa.int32()), ("n_words", pa.int32())]))
        for batch in batches:
            yield pa.array([shared.value.find(t, least) for t in text_values(batch)], kind)

    # Spark would otherwise search twice, once to see which rows have leaks at all.
    return F.arrow_udf(find, LEAK).asNondeterministic()(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", least_similarity: float = 0.8) -> DataFrame:
    """``docs`` with ``leaks``: for each benchmark item that the text repeats its id, the
    similarity of the best window, and that window's first word and length in words.

    Every row stays. NULL texts repeat nothing. Items of fewer than five words must occur
    word for word. In scripts without blanks each character is a word. Benchmarks of more than ``ITEMS_AT_ONCE`` items are searched in
    several passes over the same rows, each with an index of bounded size.
    """
    items = benchmark.select(F.col(item).cast("long"), F.col(item_text))
    passes = max(1, ceil(benchmark.count() / ITEMS_AT_ONCE))
    parts = [items if passes == 1 else items.where(F.pmod(F.xxhash64(*items.columns), F.lit(passes)) == p)
             for p in range(passes)]
    found = [leak_column(docs, part, least_similarity, F.col(text)) for part in parts]
    return docs.withColumn("leaks", reduce(F.concat, found))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item."""
    found = find_leaks(docs.withColumn("_text", F.col(text)), benchmark, "_text", **options)
    return found.where(F.size("leaks") == 0).select(docs.columns)
