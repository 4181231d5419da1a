"""Packing, token alignment and the Merkle manifest against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerview.llm import alignment, jobs, merkle, packing
from ledgerview.llm.words import parts
from tests.conftest import data_dir

ODD_TEXTS = [
    None, "", " ", "a", "  two  blanks ", "line\nbreak\n\n next", "naïve café 你好，世界 🙂", "'s don't !!'s", "<s> </s> <|endoftext|>",
    "ﬁne ½ ①", "tab\tand blank", "x" * 5000, "long " * 4000, "the cat the cat", "the cat the cat",
]


@pytest.fixture(scope="module")
def texts(spark):
    held = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text for r in held[:300]} | {10**6 + i: t for i, t in enumerate(ODD_TEXTS)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "other") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)


def byte_level():
    encoder = Tokenizer.from_file(jobs.vocabulary("byte_bpe_50k.json"))
    encoder.encode_special_tokens = True
    return lambda t: encoder.encode(t, add_special_tokens=False).ids


# ----------------------------------------------------------------- packing
def covered(lengths, sequences, window):
    seen = [np.zeros(n, int) for n in lengths]
    for pieces in sequences:
        total = sum(p[0] for p in pieces)
        assert total == window or total < window and total & (total - 1) == 0
        for length, doc, start in pieces:
            assert length > 0
            seen[doc][start:start + length] += 1
    return all((s == 1).all() for s in seen)


@pytest.mark.parametrize("lengths", [
    [], [1], [2048], [1] * 5000, [5000, 3, 2048, 2047], [1500] * 3000, [2047] * 100 + [1] * 50,
    [random.Random(i).randint(1, 3000) for i in range(3000)]])
def test_plan_places_each_token_once_without_padding(lengths):
    assert covered(lengths, packing.plan(lengths), 2048)


def test_combinations_of_whole_documents_leave_few_cuts():
    lengths = [random.Random(i).randint(1, 2048) for i in range(5000)]
    pieces = sum(map(len, packing.plan(lengths)))
    # Filling window after window in order cuts a document for nearly each one.
    assert pieces - len(lengths) < 0.5 * sum(lengths) / 2048


def test_least_squares_finds_a_known_solution_and_stays_positive():
    rng = np.random.default_rng(5)
    a = rng.random((20, 60))
    b = rng.random(20) * 9
    x = packing.non_negative_least_squares(a, b)
    gain = a.T @ (b - a @ x)
    # No value may be negative, no unused column may help, and used ones are at their best.
    assert (x >= 0).all() and (gain < 1e-6).all() and np.allclose(gain[x > 0], 0, atol=1e-6)
    known = np.zeros(60)
    known[[3, 17]] = 4, 7
    assert np.allclose(a @ packing.non_negative_least_squares(a, a @ known), a @ known)


def test_packed_ids_are_those_of_the_documents(spark, docs, texts):
    encode = byte_level()
    want = {i: np.array([*encode(t or ""), 1], "<u4").tobytes() for i, t in texts.items()}
    rows = packing.pack(docs, jobs.vocabulary("byte_bpe_50k.tiktoken")).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.token_ids) == 4 * r.length and r.doc_tokens == len(want[r.doc_id]) // 4
        by_doc[r.doc_id].append((r.start, bytes(r.token_ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert {i: b"".join(ids for _, ids in sorted(p)) for i, p in by_doc.items()} == want
    for pieces in by_sequence.values():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces]).tolist()
        assert [o for o, _ in pieces] == [0, *ends[:-1]]
        assert ends[-1] == 2048 or ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(docs.limit(0), jobs.vocabulary("byte_bpe_50k.tiktoken")).count() == 0


def test_long_texts_are_encoded_in_parts():
    text = "some words  and 'd more\n lines " * 300
    cut = list(parts(text, 1000))
    assert len(cut) > 5 and "".join(cut) == text
    encode = byte_level()
    assert [i for part in cut for i in encode(part)] == encode(text)


# ----------------------------------------------------------------- alignment
def test_alignment_equals_brute_force(spark, docs, texts):
    encode = byte_level()
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in letters]
    byte_of = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = Tokenizer.from_file(jobs.vocabulary("byte_bpe_50k.json"))
    pieces = sentencepiece.SentencePieceProcessor(model_file=jobs.vocabulary("piece_bpe_32k.model"))

    def bytes_a(i):
        return bytes(byte_of[c] for c in vocabulary.id_to_token(i))

    def bytes_b(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, to_bytes):
        ends = np.cumsum([0] + [len(to_bytes(i)) for i in ids]).tolist()
        return list(zip(ids, ends, ends[1:]))

    expected, links = {}, {}
    for key, text in texts.items():
        a, b = encode(" " + (text or "")), pieces.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(bytes_a, a)) != whole or b"".join(map(bytes_b, b)) != whole:
            expected[key], links[key] = (0, 0, 0, ""), []
            continue
        at_a, at_b = spans(a, bytes_a), spans(b, bytes_b)
        common = sorted({e for _, _, e in at_a} & {e for _, _, e in at_b})
        shown = ";".join("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in (at_a, at_b))
                         for low, high in zip([0, *common], common)) if len(whole) < 6000 else None
        expected[key] = (len(a), len(b), len(common), shown)
        links[key], first = [], 0
        for i, s, e in at_a:
            while at_b[first][2] <= s:
                first += 1
            j = first
            while j < len(at_b) and at_b[j][1] < e:
                links[key].append((i, at_b[j][0]))
                j += 1
    total = Counter(pair for found in links.values() for pair in found)
    highest = defaultdict(int)
    for (_, b), n in total.items():
        highest[b] = max(highest[b], n)

    aligned = alignment.align(docs, jobs.vocabulary("byte_bpe_50k.tiktoken"), jobs.vocabulary("piece_bpe_32k.model"))
    rows = alignment.count_links(aligned).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_a, n_b, n_groups, shown = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups) == (n_a, n_b, n_groups), texts[r.doc_id]
        assert shown is None or r.groups == shown
        found = links[r.doc_id]
        assert (r.n_links, r.n_best, r.count_sum) == (
            len(found), sum(total[p] == highest[p[1]] for p in found), sum(total[p] for p in found))
    assert alignment.count_links(aligned.limit(0)).count() == 0


# ----------------------------------------------------------------- manifest
def sha(*parts_):
    return hashlib.sha256("".join(parts_).encode()).hexdigest()


def plain_tree(leaves):
    """The root and each leaf's proof, from the definition."""
    level, proofs, place = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for proof, at in zip(proofs, place):
            run = at // 16 * 16
            proof.append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
        level = [sha(*level[i:i + 16]) for i in range(0, len(level), 16)]
        place = [at // 16 for at in place]
    return level[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16}, {"a": 17, None: 1}, {None: 300, "b": 40, "é": 2, "": 1},
                                   {f"s{i:03}": 1 + i % 3 for i in range(40)}])
def test_manifest_equals_the_plain_tree(spark, sizes):
    rows = [(i, source, sha(f"{source}{i}"), "kept") for source, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(random.Random(3).sample(rows, len(rows)), "id long, source string, leaf string, proof string")
    found = merkle.prove(frame, "leaf", "source", ["id"]).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    groups = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([sha(f"{s}{i}") for i in range(sizes[s])]) for s in groups}
    root, above = plain_tree([trees[s][0] for s in groups])
    assert len(found) == len(rows)
    for r in found:
        subroot, proofs = trees[r.source]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert [tuple(p) for p in r.proof] == proofs[r.id] + above[groups.index(r.source)]


def test_manifest_of_odd_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "id long, text string")
    leaves = rows.withColumn("leaf", merkle.row_digest([F.col("id"), F.col("text")])).withColumn("root", F.lit("other"))
    found = merkle.prove(leaves, "leaf", "text", ["id"]).collect()
    assert len(found) == 3 and {len(r.root) for r in found} == {64}
    assert {r.leaf for r in found} == {sha("1:1", "1:a"), sha("-", "-")}
    assert merkle.prove(leaves.limit(0), "leaf", "text", ["id"]).count() == 0


def test_checksums_of_packed_pieces(spark):
    root = data_dir("sf0.001")
    rows = jobs.packed_documents(spark, root).where("start = 0 and length = doc_tokens").limit(50).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(root, "documents.parquet")).collect()}
    encode = byte_level()
    assert all(r.ids_crc32 == zlib.crc32(np.array([*encode(texts[r.doc_id] or ""), 1], "<u4").tobytes()) for r in rows)
