"""Operators that read texts, against plain versions of what they compute."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from ledgerview.llm import bpe, decontamination, jobs, language, line_dedup, secrets, simhash, token_counts, toxicity
from tests.conftest import data_dir

# Texts made up for these tests: none, blanks, repeats, odd white space, other scripts,
# accents, one long word and one long text.
TEXTS = [None, "", " ", "\n\n", "One line that is long enough\nshort\n  ONE line that is long enough \t", "It's 12!!  done\r\n",
         "One line that is long enough", "naïve Öl 中文字 😀  x", "a" * 5000, "the quick brown fox jumps over it " * 3000]
SCHEMA = "doc_id long, text string, extra int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as f:
        vocabulary = bpe.Vocabulary.from_ranks(f)
    ranks = {t: i for i, t in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tokens_equal_the_reference_and_decode_to_the_text(docs, reference):
    tokens = bpe.detokenize(bpe.tokenize(docs, jobs.rank_file()), jobs.rank_file())
    for row in tokens.collect():
        ids = reference.encode_ordinary(row.text or "")
        assert row.token_ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.n_tokens, row.decoded.decode(), row.extra) == (len(ids), row.text or "", 1)


def test_perfect_hash_fills_all_slots():
    keys = [str(i).encode() for i in range(3000)]
    index = bpe.PerfectHash(keys)
    assert index.positions(keys).tolist() == list(range(3000))
    assert sorted(index.key_at.tolist()) == list(range(3000))


def test_words_merged_at_once_equal_the_reference(reference):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as f:
        encoder = token_counts.WordEncoder(bpe.Vocabulary.from_ranks(f))
    # Made-up words of 1 to 40 letters, some not in Latin script.
    words = ["".join("aeßnéт中"[(i * j + j // 3) % 7] for j in range(1, i % 40 + 2)) for i in range(9000)]
    assert encoder.encode(words) == [
        b"".join(i.to_bytes(4, "little") for i in reference.encode_ordinary(w)) for w in words]


def test_recount_equals_a_fresh_count(spark):
    rows = []
    for i, text in enumerate(TEXTS):
        old = text or ""
        at = len(old) // 2
        rows.append((i, old, old[:at] + "new words" + old[at + 3:], [(at, len(old[at:at + 3]), 9)]))
    edited = spark.createDataFrame(rows, "id int, text string, edited string, edits array<struct<start:int,removed:int,inserted:int>>")
    counted = token_counts.count_tokens(edited, jobs.rank_file())
    again = token_counts.recount_tokens(counted, jobs.rank_file(), text="edited").select("id", "n_tokens", "n_encoded")
    fresh = token_counts.count_tokens(edited.select("id", F.col("edited").alias("text")), jobs.rank_file())
    got, want = {r.id: r for r in again.collect()}, {r.id: r.n_tokens for r in fresh.collect()}
    assert {i: r.n_tokens for i, r in got.items()} == want
    assert got[9].n_encoded < 200  # of 21,000 pre-tokens
    kept = token_counts.recount_tokens(counted.withColumn("edits", F.lit(None).cast(edited.schema["edits"].dataType)), jobs.rank_file())
    assert kept.where("n_encoded > 0").count() == 0


def test_edits_at_every_place_of_an_indented_text(reference):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")) as f:
        counter = token_counts.Counter(token_counts.WordEncoder(bpe.Vocabulary.from_ranks(f)))
    # Leaves end after the blanks of an indented word, and between an apostrophe and a letter.
    for text in ("x" + "   a" * 50, "x" + "'r" * 50):
        tree, = counter.build([text])
        for at in range(len(text) + 1):
            for gone, put, later in ((0, "    ", 0), (0, "e", 1), (1, "", 2), (2, "\n ", 9), (0, "b", 60)):
                start = min(at + gone + later, len(text))  # of a second edit
                new = text[:at] + put + text[at + gone:start] + "  e" + text[start:]
                found, _ = counter.edit(tree, new, [(at, len(text[at:at + gone]), len(put)), (start, 0, 3)])
                assert found[:, 1].tolist() == [len(new), len(reference.encode_ordinary(new))], (at, put, later)
                new = text[:at] + put + text[at + gone:]
                found, _ = counter.edit(tree, new, [(at, len(text[at:at + gone]), len(put))])
                assert found[:, 1].tolist() == [len(new), len(reference.encode_ordinary(new))], (at, put)


def test_repeated_lines_stay_in_the_first_document(docs):
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[4] == (TEXTS[4], 3, 0)  # repeats inside the first document stay
    assert got[6] == ("", 1, 1)
    assert got[0] == ("", 1, 0) and got[3] == ("\n\n", 3, 0) and got[9][0] == TEXTS[9]


def test_a_line_shared_by_all_documents_over_many_tasks(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("a line in all of them\nown "), "id").alias("text"))
    kept = line_dedup.drop_repeated_lines(rows.repartition(7))
    assert [tuple(r) for r in kept.groupBy("n_dropped").count().orderBy("n_dropped").collect()] == [(0, 1), (1, 2999)]
    assert kept.where("n_dropped = 0").first().doc_id == 0


def brute_fingerprint(text: str) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicate_groups_equal_brute_force(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).where("doc_id < 400").select("doc_id", "text")
    prints = {r.doc_id: brute_fingerprint(r.text or "") for r in docs.collect()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            least = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= least != group[i]
            group[i] = least
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.group_near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_wordless_texts_are_one_group(docs):
    assert {r.doc_id for r in simhash.keep_one(docs).collect()} == {0, 4, 5, 6, 7, 8, 9}


def test_leaks_are_found_and_others_left(spark):
    words = [f"word{i}" for i in range(200)]
    item = " ".join(words[50:90])
    rows = [(0, " ".join(words)), (1, item.upper().replace(" ", ", ")), (2, " ".join(words[:70] + ["other"] * 40)),
            (3, " ".join(words[52:90])), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).select("doc_id", F.inline("leaks")).collect()
    assert [(r.doc_id, r.item_id, r.similarity, r.first_word) for r in found[:2]] == [(0, 7, 1.0, 50), (1, 7, 1.0, 0)]
    assert [(r.doc_id, round(r.similarity, 3)) for r in found[2:]] == [(3, round(34 / 36, 3))]
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {2, 4, 5}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0


def test_leaks_of_short_items_and_scripts_without_blanks(spark):
    items = [(1, "今天天气很好,我们去公园散步。"), (2, "Capital of France?"), (3, "ประเทศไทย"), (4, "東京"), (5, "?!"), (6, "of France capital")]
    texts = ["他说:今天天气很好,我们去公园散步。然后回家", "the capital of France: Paris", "ใน ประเทศไทย มี", "私は東京に住む", "明天下雨", "?!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id, r.similarity, r.first_word) for r in found.select("doc_id", F.inline("leaks")).collect()}
    assert got == {(0, 1, 1.0, 2), (1, 2, 1.0, 1), (2, 3, 1.0, 2), (3, 4, 1.0, 2)}


def test_languages_of_held_out_documents(spark):
    root = data_dir("sf0.01")
    truth = spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang")
    found = jobs.document_languages(spark, root).where("held_out").join(truth, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_rare_languages_are_learnt_from_large_tables(spark):
    rare = F.col("id") % 1000 == 1
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(rare, "der Hund").otherwise("the cat").alias("text"),
                                    F.when(rare, "de").otherwise("en").alias("lang"))
    assert language.fit(rows, max_documents=50).languages == ["de", "en"]


def test_language_of_texts_without_letters(spark, docs):
    model = language.fit(spark.createDataFrame([(0, "the cat", "en"), (1, "der Hund", "de")], "doc_id long, text string, lang string"))
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in language.identify(docs, model).collect()}
    assert all(got[i] == ("und", False) for i in range(4)) and got[9] == ("en", True)
    empty = language.fit(docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    assert {r.lang_pred for r in language.identify(docs, empty).collect()} == {"und"}


def test_passages_are_those_of_the_definition():
    assert toxicity.passages([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert toxicity.passages([]) == [] == toxicity.passages([-1.0, 0.0])


def test_toxicity_of_held_out_documents(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    found = jobs.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = Counter({(r.toxic, r.predicted): r["count"] for r in found})
    assert n[1, 1] / (n[1, 1] + n[1, 0]) > 0.85 and n[0, 1] / (n[0, 1] + n[0, 0]) < 0.02


def test_toxicity_without_labels_gives_scores(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels)
    assert toxicity.score(docs, model).where("score BETWEEN 0 AND 1").count() == len(TEXTS)


def test_secret_scan_tells_credentials_from_look_alikes(spark):
    # All credentials and checksums here are made up from a hash of the row number.
    digest = F.sha2(F.col("id").cast("string"), 256)
    secret = F.col("id") % 2 == 0
    text = F.when(secret, F.concat(F.lit("then password="), F.substring(digest, 1, 18), F.lit(" was set"))
                  ).otherwise(F.concat(F.lit("see commit "), F.substring(digest, 1, 40), F.lit(" for it")))
    docs = spark.range(400).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("a/b").alias("source"),
                                   secret.cast("int").alias("is_secret"))
    found = secrets.find_candidates(docs, keep=("doc_id", "is_secret"))
    assert found.count() == 400 and found.first().position in (1, 2)
    model = secrets.fit(found.where("doc_id < 300"))
    judged = secrets.judge(found.where("doc_id >= 300"), model)
    assert judged.where((F.col("score") >= 0.5).cast("int") == F.col("is_secret")).count() == 100
    assert secrets.find_candidates(docs.withColumn("text", F.lit(None).cast("string"))).count() == 0


def test_every_credential_in_a_word_is_found(spark):
    # All credentials here are made up.
    a, b, c = "a1b2c3d4e5f6g7h8i9", "Z9y8X7w6V5u4T3s2R1", "0k1l2m3n4o5p6q7r8s"
    texts = [f'see {{"password":"{a}","n":1,"token":"{b}"}} there', f"{a},{b},{c}", f"Server=db;AccountKey={a};Secret={b};x=1",
             f"https://example.org/?token={a}&next=2&key={b} {c}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("a/b"))
    got = {(r.doc_id, r.position, r.name, r.value) for r in secrets.find_candidates(docs).collect()}
    assert got == {(0, 1, "password", a), (0, 1, "token", b), (1, 0, "", a), (1, 0, "", b), (1, 0, "", c),
                   (2, 0, "accountkey", a), (2, 0, "secret", b), (3, 0, "token", a), (3, 0, "key", b), (3, 1, "", c)}


def test_short_values_after_a_credential_name_are_found(spark):
    # All credentials here are made up.
    texts = ["password=hunter2abcd here", 'the "Token" : "a&b;c" there', '{"user":"bob","password":"correcthorse","n":1}',
             "host=db;pwd=x!y@z;secret_id=abc", "<api-key>\n  qwerty</api-key>", "no name=hunter2abcd", "the key to it, a token of"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("a/b"))
    got = {(r.doc_id, r.value) for r in secrets.find_candidates(docs).collect()}
    assert got == {(0, "hunter2abcd"), (1, "a&b;c"), (2, "correcthorse"), (3, "x!y@z"), (3, "abc"), (4, "qwerty")}


def test_passwords_in_addresses_headers_and_commands_are_found(spark):
    # All credentials here are made up.
    texts = ["postgres://admin:s3cr3tPw@db.example.org/x", "Authorization: Basic  dXNlcjpwdw==", '-H "Authorization: Bearer abc.def" ok',
             '{"Authorization": "Token qwerty"}', "mysql -u root -pHunter2x db", "login --password hunter now", "-p'Hunter2x'",
             "mkdir -p folder", "docker run -p8080:80 https://example.org:8443/@me", "authorization: none", "redis://:pw@cache a:b@c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("source", F.lit("a/b"))
    got = [(r.doc_id, r.value) for r in secrets.find_candidates(docs).orderBy("doc_id").collect()]
    assert got == [(0, "s3cr3tPw"), (1, "dXNlcjpwdw=="), (2, "abc.def"), (3, "qwerty"), (4, "Hunter2x"), (5, "hunter"),
                   (6, "Hunter2x"), (10, "pw")]
