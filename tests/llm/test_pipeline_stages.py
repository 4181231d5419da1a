"""The corpus pipeline on odd documents, and models without anything to learn from."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerview.llm import secrets, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, n_lines string, leaks string"


@pytest.fixture()
def tables(spark, scratch_dir):
    """Made-up documents: two copies, a shared line, a benchmark item, NULL and empty texts."""
    rng = random.Random(4)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    item, line, copy = words(40), words(12), words(80)
    texts = {1: copy, 2: copy, 3: f"{words(60)}\n{line}", 4: f"{words(60)}\n{line}", 5: f"{words(30)} {item} {words(30)}", 6: None, 7: ""}
    docs = spark.createDataFrame([(i, t, None, "s", len(t or ""), f"own {i}", "own", "own") for i, t in texts.items()], COLUMNS)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(9, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_stages_keep_what_they_should_and_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, tables)
        assert after.columns == docs.columns
        docs = after.checkpoint()
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["toxicity"]) == set(kept["line_dedup"]) == set(range(1, 8))
    assert "\n" in kept["line_dedup"][3].text and "\n" not in kept["line_dedup"][4].text
    # The copy lost its only line to the first document, and so is one of the empty texts.
    assert set(kept["near_duplicates"]) == {1, 2, 3, 4, 5}
    assert set(kept["decontamination"]) == {1, 2, 3, 4}
    assert all((r.score, r.n_lines, r.leaks) == (f"own {i}", "own", "own") for i, r in kept["decontamination"].items())


def test_pipeline_runs_on_whole_and_on_empty_tables(spark, tables, scratch_dir):
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, tables).collect()}
    assert set(found) == {1, 2, 3, 4} and found[2] == 0 and found[1] > 80
    empty = f"{scratch_dir}/empty"
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_passages_are_found_in_linear_time_and_equal_the_definition():
    def by_definition(scores):
        """The best passage, then the same to its left and right."""
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = best[3:]
        return by_definition(scores[:a]) + [(a, b)] + [(x + b, y + b) for x, y in by_definition(scores[b:])]

    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.uniform(-1, 1) for _ in range(rng.randint(0, 14))]
        assert [p[:2] for p in toxicity.passages(scores)] == by_definition(scores)
    start = time.process_time()
    assert len(toxicity.passages([1.0, -2.0] * 100_000)) == 100_000
    assert len(toxicity.passages([1.0, -0.5] * 100_000)) == 1
    assert time.process_time() - start < 5


def test_secret_scan_without_labels_or_with_one_class(spark):
    # The password is made up.
    docs = spark.createDataFrame([(1, "password=Zq81hdK29sLq0x", "a")], "doc_id long, text string, source string")
    found = secrets.find_candidates(docs)
    for findings, score in [(found.withColumn("is_secret", F.lit(0)), 0.0), (found.withColumn("is_secret", F.lit(1)), 1.0),
                            (found.withColumn("is_secret", F.lit(1)).limit(0), 1.0)]:
        assert [(r.score, r.is_secret) for r in secrets.scan(docs, secrets.fit(findings)).collect()] == [(score, score == 1.0)]
