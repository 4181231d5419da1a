"""Prepares documents for training a language model, stage by stage.

Each stage takes what the one before it kept, and is written before the next one reads it:
toxic documents go, repeated lines go, one document of each group of near-duplicates
stays, documents that repeat a benchmark item go, and the rest is encoded. Documents with a
NULL or empty text pass through the first stage and count as near-duplicates of each other.
Further columns go along unchanged, whatever their names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.llm import bpe, decontamination, line_dedup, simhash, toxicity
from ledgerview.llm.jobs import rank_file
from ledgerview.session import checkpoint_dir
from ledgerview.sources.tables import read_table


def bundled(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but key and text in one, so that none of them can have the
    name of a column that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_others"))


def unbundled(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs`` again."""
    return rows.select("doc_id", "text", "_others.*").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model learnt from ``labels`` doesn't call toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return unbundled(toxicity.score(bundled(docs), model).where(F.col("score") < 0.5), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds; ``n_chars`` follows."""
    rows = unbundled(line_dedup.drop_repeated_lines(bundled(docs)), docs)
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group whose fingerprints are within four bits."""
    return simhash.keep_one(docs, width=4, most_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that repeat no item of ``benchmark``."""
    return unbundled(decontamination.without_leaks(bundled(docs), read_table(spark, sf_dir, "benchmark")), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's packed token ids and their number, without its text."""
    return bpe.tokenize(docs, rank_file()).drop("text", "n_chars")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Their results are Parquet folders below the
    session's checkpoint folder, new ones for each run."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
