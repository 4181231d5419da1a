"""Jobs over a folder of tables: ``documents``, ``labels``, ``embeddings``, ``benchmark``.

Each takes ``(spark, root)``, applies one operator to its whole table and returns keys,
decisions and digests instead of texts, so that results are small enough to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerview.llm import alignment, bpe, decontamination, language, line_dedup, packing, sharding, simhash, top_k, toxicity
from ledgerview.sources.tables import read_table


def rank_file() -> str:
    """The rank file of the multilingual vocabulary in the folder ``TOKENIZER_DIR``."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), "byte_bpe_multi_50k.tiktoken")


def vocabulary(name: str) -> str:
    """A file of the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the decoded text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = bpe.tokenize(docs, rank_file()).drop("text")
    return bpe.detokenize(tokens, rank_file()).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language. A third of the documents, by a checksum of the
    id, is held out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity. A fifth of the labels, by a checksum of the id, is held
    out of training."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near-duplicates."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return simhash.group_near_duplicates(docs, width=4, most_bits=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs, least_length=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each benchmark item that a document repeats, with the passage."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(docs, read_table(spark, root, "benchmark"))
    return leaks.select("doc_id", F.inline("leaks"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", top_k.quantize(F.col("embedding")).alias("vector"))
    return top_k.search(vectors, F.pmod("vec_id", F.lit(20)) == 0, k=20)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of as many rows, each with the mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens, with a checksum of each
    piece's ids."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return packing.pack(docs, vocabulary("byte_bpe_50k.tiktoken"), window=2048, end_id=1).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary match in every
    document: counts, a digest of the groups, and how common the linked ids are."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = alignment.align(docs, vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
