"""The corpus operators applied to a folder of tables.

Every function takes a session and the folder, runs its operator over the whole
table and returns one row per document, conversation or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import (chat_format, language_id, packing, passage_dedup,
                          quality_rules, secret_scan, token_alignment, token_counts, toxicity)
from feedmart.llm import benchmark_leaks as benchmark_leaks_
from feedmart.llm import line_dedup as line_dedup_
from feedmart.llm import near_duplicates as near_duplicates_
from feedmart.session import configure

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdicts of the quality rules for every document."""
    entries = quality_rules.ledger(table(spark, sf_dir, "documents"))
    return entries.select("doc_id", *quality_rules.MEASURES[:5],
                          (~quality_rules.passes("base")).alias("base_failed"),
                          quality_rules.passes("v1").alias("kept"), "failed",
                          quality_rules.deciding_rule("v1").alias("deciding_rule"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all formatted conversations, read back from the formatted text."""
    read = chat_format.read_back(chat_format.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def token_counts_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact token counts of every document, and which exceed 1,024 tokens."""
    counts = token_counts.count_tokens(table(spark, sf_dir, "documents"),
                                       tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    pieces = token_pieces(table(spark, sf_dir, "documents"))
    return packing.assign_sequences(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                      "part", "nth"),
        SEQUENCE_TOKENS)


def token_pieces(docs: DataFrame) -> DataFrame:
    return packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in an earlier place too."""
    return passage_dedup.repeated_passages(table(spark, sf_dir, "documents"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of what stays."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return (line_dedup_.kept_text(docs, line_dedup_.keep_bitmaps(docs))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of known secrets, and the spans of all secrets, in every document."""
    def listed(spans: str) -> Column:
        kinds = F.array(*map(F.lit, secret_scan.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS[:3])]
    return secret_scan.scan(table(spark, sf_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))


def languages_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth is held out from learning."""
    return predicted_languages(table(spark, sf_dir, "documents")).select(
        "doc_id", "held_out", "lang_pred", "score")


def held_out() -> Column:
    """A fifth of all documents, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    docs = docs.withColumn("held_out", held_out())
    model = language_id.learn(docs.where(~F.col("held_out") & F.col("doc_id").isNotNull()))
    return language_id.identify(docs, model)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates_.group(table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents, with score and overlaps."""
    return benchmark_leaks_.find_leaks(table(spark, sf_dir, "documents"),
                                       table(spark, sf_dir, "benchmark"))


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic; a fifth is held out from learning."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return toxicity.score(docs.select("doc_id", held_out().alias("held_out"), "text"), model) \
        .drop("text")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of two vocabularies aligned in every document."""
    return token_alignment.align_tokens(table(spark, sf_dir, "documents"),
                                        tokenizer("byte_bpe_50k.json"),
                                        tokenizer("piece_bpe_32k.model"))
