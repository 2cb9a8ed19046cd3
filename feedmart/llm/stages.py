"""The corpus operators as stages that filter or rewrite a documents table.

Each takes a session, the documents and the folder of tables.  All but the last
return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import benchmark_leaks, language_id, line_dedup, near_duplicates, packing, queries


def set_aside(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns, and all but the text in one that no operator overwrites."""
    return docs.select(*needed, F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[c if c == "text" else F.col(f"_row.`{c}`") for c in columns])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    found = queries.predicted_languages(set_aside(docs, "doc_id", "text", "lang"))
    return restored(found.where(F.col("lang_pred") != language_id.UNKNOWN), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that several documents share; a document that loses all of them goes."""
    kept = line_dedup.kept_text(set_aside(docs, "doc_id", "text"), line_dedup.keep_bitmaps(docs))
    kept = restored(kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")), docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    repeats = near_duplicates.group(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, queries.table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences.

    One row per piece with its token ids, and where it stands in which sequence.
    """
    return packing.assign_sequences(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)
