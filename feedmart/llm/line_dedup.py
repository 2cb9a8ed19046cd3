"""Removal of lines that many documents share, decided without moving text.

Only hashes travel: each long line becomes a 128-bit hash of its key (the line
without outer white space, A-Z in lower case).  Lines whose key stands in at
least ``min_docs`` documents stay in the document with the largest id and go
from all others.  The answer is one bitmap per document, a bit for each line,
which ``kept_text`` applies to the text.

A null text is one empty line.  Rows that share an id count as documents of
their own, and a null id is smaller than any other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
# Letters that lower() changes though they are not A-Z.
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^\x00-\x7F]]"
WORD_BITS = 64


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    line = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_lower = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(line.rlike(OTHER_CAPITALS), ascii_lower).otherwise(F.lower(line))


def line_hashes(text: Column, min_chars: int) -> Column:
    """An array with the hash of each line's key, null for short ones."""
    def hashed(key: Column) -> Column:
        return F.when(F.length(key) >= min_chars,
                      F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))

    return F.transform(F.transform(lines(text), line_key), hashed)


def keep_bitmaps(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Which lines go, for every document that loses any.

    Columns: ``doc_id``, ``version`` (a hash of the text, as ids may repeat) and
    ``dropped``: a map from the number of a 64-line block to its bits.
    """
    hashes = docs.select("doc_id", F.xxhash64("text").alias("version"),
                         line_hashes(F.col("text"), min_chars).alias("keys"))
    # Counting is combined before the shuffle, so a line that stands in a third
    # of all documents costs one row per task.
    shared = (hashes.select("doc_id", F.explode(F.array_distinct("keys")).alias("key"))
              .where("key IS NOT NULL")
              .groupBy("key.a", "key.b")
              .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper"))
              .where(F.col("n") >= min_docs).drop("n"))
    at = F.col("line").cast("long")
    return (hashes.select("doc_id", "version", F.posexplode("keys").alias("line", "key"))
            .where("key IS NOT NULL")
            .select("doc_id", "version", "line", "key.a", "key.b")
            .join(shared, ["a", "b"])
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id", "version", F.floor(at / WORD_BITS).cast("int").alias("block"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, line % {WORD_BITS})")).alias("bits"))
            .groupBy("doc_id", "version")
            .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped")))


def kept_text(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Documents with ``text`` reduced to the lines that stay.

    All other columns are kept; ``n_lines`` and ``n_dropped`` are added.
    """
    bitmaps = bitmaps.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"),
                             F.col("dropped").alias("_dropped"))
    joined = docs.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.xxhash64("text") == F.col("_version")), "left")

    def stays(line: Column, at: Column) -> Column:
        bits = F.try_element_at("_dropped", F.floor(at / WORD_BITS).cast("int"))
        return F.coalesce(F.getbit(bits, at % WORD_BITS), F.lit(0)) == 0

    all_lines = lines(F.col("text"))
    kept = F.when(F.col("_dropped").isNull(), all_lines).otherwise(F.filter(all_lines, stays))
    return (joined.withColumn("n_lines", F.size(all_lines).cast("long"))
            .withColumn("_kept", kept)
            .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
            .withColumn("text", F.array_join("_kept", "\n"))
            .select(*docs.columns, "n_lines", "n_dropped"))
