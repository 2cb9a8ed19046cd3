"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit for each failed rule, so that policies (named sets of rules) can be
applied, changed and compared later without reading a text again.

A null text counts as empty.  Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\f\r"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_letters", "n_capitals"]

# A rule fails where its condition holds.  Its place in this list is its bit, so
# new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "mostly_capitals": "2 * n_capitals > n_letters",
}

POLICIES = {
    "base": ["few_words", "repeated_phrases"],
    "v1": list(RULES),
}


def mask(rules: Sequence[str]) -> int:
    """The bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a 3-word window that the text holds at least twice."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    # Numbering the pairs first keeps the keys within 64 bits for any vocabulary.
    pairs = np.unique(ids[:-2] * len(seen) + ids[1:-1], return_inverse=True)[1]
    _, windows, counts = np.unique(pairs * len(seen) + ids[2:], return_inverse=True,
                                   return_counts=True)
    repeated = counts[windows] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(repeated)] |= repeated
    return int(covered.sum())


def measure_text(text: bytes) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    codes = np.frombuffer(text, np.uint8)
    chars = int(((codes & 0xC0) != 0x80).sum())
    letters = np.bincount(codes, minlength=256)
    capitals = int(letters[65:91].sum())
    return (len(words), chars - sum(int(letters[c]) for c in WHITE_SPACE),
            sum(int(letters[c]) for c in SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), capitals + int(letters[97:123].sum()), capitals)


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(text or b"") for text in texts], columns=MEASURES)


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, and ``failed``: one bit for each failed rule."""
    measured = docs.select("doc_id", measures(F.col("text").cast("binary")).alias("m"))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, rule in enumerate(RULES.values())]
    return (measured.select("doc_id", "m.*")
            .withColumn("failed", sum(bits[1:], bits[0])))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes every rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def deciding_rule(policy: str) -> Column:
    """The rule without which a row of the ledger would pass; null if none or several fail."""
    bits = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    return F.when(F.bit_count(bits) == 1,
                  F.element_at(F.array(*map(F.lit, RULES)), F.log2(bits).cast("int") + 1))


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes.

    One row per rule: ``n_failed`` documents fail it, and ``n_regained`` of them
    fail no other rule of the policy, so they would pass without it.  The ledger
    is first reduced to one row per combination of bits.
    """
    rules = POLICIES[policy]
    combinations = (entries
                    .groupBy(F.col("failed").bitwiseAND(F.lit(mask(rules))).alias("bits"))
                    .agg(F.count(F.lit(1)).alias("n")))
    each = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit"))
                     for r in rules])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (combinations.select("bits", "n", F.explode(each).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))),
                            F.lit(0)).alias("n_regained")))
