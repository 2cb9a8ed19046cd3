r"""Secrets in texts: known notations, and strings that look random.

Known notations are found by their patterns.  Any other long string of letters
and digits is put through a battery of randomness tests for the encoding that
its characters suggest:

* chi-squared: are the characters of the alphabet equally frequent?
* runs: do characters of the lower and the upper half alternate as by chance?
* serial correlation: does a character depend on the one before?

The three combine into one p-value (Fisher).  For random strings p-values are
spread evenly, while words and identifiers crowd near 0.  From the share above
one half follows, for each class of lengths, how many strings are random, and so
the smallest p-value at which the false discoveries stay below ``max_false``.
Short strings, whose tests tell little, thus need a higher one.  A class with too few
strings for that takes a p-value measured once on identifiers made of common words.
For 16 to 31 characters it lets 93 % of random keys and 17 % of identifiers through;
longer strings are told apart more sharply.

Positions are code points, with the end exclusive.  A null text counts as empty,
and repeated rows are scanned one by one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# A run of these characters matches as a whole, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ["assign", "access", "hex", "random"]

# At least 20 characters with a digit and a letter among them.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
             r"[A-Za-z0-9+/_-]{20,}")
LETTERS = string.ascii_uppercase + string.ascii_lowercase
# The narrowest alphabet that covers a string is taken as its encoding.
ALPHABETS = {
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Z2-7]+$": string.ascii_uppercase + "234567",
    r"^[a-z0-9]+$": string.ascii_lowercase + string.digits,
    r"^[A-Za-z0-9]+$": LETTERS + string.digits,
}
BASE64 = LETTERS + string.digits + "+/"
# A threshold t misses a share t of the random strings, so it begins near 0.
GRID = [0.0001, 0.001, 0.01, *(i / 20 for i in range(1, 11))]
# With fewer strings in a class, their shares tell nothing about false discoveries.
FEW = 20
# For a class with few strings, by its number; longer classes take the lowest of the grid.
IDENTIFIERS = {4: 0.05, 5: 0.001}


def spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches whose ``group`` has at least ``least`` characters.

    The texts between the matches give the positions.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(gaps.alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    span = "array<struct<start:int,kind:int,end:int,match:string>>"
    empty = F.array().cast(span)

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        one = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                       end.alias("end"), m["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(
            F.length(m["part"]) >= least, F.concat(state["spans"], F.array(one).cast(span)))
            .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, start, add, lambda s: s["spans"])) \
        .otherwise(empty)


def upper_tail(z: Column) -> Column:
    """The upper tail of the normal distribution, to about 0.0002."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(text: Column) -> Column:
    """The combined p-value of the battery: small where a string isn't random."""
    alphabet = F.lit(BASE64)
    for pattern, letters in reversed(ALPHABETS.items()):
        alphabet = F.when(text.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    chars = F.split(F.translate(text, "-_", "+/"), "")
    size = F.length(alphabet).cast("double")
    n = F.length(text).cast("double")
    at = F.transform(chars, lambda c: F.position(c, alphabet).cast("double"))

    counts = F.transform(F.array_distinct(at), lambda c: F.size(
        F.filter(at, lambda x: x == c)).cast("double"))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    freedom = size - 1
    # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
    spread = 2 / (9 * freedom)
    uneven = upper_tail((F.pow((squares * size / n - n) / freedom, F.lit(1 / 3)) - (1 - spread))
                        / F.sqrt(spread))

    pairs = F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at) - 1),
                       lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    changes = F.size(F.filter(pairs, lambda p: (p["x"] * 2 > size) != (p["y"] * 2 > size)))
    runs = 2 * upper_tail(F.abs((changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)))
    middle = (size + 1) / 2
    products = F.aggregate(pairs, F.lit(0.0), lambda total, p:
                           total + (p["x"] - middle) * (p["y"] - middle))
    serial = 2 * upper_tail(F.abs(products * 12 / ((size * size - 1) * F.sqrt(n - 1))))

    half = -(F.ln(uneven) + F.ln(runs) + F.ln(serial))
    return F.exp(-half) * (1 + half + half * half / 2)


def length_class(text: Column) -> Column:
    return F.floor(F.log2(F.length(text))).cast("int")


def least_p_values(candidates: DataFrame, max_false: float) -> dict[int, float]:
    """For each class of lengths the smallest p-value that counts as random.

    Only a row of counts for each class reaches the driver.
    """
    counts = [F.count_if(F.col("p") >= t).alias(str(i)) for i, t in enumerate(GRID)]
    found = {}
    for row in candidates.groupBy("length_class").agg(*counts).collect():
        if row["0"] < FEW:
            found[row["length_class"]] = IDENTIFIERS.get(row["length_class"], GRID[0])
            continue
        random = 2 * row[str(len(GRID) - 1)]
        found[row["length_class"]] = next(
            (t for i, t in enumerate(GRID)
             if row[str(i)] and row[str(i)] - (1 - t) * random <= max_false * row[str(i)]),
            GRID[-1])
    return found


def scan(docs: DataFrame, max_false: float = 0.1) -> DataFrame:
    """``doc_id``, ``base`` (spans of known notations) and ``spans`` (random ones added).

    Spans are ordered by start, then kind, with ``kind`` a place in ``KINDS``.
    """
    text = F.coalesce("text", F.lit(""))
    strings = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    candidates = (docs.where(F.col("text").rlike(CANDIDATE))
                  .select(F.explode(strings).alias("match"))
                  .select(length_class(F.col("match")).alias("length_class"),
                          randomness(F.col("match")).alias("p")))
    least = least_p_values(candidates, max_false)
    needed = F.create_map(*[F.lit(x) for pair in (least or {0: 1.0}).items() for x in pair])

    def is_random(s: Column) -> Column:
        return randomness(s["match"]) >= F.try_element_at(needed, length_class(s["match"]))

    known = F.concat(spans(text, ASSIGN, "assign", 2, 12), spans(text, ACCESS, "access"),
                     spans(text, HEX, "hex"))
    found = docs.select("doc_id", F.array_sort(known).alias("base"),
                        spans(text, CANDIDATE, "random").alias("candidates"))
    new = F.filter("candidates", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])) & is_random(c))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", new)).alias("spans"))
