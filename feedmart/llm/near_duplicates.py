"""Groups of near-duplicate documents, exact by the Jaccard similarity of word shingles.

Two documents link when their sets of 5-word shingles have a Jaccard similarity
of at least ``THRESHOLD`` percent.  Documents with equal sets are one class from
the start, so copies cost no pairs.  The join then works on classes:

1. A fixed-size table counts, over all documents, how often shingles of each
   hash slot occur.  Shingles are ordered by it, rarest first.
2. Similar sets share at least two of their first shingles (the prefix).  Classes
   are indexed by each shingle of it, with its place.
3. Within a shingle's classes each one is first compared with a central one.
   That joins a large group by as many pairs as it has members.
4. What is left are classes that share a shingle but no group yet.  A shingle in few
   groups is a key of its own.  Frequent shingles are only keys in combinations of
   two, so that a passage in many dissimilar texts doesn't bring them all together.

At each key the places of its shingles bound what two sets can still share, so most
pairs end there.  Texts are fetched for the others only, and compared as whole sets.

The result is groups, not links: classes that already share a group are not compared,
since a large group has too many pairs to list.  No group is lost by that.

A document without words has an
empty set and links with nothing.  Rows that share an id count as one document
if their texts are equal, else each of them can link it; a null id is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.components import connected_components, stored
from feedmart.llm.shingles import mix, overlap, shingle_hashes

THRESHOLD = 80
SLOTS = 1 << 20
SLOT_BLOCKS = 16
# Rows of one shingle that a task may get at most, by the count of its slot.
SLICE_ROWS = 100_000
# Shingles in more groups are combined in twos.
FREQUENT_GROUPS = 100
# Rows of two ids that are sent to all tasks; where there are more, both sides are shuffled.
BROADCAST_PAIRS = 1_000_000
# Bits of the filter that picks the texts to fetch.
FETCH_BITS = 1 << 23
FETCH_SLOT = f"CAST(pmod(xxhash64(doc_id), {FETCH_BITS}) AS INT)"


def prefix_size(n: int) -> int:
    """Of this many first shingles, similar sets of ``n`` or more share at least two."""
    least = -(-n * THRESHOLD // 100)
    return min(n, n - least + 2)


def digest(shingles: np.ndarray) -> int:
    """A 64-bit number for a set of shingles, as Spark stores it."""
    places = np.arange(len(shingles), dtype=np.uint64)
    return int(mix(shingles + places).sum(dtype=np.uint64)) - (1 << 63)


def describe(docs: DataFrame) -> DataFrame:
    """Per document the size and digest of its set; per task the counts by slot.

    Rows with counts have no ``doc_id`` but a ``block`` of slots.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, np.int32)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_hashes(text)
                np.add.at(counts, found % np.uint64(SLOTS), 1)
                rows.append((doc_id, len(found), digest(found)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "set"]).assign(block=-1, counts=None)
        yield pd.DataFrame({"doc_id": 0, "n": 0, "set": 0, "block": range(SLOT_BLOCKS),
                            "counts": [c.tobytes() for c in np.split(counts, SLOT_BLOCKS)]})

    return docs.mapInPandas(read, "doc_id long, n long, set long, block int, counts binary")


def slot_counts(described: DataFrame) -> np.ndarray:
    """The counts of all tasks added up; their size is fixed."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"]):
                totals[block] = totals.get(block, 0) + np.frombuffer(counts, np.int32).astype("i8")
        yield pd.DataFrame({"block": list(totals), "counts": [t.tobytes() for t in totals.values()]})

    summed = (described.where("block >= 0").select("block", "counts")
              .repartition(SLOT_BLOCKS, "block").mapInPandas(add, "block int, counts binary"))
    found = {r["block"]: np.frombuffer(r["counts"], np.int64) for r in summed.collect()}
    empty = np.zeros(SLOTS // SLOT_BLOCKS, np.int64)
    return np.concatenate([found.get(b, empty) for b in range(SLOT_BLOCKS)])


def index(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """A row for each class and shingle of its prefix: ``shingle``, ``slice``, ``set``,
    its size ``n`` and ``place``.

    Slices (from 1) split shingles that very many documents hold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            shingles, slices, owners, sizes = [], [], [], []
            for text in batch["text"]:
                found = shingle_hashes(text)
                owner = digest(found)
                if not len(found) or owner in seen:
                    continue
                seen.add(owner)
                often = shared.value[found % np.uint64(SLOTS)]
                first = np.lexsort((found, often))[:prefix_size(len(found))]
                parts = often[first] // SLICE_ROWS
                shingles.append(found[first].view(np.int64))
                slices.append(np.where(parts > 0, 1 + owner % (1 + parts), 0))
                owners.append(owner)
                sizes.append(len(found))
            if owners:
                rows = [len(part) for part in shingles]
                yield pd.DataFrame({
                    "shingle": np.concatenate(shingles), "slice": np.concatenate(slices),
                    "set": np.repeat(owners, rows), "n": np.repeat(sizes, rows),
                    "place": np.concatenate([np.arange(n) for n in rows])})

    return docs.select("text").mapInPandas(read, "shingle long, slice long, set long, n long, place long")


def shared_shingles(postings: DataFrame) -> DataFrame:
    """The postings whose shingle stands in more than one class, each once.

    They are sorted by shingle, so only neighbours have to be compared.  The
    sliced ones stay in any case.
    """
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            rows = rows.drop_duplicates(["shingle", "slice", "set"], ignore_index=True)
            same = (rows["shingle"] == rows["shingle"].shift()).to_numpy()
            marked = rows["marked"].to_numpy() | same | np.append(same[1:], False)
            rows = rows.assign(marked=marked)
            held = rows.iloc[-1:]
            yield rows.iloc[:-1][marked[:-1]]
        if held is not None:
            yield held[held["marked"]]

    return (postings.repartition("shingle", "slice")
            .sortWithinPartitions("shingle", "slice", "set")
            .withColumn("marked", F.col("slice") > 0)
            .mapInPandas(keep, "shingle long, slice long, set long, n long, place long, "
                               "marked boolean").select("shingle", "set", "n", "place"))


def sent_if_few(pairs: DataFrame) -> DataFrame:
    """``pairs`` marked for a broadcast join, if they are counted and few enough."""
    return F.broadcast(pairs) if pairs.count() <= BROADCAST_PAIRS else pairs


def texts_of(sets: DataFrame, docs: DataFrame, documents: DataFrame) -> DataFrame:
    """``set`` and ``text`` for some classes, each from the document with the smallest id.

    A filter of fixed size leaves out most other documents before their sets are built.
    """
    owners = stored(documents.join(sets, "set").groupBy("set")
                    .agg(F.min("doc_id").alias("doc_id")), "owners")
    slot = F.expr(FETCH_SLOT)
    wanted = np.zeros(FETCH_BITS // 64, np.int64)
    for row in (owners.groupBy(F.floor(slot / 64).alias("word"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, {FETCH_SLOT} % 64)")).alias("bits")).collect()):
        wanted[row["word"]] = row["bits"]
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["slot"].to_numpy()
            rows = batch[(shared.value[at // 64] >> (at % 64) & 1).astype(bool)]
            yield pd.DataFrame({"set": [digest(shingle_hashes(t)) for t in rows["text"]],
                                "doc_id": rows["doc_id"].to_numpy(),
                                "text": rows["text"].to_numpy()}).drop_duplicates(["set", "doc_id"])

    found = (docs.select("doc_id", "text", slot.alias("slot"))
             .mapInPandas(pick, "set long, doc_id long, text binary"))
    return stored(found.join(sent_if_few(owners), ["set", "doc_id"], "left_semi")
                  .select("set", "text"), "texts")


def similar(pairs: DataFrame, docs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of classes that are similar enough."""
    @F.pandas_udf("boolean")
    def enough(left: pd.Series, right: pd.Series) -> pd.Series:
        found, last, a = [], None, None
        for x, y in zip(left, right):
            if x != last:
                last, a = x, shingle_hashes(x)
            b = shingle_hashes(y)
            both = overlap(a, b)
            found.append(100 * both >= THRESHOLD * (len(a) + len(b) - both))
        return pd.Series(found, dtype=bool)

    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(),
                     docs, documents)
    left = texts.select(F.col("set").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("set").alias("b"), F.col("text").alias("right"))
    return right.join(sent_if_few(pairs), "b").join(left, "a").where(enough("left", "right")).select("a", "b")


def may_reach(x: str, y: str) -> Column:
    """Whether two sets can be similar whose first or second shared shingle stands here."""
    most = f"(1 + least({x}.n - {x}.place, {y}.n - {y}.place))"
    return F.expr(f"100 * {most} >= {THRESHOLD} * ({x}.n + {y}.n - {most})")


def ordered(a: str, b: str) -> list[Column]:
    """A pair with the larger class first."""
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def star_pairs(shared: DataFrame) -> DataFrame:
    """Each class with the centre of every shingle in its prefix.

    The centre is the class that shares most of its prefix.  Copies bring private
    shingles with them, so this is mostly the text that the others derive from.
    """
    share = (shared.groupBy("set").agg((F.count(F.lit(1)) / F.first("n")).alias("share"))
             # Equal shares are decided by the digest.
             .withColumn("share", F.round("share", 3) + F.col("set") % 1_000_000 / 1e10))
    centres = (shared.join(share, "set").groupBy("shingle")
               .agg(F.max_by(F.struct("set", "n", "place"), "share").alias("centre")))
    return (shared.alias("x").join(centres, "shingle")
            .where((F.col("x.set") != F.col("centre.set")) & may_reach("x", "centre"))
            .select(*ordered("x.set", "centre.set")).distinct())


def open_pairs(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of classes that share a key but belong to different groups.

    Two similar sets share two shingles of their prefixes.  If one of them is in few
    groups, it is a key; else both are frequent, and so their combination is.
    """
    rows = (shared.join(sent_if_few(groups.toDF("set", "group")), "set", "left")
            .withColumn("group", F.coalesce("group", "set")))
    held = (rows.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("shingle").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    rows = stored(rows.join(held, "shingle").select(
        "set", "n", "place", "group", "shingle",
        (F.col("groups") > FREQUENT_GROUPS).alias("frequent")), "open")
    often = rows.where("frequent")
    later = often.select("set", F.col("shingle").alias("other"), F.col("place").alias("at"))
    combined = (often.join(later, "set").where("place < at")
                .select("set", "n", F.col("at").alias("place"), "group",
                        F.xxhash64("shingle", "other").alias("key"), "frequent"))
    keys = stored(rows.where("NOT frequent")
                  .select("set", "n", "place", "group", F.col("shingle").alias("key"), "frequent")
                  .union(combined), "keys")
    x, y = keys.alias("x"), keys.alias("y")
    return (x.join(y, (F.col("x.key") == F.col("y.key"))
                   & (F.col("x.frequent") == F.col("y.frequent"))
                   & (F.col("x.set") > F.col("y.set")) & (F.col("x.group") != F.col("y.group"))
                   & may_reach("x", "y"))
            .select(*ordered("x.set", "y.set")).distinct())


def group(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group."""
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"),
                                                   F.col("text").cast("binary").alias("text"))
    described = stored(describe(docs), "sets")
    documents = described.where("block < 0").drop("block", "counts")
    shared = stored(shared_shingles(index(docs, slot_counts(described))), "shared")

    sets = documents.where("n > 0").select("set", "doc_id")
    tried = stored(star_pairs(shared), "tried")
    links = stored(similar(tried, docs, sets), "stars")
    pairs = stored(open_pairs(shared, connected_components(links))
                   .join(tried, ["a", "b"], "left_anti"), "pairs")
    more = similar(pairs, docs, sets)
    groups = connected_components(links.union(more)).toDF("set", "group")

    members = (documents.join(groups, "set", "left")
               .withColumn("group", F.coalesce("group", "set")))
    least = (members.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("component_id")))
    return members.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))
