"""Connected components of a graph of links, as a chain of small joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write to the shared folder and read again, which cuts the lineage."""
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links between ``a`` and ``b``.

    In every round each node links to the smallest node that it or a neighbour
    knows, and neighbours with each other through it, so that long chains halve.
    It ends when every link is a link to the smallest node of its component.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    while True:
        # Larger neighbours of a node move to the smallest node around it.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (links.select(F.col("b").alias("a"), F.col("a").alias("other"))
                 .join(least, "a").select(F.col("other").alias("a"), F.col("least").alias("b")))
        # Then smaller neighbours, and the node itself, to the smallest of them.
        large = stored(large.where("a != b").distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")))
        new = stored(small.where("a != b").distinct(), "links")
        if new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty():
            return (new.union(new.select("b", "b").distinct())
                    .toDF("node", "component"))
        links = new
