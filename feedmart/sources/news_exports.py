"""News tables of an older installation, which kept one table for each source.

Each table is a folder of Parquet files named ``<source>_news``, or
``table=<source>_news`` as Spark writes partitions (characters that a path can't hold
are percent-encoded).  The source stands only in that name, so all
tables are read at once and each row takes it from the path of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT = ("NewsId long, FileId long, NewsCategory string, NewsTitle string, NewsGuid string, "
          "NewsDescription string, NewsPubDate long")
SUFFIX = "_news"


def decoded(name: Column) -> Column:
    """Percent-encoding undone; a plus sign stands for itself."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """All rows with their ``source`` and the column names of the news table."""
    exports = (spark.read.schema(EXPORT).option("recursiveFileLookup", "true")
               .parquet(folder))
    table = F.element_at(F.split("_metadata.file_path", "/"), -2)
    # The path is encoded once more as an address.
    name = F.regexp_replace(decoded(decoded(table)), "^table=", "")
    return exports.select(
        F.substring(name, 1, F.length(name) - len(SUFFIX)).alias("source"),
        F.col("NewsId").alias("old_news_id"), F.col("FileId").alias("file_id"),
        F.col("NewsCategory").alias("raw_category"), F.col("NewsTitle").alias("title"),
        F.col("NewsGuid").alias("link"), F.col("NewsDescription").alias("description"),
        F.timestamp_seconds("NewsPubDate").alias("pub_ts"))
