"""Stories over several fetches: what the load lost, and how texts were rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.operators.load import TEXT_FIELDS, reject_reason


def lost_stories(carried: DataFrame, news: DataFrame) -> DataFrame:
    """Storable entries behind their source's mark whose link was never stored.

    The load moves its mark past late and out-of-order entries, so it never sees them
    again.  ``carried`` holds the carried-forward entries of all valid files, skipped
    ones included.  Each lost link gives one row, from the file with the lowest id and
    there the highest position.  Entries without a link can't be told apart and stay
    out; so do those of sources without news, which have no mark yet.
    """
    marks = news.groupBy("source").agg(F.max("pub_ts").alias("mark"))
    candidates = (carried.where(reject_reason().isNull() & (F.length("link") > 0))
                  .join(marks, "source").where("pub_ts <= mark")
                  .join(news.select("source", "link"), ["source", "link"], "left_anti"))
    entry = F.struct("file_id", "pos", *[c for c in TEXT_FIELDS if c != "link"], "pub_ts")
    return (candidates.groupBy("source", "link")
            .agg(F.min_by(entry, F.struct("file_id", -F.col("pos"))).alias("entry"))
            .select("source", "link", "entry.*"))


def story_revisions(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Every version of a story's title and description, with the time it was shown.

    A story is a link of a source.  Its files are taken by id; where one shows another
    title or description than the one before, a revision begins, also if it returns to
    an earlier wording.  An absent description differs from an empty one.
    """
    shown = (entries.where("link IS NOT NULL").groupBy("source", "link", "file_id")
             .agg(F.min_by(F.struct("title", "description"), "pos").alias("text"))
             .join(files.select("file_id", "request_ts"), "file_id"))
    story = Window.partitionBy("source", "link")
    by_file = story.orderBy("file_id")
    changed = (shown.withColumn("before", F.lag("file_id").over(by_file))
               .withColumn("text_before", F.lag("text").over(by_file))
               .withColumn("last", F.max("file_id").over(story))
               .where(F.col("before").isNull() | ~F.col("text").eqNullSafe(F.col("text_before"))))
    return changed.select(
        "source", "link", F.row_number().over(by_file).alias("revision"), "text.*",
        F.col("file_id").alias("first_file_id"),
        F.coalesce(F.lead("before").over(by_file), "last").alias("last_file_id"),
        F.col("request_ts").alias("valid_from"),
        F.lead("request_ts").over(by_file).alias("valid_to"))
