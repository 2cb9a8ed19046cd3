"""The corpus pipeline: documents in, packed training sequences out.

``STAGES`` lists the stages in order.  Each one takes a session, the documents
that the stage before it kept, and the folder of tables.  All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmart.llm import stages
from feedmart.session import configure, run_dir

STAGES = [
    ("identify language", stages.identify_language),
    ("drop repeated lines", stages.drop_repeated_lines),
    ("drop near duplicates", stages.drop_near_duplicates),
    ("drop benchmark leaks", stages.drop_benchmark_leaks),
    ("pack sequences", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = configure(spark).read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        folder = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
