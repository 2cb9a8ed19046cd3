"""feedmart: a news-feed analytics engine on Apache Spark.

It collects RSS and Atom snapshots from many sources, checks the stored
files, loads new items incrementally (in batch or with Structured
Streaming), maps each source's raw categories onto one canonical list and
builds a per-category data mart.  Every step is a DataFrame operation.

Layout:

* ``feedmart.sources``   – table schemas and readers, snapshot folders, feed fetching
* ``feedmart.functions`` – column expressions (dates, text, rounding, calendar)
* ``feedmart.operators`` – DataFrame -> DataFrame building blocks
* ``feedmart.plans``     – jobs that read tables, run operators and write versions
* ``feedmart.streaming`` – the streaming ingest and mart refresh
"""

__version__ = "0.1.0"
