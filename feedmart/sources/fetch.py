"""Fetch every registered feed once and keep what came back.

The registry is spread over tasks and each task fetches its sources with a
timeout; a failure is recorded as an ``error`` and the other sources carry
on.  The result is not deterministic, so callers write it before reuse.
"""

from __future__ import annotations

import datetime as dt
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.registry import registered_sources

FETCH_SCHEMA = "source string, url string, request_ts timestamp, body binary, error string"
SOURCES_PER_TASK = 16


def http_get(url: str, timeout: float) -> bytes:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        return response.read()


def _fetcher(get: Callable[[str, float], bytes], timeout: float, at: dt.datetime | None):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for source, url in zip(batch["source"], batch["url"]):
                now = at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
                try:
                    body, error = get(url, timeout), None
                except Exception as exc:
                    body, error = None, f"{type(exc).__name__}: {exc}"
                out.append((source, url, now, body, error))
            yield pd.DataFrame(out, columns=["source", "url", "request_ts", "body", "error"])
    return fetch


def fetch_sources(feed_sources: DataFrame, get: Callable[[str, float], bytes] = http_get,
                  timeout: float = 30.0, at: dt.datetime | None = None) -> DataFrame:
    """``source, url, request_ts, body, error`` for every named source, fetched once.

    The request time is the clock's unless the run is dated ``at`` an instant.
    """
    named = feed_sources.filter(F.length("source") > 0).select("source", "url")
    count = registered_sources(feed_sources).count()
    parts = max(1, -(-count // SOURCES_PER_TASK))
    return named.repartition(parts, "source").mapInPandas(_fetcher(get, timeout, at), FETCH_SCHEMA)


def snapshot_name(request_ts, source) -> F.Column:
    """``YYYY-MM-DDTHH:MM:SS-{source}.xml`` from the UTC request time."""
    return F.concat(F.date_format(request_ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("-"), source,
                    F.lit(".xml"))
