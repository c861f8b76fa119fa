"""Fetching pages: a table of request URLs to page bodies, in parallel tasks.

The transport is injected. :class:`HttpTransport` issues real GET requests with a
timeout; :class:`FileTransport` serves a folder that mirrors a site (one file per URL),
for replaying a crawl or for tests. Concurrency is bounded by the number of partitions
the requests are spread over. Fetching has side effects, so callers store the result
once (see :func:`fundscope.plans.crawl.fetch_and_store`) instead of re-running the plan.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import sys
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType


class HttpTransport:
    """GET over HTTP(S) with a timeout; network errors become ``error`` text."""

    def __init__(self, headers: dict[str, str] | None = None, timeout: float = 30.0):
        self.headers = dict(headers or {})
        self.timeout = timeout

    def get(self, url: str) -> tuple[int | None, str | None, str | None]:
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                body = resp.read().decode(resp.headers.get_content_charset() or "utf-8",
                                          errors="replace")
                return resp.status, body, None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return e.code, body, None
        except Exception as e:  # DNS, timeouts, refused connections
            return None, None, f"{type(e).__name__}: {e}"


def mirror_name(url: str) -> str:
    """File name of a URL inside a mirror folder."""
    return hashlib.sha1(url.encode("utf-8")).hexdigest() + ".html"


class FileTransport:
    """Serves ``<folder>/<mirror_name(url)>``: 200 with its text, or 404 if absent."""

    def __init__(self, folder: str):
        self.folder = folder

    def get(self, url: str) -> tuple[int | None, str | None, str | None]:
        path = os.path.join(self.folder, mirror_name(url))
        try:
            with open(path, encoding="utf-8") as fh:
                return 200, fh.read(), None
        except FileNotFoundError:
            return 404, None, None
        except OSError as e:
            return None, None, f"{type(e).__name__}: {e}"


FETCH_FIELDS = [StructField("status", IntegerType()), StructField("html", StringType()),
                StructField("error", StringType()), StructField("fetched_at", TimestampType())]


FETCH_GROUP = 32


def fetch_pages(requests: DataFrame, transport, concurrency: int = 8,
                url_col: str = "url") -> DataFrame:
    """Add status, html, error and fetched_at to every request row, one GET each.

    Requests are spread over ``concurrency`` partitions, each fetching its rows in turn,
    so at most ``concurrency`` requests are in flight. ``fetched_at`` is the time of the row's
    own fetch; a task holds the text of ``FETCH_GROUP`` pages at most."""
    schema = StructType(list(requests.schema.fields) + FETCH_FIELDS)

    def fetch(url: str | None) -> tuple:
        got = transport.get(url) if url is not None else (None, None, "no url")
        return *got, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (batch.iloc[k:k + FETCH_GROUP].copy() for batch in batches
                    for k in range(0, len(batch), FETCH_GROUP)):
            got = [fetch(u) for u in pdf[url_col]]
            pdf["status"] = pd.array([g[0] for g in got], dtype="Int32")
            pdf["html"] = [g[1] for g in got]
            pdf["error"] = [g[2] for g in got]
            pdf["fetched_at"] = pd.to_datetime([g[3] for g in got])
            yield pdf

    return requests.repartition(concurrency).mapInPandas(run, schema)


# Ship this module's transports to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
