"""Polling the news feeds: one HTTP GET per enabled feed request, landed as raw responses.

The enabled requests are dealt over the cluster and each task polls its
share with a short helper (``urllib``, an Arrow batch of requests per call),
so many feeds are fetched in parallel and a slow feed holds up only its own
task.  A transport failure is not raised: it is landed as the response's
``error`` with a null body, so a failed poll is reported downstream instead
of lost.  The responses are written before they are returned, because
re-evaluating the plan would poll again.
"""

from __future__ import annotations

import datetime
import http.client
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.operators.feeds import RESPONSE_SCHEMA

FETCH_TIMEOUT_SECONDS = 20


def request_url(url: str, params: dict | None) -> str:
    """The URL with the request's parameters added as a query string."""
    if not params:
        return url
    sep = "&" if urllib.parse.urlparse(url).query else "?"
    return url + sep + urllib.parse.urlencode(sorted(params.items()))


def fetch(url: str, timeout: float = FETCH_TIMEOUT_SECONDS) -> tuple[str | None, str | None]:
    """``(body, error)`` of one GET; exactly one of them is null."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            raw = resp.read()
        return raw.decode("utf-8", errors="replace"), None
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as exc:
        return None, f"{type(exc).__name__}: {exc}"


def poll_feeds(spark: SparkSession, registry: DataFrame, out_dir: str, poll_id: int, timeout: float = FETCH_TIMEOUT_SECONDS) -> DataFrame:
    """Poll every enabled request of ``registry`` once and land the responses under ``out_dir``.

    ``response_id`` is ``poll_id * 1_000_000 + request_id``, unique across
    polls as long as request ids stay below a million.  Returns the landed
    responses (``response_id, feed, fetched_at, body, error``).
    """
    requests = registry.where(F.col("enabled")).select("request_id", "feed", "url", "params")
    n = max(1, spark.sparkContext.defaultParallelism)
    spread = requests.repartition(n, "request_id")

    def poll(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                params = dict(r.params) if r.params is not None else None
                fetched_at = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                body, error = fetch(request_url(r.url, params), timeout)
                rows.append((poll_id * 1_000_000 + int(r.request_id), r.feed, fetched_at, body, error))
            yield pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())

    path = os.path.join(out_dir, f"poll_id={poll_id}")
    spread.mapInPandas(poll, RESPONSE_SCHEMA).write.mode("overwrite").parquet(path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)
