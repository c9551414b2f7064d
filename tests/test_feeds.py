"""Feed validation and flattening against a plain-Python reading of each body.

The Python version parses every landed body with ``json`` (rejecting the
non-standard NaN and Infinity), applies the per-shape rules and the
character filter, and is compared with the jobs over the small and the odd
tables.
"""

from __future__ import annotations

import json
import os
import string

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows
from headline_analytics.plans import jobs

FOLDERS = ["sf0.001", "sf0.01", "odd"]
ALLOWED = set(string.ascii_letters + string.digits + ".,!?'\"()-")
STATUS = {"sources": "ok", "stock_news": "ok", "articles": "ok", "results": "success"}


def _reject_constant(name):
    raise ValueError(name)


def parse(body):
    try:
        doc = json.loads(body, parse_constant=_reject_constant)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def clean(text: str) -> bool:
    return all(c in ALLOWED or c.isspace() for c in text)


def outcome(row, shape):
    if row["error"] is not None or row["body"] is None:
        return "fetch_error", None
    doc = parse(row["body"])
    if doc is None:
        return "malformed", None
    if shape in STATUS and doc.get("status") != STATUS[shape]:
        return "rejected", None
    if shape == "typed_items" and not isinstance(doc.get("data"), list):
        return "rejected", None
    return "ok", doc


def items(shape, doc):
    """(pos, title) of every emitted item, before any character filter."""
    if shape == "keyed_items":
        for pos, value in enumerate(doc.values()):
            if isinstance(value, dict) and isinstance(value.get("title"), str):
                yield pos, value["title"]
        return
    if shape == "sources":
        arr, field = doc.get("sources"), "description"
    elif shape == "results":
        arr, field = doc.get("results"), "title"
    elif shape == "articles":
        arr, field = doc.get("articles"), "title"
    elif shape == "stock_news":
        data = doc.get("data")
        arr, field = (data.get("news") if isinstance(data, dict) else None), "article_title"
    else:
        arr, field = doc.get("data"), None
    if not isinstance(arr, list):
        return
    for pos, item in enumerate(arr):
        if not isinstance(item, dict):
            continue
        if shape == "typed_items":
            if item.get("type") != "news" or not isinstance(item.get("attributes"), dict):
                continue
            title = item["attributes"].get("title")
        else:
            title = item.get(field)
        if isinstance(title, str):
            yield pos, title


def brute_force(data_dir: str):
    registry = {r["feed"]: r for r in pq.read_table(os.path.join(data_dir, "feed_registry.parquet")).to_pylist()}
    responses = pq.read_table(os.path.join(data_dir, "feed_responses.parquet")).to_pylist()
    outcomes, flat = [], []
    for r in responses:
        reg = registry.get(r["feed"])
        shape = reg["shape"] if reg else None
        result, doc = outcome(r, shape)
        outcomes.append((r["response_id"], r["feed"], r["fetched_at"], result))
        if result == "ok":
            for pos, title in items(shape, doc):
                flat.append((shape, bool(reg["text_filter"]), (r["feed"], r["response_id"], pos, title)))
    return outcomes, flat


@pytest.mark.parametrize("folder", FOLDERS)
def test_validate_responses(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    outcomes, _ = brute_force(data_dir)
    actual = jobs.validate_responses(spark, data_dir).collect()
    assert_same_rows([tuple(r) for r in actual], outcomes)


FLATTENERS = {
    "sources": (jobs.flatten_sources, True),
    "typed_items": (jobs.flatten_typed_items, False),
    "results": (jobs.flatten_results, False),
    "keyed_items": (jobs.flatten_keyed_items, False),
    "stock_news": (jobs.flatten_stock_news, False),
    "articles": (jobs.flatten_articles, True),
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("shape", sorted(FLATTENERS))
def test_flatten_shape(spark, data_root, folder, shape):
    data_dir = os.path.join(data_root, folder)
    job, filtered = FLATTENERS[shape]
    _, flat = brute_force(data_dir)
    expected = [row for s, tf, row in flat if s == shape and not (filtered and tf and not clean(row[3]))]
    assert_same_rows([tuple(r) for r in job(spark, data_dir).collect()], expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_feeds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    _, flat = brute_force(data_dir)
    expected = [row for _, tf, row in flat if not (tf and not clean(row[3]))]
    assert_same_rows([tuple(r) for r in jobs.merge_feeds(spark, data_dir).collect()], expected)


def test_poll_lands_bodies_and_errors(spark, tmp_path):
    from headline_analytics.operators import feeds as feed_ops
    from headline_analytics.sources import feeds as feed_src

    # A made-up feed page served from a local file, and a made-up host
    # under the reserved .test domain, which never resolves.
    page = tmp_path / "page.json"
    page.write_text('{"status": "ok", "articles": [{"title": "Made-up headline"}]}')
    registry = spark.createDataFrame(
        [
            (1, "local", page.as_uri(), {}, "articles", False, True),
            (2, "unreachable", "http://feeds.example.test/news", {"q": "markets"}, "articles", False, True),
            (3, "disabled", page.as_uri(), {}, "articles", False, False),
        ],
        "request_id long, feed string, url string, params map<string,string>, shape string, text_filter boolean, enabled boolean",
    )
    landed = feed_src.poll_feeds(spark, registry, str(tmp_path / "out"), poll_id=7, timeout=2)
    rows = {r["feed"]: r for r in landed.collect()}
    assert set(rows) == {"local", "unreachable"}
    assert rows["local"]["response_id"] == 7_000_001 and rows["local"]["error"] is None
    assert rows["unreachable"]["body"] is None and rows["unreachable"]["error"]
    outcomes = {r["feed"]: r["outcome"] for r in feed_ops.validate_responses(landed, registry).collect()}
    assert outcomes == {"local": "ok", "unreachable": "fetch_error"}
    assert feed_src.request_url("http://h.test/a?x=1", {"b": "2 3"}) == "http://h.test/a?x=1&b=2+3"
