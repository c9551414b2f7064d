"""Feed responses: validation and flattening of the six response shapes.

Every landed response (``response_id, feed, fetched_at, body, error``) is
parsed once into a VARIANT and validated with built-in expressions; a bad
response or item never stops the others.  Flattening turns one response into
one row per headline (``feed, response_id, pos, headline``) with a single
``posexplode`` over an array chosen by the response's shape, so all six
shapes are handled in one narrow pass over the responses (no union of six
scans, no shuffle).

Shapes and the status test each needs:

* ``sources``     - ``status == 'ok'``; items ``sources[]``, text ``description``
* ``typed_items`` - ``data`` is an array; items ``data[]`` with ``type == 'news'``,
  text ``attributes.title``
* ``results``     - ``status == 'success'``; items ``results[]``, text ``title``
* ``keyed_items`` - any object; every top-level member that is an object
  with a string ``title``, in document order
* ``stock_news``  - ``status == 'ok'``; items ``data.news[]``, text ``article_title``
* ``articles``    - ``status == 'ok'``; items ``articles[]``, text ``title``

Status tests are case-sensitive.  Feeds flagged ``text_filter`` keep only
headlines that pass the ingest character filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headline_analytics.functions.text import is_clean_text

SHAPES = ("sources", "typed_items", "results", "keyed_items", "stock_news", "articles")

# Explicit schema of landed feed responses.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

OUTCOMES = ("ok", "fetch_error", "malformed", "rejected")


def _get_string(v: Column, path: str) -> Column:
    """The string at ``path`` of a variant, or null when missing or not a JSON string."""
    sub = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(sub) == "STRING", F.try_variant_get(sub, "$", "string"))


def _items(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def attach_shape(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each response's ``shape`` and ``text_filter`` from the feed registry.

    A feed has one shape; the registry (one row per request) is reduced to one
    row per feed before the join, so the join cannot multiply responses.
    """
    feeds = registry.groupBy("feed").agg(
        F.first("shape").alias("shape"),
        F.max(F.col("text_filter").cast("int")).cast("boolean").alias("text_filter"),
    )
    return responses.join(feeds, "feed", "left")


def _parsed(df: DataFrame) -> DataFrame:
    """Add ``_doc``: the body as a variant when it is wholly one JSON object, else null.

    Of members with one name the last counts, as is usual; Spark's parser needs a session
    setting for that.  It stops after the first value, so the body is parsed as the first of
    two array items: anything behind the object keeps the second from its place.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end of body"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == "end of body"
    doc = F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))
    is_object = body.rlike(r"\A[ \t\r\n]*\{")
    return df.withColumn("_doc", F.when(body.isNotNull() & is_object, doc))


def _shape_test(shape: Column, doc: Column) -> Column:
    status = _get_string(doc, "$.status")
    return (
        F.when(shape.isin("sources", "stock_news", "articles"), F.coalesce(status == "ok", F.lit(False)))
        .when(shape == "results", F.coalesce(status == "success", F.lit(False)))
        .when(shape == "typed_items", _items(doc, "$.data").isNotNull())
        .when(shape == "keyed_items", F.lit(True))
        .otherwise(F.lit(False))
    )


def _outcome(shape: Column, doc: Column) -> Column:
    return (
        F.when(F.col("error").isNotNull() | F.col("body").isNull(), F.lit("fetch_error"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(~_shape_test(shape, doc), F.lit("rejected"))
        .otherwise(F.lit("ok"))
    )


def validate_responses(responses: DataFrame, registry: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``response_id, feed, fetched_at, outcome`` (plus ``keep`` columns) for every response.

    ``fetch_error`` when the fetch failed or the body is missing, ``malformed``
    when the body is not a JSON object, ``rejected`` when the shape's status
    test fails, otherwise ``ok``.
    """
    df = _parsed(attach_shape(responses, registry))
    return df.select("response_id", "feed", "fetched_at", _outcome(F.col("shape"), F.col("_doc")).alias("outcome"), *keep)


def _keyed_titles(body: Column) -> Column:
    """Titles of the top-level members of a keyed body, in document order.

    ``from_json`` into a map of variants keeps the members' order and types, and
    only objects with a string title count.
    """
    members = F.map_values(F.from_json(body, T.MapType(T.StringType(), T.VariantType())))
    return F.transform(members, lambda m: _get_string(m, "$.title"))


def _titles(shape: Column, doc: Column) -> Column:
    """One entry per item of the response (null for skipped items), by shape."""
    return (
        F.when(shape == "sources", F.transform(_items(doc, "$.sources"), lambda i: _get_string(i, "$.description")))
        .when(
            shape == "typed_items",
            F.transform(
                _items(doc, "$.data"),
                lambda i: F.when(_get_string(i, "$.type") == "news", _get_string(i, "$.attributes.title")),
            ),
        )
        .when(shape == "results", F.transform(_items(doc, "$.results"), lambda i: _get_string(i, "$.title")))
        .when(shape == "keyed_items", _keyed_titles(F.col("body")))
        .when(shape == "stock_news", F.transform(_items(doc, "$.data.news"), lambda i: _get_string(i, "$.article_title")))
        .when(shape == "articles", F.transform(_items(doc, "$.articles"), lambda i: _get_string(i, "$.title")))
    )


def flatten_responses(shaped: DataFrame, shapes: tuple[str, ...] = SHAPES, keep: tuple[str, ...] = ()) -> DataFrame:
    """``feed, response_id, pos, headline`` (plus ``keep`` columns) from responses that carry ``shape`` and ``text_filter``.

    Only accepted responses (``ok``) yield rows.  ``pos`` is the item's 0-based
    position in its array (member position for keyed bodies); skipped items
    keep their positions free.

    Each body is parsed once.  The outcome gates the item array inside the
    explode rather than filtering rows before it: a filter on the outcome
    would be pushed below the parsing projection and parse every body again.
    """
    df = _parsed(shaped.where(F.col("shape").isin(*shapes)))
    shape, doc = F.col("shape"), F.col("_doc")
    titles = F.when(_outcome(shape, doc) == "ok", _titles(shape, doc))
    items = df.select("feed", "response_id", "text_filter", *keep, F.posexplode(titles).alias("pos", "headline"))
    return items.where(_keeps(F.col("headline"))).select("feed", "response_id", F.col("pos").cast("int"), "headline", *keep)


def flatten_shape(responses: DataFrame, registry: DataFrame, shape: str) -> DataFrame:
    """Flatten only the responses of feeds with the given shape.

    The character filter belongs to the ``sources`` and ``articles`` shapes; the
    others keep every title here, whatever the registry says.
    """
    if shape not in SHAPES:
        raise ValueError(f"unknown shape {shape!r}")
    shaped = attach_shape(responses, registry)
    if shape not in ("sources", "articles"):
        shaped = shaped.withColumn("text_filter", F.lit(False))
    return flatten_responses(shaped, (shape,))


def merge_feeds(responses: DataFrame, registry: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All headlines of all shapes in one table, duplicates kept."""
    return flatten_responses(attach_shape(responses, registry), keep=keep)


def _keeps(headline: Column) -> Column:
    return headline.isNotNull() & (~F.coalesce(F.col("text_filter"), F.lit(False)) | is_clean_text(headline))


def feed_health_report(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Per feed and UTC poll day: responses by outcome and headlines yielded.

    Outcomes and headline counts are computed per response in one pass, then
    aggregated by (feed, day) with partial aggregation before the shuffle.
    """
    shaped = _parsed(attach_shape(responses, registry))
    shape, doc = F.col("shape"), F.col("_doc")
    outcome = _outcome(shape, doc)
    titles = _titles(shape, doc)
    n_headlines = F.when(outcome == "ok", F.coalesce(F.size(F.filter(titles, _keeps)), F.lit(0))).otherwise(F.lit(0))
    per_response = shaped.select(
        "feed",
        F.to_date("fetched_at").alias("poll_date"),
        outcome.alias("outcome"),
        F.greatest(n_headlines, F.lit(0)).alias("headlines"),
    )
    return per_response.groupBy("feed", "poll_date").agg(
        F.count(F.lit(1)).alias("responses"),
        *[F.count(F.when(F.col("outcome") == o, 1)).alias(f"{o}_n") for o in OUTCOMES],
        F.sum("headlines").cast("bigint").alias("headlines"),
    )
