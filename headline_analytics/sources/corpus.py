"""The labelled headline corpus: parsing records, label codes and the class filter.

The corpus arrives as landed CSV records (``line_no, raw``), one record per
row, in ISO-8859-1.  Parsing is one regular-expression match per row, so it is
a narrow projection that runs in parallel over any number of partitions; the
record's ``line_no`` becomes its stable ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_analytics.functions.labels import CLASS_NAMES, name_to_index, name_to_polarity

# One CSV field: either quoted ("..." with "" for a literal quote, commas
# allowed) or unquoted (no comma, no quote).  Possessive quantifiers keep the
# Java regex engine from backtracking over long texts.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# A valid record: exactly two fields.
RECORD_PATTERN = r"\A(" + _FIELD + r"),(" + _FIELD + r")\z"


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_records(lines: DataFrame) -> DataFrame:
    """Decode and parse every record: ``doc_id, label, text, valid, record``."""
    record = F.decode(F.col("raw"), "ISO-8859-1")
    parsed = lines.select(F.col("line_no").alias("doc_id"), record.alias("record"))
    valid = F.col("record").rlike(RECORD_PATTERN)
    label = _unquote(F.regexp_extract("record", RECORD_PATTERN, 1))
    text = _unquote(F.regexp_extract("record", RECORD_PATTERN, 2))
    return parsed.select(
        "doc_id",
        F.when(valid, label).alias("label"),
        F.when(valid & (text != ""), text).alias("text"),
        valid.alias("valid"),
        "record",
    )


def read_labeled_csv(lines: DataFrame) -> DataFrame:
    """Valid records as ``doc_id, label, text`` (text null when empty)."""
    return parse_records(lines).where("valid").select("doc_id", "label", "text")


def quarantine(lines: DataFrame) -> DataFrame:
    """Records that do not parse as exactly two CSV fields: ``line_no, record``."""
    return parse_records(lines).where(~F.col("valid")).select(F.col("doc_id").alias("line_no"), "record")


def encode_labels(docs: DataFrame) -> DataFrame:
    """``doc_id, label, polarity, class_index``; labels other than the three exact names give null."""
    return docs.select(
        "doc_id",
        "label",
        name_to_polarity("label").cast("int").alias("polarity"),
        name_to_index("label").cast("int").alias("class_index"),
    )


def corpus(docs: DataFrame) -> DataFrame:
    """The usable corpus: exact class labels and non-null text, repeats kept."""
    return docs.where(F.col("label").isin(*CLASS_NAMES) & F.col("text").isNotNull())
