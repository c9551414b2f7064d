"""Personal data in texts: fixed formats, and further spans that boosted trees select.

E-mail and IP addresses, card and phone numbers in their usual formats are always
reported.  Wider generators propose further, overlapping spans: opaque strings,
values after a name such as ``password``, groups of digits and addresses in disguise.

Rules settle some proposals as personal, and these are always added: secrets given
with their name, disguised addresses and national phone numbers.  Gradient-boosted
trees judge the others, and those above a calibrated threshold are added too.

There are no hand labels.  The trees learn from what the rules and the fixed formats
settle, against all others, and see none of the marks that the rules go by.
Everything runs as built-in and MLlib expressions.
Patterns use possessive repeats and start only where a run starts, so a long run
without a match is read once.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.storage import materialize
from headline_analytics.session import load_table, spread

_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: The fixed formats in the order in which equal starts are listed.
FORMATS = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_AT, _DOT = r"[\[({] ?(?i:at) ?[\])}]", r"[\[({] ?(?i:dot) ?[\])}]"
PROPOSALS = {
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}+",
    "number": r"(?<![0-9])[0-9]++(?:[ ().-]{1,3}[0-9]++)*+",
    "address": _LOCAL + rf" ?(?:@|{_AT}| at ) ?[A-Za-z0-9-]++ ?(?:\.|{_DOT}| dot ) ?[A-Za-z]{{2,}}+(?:(?:\.| ?{_DOT} ?| dot )[A-Za-z]{{2,}}+)*+",
}
KINDS = [*FORMATS, *PROPOSALS]
_NAME = r"(?=[aApPsStT])(?i:token|secret|password|passwd|pwd|api[ _-]?key|access[ _-]?key)[\"']?\s{0,3}[=:]\s{0,3}"
_NAMED = _NAME + "[\"']?$"
#: A name and its value: all that is quoted, or a word without the punctuation after it.
_NAMED_VALUE = _NAME + r"(?:[\"'][^\"'\n]++(?=[\"'])|[^\s\"'<>]*[^\s\"'<>.,;)\]}])"
#: Signs that the value after a secret's name is not an ordinary word.
_NOT_A_WORD = r"[0-9]|[^\p{L}'’._/-]"
_DISGUISED = rf"{_AT}|{_DOT}|(?i) dot (?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at)$"
#: Ten digits as 3-3-4, French pairs, and a trunk 0 with two further groups.
_NATIONAL = (
    r"(?=[(0-9])(?<![0-9+]|[0-9][.-])(?:(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[1-9](?:[ .-][0-9]{2}){4}"
    r"|(?:\(0[0-9]{2,4}\) ?|0[0-9]{2,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5})(?![.-]?[0-9])"
)
_PHONE_BEFORE = r"(?i)(?<!\p{L})(?:t[eé]l|t[eé]l[eé]phone|telefon|tel[eé]fono|phone|mobile?|cell|fax|call)[.: ]{1,3}$"
CONTEXT_CHARS = 32
FEATURES = ["length", "digits", "upper", "lower", "marks", "groups", "distinct", "word_before"]
LEAST_PRECISION = 0.98


def spans(text: Column, pattern: str) -> Column:
    """The matches of ``pattern``: structs of ``start``, ``end`` (in code points) and ``value``.

    Splitting at the same pattern gives the text between the matches, and the
    lengths of both add up to the places.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    nothing = F.expr("CAST(array() AS array<struct<start: int, end: int, value: string>>)")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        found = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    pieces = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("value"))
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add, lambda state: state["found"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": F.length(digits).between(14, 19) & F.call_function("luhn_check", digits),
        "phone": F.length(digits).between(10, 15),
    }[kind]


def _fixed(text: Column, number: int, kind: str) -> Column:
    valid = F.filter(spans(text, FORMATS[kind]), lambda x: _valid(kind, x["value"]))
    return F.transform(valid, lambda x: F.struct(x["start"].alias("start"), F.lit(number).alias("kind"), x["end"].alias("end")))


def _long_enough(found: Column) -> Column:
    return F.filter(found, lambda x: x["end"] - x["start"] >= 7)


def _named_values(text: Column) -> Column:
    """The values after a secret's name, of any length, as :func:`spans` gives them."""

    def value(x: Column) -> Column:
        name = F.length(F.regexp_extract(x["value"], f"^{_NAME}[\"']?", 0))
        return F.struct((x["start"] + name).alias("start"), x["end"].alias("end"), F.substring(x["value"], name + 1, F.length(x["value"])).alias("value"))

    return F.transform(spans(F.when(text.rlike(_NAME), text).otherwise(""), _NAMED_VALUE), value)


def _proposed(text: Column, kind: str, found: Column) -> Column:
    """Proposals with the text around them."""
    return F.transform(
        found,
        lambda x: F.struct(
            x["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind"),
            x["end"].alias("end"),
            x["value"].alias("value"),
            F.substring(text, F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(x["start"], F.lit(CONTEXT_CHARS))).alias("before"),
            F.substring(text, x["end"] + 1, F.lit(1)).alias("after"),
        ),
    )


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The fixed-format spans of every text and the proposals with their context.

    Columns: ``row``, ``doc_id``, ``fixed`` (``start``, ``kind``, ``end``) and
    ``proposed`` (also ``value``, ``before`` and ``after``).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    fixed = [_fixed(F.col("text"), number, kind) for number, kind in enumerate(FORMATS)]
    proposals = [(kind, _long_enough(spans(F.col("text"), pattern))) for kind, pattern in PROPOSALS.items()]
    proposals += [("secret", _named_values(F.col("text"))), ("number", spans(F.when(F.col("text").rlike(_NATIONAL), F.col("text")).otherwise(""), _NATIONAL))]
    proposed = [_proposed(F.col("text"), kind, found) for kind, found in proposals]
    return texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*fixed).alias("fixed"), F.concat(*proposed).alias("proposed"))


def _overlaps(spans: Column, start: Column, end: Column) -> Column:
    return F.exists(spans, lambda x: (x["start"] < end) & (x["end"] > start))


def span_features(found: DataFrame) -> DataFrame:
    """A row for each proposal with its features and whether a rule settles it as personal."""
    rows = found.select("row", "fixed", F.inline("proposed"))
    value, before = F.col("value"), F.col("before")

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, ""))

    digits = F.regexp_replace(value, "[^0-9]", "")
    known = _overlaps(F.col("fixed"), F.col("start"), F.col("end"))
    features = {
        "length": F.length(value),
        "digits": F.length(digits),
        "upper": count("[^A-Z]"),
        "lower": count("[^a-z]"),
        "marks": count("[A-Za-z0-9]"),
        "groups": F.size(F.split(value, "[^A-Za-z0-9]+")),
        "distinct": F.size(F.array_distinct(F.split(value, ""))),
        "word_before": before.rlike("[A-Za-z][ :=]*$"),
    }
    quoted = before.rlike("[\"']$") & F.col("after").isin("\"", "'")
    secret = before.rlike(_NAMED) & (quoted | value.rlike(_NOT_A_WORD))
    disguised = (F.col("kind") == KINDS.index("address")) & value.rlike(_DISGUISED)
    phone = (F.col("kind") == KINDS.index("number")) & (value.rlike(f"^{_NATIONAL}$") | (before.rlike(_PHONE_BEFORE) & F.length(digits).between(7, 15)))
    personal = (known | secret | disguised | phone).cast("double").alias("label")
    return rows.select("row", "start", "kind", "end", known.alias("known"), personal, *(c.cast("double").alias(k) for k, c in features.items()))


def train_span_model(features: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Boosted trees and the least score at which 98 % of a kept-apart fifth are personal.

    All proposals count.  Those with equal features and label are one row, weighted by their number.
    ``None`` if the proposals do not hold both personal and other spans.
    """
    apart = (F.pmod(F.xxhash64("row", "start", "kind"), F.lit(5)) == 0).alias("apart")
    kinds = materialize(features.groupBy(apart, "label", *FEATURES).agg(F.count("*").cast("double").alias("n")), "span-kinds")
    if kinds.where("NOT apart").select("label").distinct().count() < 2:
        return None
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(kinds)
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=1, weightCol="n").fit(inputs.where("NOT apart"))
    scored = model.transform(inputs.where("apart")).select(F.floor(_score() * 100).alias("percent"), "label", "n")
    bins = scored.groupBy("percent").agg(F.sum("n").alias("n"), F.sum(F.col("label") * F.col("n")).alias("right")).orderBy(F.desc("percent")).collect()
    n, right, least = 0, 0.0, 1.0
    for row in bins:
        n, right = n + row["n"], right + row["right"]
        if right >= LEAST_PRECISION * n:
            least = row["percent"] / 100
    return model, max(least, 0.5)


def _score() -> Column:
    return vector_to_array("probability")[1]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every text: ``doc_id``, ``fixed`` and ``added``.

    Both are arrays of ``start``, ``kind`` (a place in ``KINDS``) and ``end``, by
    start.  ``added`` are the proposals that a rule settles or the trees select; those that overlap
    a fixed one, or a longer one with the same start, are left out.

    Null texts count as empty and have no spans.  Repeated rows each get a row.  If
    there is nothing to learn from, the trees select nothing.
    """
    found = materialize(find_spans(docs, id_col, text_col), "spans")
    fixed = found.select("row", "doc_id", F.array_sort("fixed").alias("fixed"))
    features = span_features(found)
    trained = train_span_model(features)
    chosen = features.where("NOT known")
    if trained is None:
        chosen = chosen.where("label = 1")
    else:
        model, least = trained
        chosen = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(chosen))
        chosen = chosen.where((F.col("label") == 1) | (_score() >= least))
    chosen = chosen.groupBy("row", "start").agg(F.max_by("kind", "end").alias("kind"), F.max("end").alias("end"))
    added = chosen.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("added"))
    return fixed.join(added, "row", "left").select("doc_id", "fixed", F.coalesce("added", F.slice("fixed", 1, 0)).alias("added"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*(F.lit(x) for x in KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts, a digest of the fixed formats and all spans."""
    found = personal_data(spread(load_table(spark, data_dir, "documents")))
    kinds = F.transform("fixed", lambda x: x["kind"])
    counts = [(F.size("fixed") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(FORMATS)]
    spans = F.array_sort(F.concat("fixed", "added"))
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("fixed")), 256).alias("base_sha256"), span_text(spans).alias("spans"))
