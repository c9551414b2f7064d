"""Corpus profiling: per-class sizes, word frequencies, length distributions.

There are only three classes, so every class is a hot key.  Nothing here
groups raw text per class: each aggregate is partial (map-side) before its
shuffle, distributions use value-count aggregates whose state is bounded by
the number of distinct document lengths, and ordered scans are cut into
doc-id ranges so no class's whole stream lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headline_analytics.functions.text import alphabetic, clean_text, has_symbol, tokens


def tokenize_corpus(corpus: DataFrame) -> DataFrame:
    """``doc_id, label, tokens``: lower-cased word and punctuation tokens."""
    return corpus.select("doc_id", "label", tokens("text").alias("tokens"))


def clean_corpus(tokenized: DataFrame) -> DataFrame:
    """``doc_id, label, words, clean_text``: alphabetic tokens and their space-joined text."""
    w = tokenized.select("doc_id", "label", alphabetic("tokens").alias("words"))
    return w.withColumn("clean_text", clean_text("words"))


def word_counts(cleaned: DataFrame) -> DataFrame:
    """``doc_id, label, word_n``."""
    return cleaned.select("doc_id", "label", F.size("words").cast("int").alias("word_n"))


def distinct_labels(docs: DataFrame) -> DataFrame:
    """Every non-null label as written."""
    return docs.where(F.col("label").isNotNull()).select("label").distinct()


def class_counts(corpus: DataFrame) -> DataFrame:
    """``label, sample_n``: documents per class."""
    return corpus.groupBy("label").agg(F.count(F.lit(1)).alias("sample_n"))


def class_summary(docs: DataFrame) -> DataFrame:
    """``label, sample_n, chars_n, total_words, unique_words`` per class of ``docs`` (``label, text, words``).

    ``chars_n`` is the length of the class's texts joined by single spaces,
    computed as ``sum(length) + sample_n - 1`` without building the string.
    Distinct words come from a (label, word) aggregate, partially combined
    before the shuffle.
    """
    sizes = docs.groupBy("label").agg(
        F.count(F.lit(1)).alias("sample_n"),
        F.sum(F.length("text")).alias("len_sum"),
        F.sum(F.size("words")).alias("total_words"),
    )
    uniques = (
        docs.select("label", F.explode("words").alias("word"))
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("unique_words"))
    )
    return sizes.join(uniques, "label", "left").select(
        "label",
        "sample_n",
        (F.col("len_sum") + F.col("sample_n") - 1).cast("bigint").alias("chars_n"),
        F.col("total_words").cast("bigint").alias("total_words"),
        F.coalesce("unique_words", F.lit(0)).cast("bigint").alias("unique_words"),
    )


def word_frequencies(cleaned: DataFrame) -> DataFrame:
    """``label, token, n``: occurrences of each word per class."""
    return (
        cleaned.select("label", F.explode("words").alias("token"))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def token_frequencies(tokenized: DataFrame) -> DataFrame:
    """``label, token, n`` over all tokens, punctuation included."""
    return (
        tokenized.select("label", F.explode("tokens").alias("token"))
        .groupBy("label", "token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def drop_symbol_tokens(freqs: DataFrame) -> DataFrame:
    """Drop frequency rows whose token holds a digit or one of / = + . _ -."""
    return freqs.where(~has_symbol("token"))


def top_words(cleaned: DataFrame, k: int = 50) -> DataFrame:
    """``label, rank, token, n``: the ``k`` commonest words per class.

    Ties keep first-appearance order (smallest doc_id, then position).  The
    ``row_number <= k`` filter lets Spark insert a per-partition group limit
    before the shuffle, so each task ships at most ``k`` rows per class.
    """
    occ = cleaned.select("label", "doc_id", F.posexplode("words").alias("pos", "token")).where(~has_symbol("token"))
    stats = occ.groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("doc_id", "pos")).alias("first"),
    )
    w = Window.partitionBy("label").orderBy(F.col("n").desc(), F.col("first").asc())
    return (
        stats.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("label", F.col("rank").cast("int"), "token", "n")
    )


def _doc_offsets(sizes: DataFrame, size_col: str, range_width: int) -> DataFrame:
    """Per-class exclusive prefix sums of ``size_col`` in doc_id order.

    Two levels so no class is scanned by one task: totals per doc-id range
    (small), a running sum over those ranges, then a running sum inside each
    range, partitioned by (label, range).
    """
    ranged = sizes.withColumn("_rng", F.floor(F.col("doc_id") / range_width))
    per_range = ranged.groupBy("label", "_rng").agg(F.sum(size_col).alias("_rng_total"))
    rng_w = Window.partitionBy("label").orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)
    range_start = per_range.select("label", "_rng", F.coalesce(F.sum("_rng_total").over(rng_w), F.lit(0)).alias("_rng_start"))
    in_w = Window.partitionBy("label", "_rng").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    inner = ranged.withColumn("_in_start", F.coalesce(F.sum(size_col).over(in_w), F.lit(0)))
    return inner.join(range_start, ["label", "_rng"]).select(
        "doc_id", "label", size_col, (F.col("_rng_start") + F.col("_in_start")).alias("start")
    )


def vocabulary_growth(tokenized: DataFrame, min_unique_words: int, hop: int = 100, range_width: int = 100_000) -> DataFrame:
    """``label, step, unique_tokens``: distinct tokens among the first ``step * hop`` of each class.

    ``min_unique_words`` is the smallest class vocabulary (``class_summary``),
    which fixes the last step ``ceil(L / hop)``.  Documents starting past the
    last step are discarded before exploding, tokens get their position in
    the class stream from two-level prefix sums, each token's first position
    gives the step where it is first seen, and a running sum over the (few)
    steps gives the curve.
    """
    last_step = -(-min_unique_words // hop)
    limit = last_step * hop
    sizes = tokenized.select("doc_id", "label", "tokens", F.size("tokens").alias("tok_n"))
    offsets = _doc_offsets(sizes.select("doc_id", "label", "tok_n"), "tok_n", range_width)
    needed = offsets.where(F.col("start") < limit).select("doc_id", "start")
    toks = sizes.join(needed, "doc_id").select(
        "label", "start", F.posexplode("tokens").alias("pos", "token")
    ).withColumn("gpos", F.col("start") + F.col("pos")).where(F.col("gpos") < limit)
    first = toks.groupBy("label", "token").agg(F.min("gpos").alias("first_pos"))
    new_per_step = first.groupBy("label", (F.floor(F.col("first_pos") / hop) + 1).cast("int").alias("step")).agg(
        F.count(F.lit(1)).alias("new_tokens")
    )
    grid = tokenized.select("label").distinct().select("label", F.explode(F.sequence(F.lit(0), F.lit(last_step))).alias("step"))
    w = Window.partitionBy("label").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(new_per_step, ["label", "step"], "left")
        .withColumn("unique_tokens", F.sum(F.coalesce("new_tokens", F.lit(0))).over(w).cast("bigint"))
        .select("label", F.col("step").cast("int"), "unique_tokens")
    )


def length_histogram(lengths: DataFrame, bins: int = 10) -> DataFrame:
    """``label, bin, bin_lo, bin_hi, n, density`` on bins shared by all classes.

    Bins are numbered 1..bins, split [lo, hi] evenly, are closed on the left
    and the last also on the right; ``density = n / (class_n * width)``.
    Empty bins are included with n 0.
    """
    # The two bounds are a small statistic: bring them to the driver and
    # inline them as literals.
    row = lengths.agg(F.min("word_n").alias("lo"), F.max("word_n").alias("hi")).first()
    if row is None or row["lo"] is None:
        return lengths.sparkSession.createDataFrame(
            [], "label string, bin int, bin_lo double, bin_hi double, n bigint, density double"
        )
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = lengths.select(
        "label",
        F.least(F.floor((F.col("word_n") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("label", "bin").agg(F.count(F.lit(1)).alias("n"))
    class_n = lengths.groupBy("label").agg(F.count(F.lit(1)).alias("class_n"))
    grid = class_n.select(
        "label", "class_n", F.lit(lo).alias("lo"), F.lit(width).alias("width"), F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(counts, ["label", "bin"], "left").select(
        "label",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        (F.coalesce("n", F.lit(0)) / (F.col("class_n") * F.col("width"))).alias("density"),
    )


def length_box_stats(lengths: DataFrame) -> DataFrame:
    """``label, q1, median, q3, whisker_lo, whisker_hi`` per class.

    Exact linear-interpolated quartiles, then the most extreme observed
    lengths within 1.5 IQR of the box.  Both follow from the number of
    documents of each length, so the documents are read once.
    """
    counts = lengths.groupBy("label", "word_n").agg(F.count(F.lit(1)).alias("n"))
    quart = counts.groupBy("label").agg(
        F.percentile("word_n", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n")).alias("qs")
    ).select(
        "label",
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    )
    fences = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "lo_fence", F.col("q1") - 1.5 * F.col("iqr")
    ).withColumn("hi_fence", F.col("q3") + 1.5 * F.col("iqr"))
    whiskers = (
        counts.join(F.broadcast(fences.select("label", "lo_fence", "hi_fence")), "label")
        .groupBy("label")
        .agg(
            F.min(F.when(F.col("word_n") >= F.col("lo_fence"), F.col("word_n"))).cast("double").alias("whisker_lo"),
            F.max(F.when(F.col("word_n") <= F.col("hi_fence"), F.col("word_n"))).cast("double").alias("whisker_hi"),
        )
    )
    return fences.join(whiskers, "label").select("label", "q1", "median", "q3", "whisker_lo", "whisker_hi")


def length_outliers(lengths: DataFrame, box: DataFrame) -> DataFrame:
    """``doc_id, label, word_n`` of documents beyond their class's whiskers."""
    return (
        lengths.join(F.broadcast(box.select("label", "whisker_lo", "whisker_hi")), "label")
        .where((F.col("word_n") < F.col("whisker_lo")) | (F.col("word_n") > F.col("whisker_hi")))
        .select("doc_id", "label", "word_n")
    )


def approx_length_box_stats(lengths: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """``label, sample_n, q1, median, q3`` with quartiles within ``rank_error`` in rank.

    ``percentile_approx`` keeps a mergeable quantile sketch per class, so
    the classes never need sorting; accuracy ``1 / rank_error`` bounds the
    rank error by ``rank_error * n``.
    """
    accuracy = int(round(1.0 / rank_error)) * 10
    return lengths.groupBy("label").agg(
        F.count(F.lit(1)).alias("sample_n"),
        F.percentile_approx("word_n", [0.25, 0.5, 0.75], accuracy).alias("qs"),
    ).select(
        "label",
        "sample_n",
        F.col("qs")[0].cast("double").alias("q1"),
        F.col("qs")[1].cast("double").alias("median"),
        F.col("qs")[2].cast("double").alias("q3"),
    )


def approx_unique_words(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``label, sample_n, unique_words_est``: HyperLogLog++ distinct words per class."""
    per_doc = cleaned.groupBy("label").agg(F.count(F.lit(1)).alias("sample_n"))
    est = (
        cleaned.select("label", F.explode("words").alias("word"))
        .groupBy("label")
        .agg(F.approx_count_distinct("word", rsd).cast("double").alias("unique_words_est"))
    )
    return per_doc.join(est, "label", "left").select(
        "label", "sample_n", F.coalesce("unique_words_est", F.lit(0.0)).alias("unique_words_est")
    )
