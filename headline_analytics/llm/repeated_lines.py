"""Lines that repeat an earlier line of the corpus, exactly or nearly.

An exact set-similarity join on the lines' distinct lower-cased words.  Chinese,
Japanese, Thai and other scripts without spaces count as overlapping pairs of
characters.  Every line with a word takes part, however short.  Each line's words are ordered by rarity.  Two lines whose sets share 80 % of their union must
share one of the first, rarest words (prefix filter), be of similar length (length
filter), have enough words left after the shared one (positional filter) and differ
in few bits of a 128-bit map of their words (bitmap filter).  The pairs that remain
are verified on their whole word sets.

Equal word sets are joined once, whatever their number.  Every line is first
compared with the earliest line that has its word, which settles most of a large
family of similar lines; only lines that match nothing so far meet the others.  There,
each line is kept once if any other matches it, so a family of similar lines never
becomes a table of its pairs.  All steps are built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.storage import materialize
from headline_analytics.session import load_table, spread

SIMILARITY = 0.8
#: Thai, Lao, Burmese, Khmer, kana and Han characters, which follow each other without spaces.
UNSPACED = r"\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3005}\x{3040}-\x{30ff}\x{31f0}-\x{31ff}\x{3400}-\x{4dbf}\x{4e00}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{3ffff}"
#: What cutting at ASCII white space would get wrong.  The first range lets ASCII characters pass at once.
_NOT_PLAIN = rf"[\x{{85}}-\x{{10ffff}}&&[{UNSPACED}\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]]"
#: Its group is a word, or an unspaced character with the next one.
_WORD = rf"(?U)(?=([{UNSPACED}]{{1,2}}|[^\s{UNSPACED}]+))(?:[{UNSPACED}]|[^\s{UNSPACED}]+)"
#: Word counts are kept by hash in so many places, enough to tell common words from rare ones.
RARITY_PLACES = 65536
SAME_TEXT = "t.text_key = w.text_key AND t.doc_id <=> w.doc_id"


def _split(line: Column) -> Column:
    """The lower-cased words of a line in order, perhaps with empty ones among them.

    Most lines have no white space but blanks, and cutting at one fixed character is much faster than at a pattern.
    """
    not_plain = (F.octet_length(line) > F.length(line)) & line.rlike(_NOT_PLAIN)
    other_space = F.contains(line, F.lit("\t")) | F.contains(line, F.lit("\r")) | F.contains(line, F.lit("\v")) | F.contains(line, F.lit("\f"))
    lower = F.lower(line)
    split = F.when(not_plain, F.regexp_extract_all(lower, F.lit(_WORD), F.lit(1)))
    return split.when(other_space, F.split(lower, r"\s+")).otherwise(F.split(lower, " "))


def words(line: Column) -> Column:
    return F.array_remove(F.array_distinct(_split(line)), "")


def _place(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(RARITY_PLACES - 1)).cast("int")


def word_ranks(texts: DataFrame) -> Column:
    """For each place of a word's hash, the magnitude of its count over the whole corpus, in the top bits."""
    each = texts.select(F.explode(F.split("text", "\n")).alias("line")).select(F.explode(_split(F.col("line"))).alias("word"))
    counts = {r["place"]: r["n"] for r in each.groupBy(_place(F.xxhash64("word")).alias("place")).agg(F.count("*").alias("n")).collect()}
    ranks = " ".join(str(counts.get(k, 0).bit_length() << 57) for k in range(RARITY_PLACES))
    return F.split(F.lit(ranks), " ").cast("array<long>")


def _marks(bit: Callable[[Column], Column]) -> Column:
    """A map of 64 bits, in which each word flips the one at its place if its ``bit`` is 1."""

    def flip(marks: Column, word: Column) -> Column:
        return marks.bitwiseXOR(F.call_function("shiftleft", bit(word), word.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate("ordered", F.lit(0).cast("long"), flip)


def _lines(texts: DataFrame) -> DataFrame:
    """A row for each line that is not blank, with the hash of its word set and its rarest words."""
    ranks = word_ranks(texts)

    def by_rarity(word_hash: Column) -> Column:
        # A rank takes 6 bits; the hash keeps the others, since a line can be a single word.
        return F.get(ranks, _place(word_hash)) + F.shiftrightunsigned(word_hash, 7)

    lines = texts.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    # A generator computes the ordered words once for all that follows.
    hashes = F.array_remove(F.array_distinct(F.transform(_split(F.col("line")), lambda word: F.xxhash64(word))), F.xxhash64(F.lit("")))
    ordered = F.sort_array(F.transform(hashes, by_rarity))
    lines = lines.select("doc_id", "text_key", "line_no", F.explode(F.array(ordered)).alias("ordered"))
    n = F.size("ordered")
    # Two maps of 64 bits make one of 128.  Two lines differ in at least as many words as bits.
    lines = lines.where(n > 0).select(
        F.struct("doc_id", "line_no", "text_key").alias("origin"),
        F.xxhash64("ordered").alias("line_key"),
        n.alias("n"),
        _marks(lambda word: F.lit(1).cast("long")).alias("both"),
        _marks(lambda word: F.shiftright(word, 6).bitwiseAND(F.lit(1))).alias("high"),
        F.slice("ordered", 1, F.floor(n * (1 - SIMILARITY) + 1e-9).cast("int") + 1).alias("rarest"),
    )
    return lines.select("origin", "line_key", "n", F.col("both").bitwiseXOR(F.col("high")).alias("low"), "high", "rarest")


def _by_word(firsts: DataFrame) -> DataFrame:
    """A row for each of a line's rarest words, with the word's place ``at`` in the order."""
    return firsts.select("place", "n", "low", "high", F.posexplode("rarest").alias("at", "word"))


def _possible(one: str, other: str, first: bool = False) -> Column:
    """The length, positional and bitmap filters for a word that two lines share, or for the ``first`` one they share."""
    n, at, other_n, other_at = (F.col(f"{line}.{x}") for line in (one, other) for x in ("n", "at"))
    needed = F.ceil((n + other_n) * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)
    similar_length = F.least(n, other_n) >= SIMILARITY * F.greatest(n, other_n) - 1e-9
    enough_after = (F.lit(0) if first else F.least(at, other_at)) + F.least(n - at, other_n - other_at) >= needed
    different = sum(F.bit_count(F.col(f"{one}.{half}").bitwiseXOR(F.col(f"{other}.{half}"))) for half in ("low", "high"))
    return similar_length & enough_after & (different <= n + other_n - 2 * needed)


def _pairs_with_heads(firsts: DataFrame) -> DataFrame:
    """Possible pairs of a line and the earliest line that has one of its rarest words."""
    by_word = _by_word(firsts)
    head = F.min(F.struct("place", "n", "at", "low", "high")).alias("head")
    heads = by_word.groupBy("word").agg(head, F.count("*").alias("size")).where("size > 1").drop("size")
    pairs = by_word.alias("line").join(materialize(heads, "head-lines"), "word")
    return pairs.where("line.place > head.place").where(_possible("line", "head")).selectExpr("line.place AS place", "head.place AS other")


def _later_matches(firsts: DataFrame, matched: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines ``place`` that are not in ``matched`` but match any earlier line.

    Lines that may match are found first, then the earlier lines that they may match;
    both come once for each of their words, however many partners they have.  Only
    these get their whole word sets, which the last join compares.

    Matched lines have their place inverted, so they only serve as earlier lines.  Both
    sides of the first join then are the same rows, which are shuffled once.
    """
    marked = firsts.join(matched.withColumn("near", F.lit(True)), "place", "left")
    by_word = _by_word(marked.withColumn("place", F.when(F.col("near"), F.bitwise_not("place")).otherwise(F.col("place")))).where("place IS NOT NULL")
    meet = (F.col("line.word") == F.col("earlier.word")) & (F.col("line.place") > F.greatest("earlier.place", F.bitwise_not("earlier.place")))
    meet &= _possible("line", "earlier", first=True)
    later = materialize(by_word.alias("line").join(by_word.alias("earlier"), meet, "left_semi"), "later-lines")
    earlier = materialize(by_word.alias("earlier").join(later.alias("line"), meet, "left_semi"), "earlier-lines")

    own_place = F.greatest("place", F.bitwise_not("place")).alias("place")
    sets = _word_sets(later.select("place").union(earlier.select(own_place)).distinct(), firsts, texts)
    line = later.join(sets, "place").alias("line")
    other = earlier.withColumn("place", own_place).join(sets, "place").alias("earlier")
    return materialize(line.join(other, meet & _similar("line.words", "earlier.words"), "left_semi").select("place").distinct(), "matching-lines")


def _word_sets(places: DataFrame, firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """The whole sets of ``words`` of the lines ``place``."""
    wanted = firsts.join(places, "place").select("origin.*", "place").groupBy("doc_id", "text_key")
    wanted = wanted.agg(F.collect_set(F.struct("line_no", "place")).alias("wanted"))
    found = texts.alias("t").join(wanted.alias("w"), F.expr(SAME_TEXT)).select(F.split("text", "\n").alias("lines"), F.inline("wanted"))
    sets = found.select("place", words(F.col("lines")[F.col("line_no")]).alias("words")).dropDuplicates(["place"])
    return materialize(sets, "line-words")


def _similar(a: str, b: str) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared >= SIMILARITY * (F.size(a) + F.size(b) - shared) - 1e-9


def _matching(pairs: DataFrame, firsts: DataFrame, texts: DataFrame) -> DataFrame:
    """The lines ``place`` of the pairs ``place, other`` whose whole word sets are similar enough."""
    pairs = materialize(pairs.select("place", "other").distinct(), "line-pairs")
    sets = _word_sets(pairs.select(F.explode(F.array("place", "other")).alias("place")).distinct(), firsts, texts)
    both = pairs.join(sets.toDF("place", "a"), "place").join(sets.toDF("other", "b"), "other")
    return materialize(both.where(_similar("a", "b")).select("place").distinct(), "matching-lines")


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.select("doc_id", F.xxhash64("doc_id", "text").alias("text_key"), "text")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the lines that an earlier line of the corpus matches.

    Returns ``doc_id``, ``text_key`` (hash of id and text) and ``repeated``, the ascending
    numbers of such lines from 0, for each document that has any.  Earlier is by
    document id, then line number.  Lines are judged on the input, so a line that only
    matches a repeated one is repeated too.

    Blank lines are never repeated, and null texts have no lines.  Rows repeated with the same id and text
    count as one document.
    """
    texts = keyed_texts(docs, id_col, text_col)
    lines = materialize(_lines(texts), "lines")
    first = F.min(F.struct("origin", "n", "low", "high", "rarest")).alias("first")
    firsts = lines.groupBy("line_key").agg(first).select("line_key", "first.*")
    firsts = firsts.repartitionByRange("origin").sortWithinPartitions("origin")
    firsts = materialize(firsts.withColumn("place", F.monotonically_increasing_id()), "first-lines")

    matched = _matching(_pairs_with_heads(firsts), firsts, texts)
    matched = matched.union(_later_matches(firsts, matched, texts))

    first = firsts.join(matched.withColumn("near", F.lit(True)), "place", "left").select("line_key", F.col("origin").alias("first"), "near")
    judged = lines.join(first, "line_key").where("near OR origin <> first").select("origin.*").distinct()
    return judged.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list("line_no")).alias("repeated"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its repeated lines (see :func:`repeated_lines`), and ``repeated``, their numbers.

    Every row stays, with all its columns; a text of nothing else becomes empty.  A
    column that is already named ``repeated`` is replaced.
    """
    # Longer than every name in the table, so that none can be the same.
    name = "_" * max(map(len, docs.columns))
    key_id, key, numbers = f"{name}_id", f"{name}_key", f"{name}_repeated"
    found = repeated_lines(docs, id_col, text_col).select(F.col("doc_id").alias(key_id), F.col("text_key").alias(key), F.col("repeated").alias(numbers))
    own_id = F.col(id_col).cast("long")
    joined = docs.join(found, F.col(key_id).eqNullSafe(own_id) & (F.col(key) == F.xxhash64(own_id, text_col)), "left")
    kept = F.filter(F.split(text_col, "\n"), lambda line, k: ~F.array_contains(numbers, k))
    text = F.when(F.col(numbers).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    return joined.withColumns({text_col: text, "repeated": F.coalesce(numbers, F.expr("CAST(array() AS array<int>)"))}).drop(key_id, key, numbers)


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeated lines of every row of ``documents``: ``doc_id``, ``n_lines``, ``n_repeated`` and ``repeated``."""
    docs = spread(load_table(spark, data_dir, "documents"))
    texts = keyed_texts(docs).select("doc_id", "text_key", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    joined = texts.alias("t").join(repeated_lines(docs).alias("w"), F.expr(SAME_TEXT), "left")
    return joined.select("t.doc_id", "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"), "repeated")
