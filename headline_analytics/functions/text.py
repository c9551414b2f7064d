"""Column expressions for headline and corpus text.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and works unchanged on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token pattern: runs of letters, digits and underscores, optionally joined by
# one of - . / (so "7-day", "u.s." and "q3" stay single tokens), or any single
# character that is not a letter, digit, underscore, separator or ASCII control
# whitespace (punctuation, symbols, emoji).
# The repeats are possessive, so a token of thousands of joined parts needs no stack.
TOKEN_PATTERN = r"[\p{L}\p{N}_]++(?:[-./][\p{L}\p{N}_]++)*+|[^\p{L}\p{N}_\p{Z}\t-\r]"

# A word is a token made only of letters.
ALPHABETIC_PATTERN = r"\A\p{L}+\z"

# The ingest character filter: ASCII letters and digits, whitespace as
# Python's str.isspace defines it (\t-\r, \x1c-\x1f, \x85 and the Unicode
# separators, among them the no-break space), and the punctuation . , ! ? ' " ( ) -
CLEAN_TEXT_PATTERN = r"""\A[A-Za-z0-9\t-\r\x1c-\x1f\x85\p{Z}.,!?'"()\-]*\z"""

# The inside of a JSON string literal that needs no decoding: no backslash,
# no double quote and no control character.
PLAIN_LITERAL_PATTERN = r'\A[^"\\\x00-\x1f]*\z'

# A whole value that is one JSON string literal.
JSON_LITERAL_PATTERN = r'\A"(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9A-Fa-f]{4}))*+"\z'

# Frequency rows whose token holds a digit or one of / = + . _ - are dropped
# by drop_symbol_tokens.
SYMBOL_TOKEN_PATTERN = r"[\p{N}/=+._\-]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Lower-case ``text`` and cut it into word and punctuation tokens, in order.

    Characters are lower-cased one by one: a sigma at the end of a word becomes the ordinary one.
    """
    one_sigma = F.replace(_col(text), F.lit("Σ"), F.lit("σ"))
    return F.regexp_extract_all(F.lower(one_sigma), F.lit(TOKEN_PATTERN), 0)


def alphabetic(tokens_col: Column | str) -> Column:
    """Keep only the tokens made wholly of letters."""
    return F.filter(_col(tokens_col), lambda t: t.rlike(ALPHABETIC_PATTERN))


def words(text: Column | str) -> Column:
    """The alphabetic words of ``text``: lower-cased tokens wholly of letters, in order."""
    return alphabetic(tokens(text))


def clean_text(words_col: Column | str) -> Column:
    """Rejoin words with single spaces."""
    return F.array_join(_col(words_col), " ")


def is_clean_text(text: Column | str) -> Column:
    """True where ``text`` only uses the ingest filter's narrow character set.

    Null text yields null, which a ``filter`` treats as false.
    """
    return _col(text).rlike(CLEAN_TEXT_PATTERN)


def has_symbol(token: Column | str) -> Column:
    """True where a token holds a digit or one of / = + . _ -."""
    return _col(token).rlike(SYMBOL_TOKEN_PATTERN)


def decode_json_string(text: Column | str) -> Column:
    """Decode a value that is a JSON string literal; pass any other text through.

    * null and the literal ``null`` give null;
    * a value that starts and ends with a double quote and parses as one JSON
      string gives its decoded text (escapes and surrogate pairs resolved);
    * anything else, including a quoted value that is not a valid literal,
      passes unchanged.  No trimming or case change happens.
    """
    t = _col(text)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    inner = F.substring(t, F.lit(2), F.length(t) - 2)
    decoded = F.try_variant_get(F.try_parse_json(t), "$", "string")
    return (
        F.when(t.isNull() | (t == F.lit("null")), F.lit(None).cast("string"))
        # A literal without escapes, inner quotes or control characters is
        # its inner text; only the rest goes through the JSON parser.
        .when(quoted & inner.rlike(PLAIN_LITERAL_PATTERN), inner)
        .when(t.rlike(JSON_LITERAL_PATTERN), F.coalesce(decoded, t))
        .otherwise(t)
    )
