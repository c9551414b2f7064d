"""Subword encoding of texts for a pretrained encoder (WordPiece).

Splitting a text into words is a built-in regular-expression projection.
Each word is then cut greedily into the longest vocabulary pieces from the
left (later pieces carry the ``##`` prefix); that loop has no Spark
expression, so it runs in an Arrow-batched pandas UDF over the word arrays,
with a per-batch memo because a few words make up most occurrences.  The
vocabulary is a fixed table; its size is checked before it is shipped to the
executors as a broadcast variable.  Framing, truncation, padding and the
attention mask are built-in array expressions again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The special tokens of a WordPiece vocabulary.
PAD, UNK, CLS, SEP = "[PAD]", "[UNK]", "[CLS]", "[SEP]"
MAX_LENGTH = 50
# Words longer than this many characters are not split; they become [UNK].
MAX_WORD_CHARS = 100
# The largest vocabulary that may be shipped to every executor.
MAX_VOCAB_ENTRIES = 2_000_000

# White space separates words; every punctuation or symbol character is a
# word of its own; everything else runs together.
WORD_PATTERN = r"[\p{P}\p{S}]|[^\p{Z}\t-\r\x1c-\x1f\x85\p{P}\p{S}]+"


def pre_tokenize(text: Column) -> Column:
    """Lower-cased words and single punctuation / symbol characters, accents kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def wordpiece(word: str, vocab: dict[str, int], unk_id: int) -> list[int]:
    """Greedy longest-match-first pieces of one word; [UNK] when it cannot be split."""
    if len(word) > MAX_WORD_CHARS:
        return [unk_id]
    pieces, start = [], 0
    while start < len(word):
        end = len(word)
        found = None
        while start < end:
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            if piece in vocab:
                found = vocab[piece]
                break
            end -= 1
        if found is None:
            return [unk_id]
        pieces.append(found)
        start = end
    return pieces


def load_vocabulary(vocab_table: DataFrame) -> dict[str, int]:
    """``token -> token_id`` of a vocabulary table, after checking its size."""
    n = vocab_table.count()
    if n > MAX_VOCAB_ENTRIES:
        raise ValueError(f"vocabulary of {n} entries exceeds {MAX_VOCAB_ENTRIES}")
    return {r["token"]: int(r["token_id"]) for r in vocab_table.select("token", "token_id").collect()}


def encode_subwords(docs: DataFrame, vocab_table: DataFrame, max_length: int = MAX_LENGTH, text_col: str = "text") -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` (both ``max_length`` long) to ``docs``."""
    if max_length < 2:
        raise ValueError("max_length must leave room for [CLS] and [SEP]")
    vocab = load_vocabulary(vocab_table)
    for special in (PAD, UNK, CLS, SEP):
        if special not in vocab:
            raise ValueError(f"vocabulary lacks {special}")
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    unk_id = vocab[UNK]

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def pieces(words: pd.Series) -> pd.Series:
        table = shared.value
        memo: dict[str, list[int]] = {}
        out = []
        for ws in words:
            if ws is None:
                out.append(None)
                continue
            ids = []
            for w in ws:
                got = memo.get(w)
                if got is None:
                    got = memo[w] = wordpiece(w, table, unk_id)
                ids.extend(got)
            out.append(ids)
        return pd.Series(out)

    body = F.slice(pieces(pre_tokenize(F.col(text_col))), 1, max_length - 2)
    framed = F.concat(F.array(F.lit(vocab[CLS])), body, F.array(F.lit(vocab[SEP])))
    n_real = F.size(framed)
    padding = F.array_repeat(F.lit(vocab[PAD]), F.lit(max_length) - n_real)
    return docs.withColumn("_n_real", n_real).withColumn("input_ids", F.concat(framed, padding).cast("array<int>")).withColumn(
        "attention_mask",
        F.transform(F.sequence(F.lit(0), F.lit(max_length - 1)), lambda i: F.when(i < F.col("_n_real"), 1).otherwise(0)).cast(
            "array<int>"
        ),
    ).drop("_n_real")
