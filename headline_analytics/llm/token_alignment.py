"""Aligning the tokens of two tokenizers on the same texts.

Both token sequences of a text cover the same bytes.  Where tokens of both sides end at
one offset, the text can be cut.  The aligner looks for such a shared cut near the middle
by bisection and goes on with both halves; a stretch without a cut is one group of tokens.

Neither vocabulary has a token that reaches over a blank behind ink, so both sides end a
token in front of it.  A text is therefore cut there first, and each worker remembers the
groups of the pieces between blanks that it has aligned.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headline_analytics.llm.storage import materialize
from headline_analytics.session import load_table, spread

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that a worker may spend on aligned pieces of text, about; the memory is emptied when full.
REMEMBERED_BYTES = 80_000_000
#: New pieces that are encoded as one text.
JOINED_PIECES = 500
#: Characters of text that are aligned at once.
RUN_LENGTH = 250_000
#: Pieces end in front of white space that follows ink.  Where blanks meet other white space, texts stay whole.
_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token counts of both sides up to each offset where both end a token, in order.

    ``a_ends`` and ``b_ends`` are the tokens' ascending end offsets; the last ones are equal.
    All stretches that are left are cut in the same step, each near its middle.
    """
    stretches = np.array([[0, len(a_ends), 0, len(b_ends)]])
    cuts = [stretches[:0, 1::2]]
    while len(stretches):
        one_group = (stretches[:, 1] - stretches[:, 0] < 2) | (stretches[:, 3] - stretches[:, 2] < 2)
        cuts.append(stretches[one_group, 1::2])
        stretches = stretches[~one_group]
        first, last = stretches[:, 0], stretches[:, 1] - 2
        middle = (first + last) // 2
        at, meets = np.full(len(stretches), -1), np.zeros(len(stretches), np.int64)
        waiting = np.arange(len(stretches))
        # The end at the middle is looked up on the other side, then those around it, the nearest first.
        for step in count():
            for away in (-step, step + 1):
                k = np.clip(middle[waiting] + away, first[waiting], last[waiting])
                place = np.searchsorted(b_ends, a_ends[k])
                found = b_ends[place] == a_ends[k]
                at[waiting[found]], meets[waiting[found]] = k[found], place[found]
                waiting = waiting[~found]
            waiting = waiting[(middle[waiting] - step > first[waiting]) | (middle[waiting] + step + 1 < last[waiting])]
            if not len(waiting):
                break
        cuts.append(stretches[at < 0, 1::2])
        stretches, at, meets = stretches[at >= 0], at[at >= 0] + 1, meets[at >= 0] + 1
        left = np.column_stack([stretches[:, 0], at, stretches[:, 2], meets])
        stretches = np.concatenate([left, np.column_stack([at, stretches[:, 1], meets, stretches[:, 3]])])
    cuts = np.concatenate(cuts)
    cuts = cuts[np.argsort(cuts[:, 0])]
    return cuts[:, 0], cuts[:, 1]


def _byte_tokens(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes of each ordinary token of a byte-level vocabulary, which writes a character for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the characters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(sorted(set(range(256)).difference(printable)))}
    special = tokenizer.get_added_tokens_decoder()
    return {i: bytes(byte_of[c] for c in token) for token, i in tokenizer.get_vocab().items() if i not in special}


def _piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes of each piece, in which U+2581 stands for a blank and <0xHH> for a byte."""
    names = enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
    return {i: bytes([int(m[1], 16)]) if (m := _BYTE_PIECE.fullmatch(x)) else x.replace("\u2581", " ").encode() for i, x in names}


class _Lists:
    """Short lists of integers in one array, which can be taken all at once by their number."""

    def __init__(self) -> None:
        self.values, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def extend(self, values: np.ndarray, ends: np.ndarray) -> None:
        self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        self.values = np.concatenate([self.values, values.astype(np.int32)])

    def take(self, numbers: np.ndarray, per_row: np.ndarray) -> pa.ListArray:
        """The lists with these ``numbers``, joined to rows of ``per_row`` lists each."""
        first, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        done = np.cumsum(sizes)
        places = np.arange(done[-1] if len(done) else 0) + np.repeat(first - done + sizes, sizes)
        rows = np.concatenate([[0], np.cumsum(per_row)])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], done])[rows].astype(np.int32)), pa.array(self.values[places]))


class Aligner:
    """Encodes texts with two tokenizers and groups the tokens that cover the same bytes."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        self.a_bytes, self.b_bytes = _byte_tokens(Tokenizer.from_file(byte_vocabulary)), _piece_tokens(self.b)
        # Ids follow the order of the merges, so they serve as ranks.
        ranks = {token: i for i, token in self.a_bytes.items()}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_lengths, self.b_lengths = (np.array([len(x.get(i, b"")) for i in range(max(x) + 1)]) for x in (self.a_bytes, self.b_bytes))
        self.blank = self.b.piece_to_id("\u2581")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.columns = [_Lists() for _ in range(4)]
        self.held = 0

    def _encode_pieces(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, without the blank that the tokenizer puts in front."""
        blanks = [x[0] == " " for x in texts]
        ids = self.b.encode([x[1:] if led else x for x, led in zip(texts, blanks, strict=True)], num_threads=1)
        return [x or [self.blank] if led else x[1:] for x, led in zip(ids, blanks, strict=True)]

    def _learn(self, texts: list[str]) -> None:
        """Align new pieces, many at once.  One whose tokens don't give back its bytes has the number -1."""
        inked = [x for x in texts if not x[-1].isspace()]
        groups = [inked[k : k + JOINED_PIECES] for k in range(0, len(inked), JOINED_PIECES)] + [[x] for x in texts if x[-1].isspace()]
        pieces, a_ids, b_ids = [], [], []
        while groups:
            joined, again = ["".join(x) for x in groups], []
            for group, text, a, b in zip(groups, joined, map(self.a.encode_ordinary, joined), self._encode_pieces(joined), strict=True):
                if text.encode() == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)):
                    pieces += group
                    a_ids += a
                    b_ids += b
                elif len(group) > 1:
                    again += [[x] for x in group]
                else:
                    self.numbers[text] = -1
            groups = again
        if not pieces:
            return
        known = len(self.columns[0].ends) - 1
        self.numbers.update(zip(pieces, range(known, known + len(pieces)), strict=True))
        self.held += 250 * len(pieces) + 10 * sum(map(len, pieces))
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        a_ends = np.cumsum(self.a_lengths[a_ids])
        a_cuts, b_cuts = shared_cuts(a_ends, np.cumsum(self.b_lengths[b_ids]))
        # Each piece ends with a group.
        ends = np.searchsorted(a_ends[a_cuts - 1], np.cumsum([len(x.encode()) for x in pieces])) + 1
        sizes = np.diff(a_cuts, prepend=0), np.diff(b_cuts, prepend=0)
        for column, values, of_piece in zip(self.columns, (a_ids, b_ids, *sizes), (a_cuts[ends - 1], b_cuts[ends - 1], ends, ends), strict=True):
            column.extend(values, of_piece)

    def align(self, texts: list[str | None]) -> list[pa.ListArray]:
        """Both sides' ids of each text, and both sides' number of tokens in each group.

        All four are empty for a text that is null, empty or not given back by its tokens.
        """
        texts = [f" {x}" if x else "" for x in texts]
        pieces = [[x] if _OTHER_SPACE.search(x) else _PIECE.findall(x) for x in texts]
        if self.held > REMEMBERED_BYTES:
            self.forget()
        if new := set(chain.from_iterable(pieces)).difference(self.numbers):
            self._learn(list(new))
        per_row = np.fromiter(map(len, pieces), np.int64, len(pieces))
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(pieces)), np.int64, per_row.sum())
        lost = np.zeros(len(pieces), bool)
        lost[np.repeat(np.arange(len(pieces)), per_row)[numbers < 0]] = True
        numbers, per_row = numbers[np.repeat(~lost, per_row)], np.where(lost, 0, per_row)
        return [column.take(numbers, per_row) for column in self.columns]


_aligners: dict[tuple[str, str], Aligner] = {}


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``RUN_LENGTH`` characters of text."""
    part = np.cumsum(pc.utf8_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // RUN_LENGTH
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for first, last in zip(cuts, cuts[1:], strict=False):
        if last > first:
            yield batch.slice(first, last - first)


def _align(batches: Iterator[pa.RecordBatch], vocabularies: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    if vocabularies not in _aligners:
        _aligners[vocabularies] = Aligner(*vocabularies)
    for batch in batches:
        for part in _slices(batch):
            columns = _aligners[vocabularies].align(part.column("text").to_pylist())
            yield pa.record_batch([part.column("doc_id"), *columns], names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])
    _aligners[vocabularies].forget()  # the worker may go on with other tasks


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Tokens of each text under both vocabularies, and the groups that cover the same bytes.

    ``a_ids`` encode a blank and the text with the byte-level vocabulary, ``b_ids`` the text
    with the piece vocabulary, which adds that blank itself.  ``a_sizes`` and ``b_sizes`` have
    the number of tokens in each group, in order.

    Texts that are null, empty or not given back byte for byte by both sides have no tokens.
    Every row gives one row, equal rows too.  Columns other than ``doc_id`` and ``text`` are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(partial(_align, vocabularies=(byte_vocabulary, piece_vocabulary)), ALIGNED)


def _flat(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values and each row's number of them."""
    column = batch.column(name)
    return column.flatten().to_numpy(), pc.list_value_length(column).to_numpy()


def linkable_tokens(a_bytes: dict[int, bytes], b_bytes: dict[int, bytes]) -> np.ndarray:
    """All pairs of tokens that can end at one byte, as ascending numbers ``a_id << 32 | b_id``.

    The shorter token is then an end of the longer one.  So there are no more pairs than the
    tokens of both vocabularies have bytes together, but for pieces that stand for the same bytes.
    """
    a_of, b_of = {token: i for i, token in a_bytes.items()}, defaultdict(list)
    for i, token in b_bytes.items():
        b_of[token].append(i)
    pairs = {a << 32 | b for token, a in a_of.items() for k in range(len(token)) for b in b_of.get(token[k:], ())}
    pairs |= {a_of[token[k:]] << 32 | b for b, token in b_bytes.items() for k in range(len(token)) if token[k:] in a_of}
    return np.array(sorted(pairs), np.int64)


def _group_digests(batch: pa.RecordBatch) -> Iterator[str]:
    """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
    (a, a_rows), (b, b_rows), (a_sizes, _), (b_sizes, _) = (_flat(batch, k) for k in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    # Each group's tokens of the first side stand before those of the second.
    a_places = np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)
    b_places = np.arange(len(b)) + np.repeat(a_ends, b_sizes)
    ids = np.empty(len(a) + len(b), np.int64)
    ids[a_places], ids[b_places] = a, b
    text = np.full((len(ids), 11), ord(","), np.uint8)
    text[a_places[a_ends - 1], 10], text[b_places[b_ends - 1], 10] = ord("|"), ord(";")
    for k in range(10):
        text[:, 9 - k] = np.where((ids >= 10**k) | (k == 0), ids // 10**k % 10 + ord("0"), 0)
    used = text != 0
    ends = np.concatenate([[0], np.cumsum(used.sum(axis=1))])[np.concatenate([[0], np.cumsum(a_rows + b_rows)])].tolist()
    text = text[used].tobytes()
    for first, last in zip(ends, ends[1:], strict=False):
        yield hashlib.sha256(text[first : last - 1]).hexdigest() if last > first else ""


def _describe(batches: Iterator[pa.RecordBatch], vocabularies: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Sizes, digest and links of each text's groups.  A link has its place in :func:`linkable_tokens`."""
    pairs = None
    for part in _align(batches, vocabularies):
        if pairs is None:
            pairs = linkable_tokens(_aligners[vocabularies].a_bytes, _aligners[vocabularies].b_bytes)
        (a, a_rows), (b, b_rows), (a_sizes, groups), (b_sizes, _) = (_flat(part, k) for k in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
        links = np.searchsorted(pairs, a[np.cumsum(a_sizes) - 1].astype(np.int64) << 32 | b[np.cumsum(b_sizes) - 1])
        links = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(groups)]).astype(np.int32)), pa.array(links.astype(np.int32)))
        sizes = [pa.array(x.astype(np.int64)) for x in (a_rows, b_rows, groups)]
        yield pa.record_batch([part.column("doc_id"), *sizes, pa.array(list(_group_digests(part)), pa.string()), links], names=_DESCRIBED)


_DESCRIBED = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"]


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        new = np.bincount(batch.column("links").flatten().to_numpy(), minlength=len(counts))
        new[: len(counts)] += counts
        counts = new
    pairs = np.flatnonzero(counts)
    yield pa.record_batch({"pair": pairs, "n": counts[pairs]})


def _rate_links(batches: Iterator[pa.RecordBatch], counts: Broadcast) -> Iterator[pa.RecordBatch]:
    n, best = counts.value
    for batch in batches:
        links, groups = _flat(batch, "links")
        row = np.repeat(np.arange(len(groups)), groups)
        count_sum = np.zeros(len(groups), np.int64)
        np.add.at(count_sum, row, n[links])
        n_best = np.bincount(row, best[links], len(groups)).astype(np.int64)
        kept = [batch.column(k) for k in ("doc_id", "n_a", "n_b", "n_groups")]
        columns = [*kept, batch.column("n_groups"), pa.array(n_best), pa.array(count_sum), batch.column("groups_sha256")]
        yield pa.record_batch(columns, names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def alignment_digests(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Counts and a digest of each text's groups, as :func:`align_tokens` gives them.

    The last tokens of a group are linked.  ``n_best`` counts the links that are the commonest of
    their second token in the corpus, ties included; ``count_sum`` adds up how common they are.
    The driver and each executor hold one count for each pair of :func:`linkable_tokens`,
    whatever the size of the corpus.  Texts without tokens have zeros and the digest ''.
    """
    vocabularies = (byte_vocabulary, piece_vocabulary)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>"
    described = materialize(texts.mapInArrow(partial(_describe, vocabularies=vocabularies), schema), "aligned-tokens")

    aligner = Aligner(*vocabularies)
    b_ids = linkable_tokens(aligner.a_bytes, aligner.b_bytes) & 0xFFFFFFFF
    n, most = np.zeros(len(b_ids), np.int64), np.zeros(b_ids.max() + 1, np.int64)
    counts = described.select("links").mapInArrow(_count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    n[counts["pair"].to_numpy()] = counts["n"].to_numpy()
    np.maximum.at(most, b_ids, n)
    shared = docs.sparkSession.sparkContext.broadcast((n, n == most[b_ids]))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return described.mapInArrow(partial(_rate_links, counts=shared), schema)


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the two vocabularies on the whole ``documents`` table."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spread(load_table(spark, data_dir, "documents"))
    return alignment_digests(docs, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
