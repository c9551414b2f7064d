"""Documents that contain benchmark items.

The items form a BM25 inverted index.  Every document is cut into overlapping
passages, each one a query, and block-max WAND retrieves every item whose score
reaches the threshold.  A retrieved item is a leak if enough of its question and
of its answer stands in the document as runs of shared words.  An answer may also
stand behind its question with single words changed.

Scores are scaled by the item's own score as a query, so 1 means that a passage
has every term of the item and one threshold fits short and long items.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.words import LOWER, gram_hashes, texts_of, word_hashes
from headline_analytics.session import load_table, spread

K1, B = 1.2, 0.75
LEAST_SCORE = 0.5
LEAST_OVERLAP = 0.7
RUN_WORDS = 5
#: Words that an edited answer may have moved from its place after the question.
MOVED_WORDS = 2
BLOCK_ITEMS = 2
#: Items in one index.  More items make more indexes, each searched by all documents.
INDEX_ITEMS = 50_000
#: Upper and lower case count as equal, and ASCII punctuation as white space.
_PLAIN = bytes(32 if (33 <= b < 48 or 58 <= b < 65 or 91 <= b < 97 or 123 <= b < 127) else b for b in LOWER)


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer and the rest its question."""
    *question, answer = re.split(r"(?<=[.?!])\s+|\n", text.strip())
    return " ".join(question), answer


@dataclass
class ItemIndex:
    """An inverted index whose postings lie in blocks of items, each with its greatest weight."""

    item_ids: list[int]
    hashes: list[np.ndarray]  # of each item's words
    runs: list[np.ndarray]  # hashes of each item's runs of words
    question_words: list[int]
    words: list[int]
    terms: np.ndarray  # sorted term hashes
    items: list[np.ndarray]  # per term, ascending item numbers
    weights: list[np.ndarray]
    block_ends: np.ndarray  # per term, where its part of the next two arrays ends
    blocks: np.ndarray  # the blocks of items that have the term
    block_greatest: np.ndarray  # and its greatest weight in each

    @classmethod
    def build(cls, rows: list[tuple[int, str]]) -> ItemIndex:
        parts = [[plain_words(x.encode()) for x in question_and_answer(text)] for _, text in rows]
        hashes = [word_hashes(q + a) for q, a in parts]
        mean = sum(map(len, hashes)) / max(1, len(hashes))
        frequency = Counter(t for h in hashes for t in np.unique(h).tolist())
        postings: dict[int, list[tuple[int, float]]] = {}
        for item, h in enumerate(hashes):
            terms, counts = np.unique(h, return_counts=True)
            n = np.array([frequency[t] for t in terms.tolist()], float)
            idf = np.log(1 + (len(rows) - n + 0.5) / (n + 0.5))
            weight = idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(h) / mean))
            for term, w in zip(terms.tolist(), (weight / weight.sum()).tolist(), strict=True):
                postings.setdefault(term, []).append((item, w))
        terms = np.array(sorted(postings), np.uint64)
        lists = [postings[t] for t in terms.tolist()]
        weights = [np.array([w for _, w in x]) for x in lists]
        items = [np.array([i for i, _ in x]) for x in lists]
        firsts = [np.flatnonzero(np.diff(x // BLOCK_ITEMS, prepend=-1)) for x in items]
        return cls(
            item_ids=[x for x, _ in rows],
            hashes=hashes,
            runs=[gram_hashes(h, min(RUN_WORDS, len(h))) for h in hashes],
            question_words=[len(q) for q, _ in parts],
            words=[len(h) for h in hashes],
            terms=terms,
            items=items,
            weights=weights,
            block_ends=np.cumsum([0, *map(len, firsts)]),
            blocks=np.concatenate([x[f] // BLOCK_ITEMS for x, f in zip(items, firsts, strict=True)]),
            block_greatest=np.concatenate([np.maximum.reduceat(w, f) for w, f in zip(weights, firsts, strict=True)]),
        )

    def search(self, passages: np.ndarray, terms: np.ndarray, least: float) -> Iterator[tuple[int, float]]:
        """The items that score at least ``least`` for any passage, by block-max WAND.

        ``passages`` and ``terms`` are the distinct pairs of a document.  A block holds
        the same items for all terms, so the terms' greatest weights in it add up to a
        bound for its items, and nearly all blocks are passed over whole.
        """
        parts = self.block_ends[terms + 1] - self.block_ends[terms]
        at = np.repeat(self.block_ends[terms + 1] - np.cumsum(parts), parts) + np.arange(parts.sum())
        count = len(self.item_ids) // BLOCK_ITEMS + 1
        owner = np.repeat(passages, parts) * count + self.blocks[at]
        bounds = np.bincount(owner, self.block_greatest[at])
        for place in np.flatnonzero(bounds >= least).tolist():
            inside = at[owner == place]
            own_terms = np.searchsorted(self.block_ends, inside, side="right") - 1
            greatest = dict(zip(own_terms.tolist(), self.block_greatest[inside].tolist(), strict=True))
            yield from self._search_block(greatest, place % count * BLOCK_ITEMS, least)

    def _search_block(self, greatest: dict[int, float], first: int, least: float) -> Iterator[tuple[int, float]]:
        """WAND within one block: only items that the bounds of their terms admit are scored."""
        at = {t: int(np.searchsorted(self.items[t], first)) for t in greatest}
        end = first + BLOCK_ITEMS

        def item_at(t: int) -> int:
            return int(self.items[t][at[t]]) if at[t] < len(self.items[t]) else end

        while True:
            bound, pivot = 0.0, end
            for t in sorted(at, key=item_at):
                bound += greatest[t]
                if bound >= least:
                    pivot = item_at(t)
                    break
            if pivot >= end:
                return
            score = 0.0
            for t in at:
                while item_at(t) < pivot:
                    at[t] += 1
                if item_at(t) == pivot:
                    score += float(self.weights[t][at[t]])
                    at[t] += 1
            if score >= least:
                yield pivot, score

    def overlap(self, item: int, runs: np.ndarray) -> tuple[float, float]:
        """Shares of the item's question and answer that stand in a document's runs of words."""
        size = min(RUN_WORDS, self.words[item])
        covered = np.zeros(self.words[item], bool)
        for k in np.flatnonzero(np.isin(self.runs[item], runs)).tolist():
            covered[k : k + size] = True
        question, answer = covered[: self.question_words[item]], covered[self.question_words[item] :]
        return float(question.mean()) if len(question) else 1.0, float(answer.mean()) if len(answer) else 1.0

    def answer_in_place(self, item: int, hashes: np.ndarray, runs: np.ndarray) -> float:
        """Share of the answer's words where it belongs, behind the question's runs in a document.

        One changed word breaks all runs of a short answer, but not this.
        """
        begin, end = self.question_words[item], self.words[item]
        own = self.runs[item][: max(0, begin - RUN_WORDS + 1)]
        order = np.argsort(own, kind="stable")
        places = np.flatnonzero(np.isin(runs, own))
        starts = np.unique(places - order[np.searchsorted(own, runs[places], sorter=order)])
        answer = self.hashes[item][begin:end]
        near = (hashes[max(0, k + begin - MOVED_WORDS) : max(0, k + end + MOVED_WORDS)] for k in starts.tolist())
        return max((float(np.isin(answer, x).mean()) for x in near), default=0.0)

    def leaks(self, text: bytes, least_score: float, least_overlap: float) -> Iterator[tuple[int, float, float, float]]:
        """The items that ``text`` contains, with score and overlaps."""
        hashes = word_hashes(plain_words(text))
        if not len(hashes) or not len(self.terms):
            return
        found = np.searchsorted(self.terms, hashes).clip(max=len(self.terms) - 1)
        places = np.flatnonzero(self.terms[found] == hashes)
        stride = max(self.words)
        # A passage is two strides long, so each word is in the one that begins in its stride and the one before.
        passages = np.concatenate([places // stride, np.maximum(places // stride - 1, 0)])
        pairs = np.unique(passages * len(self.terms) + np.tile(found[places], 2))
        best: dict[int, float] = {}
        for item, score in self.search(pairs // len(self.terms), pairs % len(self.terms), least_score):
            best[item] = max(score, best.get(item, 0.0))
        runs: dict[int, np.ndarray] = {}
        for item, score in sorted(best.items()):
            size = min(RUN_WORDS, self.words[item])
            if size not in runs:
                runs[size] = gram_hashes(hashes, size)
            question, answer = self.overlap(item, runs[size])
            if question >= least_overlap > answer:
                answer = max(answer, self.answer_in_place(item, hashes, runs[size]))
            if question >= least_overlap and answer >= least_overlap:
                yield self.item_ids[item], score, question, answer


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    least_score: float = LEAST_SCORE,
    least_overlap: float = LEAST_OVERLAP,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the benchmark ``items(item_id, text)`` that documents contain.

    Returns one row per document and leaked item: ``doc_id``, ``item_id``,
    ``score`` (of the best passage), ``question_overlap`` and ``answer_overlap``.

    Null and blank items and texts match nothing.  Repeated documents and items
    each give their own rows.  Without items or documents the result is empty.
    Every 50,000 items are an index of their own, with their own term statistics.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    rows: list[tuple[int, str]] = []

    def searched(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [
                    (doc_id, *leak)
                    for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True)
                    for leak in shared.value.leaks(text, least_score, least_overlap)
                ]
                types = [pa.int64()] * 2 + [pa.float64()] * 3
                names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                yield pa.record_batch([pa.array([x[k] for x in leaks], t) for k, t in enumerate(types)], names)

        return texts.mapInArrow(find, schema)

    for item_id, text in items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        if plain_words(text.encode()):
            rows.append((item_id, text))
        if len(rows) == INDEX_ITEMS:
            found, rows = found.union(searched(ItemIndex.build(rows))), []
    return found.union(searched(ItemIndex.build(rows))) if rows else found


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` that a text of ``documents`` contains."""
    return benchmark_leaks(spread(load_table(spark, data_dir, "documents")), load_table(spark, data_dir, "benchmark"))
