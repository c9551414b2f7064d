"""Licence notices in documents, found by patience alignment with known texts.

Words that occur once in both the passage and the template are anchors.  The
longest run of anchors in the same order in both is kept, and the gaps between
them are aligned in the same way, where further words have become unique.  The
share of the template's words that are matched is the notice's coverage.  Words that
tell two licences or versions apart must be matched too.
"""

from __future__ import annotations

import pkgutil
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.benchmark_leaks import plain_words
from headline_analytics.llm.words import texts_of
from headline_analytics.session import load_table, spread

LEAST_COVERAGE = 0.8

#: Names that a one-line statement gives a licence, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "0BSD": ["BSD Zero Clause License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-2.0-or-later": ["GNU General Public License, version 2 or later", "GPL v2 or later"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GPL v3"],
    "GPL-3.0-or-later": ["GNU General Public License, version 3 or later", "GPL v3 or later"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-2.1-or-later": ["GNU Lesser General Public License, version 2.1 or later"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3"],
    "LGPL-3.0-or-later": ["GNU Lesser General Public License, version 3 or later"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3"],
    "AGPL-3.0-or-later": ["GNU Affero General Public License, version 3 or later"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}
#: The Creative Commons licences are named by their parts, in this order, and a version.
COMMONS_PARTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
COMMONS_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]


def known_notices() -> list[tuple[str, str]]:
    """Licence notices as ``(SPDX identifier, text)``: file headers, openings, one-line statements and SPDX tags."""
    names = {key: list(own) for key, own in NAMES.items()}
    for kind in COMMONS_KINDS:
        parts = "-".join(COMMONS_PARTS[x] for x in kind.split("-"))
        for version in COMMONS_VERSIONS:
            names[f"CC-{kind}-{version}"] = [f"Creative Commons {parts} {version}", f"CC {kind} {version}"]
    notices = [(key, f"{opening} under the {name}") for opening in ("Licensed", "Released") for key, own in names.items() for name in own]
    notices += [(key, own[0]) for key, own in names.items() if own[0].startswith("Creative Commons")]
    notices += [(key, f"SPDX-License-Identifier: {key}") for key in names]
    for part in pkgutil.get_data(__package__, "license_notices.txt").decode().split("\n== ")[1:]:
        key, texts = part.split("\n", 1)
        notices += [(key, text) for text in texts.strip().split("\n\n")]
    return notices


def longest_increasing(values: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for k, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(at[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        at[pile : pile + 1] = [k]
    chain, k = [], at[-1] if at else -1
    while k >= 0:
        chain.append(k)
        k = before[k]
    return chain[::-1]


def align(template: list[bytes], text: list[bytes]) -> list[tuple[int, int]]:
    """Matching word positions of two texts, ascending in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        left, right = Counter(template[a:b]), Counter(text[c:d])
        places = {w: k for k, w in enumerate(text[c:d], c) if right[w] == 1}
        unique = [(k, places[w]) for k, w in enumerate(template[a:b], a) if left[w] == 1 and w in places]
        anchors = [unique[k] for k in longest_increasing([y for _, y in unique])]
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


class Template:
    """A notice's words, and those that tell it from the notices of other licences.

    ``telling`` holds groups of word places: all numbers, and for each similar notice of
    another licence the words that it lacks.  A passage must match enough of every group.
    """

    def __init__(self, license_id: str, text: str):
        self.license_id = license_id
        self.words = plain_words(text.encode())
        self.vocabulary = frozenset(self.words)
        self.telling = {frozenset(k for k, word in enumerate(self.words) if word.strip(b"v").isdigit())} - {frozenset()}

    def tell_from(self, other: Template, least: float) -> None:
        if self.license_id != other.license_id and len(self.vocabulary & other.vocabulary) >= least * len(self.vocabulary) / 2:
            shared = {k for k, _ in align(self.words, other.words)}
            if least * len(self.words) <= len(shared) < len(self.words):
                self.telling.add(frozenset(range(len(self.words))) - shared)


class NoticeFinder:
    """Finds passages that cover enough of a template."""

    def __init__(self, notices: list[tuple[str, str]], least_coverage: float):
        self.least = least_coverage
        self.templates = [Template(*notice) for notice in notices]
        # A text with enough of a template's words has one of its longest, which few texts have.
        self.with_word: dict[bytes, list[int]] = defaultdict(list)
        for k, template in enumerate(self.templates):
            for other in self.templates:
                template.tell_from(other, least_coverage)
            size = len(template.vocabulary)
            for word in sorted(template.vocabulary, key=lambda w: (-len(w), w))[: size - ceil(least_coverage * size) + 1]:
                self.with_word[word].append(k)

    def find(self, text: bytes) -> Iterator[tuple[str, float, int, int]]:
        """Notices with coverage and word range, the best one where several overlap."""
        words = plain_words(text)
        own = set(words)
        found = []
        for k in sorted({k for word in self.with_word.keys() & own for k in self.with_word[word]}):
            template = self.templates[k]
            if len(template.vocabulary & own) >= self.least * len(template.vocabulary):
                found += [(template.license_id, *x) for x in self._passages(template, words)]
        taken = np.zeros(len(words), bool)
        for name, matched, share, begin, end in sorted(found, key=lambda x: (-x[1], -x[2], x[3], x[0])):
            if not taken[begin:end].any():
                taken[begin:end] = True
                yield name, share, begin, end

    def _passages(self, template: Template, words: list[bytes]) -> Iterator[tuple[int, float, int, int]]:
        """Align the template wherever enough of its words stand close together."""
        size = len(template.words)
        need, span = self.least * size, size * 3 // 2 + 1
        known = np.array([w in template.vocabulary for w in words])
        total = np.concatenate([[0], np.cumsum(known)])
        begins = np.flatnonzero(known)
        close = total[np.minimum(begins + span, len(words))] - total[begins] >= need
        after = 0
        for begin in begins[close].tolist():
            if begin >= after:
                pairs = align(template.words, words[begin : begin + span])
                if len(pairs) >= need and pairs[0][1] == 0:
                    matched = {k for k, _ in pairs}
                    if all(len(group & matched) >= self.least * len(group) for group in template.telling):
                        after = begin + pairs[-1][1] + 1
                        yield len(pairs), len(pairs) / size, begin, after


def license_notices(
    docs: DataFrame,
    notices: list[tuple[str, str]] | None = None,
    least_coverage: float = LEAST_COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find licence notices in every text; returns a row for each.

    Columns: ``doc_id``, ``license``, ``coverage`` (share of the notice's words in
    the passage), ``first_word`` and ``last_word`` (the passage, counted from 0).
    Case and punctuation do not matter.  Of overlapping notices the one with most matched
    words is reported, then the one better covered, the earlier, and the first by name.
    A licence's own title counts as its version alone, without later ones.  Null and blank texts have no notices.
    Repeated notices and repeated rows are all reported.
    """
    finder = NoticeFinder(known_notices() if notices is None else notices, least_coverage)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, name, share, begin, end - 1)
                for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), strict=True)
                for name, share, begin, end in finder.find(text)
            ]
            types = {"doc_id": pa.int64(), "license": pa.string(), "coverage": pa.float64(), "first_word": pa.int64(), "last_word": pa.int64()}
            yield pa.record_batch({name: pa.array([r[k] for r in rows], t) for k, (name, t) in enumerate(types.items())})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(find, "doc_id long, license string, coverage double, first_word long, last_word long")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the ``documents`` table."""
    return license_notices(spread(load_table(spark, data_dir, "documents")))
