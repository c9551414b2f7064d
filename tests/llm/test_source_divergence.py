"""Source divergences against plain Python, on small texts made up for this test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from headline_analytics.llm import source_divergence
from headline_analytics.llm.source_divergence import billionths, source_divergences

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def expected(docs, top):
    found, spread, rows = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        found[lang or "", source or ""].update(terms)
        spread[lang or ""].update(set(terms))
    for lang, source in found:
        kept = [t for t, n in spread[lang].items() if n >= 3]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        own = shares(found[lang, source])
        others = {s: shares(c) for (x, s), c in found.items() if x == lang and s != source}
        usual = shares(sum((c for (x, _), c in found.items() if x == lang), Counter()))
        pairs = [(-sum((own[t] - q[t]) ** 2 // q[t] for t in kept), s.encode()) for s, q in others.items()]
        terms = [(-((own[t] - usual[t]) ** 2 // usual[t]), t.encode()) for t in kept if found[lang, source][t] and own[t] > usual[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            rows |= {(lang, source, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(items)}
    return rows


def test_source_divergences(spark, monkeypatch):
    draw = random.Random(7)
    words = ["Alpha", "beta", "GAMMA", "été", "Été", "中文", "x1y", "don't", "\0", "_", "ß", " nb", "delta"]
    docs = [(" ".join(draw.choices(words[: draw.randint(2, 13)], k=draw.randint(0, 30))), draw.choice("pq"), draw.choice(["s1", "s2", "S3", None])) for _ in range(80)]
    docs += [(None, "p", "quiet"), ("", None, None), ("rare words", "r", "a"), ("others", "r", "b"), ("only " * 30_000, "p", "s1"), *docs[:4]]
    rows = [(k, *d, "clash", 1) for k, d in enumerate(docs)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert {tuple(r) for r in source_divergences(table, top_terms=3).collect()} == expected(docs, 3)
    # Small limits make every task merge and send its counts several times.
    for name, value in {"SLICE_BYTES": 200, "HELD_COUNTS": 20, "SHARES_AT_ONCE": 8}.items():
        monkeypatch.setattr(source_divergence, name, value)
    assert {tuple(r) for r in source_divergences(table.coalesce(1)).collect()} == expected(docs, 200)
    assert source_divergences(table.limit(0)).count() == 0


def test_shares_of_large_counts_are_exact():
    counts = np.array([0, 1, 999_999_999_999, 10**15])
    assert billionths(counts, 3 * 10**15, 7).tolist() == [1 + 10**9 * (int(c) + 1) // (3 * 10**15 + 7) for c in counts]
