"""Mixing overlapping sources, on small tables made up for these tests."""

import itertools
import random

import pytest
from headline_analytics.llm.source_mixing import mix_sources, mixed_documents, route, target_words

SCHEMA = "doc_id long, size long, sources array<string>, place string"


def test_targets_stop_at_three_times_a_source():
    sizes = {"a": 100, "b": 10, "c": 0, None: 1000}
    targets = target_words(sizes, {"a": 5, "b": 5, "c": 1, None: 1})
    assert targets == {"a": 300.0, "b": 30.0, "c": 0.0, None: 780.0}
    assert target_words({}, {}) == {}
    assert target_words({"a": 0}, {"a": 5}) == {"a": 0.0}


def test_route_costs_least():
    """Compared with all ways to send single words."""
    draw = random.Random(3)
    for _ in range(40):
        patterns = {("a",): draw.randint(0, 2), ("b",): draw.randint(0, 2), ("a", "b"): draw.randint(1, 2)}
        quotas = {"a": draw.randint(0, 5), "b": draw.randint(0, 5)}
        flow = route(patterns, quotas, 3)

        def cost(words, patterns=patterns):
            return sum(k // size for (p, size), n in zip(patterns.items(), words, strict=True) if size for k in range(n))

        ways = []
        for a, b, both in itertools.product(*(range(3 * n + 1) for n in patterns.values())):
            if any(a + x <= quotas["a"] and b + both - x <= quotas["b"] for x in range(both + 1)):
                ways.append((-(a + b + both), cost((a, b, both))))
        sent = [sum(x.values()) for x in flow.values()]
        assert (-sum(sent), cost(sent)) == min(ways)
        assert all(sum(x.get(s, 0) for x in flow.values()) <= quotas[s] for s in quotas)


def test_overlapping_sources_meet_their_quotas(spark):
    draw = random.Random(4)
    rows = [(i, draw.randint(0, 40), draw.choice([["a"], ["b"], ["a", "b"], ["b", "a", "a"], ["b", None], None, []]), "x") for i in range(300)]
    rows += rows[:3] + [(None, 5, ["a"], "x"), (900, 20_000, ["b"], "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    quotas = {"a": 4000, "b": 9000, None: 500}
    out = mix_sources(docs, quotas).collect()
    assert len(out) == len(rows)
    taken = dict.fromkeys(quotas, 0)
    for r in out:
        words = {t["source"]: t["words"] for t in r["takes"]}
        assert set(words) <= set(r["sources"]) and sum(words.values()) <= 3 * r["size"]
        for s, n in words.items():
            taken[s] += n
    assert taken == quotas
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(docs.repartition(5), quotas).collect()))
    assert mix_sources(docs.limit(0), quotas).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "b"), (3, " one\ttwo x ", None), (4, "one " * 500, "a"), (4, "one " * 500, "a")]])
def test_mixed_documents(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((r["doc_id"], r["size"], r["source_size"], r["target"]) for r in mixed_documents(spark, str(tmp_path)).collect())
    # The words of "a" (500 twice) weigh 5; the null source stops at three times its two words.
    assert got == ([(1, 0, 2, 6.0), (2, 0, 0, 0.0), (3, 2, 2, 6.0), (4, 500, 1000, 996.0), (4, 500, 1000, 996.0)] if rows else [])
