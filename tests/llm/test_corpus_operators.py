"""The corpus operators against plain Python, on small texts made up for these tests.

The rows hold nulls, blank and repeated texts, repeated rows and columns whose names
clash with those that the operators use.
"""

import itertools
import os
import random
import re

import numpy as np
import pytest
from headline_analytics.llm import benchmark_leaks, licenses, near_duplicates, neighbours, packing, personal_data, quality
from headline_analytics.llm import repeated_lines, repeated_passages, token_files
from headline_analytics.llm.tokens import encoder, vocabulary_path
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, source string, node long, start long"


def _texts():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(300)]

    def line(n):
        return " ".join(draw.choices(words, k=n))

    base, passage = line(150), line(45)
    near = [base.split() for _ in range(6)]
    for k, copy in enumerate(near):
        copy[20 * k + 5] = "changed"
    texts = [base, base.upper(), *(" ".join(x) for x in near), None, "", " \n\t ", "one two", "one two", line(8)]
    texts += [f"{line(12)}\n{passage}\n{line(9)}" for _ in range(4)] + [line(30) for _ in range(4)]
    return [*enumerate(texts), (0, base)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, 2) for i, t in _texts()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, nothing):
    sets = {}
    for i, text in _texts():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("common_seed", [1000, 1])
def test_repeated_passages(docs, nothing, monkeypatch, common_seed):
    monkeypatch.setattr(repeated_passages, "COMMON_SEED", common_seed)
    texts = [(i, (t or "").split()) for i, t in _texts()]
    windows = [tuple(w[k : k + 35]) for _, w in texts for k in range(len(w) - 34)]
    expected = []
    for i, w in texts:
        gone = {j for k in range(len(w) - 34) if windows.count(tuple(w[k : k + 35])) > 1 for j in range(k, k + 35)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sorted(map(tuple, repeated_passages.remove_repeated_passages(docs).collect())) == sorted(expected)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_common_passage_is_spread(spark):
    passage = " ".join(f"p{k}" for k in range(60))
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(40)), passage, *(f"b{i}x{k}" for k in range(40))])) for i in range(1200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).selectExpr("doc_id", "xxhash64(doc_id, text) AS text_key", "text")
    sent = repeated_passages._windows_to_count(texts).where("packed IS NOT NULL").groupBy("seed").count()
    assert sent.selectExpr("max(count)").first()[0] <= repeated_passages.COMMON_SEED
    cut = repeated_passages.remove_repeated_passages(texts)
    assert cut.where("n_removed = 60 AND n_words = 140").count() == 1200


def test_repeated_lines(docs, nothing):
    seen, kept = [], {}
    for i, text in dict(_texts()).items():
        lines = []
        for line in (text or "").split("\n"):
            words = set(line.lower().split())
            if not any(len(words & x) >= 0.8 * len(words | x) for x in seen):
                lines.append(line)
            if words:
                seen.append(words)
        kept[i] = None if text is None else "\n".join(lines)
    out = repeated_lines.remove_repeated_lines(docs)
    assert out.columns[:5] == docs.columns and out.count() == docs.count()
    assert {r["doc_id"]: r["text"] for r in out.collect()} == kept
    assert repeated_lines.remove_repeated_lines(nothing).count() == 0


def test_repeated_short_and_unspaced_lines(spark):
    # Lines made up for this test.
    chinese = "今天下午我们在河边的小茶馆里等了很久，终于看见远处的船慢慢靠岸"
    thai = "เมื่อวานนี้พวกเราเดินไปตลาดริมแม่น้ำเพื่อซื้อผลไม้และดอกไม้"
    rows = [
        (1, f"All rights reserved.\nMenu\n\u00a0\n{chinese}\n{thai}\none two three four"),
        (2, f"all  rights reserved.\nmenu\n\u00a0\n\n{chinese}\n{thai}\nAll rights\none two three four five"),
        (3, f"{chinese.replace('远', '近')}\n河边的船今天没有靠岸，我们只好回家\nMenu!"),
    ]
    found = repeated_lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["repeated"] for r in found.collect()} == {2: [0, 1, 4, 5, 7], 3: [0]}


def test_lines_are_cut_at_every_white_space(spark):
    # Lines made up for this test: the same words with other white space between them.
    spaces = [" ", "  ", "\t", "\r", "\v", "\f", " \t ", "\u00a0", "\u0085", "\u2003", "\u3000"]
    lines = [f"{a}Één{a}TWO{a}three{a}two{a}" for a in spaces] + [f"{a}One{a}TWO{a}three{a}two{a}" for a in spaces]
    table = spark.createDataFrame([(k, x) for k, x in enumerate(lines)], "doc_id long, text string")
    cut = [sorted(r[0]) for r in table.orderBy("doc_id").select(repeated_lines.words(F.col("text"))).collect()]
    assert cut == [sorted(["één", "two", "three"])] * len(spaces) + [["one", "three", "two"]] * len(spaces)
    found = {r["doc_id"] for r in repeated_lines.repeated_lines(table).collect()}
    assert found == set(range(2 * len(spaces))) - {0, len(spaces)}


def test_token_files_and_packing(docs, nothing, tmp_path):
    words = Tokenizer.from_file(vocabulary_path())
    ids = {i: words.encode(t or "", add_special_tokens=False).ids for i, t in _texts()}
    rows = token_files.read_token_files(token_files.write_token_files(docs, str(tmp_path), vocabulary_path())).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == sorted(i for i, _ in _texts())
    assert all(np.frombuffer(r["ids"], "<u4").tolist() == [*ids[r["doc_id"]], 2] for r in rows)
    pieces = packing.pack(docs, vocabulary_path()).orderBy("sequence_id", "offset").collect()
    place = 0
    for p in pieces:
        assert p["sequence_id"] * 1024 + p["offset"] == place
        assert np.frombuffer(p["ids"], "<u2").tolist() == [*ids[p["doc_id"]], 0][p["start"] : p["start"] + p["length"]]
        place += p["length"]
    assert place == sum(len(ids[i]) + 1 for i, _ in _texts())
    assert packing.pack(nothing, vocabulary_path()).count() == 0


def test_special_tokens_in_texts():
    words = Tokenizer.from_file(vocabulary_path())
    texts = ["one  <|endoftext|> two<|endoftext|>\nthree", "<|endoftext|>", "<|endoftext |> four", "five"]
    found = [np.frombuffer(x, "<u4").tolist() for x in encoder(vocabulary_path()).encode(texts)]
    assert found == [words.encode(x, add_special_tokens=False).ids for x in texts]
    assert found[1] == [50256]


def test_personal_data(spark, nothing):
    values = ["a@b.c_d@e.f x", "1.2.3.4.5.6.7.8 256.1.1.1", "4444 4444 4444 4448", "+1 (555) 123-4567 é", "😀 me@x.org", None, ""]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(values)), "doc_id long, text string"))
    spans = {r["doc_id"]: [tuple(x) for x in r["fixed"]] for r in found.collect()}
    assert spans == {0: [(0, 0, 5), (5, 0, 11)], 1: [(0, 1, 7), (8, 1, 15)], 2: [(0, 2, 19)], 3: [(0, 3, 17)], 4: [(2, 0, 10)], 5: [], 6: []}
    assert personal_data.personal_data(nothing).count() == 0


def test_personal_data_beyond_fixed_formats(spark):
    # All addresses, numbers and secrets are made up for this test.
    texts = {
        "write to jo.doe [at] mail [dot] example [dot] com today": "jo.doe [at] mail [dot] example [dot] com",
        "or jo at example dot org": "jo at example dot org",
        "ring (555) 010-4477. 12 people": "(555) 010-4477",
        "le 01 99 00 12 34 demain": "01 99 00 12 34",
        "Tel. 5550144 again": "5550144",
        "password: k9!x, then": "k9!x",
        'pwd = "swordfish"': "swordfish",
        "Password: required. Look at the dot product. In 2019 we saw 1234567 birds": None,
    }
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    added = {r["doc_id"]: [(x["start"], x["end"]) for x in r["added"]] for r in found.collect()}
    for k, (text, value) in enumerate(texts.items()):
        assert [text[a:b] for a, b in added[k]] == ([value] if value else []), text


def test_leaks_and_licences(spark, nothing):
    item = "Which river runs through the old harbour town? The slow green Amper river does."
    other = "the river runs and the town does " * 9
    rows = [(1, f"{other} {item.upper()} {other}"), (2, other), (3, None), (4, "x Released under the MIT License. y Released under the MIT License.")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_leaks.benchmark_leaks(texts, items).collect()] == [(1, 7)]
    assert benchmark_leaks.benchmark_leaks(texts, items.limit(0)).count() == 0
    found = licenses.license_notices(texts).orderBy("first_word").collect()
    assert [(r["doc_id"], r["license"], r["first_word"], r["last_word"]) for r in found] == [(4, "MIT", 1, 5), (4, "MIT", 7, 11)]
    assert licenses.license_notices(nothing).count() == 0


def test_nearest_neighbours(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(700, 8)).round(3)
    points[100:140] = points[0]
    rows = [(i, x.tolist()) for i, x in enumerate(points)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8)]
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 700, 100):
        far = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(700), far)).tolist() if i != q][:10]
        hits += len(set(best) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert len(got) == 70 and hits >= 63
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right, n = scored.selectExpr("sum(int(predicted = quality))", "count(*)").first()
    assert n > 50 and right >= 0.95 * n


def test_quality_without_both_labels(spark, docs, nothing):
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None), (None, 1), (99, 1)], "doc_id long, quality int")
    for known, score in ((labels, 0.0), (labels.limit(0), 1.0)):
        scored = quality.score_quality(docs, quality.train_quality_model(docs, known))
        assert {round(r["score"], 9) for r in scored.collect()} == {score}
    assert quality.score_quality(nothing, quality.train_quality_model(nothing, labels)).count() == 0


def test_neighbours_of_repeated_rows(spark):
    rows = [(1, [1.0, 0.0])] * 15 + [(k, [1.0, 0.0]) for k in range(2, 8)] + [(100, [1.0, 0.1])] * 2
    vectors = neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 100")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(k, k) for k in range(1, 8)]


def test_line_removal_keeps_clashing_columns(spark):
    rows = [(1, "a line that comes twice here", 7, "x"), (2, "a line that comes twice here\nanother one", 8, "y")]
    out = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, _id long, _key string"))
    assert sorted((r["doc_id"], r["text"], r["_id"], r["_key"]) for r in out.collect()) == [(1, rows[0][1], 7, "x"), (2, "another one", 8, "y")]


def test_texts_with_a_common_passage_are_not_all_compared(spark, monkeypatch):
    # Made up for the test: each text has 60 shared words and 25 of its own; the last repeats the first but for a word.
    passage = " ".join(f"common{k}" for k in range(60))
    texts = [f"{passage} " + " ".join(f"own{d}x{k}" for k in range(25)) for d in range(60)]
    texts.append(texts[0] + " end")
    compared = []

    def materialize(df, name, write=near_duplicates.materialize):
        table = write(df, name)
        if name == "split-groups":
            compared.append(table.count())
        return table

    monkeypatch.setattr(near_duplicates, "materialize", materialize)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {d: d % 60 for d in range(61)}
    assert compared == [0]


def test_families_of_similar_lines_are_not_stored_as_pairs(spark, monkeypatch):
    # Made up for the test: lines that share 56 of 60 words, so that nearly all just miss the threshold.
    draw = random.Random(3)
    lines = []
    for k in range(600):
        line = [f"common{j}" for j in range(60)]
        for j in draw.sample(range(60), 4):
            line[j] = f"own{k}x{j}"
        lines.append(line)
    rows = []

    def materialize(df, name, write=repeated_lines.materialize):
        table = write(df, name)
        rows.append(table.count())
        return table

    monkeypatch.setattr(repeated_lines, "materialize", materialize)
    docs = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(lines)], "doc_id long, text string")
    found = {r["doc_id"] for r in repeated_lines.repeated_lines(docs).collect()}
    sets = [set(x) for x in lines]
    assert found == {k for k, x in enumerate(sets) if any(len(x & y) >= 0.8 * len(x | y) for y in sets[:k])}
    # A line has 13 rarest words.
    assert max(rows) <= 13 * len(lines)
