"""Ranked search and hard negatives against plain versions, on rows made up for the test."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pitchtab.llm import hard_negatives, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, k):
    counts = {d: Counter(terms(t)) for d, t in documents}
    sizes = {d: sum(c.values()) for d, c in counts.items()}
    n, length = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in counts.values() for t in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        scores = {}
        for d, c in counts.items():
            m = 50 + (50 * sizes[d] * n) // max(length, 1)
            scores[d] = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in own if c[t]
            )
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:k]
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(best, 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


def test_search_equals_plain_scoring(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "Élan", "élan", "x1", "ß", "naïve", *(f"w{i}" for i in range(90))]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))) for _ in range(700)]
    texts += [None, "", "--- !!", texts[0], texts[0], "alpha" * 3000]
    documents = list(enumerate(texts))
    items = [(1, "alpha BETA x1-w3"), (2, " ".join(words)), (3, None), (4, "unheard of"), (5, "w1"), (5, "w2_w4"), (None, "beta")]
    docs_df = spark.createDataFrame([(d, t, "x") for d, t in documents], "doc_id long, text string, score string").repartition(5)
    items_df = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(documents, items, 50)
    assert {row[0] for row in expected} == {1, 2, 5}
    assert found(ranked_search.search(docs_df, items_df)) == expected


def test_search_without_a_sent_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SENT_TERMS", 0)
    docs = spark.createDataFrame([(1, "a b c"), (2, "a a"), (3, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "a c")], "item_id long, text string")
    assert found(ranked_search.search(docs, items)) == plain_search([(1, "a b c"), (2, "a a"), (3, "c")], [(9, "a c")], 50)


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert found(ranked_search.search(docs, items)) == []
    assert found(ranked_search.search(items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id"))) == []


def plain_negatives(rows, anchors):
    good = {
        i: ([math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and len(v) == 3
    }
    out = []
    for a in anchors & good.keys():
        score = {i: sum(x * y for x, y in zip(v, good[a][0])) for i, (v, _) in good.items()}
        ranked = sorted((i for i in good if i != a), key=lambda i: (-score[i], i))
        for p in [i for i in ranked if good[i][1] == good[a][1]][:5]:
            near = [i for i in ranked if good[i][1] != good[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            out += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_a_plain_version(spark):
    rng = random.Random(9)
    # Few directions, so that scores tie often.
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 0.75]) for _ in range(3)], rng.choice([1, 1, 2, 3])) for i in range(900)]
    rows += [(900, None, 1), (901, [0.5, None, 0.5], 1), (902, [0.5, float("nan"), 0.5], 2), (903, [0.5, 0.5, 0.5], None), (904, [], 1), (905, [9.0], 2)]
    rows += [(1000, [0.5, 0.5, 0.5], 7), (1100, [-0.5, -0.5, -0.5], 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)
    result = sorted(tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 100 == 0).collect())
    expected = plain_negatives(rows, {i for i, _, _ in rows if i % 100 == 0})
    assert len({row[0] for row in expected}) > 5
    assert result == expected
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
