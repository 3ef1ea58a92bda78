"""License notices against a version that slides over every text, on texts made up for the test."""

import random

from pyspark.sql import functions as F

from pitchtab.llm import licenses


def plain_labels(text):
    """Labels of notices of which a block near their length holds nearly all words."""
    words, found = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.lower()).split(), set()
    for span, own in licenses._spans(licenses.NOTICES).items():
        for start in range(0, len(words) + 1, span // 3):
            block, best = set(words[start : start + span]), {}
            for label, notice in own:
                wanted = set(notice.split())
                score = (len(wanted & block) / len(wanted), len(wanted), label)
                if len(wanted & block) >= licenses.CONTAINMENT * len(wanted) - 1e-9:
                    family = licenses.FAMILIES.get(label, label)
                    best[family] = max(best.get(family, (0,)), score)
            found |= {label for _, _, label in best.values()}
    return sorted(found)


def test_notices_equal_a_sliding_search(spark):
    rng = random.Random(12)
    filler = [w for _, n in licenses.NOTICES for w in n.split()] + ["apple", "tree"] * 150
    texts = ["", "The campus of MIT released the report; a license to fish is needed under the bridge."]
    for label, notice in licenses.NOTICES:
        around = [" ".join(rng.choices(filler, k=rng.choice([0, 7, 90]))) for _ in range(2)]
        words = notice.split()
        del words[len(words) // 2 : len(words) // 2 + (len(set(words)) > 12)]
        texts += [f"{around[0]} {notice.upper()} {around[1]}", f"{around[0]} {' '.join(words)}. {around[1]}"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.notices for r in licenses.find_licenses(df).collect()}
    assert got[1] == []
    assert [got[i] for i in range(len(texts))] == [plain_labels(t) for t in texts]
    assert all(label in got[2 + 2 * i] for i, (label, _) in enumerate(licenses.NOTICES))


def test_related_licenses_are_told_apart(spark):
    lesser = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    df = spark.createDataFrame([(1, lesser)], "doc_id long, text string")
    assert licenses.find_licenses(df).first().notices == ["lgpl"]


def test_a_very_long_text(spark):
    text = F.concat(F.repeat(F.lit("the license of any software "), 200_000), F.lit("released under the mit license"))
    df = spark.range(1).select(F.col("id").alias("doc_id"), text.alias("text"))
    row = licenses.find_licenses(df).first()
    assert row.n_words == 1_000_005 and row.notices == ["mit"]
