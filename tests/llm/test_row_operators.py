"""Mixing, sharding and vector search on small made-up rows."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from pitchtab.llm import mixing, queries, sharding, vector_search


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(i, ("a", "b", "c", None)[i % 4], "w " * int(rng.integers(0, 90))) for i in range(2000)]
    rows += [(5000, "tiny", "x y"), (5001, "none", None), (5002, "none", " ")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(got) == len(rows)
    sizes, taken, targets = {}, {}, {}
    for r in got:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        targets[r.source] = r.target
    assert targets["tiny"] == 6 and targets["none"] == 0
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    # Sources weigh 5, 2, 1, 5, 2 and 1 in the order a, b, c, none, tiny, null.
    assert abs(targets["a"] / targets["b"] - 2.5) < 1e-9 and abs(targets["c"] / targets[None] - 1) < 1e-9
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] + 2 for s in targets)
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0


def test_mix_fills_sources_that_hold_one_long_document(spark):
    # Made-up sources of many short documents and one about as long as all of these together.
    rows = [(s * 10_000 + i, f"s{s:02d}", "w " * (10_000 if i == 700 else 1 + i % 12)) for s in range(60) for i in range(1_500)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(8)
    mixed = mixing.mix_sources(df).selectExpr("source", "target", "size * copies AS taken")
    worst = mixed.groupBy("source", "target").agg(F.sum("taken").alias("taken")).selectExpr("max(abs(taken - target) / target)").first()[0]
    assert worst < 0.01


def test_shards_are_exact(spark):
    rows = [(i // 2, None if i % 5 else "t", "clash") for i in range(1003)]
    got = sharding.shuffle_into_shards(spark.createDataFrame(rows, "id long, text string, shard string").repartition(7), 4).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251] and all(v == list(range(len(v))) for v in slots.values())
    assert sorted(r.id for r in got) == sorted(i // 2 for i in range(1003))
    assert sharding.shuffle_into_shards(spark.createDataFrame([], "id long"), 4).count() == 0


def test_whole_documents_are_dealt_into_shards(spark, tmp_path, monkeypatch):
    texts = [None, "", "é𝄞", *(f"text {i}" for i in range(40))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    dealt, shuffle = [], sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda df, shards: dealt.append(shuffle(df, shards)) or dealt[-1])
    rows = queries.document_shards(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.text for r in dealt[0].collect()} == dict(enumerate(texts))
    data = [(t or "").encode() for t in texts]
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(d) + 1, zlib.crc32(d)) for i, d in enumerate(data)}


def test_hypergeometric_draws():
    rng = np.random.default_rng(0)
    draws = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(draws) - 6) < 0.15 and abs(np.var(draws) - 20 * 0.3 * 0.7 * 80 / 99) < 0.3
    assert abs(sharding.draw_hypergeometric(rng, 10**11, 10**11, 10**6) - 500_000) < 10_000


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[200:600] = vectors[200]  # one very common vector
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [None] * 16), (9004, [float("nan")] * 16), (9005, [1.0] * 3), (None, [1.0] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.search(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact, hits = vectors.astype(float), 0
    assert set(got) == set(range(0, 1500, 20))
    for query, found in got.items():
        scores = (exact * exact[query]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query][:20]
        hits += len({v for _, v, _ in found} & set(want))
        assert [v for _, v, _ in sorted(found)] == [v for _, v, _ in sorted(found, key=lambda f: (-f[2], f[1]))]
        assert all(s == scores[v] for _, v, s in found) and len(found) == 20
    assert hits >= 0.9 * 20 * len(got)
    assert vector_search.search(df.where("vec_id > 9000"), F.lit(True)).count() <= 1
