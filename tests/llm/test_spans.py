"""Positions of matches, and texts rebuilt around them, against plain Python on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from pitchtab.llm.spans import match_spans, replace_spans


def plain_replace(text, spans):
    out, at, merged = [], 0, []
    for start, end, mark in sorted(spans):
        if merged and merged[-1][1] > start:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, mark])
    for start, end, mark in merged:
        out += [text[at:start], mark]
        at = end
    return "".join(out) + text[at:]


def test_matches_and_replacements(spark):
    rng = random.Random(6)
    texts = [None, "", "none", "7", *("".join(rng.choices("aé𝄞 0123", k=n)) for n in (5, 300, 2_000, 9_000))]
    rows = []
    for t in texts:
        cuts = [rng.randrange(len(t or "") + 1) for _ in range(len(t or "") // 9)]
        rows.append((t, [(c, min(c + rng.randrange(1, 9), len(t)), f"<{i % 7}>") for i, c in enumerate(cuts) if c < len(t)]))
    df = spark.createDataFrame(rows, "text string, spans array<struct<start:long,end:long,mark:string>>")
    got = df.select("text", "spans", match_spans(F.col("text"), "[0-9]++").alias("m"), replace_spans(F.col("text"), F.col("spans")).alias("r")).collect()
    for row in got:
        if row.text is None:
            assert row.m is None and row.r is None
            continue
        assert [(m.start, m.end, m.value) for m in row.m] == [(m.start(), m.end(), m[0]) for m in re.finditer("[0-9]+", row.text)]
        assert row.r == plain_replace(row.text, [tuple(s) for s in row.spans])
