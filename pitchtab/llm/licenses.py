"""License notices in whole texts: fixed phrases, and near matches of known notices.

A notice counts as found in a block of text if the block, little longer than the notice, holds nearly all of
the notice's distinct words. An exact set-similarity join finds all such blocks without comparing every block with every
notice: words are ordered from rare to common over the whole corpus, a block must share one of a
notice's few rarest words, and the places of a shared word in both orders bound how many more words
can be shared. Only built-in functions touch the data.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtab.session import cut_lineage

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Notices by label: paragraphs of well-known license texts, and common short notices.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    (
        "mit",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute "
        "sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
    ),
    (
        "mit",
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of "
        "merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable "
        "for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection "
        "with the software or the use or other dealings in the software",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies",
    ),
    ("apache-2", "licensed under the apache license version 2 0"),
    (
        "apache-2",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
        "without warranties or conditions of any kind either express or implied",
    ),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "this work is licensed under the gnu lesser general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"),
    (
        "bsd",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in "
        "the documentation and or other materials provided with the distribution",
    ),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
)
#: Licenses whose notices differ in a word or two: of those found in one block, only the best counts.
FAMILIES = {"gpl": "gnu", "lgpl": "gnu", "agpl": "gnu", "cc-by": "cc", "cc-by-nc": "cc", "cc-by-sa": "cc"}
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.9
#: ASCII characters other than letters and digits separate words; A-Z are lower-cased.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _plain(text: Column) -> Column:
    """The text with lower-case letters, and spaces for separators and at both ends."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.concat(F.lit(" "), plain, F.lit(" "))


def _words(plain: Column) -> Column:
    return F.array_remove(F.split(plain, " "), "")


def _between(plain: Column, phrase: str) -> Column:
    """The text between the places where a phrase's words stand consecutively; null if it can't occur."""
    words = phrase.split()
    # Runs of spaces are entered at their start only, so long ones are read once.
    pattern = "(?<! ) ++" + " ++".join(words) + "(?= )"
    return F.when(plain.contains(f" {max(words, key=len)} "), F.split(plain, pattern, -1))


def _places(gaps: Column, phrase: str, label: str, n_words: Column) -> Column:
    """How often a phrase occurs, and the numbers of its first and last starting word."""
    last = n_words - F.size(_words(F.element_at(gaps, -1))) - len(phrase.split())
    return F.when(
        F.size(gaps) > 1,
        F.struct(
            (F.size(gaps) - 1).cast("long").alias("n"),
            F.size(_words(F.element_at(gaps, 1))).cast("long").alias("first"),
            last.cast("long").alias("last"),
            F.lit(label).alias("label"),
        ),
    )


def _constant(value: object, kind: str) -> Column:
    """A constant of any SQL type; much faster to plan than one built from thousands of single values."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _spans(notices: tuple[tuple[str, str], ...]) -> dict[int, list[tuple[str, str]]]:
    """Notices by the length of text that each is looked for in, in words: a half longer than the longest of its kind."""
    spans: dict[int, list[tuple[str, str]]] = {}
    for label, notice in notices:
        longest = 8
        while longest < len(notice.split()):
            longest *= 2
        spans.setdefault(longest + longest // 2, []).append((label, notice))
    return spans


_PREFIXES = "array<struct<span:int,rank:int,label:string,family:string,place:int,need:int,notice:array<int>>>"


def match_notices(
    texts: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """Every notice found in any block of the texts: ``key``, ``label`` and ``score``, the best containment.

    ``texts`` holds ``key`` and ``plain`` (see ``_plain``). Blocks start a third of their length apart, so any
    passage as long as a notice lies whole in one.
    """
    vocabulary = sorted({word for _, notice in notices for word in notice.split()})
    # One count for each word of the notices, over all texts.
    counted = (
        texts.select(F.explode(F.array_intersect(_words(F.col("plain")), _constant(vocabulary, "array<string>"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .collect()
    )
    frequency = {row["word"]: row["n"] for row in counted}
    order = {word: i for i, word in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
    prefixes, blocks = [], []
    rank_of = _constant(order, "map<string,int>")
    for span, own in sorted(_spans(notices).items()):
        rare, least = set(), []
        for label, notice in own:
            ranks = sorted({order[w] for w in notice.split()})
            need = math.ceil(containment * len(ranks) - 1e-9)
            least.append(need)
            for place, rank in enumerate(ranks[: len(ranks) - need + 1]):
                rare.add(rank)
                family = FAMILIES.get(label, label)
                prefixes.append({"span": span, "rank": rank, "label": label, "family": family, "place": place, "need": need, "notice": ranks})
        blocks.append(_blocks(F.col("ranks"), span, sorted(rare), min(least)))
    prefix_table = F.broadcast(texts.sparkSession.range(1).select(F.inline(_constant(prefixes, _PREFIXES))))
    # Most texts hold none of the words that every notice starts from and go no further.
    telling_ranks = _telling_ranks(notices, order, containment)
    telling = _constant([w for w, rank in sorted(order.items()) if rank in telling_ranks], "array<string>")
    words = texts.select("key", _words(F.col("plain")).alias("words")).where(F.arrays_overlap("words", telling))
    ranked = words.select("key", F.transform("words", lambda w: F.coalesce(F.element_at(rank_of, w), F.lit(-1))).alias("ranks"))
    # Each block leaves the text by itself, as the few numbers of its words.
    found = ranked.select("key", F.explode(F.concat(*blocks)).alias("b")).select("key", "b.*")
    # Both sides hold at most the words from the shared one on: too few, and the pair is out.
    shared = found.select("key", "span", "no", "block", F.posexplode("block").alias("at", "rank")).join(prefix_table, ["span", "rank"])
    possible = shared.where(F.least(F.size("notice") - F.col("place"), F.size("block") - F.col("at")) >= F.col("need"))
    overlap = F.size(F.array_intersect("block", "notice"))
    return (
        possible.select("key", "span", "no", "label", "family", "need", overlap.alias("overlap"), F.size("notice").alias("size"))
        .where("overlap >= need")
        .groupBy("key", "span", "no", "family")
        .agg(F.max(F.struct((F.col("overlap") / F.col("size")).alias("score"), "size", "label")).alias("best"))
        .groupBy("key", "best.label")
        .agg(F.max("best.score").alias("score"))
    )


def _telling_ranks(notices: tuple[tuple[str, str], ...], order: dict[str, int], containment: float) -> set[int]:
    """The rarest words of each notice, of which a block must hold one."""
    found = set()
    for _, notice in notices:
        ranks = sorted({order[w] for w in notice.split()})
        found.update(ranks[: len(ranks) - math.ceil(containment * len(ranks) - 1e-9) + 1])
    return found


def _blocks(ranks: Column, span: int, rare: list[int], least: int) -> Column:
    """Blocks of ``span`` words of a text that may hold a notice: ``span``, ``no`` and the sorted ``block`` of word ranks."""
    step = span // 3
    rare_ranks = _constant(rare, "array<int>")

    def block(no: Column) -> Column:
        held = F.array_sort(F.array_distinct(F.filter(F.slice(ranks, no * step + 1, F.lit(span)), lambda r: r >= 0)))
        return F.struct(F.lit(span).alias("span"), no.alias("no"), held.alias("block"))

    numbers = F.sequence(F.lit(0), F.floor(F.size(ranks) / step).cast("int"))
    possible = F.filter(F.transform(numbers, block), lambda b: (F.size(b["block"]) >= least) & F.arrays_overlap(b["block"], rare_ranks))
    return F.when(F.arrays_overlap(ranks, rare_ranks), possible).otherwise(F.array())


def find_licenses(
    df: DataFrame,
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """``df`` without its text, with what the whole text says about licenses.

    ``n_words``; ``phrases``: ``n``, ``first``, ``last`` and ``label`` of each phrase that occurs;
    ``notices``: sorted labels of the notices found; ``score``: 1 if a phrase occurs, else the best
    containment of a notice, else 0. Case of A-Z doesn't matter. Null and empty texts have no words.
    Equal texts get equal results. Columns with these names are replaced.
    """
    added = ("n_words", "phrases", "notices", "score", text_col.lower())
    own = [c for c in df.columns if c.lower() not in added]
    key = F.md5(F.coalesce(F.col(text_col), F.lit("")))
    plain = df.select(*own, key.alias("__key"), _plain(F.col(text_col)).alias("__plain"))
    matches = match_notices(plain.select(F.col("__key").alias("key"), F.col("__plain").alias("plain")), notices, containment)
    # Stored, so that the join can split a text that very many rows share.
    found = cut_lineage(
        matches.groupBy("key").agg(F.sort_array(F.collect_set("label")).alias("notices"), F.max("score").alias("__best"))
    )
    gaps = {f"__gaps_{i}": phrase for i, phrase in enumerate(phrases)}
    split = plain.select(
        *own,
        "__key",
        F.size(_words(F.col("__plain"))).cast("long").alias("n_words"),
        *[_between(F.col("__plain"), phrase).alias(name) for name, phrase in gaps.items()],
    )
    places = F.array(*[_places(F.col(name), phrase, phrases[phrase], F.col("n_words")) for name, phrase in gaps.items()])
    stated = split.select(*own, "__key", "n_words", F.array_compact(places).alias("phrases"))
    return stated.join(found, stated["__key"] == found["key"], "left").select(
        *own,
        "n_words",
        "phrases",
        F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("__best", F.lit(0.0))).alias("score"),
    )
