"""Page glossaries: definitions mined from page text and header tooltips.

A page's definitions are found inside its row: ``entries`` holds the valid text
pairs and tooltips as arrays, ``look_up`` labels names from them, and nothing is
shuffled. The glossary as a table of its own is one aggregation per page and key.
The single steps are also there as tables of one row per pair.

All functions work per page body (``body_key``); callers fan out to fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtab.functions.text import WS, java_pattern, strip_ws

# Phrases that start a long explanation, tried in this order.
MARKERS = [" The ", " Minimum ", " Given ", " Position ", " This is ", " First,"]
# Keys must be shorter than this.
MAX_KEY_LEN = 20


# A glossary line: key (letters, digits, + or /), "--", then the rest of the line.
# A key starts at the start of its run of key characters, and the run and the white
# space before "--" are matched possessively, so the search takes linear time.
PAIR_PATTERN = r"(?<![A-Za-z0-9+/])([A-Za-z0-9+/]++)\s*+--\s*([^\n]+)"


def _pair_regex() -> str:
    return java_pattern(PAIR_PATTERN)


def text_pairs(parsed: DataFrame) -> DataFrame:
    """Every ``key -- description`` pair of each page text, in order.

    The page text is scanned once for whole matches; each short match is
    then split into key and description with the same pattern.
    Columns: body_key, pos, abbrev, label (both stripped).
    """
    rx = _pair_regex()
    matches = parsed.select("body_key", F.posexplode(F.regexp_extract_all("text", F.lit(rx), 0)).alias("pos", "m"))
    return matches.select(
        "body_key",
        F.col("pos").cast("int"),
        strip_ws(F.regexp_extract("m", rx, 1)).alias("abbrev"),
        strip_ws(F.regexp_extract("m", rx, 2)).alias("label"),
    )


def truncate_label(label: Column, markers: list[str] = MARKERS) -> Column:
    """Cut at the first marker, in list order, that occurs in the label."""
    expr = None
    for m in markers:
        cut = F.substring_index(label, m, 1)
        expr = F.when(label.contains(m), cut) if expr is None else expr.when(label.contains(m), cut)
    return expr.otherwise(label)


def dedupe_phrase(label: Column) -> Column:
    """If the first half of the words repeats as the second half, keep one half.

    Needs four words or more; an odd last word is dropped with the repeat.
    """
    words = F.split(strip_ws(label), WS + "+")
    n = F.size(words)
    m = F.floor(n / 2).cast("int")
    head = F.slice(words, 1, m)
    repeated = (n >= 4) & (head == F.slice(words, m + 1, m))
    return F.when(repeated, F.array_join(head, " ")).otherwise(label)


def cleaned_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("label", truncate_label(F.col("label"))).withColumn(
        "label", dedupe_phrase(F.col("label"))
    )


def text_entries(cleaned: DataFrame, max_key_len: int = MAX_KEY_LEN) -> DataFrame:
    """One definition per (body, key): the last valid one on the page.

    Valid pairs have a non-empty key shorter than ``max_key_len`` and a
    non-empty (stripped) label. Columns: body_key, abbrev, label.
    """
    valid = cleaned.withColumn("label", strip_ws(F.col("label"))).where(
        (F.col("abbrev") != "") & (F.col("label") != "") & (F.length("abbrev") < max_key_len)
    )
    return valid.groupBy("body_key", "abbrev").agg(F.max_by("label", "pos").alias("label"))


def tooltips(parsed: DataFrame) -> DataFrame:
    """Every header cell of each page: body_key, pos, abbrev, raw_label, label."""
    return parsed.select("body_key", F.posexplode("tips").alias("pos", "t")).select(
        "body_key", F.col("pos").cast("int"), "t.abbrev", "t.raw_label", "t.label"
    )


def entries(text: Column, tips: Column, max_key_len: int = MAX_KEY_LEN) -> Column:
    """Valid text pairs and usable tooltips of a page, each as an array of (abbrev, label) in page order.

    A tooltip is usable when its key and raw label are non-empty and differ.
    """
    rx = _pair_regex()

    # One step a pass, so that each label is worked out once.
    def relabel(pairs: Column, step) -> Column:
        return F.transform(pairs, lambda p: F.struct(p["abbrev"].alias("abbrev"), step(p["label"]).alias("label")))

    pairs = F.transform(
        F.regexp_extract_all(text, F.lit(rx), 0),
        lambda m: F.struct(
            strip_ws(F.regexp_extract(m, rx, 1)).alias("abbrev"), strip_ws(F.regexp_extract(m, rx, 2)).alias("label")
        ),
    )
    pairs = relabel(relabel(relabel(pairs, truncate_label), dedupe_phrase), strip_ws)
    valid = F.filter(pairs, lambda p: (p["abbrev"] != "") & (p["label"] != "") & (F.length(p["abbrev"]) < max_key_len))
    usable = F.filter(tips, lambda t: (t["abbrev"] != "") & (t["raw_label"] != "") & (t["abbrev"] != t["raw_label"]))
    named = F.transform(usable, lambda t: F.struct(t["abbrev"].alias("abbrev"), t["label"].alias("label")))
    return F.struct(valid.alias("text"), named.alias("tips"))


def look_up(names: Column, found: Column) -> Column:
    """For each name, the ``label`` that ``entries`` give it, or null.

    The last text definition wins; without one, the first tooltip does.
    """

    def label(name: Column, known: Column) -> Column:
        in_text = F.filter(known["text"], lambda p: p["abbrev"] == name)
        in_tips = F.filter(known["tips"], lambda p: p["abbrev"] == name)
        return F.coalesce(F.try_element_at(in_text, F.lit(-1))["label"], F.get(in_tips, 0)["label"])

    # The outer pass, over one element, works the entries out once for all names.
    return F.get(F.transform(F.array(found), lambda known: F.transform(names, lambda n: label(n, known))), 0)


def page_glossary(parsed: DataFrame) -> DataFrame:
    """The merged glossary of every page body: body_key, abbrev, label, source (``text`` or ``tooltip``)."""

    def ranked(found: Column, source: str, rank) -> Column:
        return F.transform(
            found,
            lambda p, i: F.struct(p["abbrev"].alias("abbrev"), rank(i).alias("rank"), p["label"].alias("label"), F.lit(source).alias("source")),
        )

    found = parsed.select("body_key", entries(F.col("text"), F.col("tips")).alias("found"))
    # Later text pairs rank higher; tooltips rank below all of them, earlier ones higher.
    rows = found.select(
        "body_key",
        F.inline(F.concat(ranked(F.col("found.text"), "text", lambda i: i), ranked(F.col("found.tips"), "tooltip", lambda i: -1 - i))),
    )
    best = F.max_by(F.struct("label", "source"), "rank").alias("best")
    return rows.groupBy("body_key", "abbrev").agg(best).select("body_key", "abbrev", "best.label", "best.source")
