"""Positions of pattern matches in whole texts, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points of the text before a match that are kept as its context.
CONTEXT = 32

_SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"


def match_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in order: ``start``, ``end`` (exclusive), ``value``, ``before``.

    Positions count code points from 0. ``before`` is the end of what stands between the match and
    the one before it. The pattern must not match an empty string, and its repeated groups should be
    possessive, as long runs exhaust the stack otherwise. Null for a null text.
    """
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    paired = F.filter(
        F.zip_with(
            gaps,
            matches,
            lambda gap, match: F.struct(
                F.length(gap).cast("bigint").alias("gap"),
                F.substring(gap, -CONTEXT, CONTEXT).alias("before"),
                F.length(match).cast("bigint").alias("size"),
                match.alias("value"),
            ),
        ),
        lambda p: p["value"].isNotNull(),
    )
    kind = f"struct<at:bigint,spans:array<{_SPAN}>>"

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + p["gap"]
        span = F.struct(start.alias("start"), (start + p["size"]).alias("end"), p["value"].alias("value"), p["before"].alias("before"))
        return F.struct((start + p["size"]).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")).cast(kind)

    return F.aggregate(paired, F.struct(F.lit(0), F.array()).cast(kind), add, lambda done: done["spans"])


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span (``start``, ``end``, ``mark``) replaced by its mark.

    Spans are taken in order of their start; of overlapping ones the first counts and the others
    widen it.
    """
    kind = "struct<start:bigint,end:bigint,mark:string>"
    merged = F.aggregate(
        F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["mark"].alias("mark")).cast(kind))),
        F.array().cast(f"array<{kind}>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > s["start"]),
            F.concat(
                F.slice(done, F.lit(1), F.size(done) - 1),
                F.transform(
                    F.slice(done, F.greatest(F.size(done), F.lit(1)), F.lit(1)),
                    lambda last: F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"), last["mark"].alias("mark")).cast(kind),
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    state = "struct<at:bigint,text:string>"
    rebuilt = F.aggregate(
        merged,
        F.struct(F.lit(0), F.lit("")).cast(state),
        lambda done, s: F.struct(
            s["end"].alias("at"),
            F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")), s["mark"]).alias("text"),
        ).cast(state),
        lambda done: F.concat(done["text"], F.substr(text, (done["at"] + 1).cast("int"))),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
