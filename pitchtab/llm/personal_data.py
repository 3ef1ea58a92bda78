"""Personal data in whole texts, found by labelers that vote and are weighed against each other.

Patterns propose candidates: e-mail and IP addresses, card numbers and phone numbers; other numbers such
as national phone and social security numbers; and names, where a given name or the words before them
hint at one. Labelers then vote on each: its format, lists of known prefixes and endings (gazetteers), the
words before it, and its company in the document. Nobody labels anything by hand: expectation
maximisation estimates from all votes how reliable each labeler is, and its verdicts train the
classifier that decides about numbers, names and candidates that fail their format's check. The
addresses, cards and international phone numbers that pass always count.
Everything on the data runs as built-in functions; the driver sees counts of vote patterns only.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitchtab.llm.spans import match_spans, replace_spans

KINDS = ("email", "ip", "card", "phone")
#: What candidates are called that fail their format's check but are judged personal, and other numbers.
OTHER = "number"
NAME = "name"
#: Kinds that the classifier alone decides about.
JUDGED = (OTHER, NAME)

_LOCAL = r"[A-Za-z0-9._%+-]"
#: Each starts where a run of its characters starts or the last match ended, so long runs are read once.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without this can't hold a match.
NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}

GIVEN_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew Anthony Mark Steven Paul Andrew "
    "Joshua Kenneth Kevin Brian George Edward Ronald Timothy Jason Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin "
    "Scott Brandon Benjamin Samuel Gregory Patrick Alexander Jack Dennis Peter Henry Adam Simon Martin Oliver Harry Mary Patricia "
    "Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna Michelle "
    "Carol Amanda Melissa Deborah Stephanie Rebecca Laura Helen Sharon Cynthia Kathleen Amy Angela Anna Ruth Emma Nicole Samantha "
    "Katherine Christine Rachel Julia Maria Olivia Alice Jane Hans Klaus Jürgen Wolfgang Stefan Andreas Matthias Sabine Ursula Monika "
    "Petra Heike Jean Pierre Michel Philippe François Jacques Nicolas Marie Nathalie Isabelle Sophie Camille José Juan Carlos Luis "
    "Miguel Javier Antonio Manuel Francisco Pedro Carmen Ana Lucía Isabel Elena Giovanni Marco Giulia Ahmed Mohammed Muhammad Fatima "
    "Ali Omar Wei Priya Raj Ivan Olga Dmitri Natasha Yuki Hiroshi"
).split()
_TITLES = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora|Sr|Sra)\.?"
_INTRODUCTIONS = r"(?:[Nn]ame(?:\x20is|:|d)|I\x20am|I'm|Dear|[Ss]igned(?:\x20by|,|:)|[Pp]atient:?|[Hh]eiße|[Ss]incerely,|m'appelle|[Mm]e\x20llamo)"
_NAME_HINT = rf"(?<![\p{{L}}\p{{N}}_])(?:{_TITLES}|{_INTRODUCTIONS})\x20"
_NAME_WORD = r"\p{Lu}[\p{L}'’-]++"
#: A group of digits that isn't part of a word or an address.
_GROUP = r"[0-9]++(?![A-Za-z_@])"
PATTERNS |= {
    # International phone numbers are matched to be passed over.
    OTHER: rf"{PATTERNS['phone']}|(?<![0-9A-Za-z_@+.-])\(?{_GROUP}(?:(?:\)?[\x20.-]|\)\x20?)\(?{_GROUP})*+",
    NAME: rf"(?<![\p{{L}}\p{{N}}_@.-])(?=\p{{Lu}})(?:(?=(?:{'|'.join(GIVEN_NAMES)})\x20\p{{Lu}})|(?<={_NAME_HINT}))"
    rf"{_NAME_WORD}(?:\x20(?:\p{{Lu}}\.\x20)?{_NAME_WORD}){{0,2}}+",
}

#: Groupings of phone numbers in use inside countries, of social security numbers, and card numbers in a row.
NUMBER_SHAPES = (
    r"^(?:(?:1[\x20.-])?\(?[2-9][0-9]{2}\)?[\x20.-]?[2-9][0-9]{2}[\x20.-][0-9]{4}|[2-9][0-9]{2}-[0-9]{4}"
    r"|\(?0[1-9][0-9]{0,4}\)?[\x20-][0-9]{3,8}(?:[\x20-][0-9]{2,5}){0,2}|0[1-9](?:[\x20.-][0-9]{2}){4}"
    r"|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{13,19}(?:[\x20-][0-9]{13,19})++)$"
)
#: Area codes, trunk prefixes, areas of social security numbers and first digits of cards that are given out.
NUMBER_STARTS = r"^(?:(?:1[\x20.-])?\(?[2-9][0-8][0-9](?![0-9]{1,4}(?:[^0-9]|$))|\(?0[1-9]|(?!000|666)[0-8][0-9]{2}-[0-9]{2}-|[2-6][0-9]{12})"

MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "uk", "eu", "it", "nl", "ch", "at", "io")
CALLING_CODES = r"^\+(?:1|7|20|27|3[0-69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
RESERVED_NETWORKS = r"^(?:0|10|127|22[4-9]|2[3-5][0-9])\."
PERSONAL_WORDS = r"(?i)\b(?:e-?mail|mail|contact|call|phone|tel|mobile|fax|cell|ssn|social\x20security|passport|card|visa|account|iban|customer|address|from|user|name)\b[^\n]*$"
IMPERSONAL_WORDS = r"(?i)\b(?:version|release|build|isbn|issn|doi|serial|part|order|id|hash|page|figure|table|total)\b[^\n]*$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes(kind: str, value: Column) -> Column:
    """Whether a match has its kind's format."""
    if kind == "ip":
        return ~F.exists(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) > 3) | (F.lpad(F.ltrim(part, F.lit("0")), 3, "0") > "255"))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.coalesce(F.call_function("luhn_check", _digits(value)), F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _format(kind: str, value: Column) -> Column:
    """The format's vote."""
    if kind == OTHER:
        return F.when(value.rlike(NUMBER_SHAPES), 1).when(value.rlike("^[0-9]{7,12}$"), -1).otherwise(0)
    if kind == NAME:
        return F.when(value.contains(" "), 1).otherwise(-1)
    return _passes(kind, value).cast("int")


def _known(kind: str, value: Column) -> Column:
    """The gazetteers' vote: 1 for known, 0 for unknown or reserved."""
    if kind == OTHER:
        return value.rlike(NUMBER_STARTS).cast("int")
    if kind == NAME:
        return F.when(value.rlike(rf"^(?:{'|'.join(GIVEN_NAMES)})(?:\x20|$)"), 1).otherwise(-1)
    if kind == "email":
        return F.lower(F.substring_index(value, ".", -1)).isin(*MAIL_ENDINGS).cast("int")
    if kind == "ip":
        return (~value.rlike(RESERVED_NETWORKS)).cast("int")
    if kind == "card":
        return value.rlike("^[2-6]").cast("int")
    return value.rlike(CALLING_CODES).cast("int")


VOTES = ("format", "known", "context", "company")


def _as_candidate(kind: str) -> Callable[[Column], Column]:
    def candidate(s: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            (F.lit(False) if kind in JUDGED else _passes(kind, s["value"])).alias("passes"),
            _format(kind, s["value"]).alias("format"),
            _known(kind, s["value"]).alias("known"),
            F.when(s["before"].rlike(rf"{_NAME_HINT}$" if kind == NAME else PERSONAL_WORDS), 1).when(s["before"].rlike(IMPERSONAL_WORDS), 0).otherwise(-1).alias("context"),
            F.least(F.length(_digits(s["value"])), F.lit(20)).alias("digits"),
            s["value"].rlike("[ (-]").alias("grouped"),
            (_format(kind, s["value"]) if kind in JUDGED else F.lit(-1)).alias("shape"),
        )

    return candidate


def candidates(text: Column) -> Column:
    """All candidates of a text by kind, then start: ``kind``, ``start``, ``end``, ``passes``, votes and shape.

    A vote is 1 (personal), 0 (not) or -1 (no opinion).
    """
    found = []
    for kind in (*KINDS, *JUDGED):
        spans = match_spans(text, PATTERNS[kind])
        if kind == "card":
            spans = F.filter(spans, lambda s: F.length(_digits(s["value"])).between(13, 19))
        if kind == OTHER:
            # Those of 13 to 19 digits are card numbers or fail that check; addresses have their own kind.
            spans = F.filter(
                spans,
                lambda s: (F.length(_digits(s["value"])) >= 7)
                & ~F.length(_digits(s["value"])).between(13, 19)
                & ~s["value"].rlike(r"^\+|\.[0-9]{1,3}\.[0-9]{1,3}\."),
            )
        spans = F.when(text.contains(NEEDED[kind]), spans) if NEEDED.get(kind) else spans
        found.append(F.transform(F.coalesce(spans, F.array()), _as_candidate(kind)))
    return F.concat(*found)


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that a candidate is personal: a start value and one weight per feature and value."""

    start: float
    weights: dict[tuple[str, str], float]
    reliability: dict[str, tuple[float, float]]


FEATURES = ("kind", "known", "context", "company", "digits", "grouped", "shape")


def estimate_labels(patterns: list[tuple[Row, int]], rounds: int = 50) -> tuple[list[float], dict[str, tuple[float, float]]]:
    """Expectation maximisation over counted vote patterns.

    Returns each pattern's probability of being personal and, per labeler, how often it votes 1 on
    personal and on other candidates. The first guess is the share of votes for it.
    """
    guess = []
    for row, _ in patterns:
        votes = [row[v] for v in VOTES if row[v] >= 0]
        guess.append((sum(votes) + 1) / (len(votes) + 2))
    reliability = {}
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        prior = (sum(g * n for g, (_, n) in zip(guess, patterns, strict=True)) + 1) / (total + 2)
        for v in VOTES:
            said, seen = [2.0, 1.0], [3.0, 3.0]  # a little trust to begin with: right two times in three
            for g, (row, n) in zip(guess, patterns, strict=True):
                if row[v] >= 0:
                    for side, share in ((0, g), (1, 1 - g)):
                        said[side] += share * n * row[v]
                        seen[side] += share * n
            reliability[v] = (said[0] / seen[0], said[1] / seen[1])
        guess = []
        for row, _ in patterns:
            odds = math.log(prior / (1 - prior))
            for v in VOTES:
                if row[v] >= 0:
                    yes, no = reliability[v]
                    odds += math.log(yes / no) if row[v] else math.log((1 - yes) / (1 - no))
            guess.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return guess, reliability


def fit_classifier(df: DataFrame, found_col: str = "found") -> SpanClassifier:
    """Fit on the candidates of all documents, counted by votes and shape.

    The counts have a bounded number of rows: at most one per combination of the few values that
    votes and features take.
    """
    keys = [*FEATURES, "format"]
    counted = (
        df.select(F.explode(_with_company(F.col(found_col))).alias("c"))
        .select(*[F.col(f"c.{f}").cast("string" if f in ("kind", "grouped") else "int").alias(f) for f in FEATURES], F.col("c.format"))
        .groupBy(*keys)
        .agg(F.count("*").alias("n"))
        .orderBy(*keys)
        .collect()
    )
    patterns = [(row, row["n"]) for row in counted]
    guess, reliability = estimate_labels(patterns)
    sums: dict[tuple[str, str], list[float]] = {}
    total = [1.0, 1.0]
    for g, (row, n) in zip(guess, patterns, strict=True):
        for side, share in ((0, g), (1, 1 - g)):
            total[side] += share * n
            for f in FEATURES:
                sums.setdefault((f, str(row[f])), [0.0, 0.0])[side] += share * n
    # Smoothed log-odds of each value; features that tell the same story are tempered by halving.
    weights = {
        key: 0.5 * math.log((yes + 1) / (total[0] + 2) / ((no + 1) / (total[1] + 2))) for key, (yes, no) in sums.items()
    }
    return SpanClassifier(math.log(total[0] / total[1]), weights, reliability)


def _with_company(found: Column) -> Column:
    """Candidates with the vote of their company: 1 if the document has another kind that passes."""
    passing = F.array_distinct(F.transform(F.filter(found, lambda c: c["passes"]), lambda c: c["kind"]))
    return F.transform(
        found, lambda c: c.withField("company", F.when(F.size(F.array_except(passing, F.array(c["kind"]))) > 0, 1).otherwise(-1))
    )


def classify(found: Column, model: SpanClassifier) -> Column:
    """Personal spans among candidates: those that pass, and those that the classifier accepts, as ``number`` or ``name``."""

    def odds(c: Column) -> Column:
        total = F.lit(model.start)
        for feature in FEATURES:
            own = {value: w for (f, value), w in model.weights.items() if f == feature}
            if own:
                table = F.create_map(*[F.lit(x) for pair in sorted(own.items()) for x in pair])
                total = total + F.coalesce(F.try_element_at(table, c[feature].cast("string")), F.lit(0.0))
        return total

    kept = F.filter(_with_company(found), lambda c: c["passes"] | (odds(c) > 0))
    return F.transform(
        kept,
        lambda c: F.struct(F.when(c["passes"] | (c["kind"] == NAME), c["kind"]).otherwise(F.lit(OTHER)).alias("kind"), c["start"].alias("start"), c["end"].alias("end")),
    )


def find_personal_data(df: DataFrame, text_col: str = "text", spans_col: str = "personal") -> DataFrame:
    """``df`` with ``spans_col``: the personal data of the whole text as ``kind``, ``start``, ``end``.

    Spans come by kind (email, ip, card, phone, name, number), then start, in code points; spans of
    different kinds may overlap. Null and empty texts have none, equal texts the same. A column named
    ``spans_col`` is replaced. The texts are read twice: to weigh the labelers and to decide.
    """
    own = [c for c in df.columns if c.lower() != spans_col.lower()]
    text = F.coalesce(F.col(text_col), F.lit(""))
    model = fit_classifier(df.select(candidates(text).alias("found")))
    marked = df.select(*own, candidates(text).alias("__found")).select(*own, classify(F.col("__found"), model).alias("__spans"))
    ordered = F.concat(
        F.filter("__spans", lambda s: ~s["kind"].isin(*JUDGED)),
        F.array_sort(F.filter("__spans", lambda s: s["kind"].isin(*JUDGED))),
    )
    return marked.select(*own, ordered.alias(spans_col))


def mask_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with personal data in ``text_col`` replaced by its kind, as in ``[EMAIL]``. Other columns stay."""
    found = find_personal_data(df, text_col, "__personal")
    marks = F.transform("__personal", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("mark")))
    return found.withColumn(text_col, replace_spans(F.col(text_col), marks)).select(df.columns)
