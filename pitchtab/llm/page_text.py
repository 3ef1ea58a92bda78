"""Main text of web pages, without what the pages of a site have in common.

Pages of one host are made from a template. Each page's layout is aligned with those of a few other pages
of its host by simple tree matching. Text that stands unchanged in a slot although the rest of the
page differs belongs to the template; slots that vary hold content. What a page's own markup names as
navigation, adverts, comments and the like is left out on every host, however few pages it has.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchtab.llm.html_blocks import CONTENT, Block, read_blocks
from pitchtab.session import cut_lineage

#: Other pages of its host that each page is aligned with, and how many of them must agree on a text.
MODELS, AGREEING = 8, 3
#: Pages that must hold a text unchanged before it counts as part of the template.
LEAST_PAGES = 3
#: Template texts of all hosts up to this number are sent to every task.
SENT_TEXTS = 500_000

_OUTLINE = [
    ("content", pa.int64()),
    ("parents", pa.list_(pa.int32())),
    ("labels", pa.list_(pa.string())),
    ("slots", pa.list_(pa.int32())),
    ("texts", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int64())),
]


def text_hash(text: str) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))).astype(np.int64))


def outline(html: str | None) -> dict:
    """Layout slots of a page, and slot, hash and size of each block that may be content.

    ``content`` stands for the page's longest block: copies of an article on one host have it in common.
    """
    blocks, slots = read_blocks(html)
    blocks = [b for b in blocks if b.mark == CONTENT]
    texts, sizes = [text_hash(b.text) for b in blocks], [len(b.text) for b in blocks]
    return {
        "content": max(zip(sizes, texts, strict=True), default=(0, 0))[1],
        "parents": [parent for parent, _ in slots],
        "labels": [label for _, label in slots],
        "slots": [b.slot for b in blocks],
        "texts": texts,
        "sizes": sizes,
    }


def heaviest_in_order(places: list[int], weights: list[int]) -> list[int]:
    """Items with rising places whose weights add up to the most."""
    ends, totals, last, before = [], [], [], []
    for item, (place, weight) in enumerate(zip(places, weights, strict=True)):
        at = bisect_left(ends, place)
        total = weight + (totals[at - 1] if at else 0)
        before.append(last[at - 1] if at else -1)
        beaten = at
        while beaten < len(ends) and totals[beaten] <= total:
            beaten += 1
        ends[at:beaten], totals[at:beaten], last[at:beaten] = [place], [total], [item]
    chosen, item = [], last[-1] if last else -1
    while item >= 0:
        chosen.append(item)
        item = before[item]
    return chosen[::-1]


def slot_places(model: dict) -> dict[tuple[int, str], int]:
    """The slot with each label in each slot."""
    return {(parent, label): slot for slot, (parent, label) in enumerate(zip(model["parents"], model["labels"], strict=True))}


def align(page: dict, place: dict[tuple[int, str], int]) -> dict[int, int]:
    """Simple tree matching: slots of ``page`` and their partners in a model, given by its ``slot_places``.

    Partners have equal labels, their parents are partners, siblings keep their order, and as many
    slots as possible are matched. Siblings have different labels, so each has one possible partner.
    """
    partner, children = {0: 0}, {}
    for slot in range(1, len(page["parents"])):
        parent = page["parents"][slot]
        other = place.get((partner[parent], page["labels"][slot])) if parent in partner else None
        if other is not None:
            partner[slot] = other
            children.setdefault(parent, []).append(slot)
    weight, chosen = {}, {}
    for slot in reversed(partner):
        kids = children.get(slot, [])
        best = heaviest_in_order([partner[k] for k in kids], [weight[k] for k in kids])
        chosen[slot] = [kids[i] for i in best]
        weight[slot] = 1 + sum(weight[k] for k in chosen[slot])
    matched, open_slots = {}, [0]
    while open_slots:
        slot = open_slots.pop()
        matched[slot] = partner[slot]
        open_slots.extend(chosen[slot])
    return matched


def prepared(models: list[dict]) -> list[tuple[dict, set]]:
    """Slots and texts of models with different articles."""
    return [(slot_places(m), set(zip(m["slots"], m["texts"], strict=True))) for m in {m["content"]: m for m in models}.values()]


def unchanged_texts(page: dict, models: list[tuple[dict, set]]) -> list[int] | None:
    """Texts that stand in the same slots of most models, or None if too few models can tell.

    A model that shares more than half of the page's text is a copy of it and can't tell.
    """
    own = {}
    for slot, text in zip(page["slots"], page["texts"], strict=True):
        own.setdefault(slot, set()).add(text)
    size = dict(zip(page["texts"], page["sizes"], strict=True))
    votes, telling = Counter(), 0
    for place, there in models:
        matched = align(page, place)
        same = {text for slot, texts in own.items() if slot in matched for text in texts if (matched[slot], text) in there}
        if 2 * sum(size[t] for t in same) <= sum(size.values()) and size:
            telling += 1
            votes.update(same)
    if telling < AGREEING:
        return None
    return [text for text, n in votes.items() if n >= AGREEING and 4 * n >= 3 * telling]


def main_text(blocks: list[Block], template: set[int]) -> str:
    """Content blocks, one a line, without those of the template.

    If an article or main element holds at least half of them, what stands outside is left out.
    """
    kept = [b for b in blocks if b.mark == CONTENT and not (template and text_hash(b.text) in template)]
    inside = [b for b in kept if b.in_article]
    if 2 * sum(len(b.text) for b in inside) >= sum(len(b.text) for b in kept):
        kept = inside
    return "\n".join(b.text for b in kept)


def site_templates(pages: DataFrame, host: Column, html: Column) -> DataFrame:
    """Hashes of the ``template`` texts of each ``host`` that has any."""
    fields = pa.schema([("host", pa.string()), *_OUTLINE])

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{"host": h, **outline(page.as_py())} for h, page in zip(batch["host"].to_pylist(), batch["html"], strict=True)]
            yield pa.RecordBatch.from_pylist(found, fields)

    # One page for each article of a host, so that copies have one voice.
    read = pages.select(host.alias("host"), html.alias("html")).where("host IS NOT NULL").mapInArrow(outlines, from_arrow_schema(fields))
    read = cut_lineage(read.dropDuplicates(["host", "content"]))
    page = F.struct(*[name for name, _ in _OUTLINE])
    models = read.groupBy("host").agg(
        F.count("*").alias("n"), F.array(*[F.min_by(page, F.xxhash64(F.lit(i), "content")) for i in range(MODELS)]).alias("models")
    )
    # Stored, the models can meet the pages of a large host in several tasks.
    models = cut_lineage(models.where(F.col("n") > AGREEING).drop("n"))
    found = pa.schema([("host", pa.string()), ("same", pa.list_(pa.int64()))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, []
        for batch in batches:
            told = []
            for host, page, models in zip(batch["host"].to_pylist(), batch["page"].to_pylist(), batch["models"], strict=True):
                # Pages of a host mostly come together.
                if host != last:
                    last, known = host, prepared(models.as_py())
                same = unchanged_texts(page, known)
                if same is not None:
                    told.append({"host": host, "same": same})
            yield pa.RecordBatch.from_pylist(told, found)

    aligned = read.select("host", page.alias("page")).join(models, "host")
    told = cut_lineage(aligned.mapInArrow(compare, from_arrow_schema(found)))
    texts = told.select("host", F.explode("same").alias("text")).groupBy("host", "text").agg(F.count("*").alias("holding"))
    return (
        texts.join(told.groupBy("host").agg(F.count("*").alias("telling")), "host")
        .where((F.col("holding") >= LEAST_PAGES) & (2 * F.col("holding") >= F.col("telling")))
        .groupBy("host")
        .agg(F.collect_list("text").alias("template"))
    )


def extract(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``pages`` with ``text``: each page's main text, a block a line and white space runs as single spaces.

    Pages without url belong to no site and are read by their own markup alone, as are those of sites
    with few different articles. Null or empty pages give an empty text; broken markup is read as browsers
    do. Columns named ``text``, ``host`` or ``template`` are replaced or dropped; repeated rows stay.
    """
    host = F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST")))
    own = [c for c in pages.columns if c.lower() not in ("text", "host", "template")]
    templates = cut_lineage(site_templates(pages, host, F.col(html_col)))
    if (templates.agg(F.sum(F.size("template") + 1)).first()[0] or 0) <= SENT_TEXTS:
        templates = F.broadcast(templates)

    @F.arrow_udf("string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for htmls, known in batches:
            yield pa.array((main_text(read_blocks(h.as_py())[0], set(t.as_py() or ())) for h, t in zip(htmls, known, strict=True)), pa.string())

    joined = pages.select(*own, host.alias("host")).join(templates, "host", "left")
    return joined.select(*own, read(F.col(html_col), F.col("template")).alias("text"))
