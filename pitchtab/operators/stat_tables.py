"""Statistics tables: from parsed pages to the cleaned player table.

All steps work on the parsed page bodies (``body_key``) with array
expressions, so one table is always handled inside one row: no step below
shuffles the rows of a table. Results are fanned out to fetches by joining
the narrow ``fetch_id -> body_key`` mapping at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchtab.functions.text import strip_chars, strip_ws

# Header keywords that mark the player table (lower-cased substring match).
PLAYER_KEY = "player"
SQUAD_KEY = "squad"
# A player table needs more than this many body rows (repeated headers count).
MIN_ROWS = 50
# Player-cell value of a header row repeated inside the body.
HEADER_MARKER = "Player"

# Cell values read as missing, exactly as written (case-sensitive).
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]
# Number written with thousands commas: sign, 1-3 digits, ",ddd" groups, decimals.
THOUSANDS = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?$"
# Whole numbers and decimal numbers (with optional exponent), for type inference.
LONG_TEXT = r"^[+-]?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Tokens deleted from flattened column names, in this order.
NAME_TOKENS = ["Unnamed:", "Playing Time_", "Performance_", "Expected_", "Per 90 Minutes_", "level_0_"]


def _indices(n: Column) -> Column:
    """[0, 1, ..., n-1] (empty for n = 0)."""
    return F.transform(F.array_repeat(F.lit(0), n), lambda _, i: i)


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def flat_names(header: Column, n_header_rows: Column, n_cols: Column) -> Column:
    """One flat name per column from the header rows.

    Several levels: cells joined top first with ``_`` (a blank cell is
    ``Unnamed: c_level_l``), then stripped. One level: the cell (blank is
    ``Unnamed: c``), with ``.k`` appended to the k-th repeat. No header: the
    column position.
    """

    def multi(c: Column) -> Column:
        parts = F.transform(
            header,
            lambda row, lvl: F.when(_blank(F.get(row, c)), F.format_string("Unnamed: %d_level_%d", c, lvl)).otherwise(
                F.get(row, c)
            ),
        )
        return strip_ws(F.array_join(parts, "_"))

    def single(c: Column) -> Column:
        cell = F.get(F.get(header, 0), c)
        return F.when(_blank(cell), F.format_string("Unnamed: %d", c)).otherwise(cell)

    base = F.transform(
        _indices(n_cols),
        lambda c: F.when(n_header_rows >= 2, multi(c))
        .when(n_header_rows == 1, single(c))
        .otherwise(c.cast("string")),
    )

    # Number repeats left to right in one fold, so ``base`` is evaluated once.
    def step(acc: Column, name: Column) -> Column:
        k = F.size(F.filter(acc, lambda a: a["raw"] == name))
        out = F.when((n_header_rows == 1) & (k > 0), F.concat(name, F.lit("."), k.cast("string"))).otherwise(name)
        return F.concat(acc, F.array(F.struct(name.alias("raw"), out.alias("out"))))

    empty = F.array().cast("array<struct<raw:string,out:string>>")
    return F.transform(F.aggregate(base, empty, step), lambda x: x["out"])


def annotate(parsed: DataFrame, player: str = PLAYER_KEY, squad: str = SQUAD_KEY) -> DataFrame:
    """Give every table of a page its index, flat names and keyword flags.

    The tables stay in their page's row, so nothing is shuffled.
    """

    def named(t: Column, i: Column) -> Column:
        return F.struct(
            i.alias("table_idx"),
            t["n_header_rows"].alias("n_header_rows"),
            t["n_rows"].alias("n_rows"),
            t["n_cols"].alias("n_cols"),
            t["header"].alias("header"),
            t["rows"].alias("rows"),
            flat_names(t["header"], t["n_header_rows"], t["n_cols"]).alias("names"),
        )

    def flagged(t: Column) -> Column:
        return t.withField("has_player", F.exists(t["names"], lambda x: F.lower(x).contains(player))).withField(
            "has_squad", F.exists(t["names"], lambda x: F.lower(x).contains(squad))
        )

    # Two nested transforms: the names of a table are computed once, then read.
    return parsed.withColumn("tables", F.transform(F.transform("tables", named), flagged))


def explode_tables(annotated: DataFrame) -> DataFrame:
    """One row per table: body_key and the annotated table fields."""
    return annotated.select("body_key", F.explode("tables").alias("t")).select("body_key", "t.*")


def qualifies(t: Column, min_rows: int = MIN_ROWS) -> Column:
    return t["has_player"] & t["has_squad"] & (t["n_rows"] > min_rows)


def selected_tables(
    parsed: DataFrame, min_rows: int = MIN_ROWS, keep: list[str] | None = None, all_bodies: bool = False
) -> DataFrame:
    """Per body, the first table with both keywords and more than ``min_rows`` rows.

    ``keep`` names columns of ``parsed`` carried along (for example ``found``). Bodies without such a table
    are left out or, with ``all_bodies``, kept with null in its place.
    """
    keep = keep or []
    first = F.get(F.filter("tables", lambda t: qualifies(t, min_rows)), 0)
    chosen = annotate(parsed).select("body_key", *keep, first.alias("t"))
    if not all_bodies:
        chosen = chosen.where(F.col("t").isNotNull())
    return chosen.select("body_key", *keep, "t.*")


def drop_embedded_headers(selected: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Keep body rows whose player cell is not exactly ``marker``.

    Adds ``player_idx`` and ``kept``: an array of ``(source_row_idx, cells)``
    in source order, so a row's position in ``kept`` is its new ``row_idx``.
    """
    pos = F.array_position(F.transform("names", lambda x: F.lower(x).contains(PLAYER_KEY)), True)
    out = selected.withColumn("player_idx", (pos - 1).cast("int"))
    tagged = F.transform("rows", lambda r, i: F.struct(i.alias("source_row_idx"), r.alias("cells")))
    kept = F.filter(tagged, lambda x: ~F.coalesce(F.get(x["cells"], F.col("player_idx")) == F.lit(marker), F.lit(False)))
    return out.withColumn("kept", kept)


def normalize_cell(v: Column) -> Column:
    """Missing-value tokens become null; thousands commas are removed."""
    return (
        F.when(v.isNull() | v.isin(*NA_TOKENS), F.lit(None).cast("string"))
        .when(v.contains(",") & v.rlike(THOUSANDS), F.replace(v, F.lit(","), F.lit("")))
        .otherwise(v)
    )


def normalize_rows(rows: Column) -> Column:
    return F.transform(rows, lambda r: F.transform(r, normalize_cell))


def infer_types(kept_rows: Column, n_cols: Column) -> Column:
    """``long``, ``double`` or ``string`` per column from normalized cells."""

    def col_type(c: Column) -> Column:
        cells = F.filter(F.transform(kept_rows, lambda r: F.get(r, c)), lambda x: x.isNotNull())
        return (
            F.when(F.size(cells) == 0, F.lit("double"))
            .when(F.forall(cells, lambda x: x.rlike(LONG_TEXT)), F.lit("long"))
            .when(F.forall(cells, lambda x: x.rlike(DOUBLE_TEXT)), F.lit("double"))
            .otherwise(F.lit("string"))
        )

    return F.transform(_indices(n_cols), col_type)


def clean_name(raw: Column, tokens: list[str] = NAME_TOKENS) -> Column:
    """Delete the tokens in order, strip ``_`` from both ends, then white space."""
    out = raw
    for t in tokens:
        out = F.replace(out, F.lit(t), F.lit(""))
    return strip_ws(strip_chars(out, "_"))


def cleaned_tables(parsed: DataFrame, keep: list[str] | None = None, all_bodies: bool = False) -> DataFrame:
    """Per body: the chosen table, kept rows (normalized) and clean names.

    Columns: body_key, the ``keep`` columns, table_idx, n_rows, n_cols,
    names, clean_names, player_idx, kept (source_row_idx, cells), norm_rows.
    """
    keep = keep or []
    t = drop_embedded_headers(selected_tables(parsed, keep=keep, all_bodies=all_bodies))
    return t.select(
        "body_key",
        *keep,
        "table_idx",
        "n_rows",
        "n_cols",
        "names",
        F.transform("names", lambda n: clean_name(n)).alias("clean_names"),
        "player_idx",
        "kept",
        normalize_rows(F.transform("kept", lambda x: x["cells"])).alias("norm_rows"),
    )


def column_catalog(cleaned: DataFrame) -> DataFrame:
    """One row per column of each chosen table: body_key, col_idx, raw_name, clean_name."""
    return cleaned.select(
        "body_key",
        F.posexplode(F.arrays_zip(F.col("names").alias("raw_name"), F.col("clean_names").alias("clean_name"))).alias(
            "col_idx", "c"
        ),
    ).select("body_key", F.col("col_idx").cast("int"), "c.raw_name", "c.clean_name")
